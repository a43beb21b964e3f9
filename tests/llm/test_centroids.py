"""Exact clustering of vectors against plain Python; all vectors are made up for the tests."""

from itertools import product
from math import floor

import numpy as np
from pyspark.sql import functions as F

from hotgrid.llm import centroids


def test_curve_visits_neighbours_in_turn():
    for dims in (2, 3):
        points = np.array(list(product(range(1 << centroids.BITS), repeat=dims)))
        order = sorted(range(len(points)), key=[k.tobytes() for k in centroids.hilbert_keys(points)].__getitem__)
        assert (np.abs(np.diff(points[order], axis=0)).sum(axis=1) == 1).all()


def test_left_out_centroids_are_nearest_to_nothing():
    rng = np.random.default_rng(3)
    dropped = 0
    for _ in range(300):
        x = rng.integers(-6, 7, 3) + rng.integers(0, 5, (60, 3))
        c = rng.integers(-9, 10, (8, 3))
        found = centroids.candidates(x.min(axis=0), x.max(axis=0), c)
        away = ((x[:, None] - c) ** 2).sum(axis=2)
        assert set(away.argmin(axis=1)) <= set(found.tolist())
        dropped += 8 - len(found)
    assert dropped > 300


def _cluster(rows, k, passes):
    """rows: (id, whole numbers) in the order in which they begin centroids."""
    middle = [list(x) for _, x in rows[:k]]
    near = lambda x: min((sum((a - b) ** 2 for a, b in zip(x, c)), i) for i, c in enumerate(middle))
    for _ in range(passes):
        own = [near(x)[1] for _, x in rows]
        for i in range(len(middle)):
            if mine := [x for (_, x), o in zip(rows, own) if o == i]:
                middle[i] = [sum(v) // len(mine) for v in zip(*mine)]
    return middle, {i: near(x)[::-1] for i, x in rows}


def test_clusters_match_plain_python(spark):
    rng = np.random.default_rng(5)
    x = (rng.normal(size=(6, 5)).repeat(300, axis=0) + rng.normal(size=(1800, 5)) / 8).astype(np.float32)
    rows = [(i, v.tolist(), 1) for i, v in enumerate(x)]
    odd = [(-1, None, 1), (-2, [], 1), (-3, [1.0] * 4, 1), (-4, [1.0, None, 1.0, 1.0, 1.0], 1), (-5, [float("inf")] * 5, 1), (-6, [float("nan")] * 5, 1), (-7, [1e30] * 5, 1)]
    table = spark.createDataFrame(odd + rows, "id long, vector array<float>, cluster int").repartition(4)
    got, middle = centroids.cluster_vectors(table, F.col("id"), k=7, passes=4, dims=5, scale=100)
    want, near = _cluster([(i, [floor(100 * float(a)) for a in v]) for i, v, _ in rows], 7, 4)
    assert middle.tolist() == want and {r.id: (r.cluster, r.distance) for r in got.collect()} == near
    sums = centroids.with_inertia(got).collect()
    assert {r.inertia for r in sums} == {sum(d for _, d in near.values())} and len(sums) == 1800
    assert {(r.cluster, r.cluster_inertia) for r in sums} == {(c, sum(d for o, d in near.values() if o == c)) for c, _ in near.values()}


def test_few_equal_and_no_vectors(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (1, [1.0, 2.0]), (None, [1.0, 2.0])], "id long, vector array<double>")
    got, middle = centroids.cluster_vectors(table, F.col("id"), dims=2, scale=1)
    assert [(r.cluster, r.distance) for r in got.collect()] == [(0, 0)] * 3 and middle.tolist() == [[1, 2]] * 3
    got, middle = centroids.cluster_vectors(table.limit(0), F.col("id"), dims=2)
    assert centroids.with_inertia(got).count() == 0 and len(middle) == 0
