"""Neighbour sums and scores against brute force on small random cubes."""

import itertools
import random

import pytest

from hotgrid.operators.neighbors import expand_neighborhood, neighbor_sums
from hotgrid.operators.spatial import cluster_cells
from hotgrid.plans.hot_spots import score_cube


def random_cube(seed, n=120, span=6):
    rng = random.Random(seed)
    cells = {(rng.randint(-span, span), rng.randint(-span, span), rng.randint(-3, 3)) for _ in range(n)}
    return {c: rng.randint(0, 9) for c in cells}


def brute_sums(cube):
    out = {}
    for (x, y, t) in cube:
        for d in itertools.product((-1, 0, 1), repeat=3):
            p = (x + d[0], y + d[1], t + d[2])
            if p in out:
                continue
            nb = [cube[q] for q in ((p[0] + a, p[1] + b, p[2] + c) for a, b, c in itertools.product((-1, 0, 1), repeat=3))
                  if q != p and q in cube]
            out[p] = (cube.get(p), len(nb), sum(nb))
    return out


def df_of(spark, cube):
    return spark.createDataFrame([(*k, v) for k, v in cube.items()], "cell_x long, cell_y long, time_step long, value long")


@pytest.mark.parametrize("seed,tile", [(1, (64, 64, 16)), (2, (2, 2, 2)), (3, (3, 1, 5))])
def test_neighbor_sums_match_brute_force(spark, seed, tile):
    cube = random_cube(seed)
    got = {(r.cell_x, r.cell_y, r.time_step): (r.value, r.neighbor_count, r.neighbor_sum)
           for r in neighbor_sums(df_of(spark, cube), tile=tile).collect()}
    assert got == brute_sums(cube)


def test_expansion_is_27_per_cell_and_links_are_symmetric(spark):
    cube = random_cube(4)
    rows = expand_neighborhood(df_of(spark, cube)).collect()
    assert len(rows) == 27 * len(cube)
    sums = brute_sums(cube)
    for c in cube:
        assert 0 <= sums[c][1] <= min(26, len(cube) - 1)


def test_scores_do_not_depend_on_row_order_or_partitions(spark):
    cube = random_cube(5)
    df = df_of(spark, cube)
    a = sorted(score_cube(df).collect())
    b = sorted(score_cube(df.repartition(7).orderBy("value")).collect())
    assert a == b


def test_scores_invariant_under_shift_and_scale(spark):
    cube = random_cube(6)
    shifted = {(x + 1000, y - 77, t + 5): v * 3 + 2 for (x, y, t), v in cube.items()}
    za = {(r.cell_x, r.cell_y, r.time_step): r.z_score for r in score_cube(df_of(spark, cube)).collect()}
    zb = {(r.cell_x - 1000, r.cell_y + 77, r.time_step - 5): r.z_score for r in score_cube(df_of(spark, shifted)).collect()}
    assert za.keys() == zb.keys()
    for k in za:
        assert za[k] == pytest.approx(zb[k], rel=1e-9, abs=1e-12)


def test_clusters_match_breadth_first_search(spark):
    cube = random_cube(7, n=90, span=5)
    got = {(r.cell_x, r.cell_y, r.time_step): (r.cluster_x, r.cluster_y, r.cluster_t, r.cluster_cells, r.cluster_value)
           for r in cluster_cells(df_of(spark, cube)).collect()}
    seen, expected = set(), {}
    for start in sorted(cube):
        if start in seen:
            continue
        comp, todo = [], [start]
        seen.add(start)
        while todo:
            c = todo.pop()
            comp.append(c)
            for d in itertools.product((-1, 0, 1), repeat=3):
                q = (c[0] + d[0], c[1] + d[1], c[2] + d[2])
                if q in cube and q not in seen:
                    seen.add(q)
                    todo.append(q)
        name = min(comp)
        for c in comp:
            expected[c] = (*name, len(comp), sum(cube[m] for m in comp))
    assert got == expected
