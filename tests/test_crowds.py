"""Surges and dense places against brute force over made-up trips."""

import random
from datetime import date, timedelta
from math import log

import numpy as np
import pytest

from hotgrid.operators import density, surges


def _all_windows(trips, longest):
    """(-score, size, days, x, y, first day, trips, expected) of every square window, best first."""
    n = len(trips)
    xs, ys, ds = zip(*trips)
    count = {}
    for t in trips:
        count[t] = count.get(t, 0) + 1
    found = []
    for size in range(1, min(max(xs) - min(xs), max(ys) - min(ys)) + 2):
        for x in range(min(xs), max(xs) - size + 2):
            for y in range(min(ys), max(ys) - size + 2):
                by_day = {}
                for (a, b, d), k in count.items():
                    if x <= a < x + size and y <= b < y + size:
                        by_day[d] = by_day.get(d, 0) + k
                for days in range(1, longest + 1):
                    for first in range(min(ds), max(ds) - days + 2):
                        c = sum(by_day.get(d, 0) for d in range(first, first + days))
                        e = sum(by_day.values()) * sum(first <= d < first + days for d in ds) / n
                        if c > e:
                            score = c * log(c / e) + ((n - c) * log((n - c) / (n - e)) if c < n else 0)
                            found.append((-round(score, 9), size, days, x, y, first, c, e))
    return sorted(found)


@pytest.mark.parametrize("offered", [5000, 7])
def test_surges_are_the_best_windows_in_turn(spark, monkeypatch, offered):
    monkeypatch.setattr(surges, "OFFERED", offered)
    rng, start = random.Random(offered), date(2015, 1, 3)
    trips = [(rng.randint(-3, 2), rng.randint(7, 10), rng.randint(0, 24)) for _ in range(150)]
    trips += [(0, 8, 11)] * 9 + [(1, 9, 12)] * 7 + [(-3, 7, 20), (-3, 7, 21)] * 6
    taken = []
    for w in _all_windows(trips, 5):
        apart = lambda a, b: not (a[5] < b[5] + b[2] and b[5] < a[5] + a[2] and all(a[i] < b[i] + b[1] and b[i] < a[i] + a[1] for i in (3, 4)))
        if len(taken) < 12 and all(apart(w, t) for t in taken):
            taken.append(w)
    cells = spark.createDataFrame([(x, y, start + timedelta(d)) for x, y, d in trips], "cell_x long, cell_y long, day date").repartition(3)
    got = surges.demand_surges(cells, most=12, longest=5).orderBy("rank").collect()
    assert [(r.size, r.days, r.cell_x, r.cell_y, (r.first_day - start).days, r.trips) for r in got] == [t[1:7] for t in taken]
    assert [r.score for r in got] == pytest.approx([-t[0] for t in taken], abs=1e-8) and [r.expected for r in got] == pytest.approx([t[7] for t in taken])
    assert surges.demand_surges(cells.limit(0)).count() == 0


def test_dense_places_match_all_pairs(spark):
    rng = np.random.default_rng(6)
    centres = rng.uniform(-0.02, 0.02, (9, 2)) + [-73.9, 40.7]
    at = np.concatenate([centres.repeat(30, axis=0) + rng.normal(size=(270, 2)) / 2500, rng.uniform(-0.02, 0.02, (130, 2)) + [-73.9, 40.7], [[-73.9, 40.7]] * 20])
    at = np.round(at, 6)
    passengers = rng.integers(0, 4, len(at))
    whole = np.round(at * 1e6).astype(int)
    near = ((whole[:, None] - whole) ** 2).sum(axis=2) <= 1000**2
    core = near.sum(axis=1) * 40 >= len(at)
    label = np.where(core, np.arange(len(at)), len(at))
    for _ in at:
        label = np.where(core, np.minimum(label, np.where(near & core, label, len(at)).min(axis=1)), len(at))
    want = {}
    for c in set(label[core].tolist()):
        mine = label == c
        reached = near[:, mine].any(axis=1)
        want[c] = (mine.sum(), reached.sum(), passengers[reached].sum(), *at[mine].mean(axis=0))
    rows = [(i, *map(float, p), int(n)) for i, (p, n) in enumerate(zip(at, passengers))]
    got = density.density_clusters(spark.createDataFrame(rows, "trip_id long, lon double, lat double, passengers int").repartition(3), one_in=40).collect()
    assert len(want) > 3 and {r.cluster_id for r in got} == set(want)
    assert all(tuple(r)[1:] == pytest.approx(want[r.cluster_id]) for r in got)


def test_few_positions_are_counted_one_by_one(monkeypatch):
    rng = np.random.default_rng(8)
    x, y = (rng.normal(size=(2, 4000)) * 1500).round().astype(int)
    near = ((x[:, None] - x) ** 2 + (y[:, None] - y) ** 2 <= 1000**2).sum(axis=1)
    asked, count = [], density.within_reach

    def noting(qx, *others):
        asked.append(len(qx))
        return count(qx, *others)

    monkeypatch.setattr(density, "within_reach", noting)
    for least in (100, 400, 700):
        assert (density.has_near(x, y, x, y, np.ones(len(x), int), 1000, least) == (near >= least)).all()
    assert sum(asked) < 3 * len(x) / 5


def test_sets_of_positions_that_just_touch():
    a, b = np.array([0, 3]), np.array([0, 4])
    assert density.any_near(a, b, a + 600, b + 800, 1000) and density.any_near(a, b, a + 603, b + 804, 1000)
    assert not density.any_near(a, b, a + 604, b + 804, 1000)
