"""Demand shifts against all cuts of a series, and the backtest against one scoring a step; all rows are made up."""

import random
from datetime import date, timedelta
from itertools import combinations
from math import log

import pytest
from pyspark.sql import functions as F

from hotgrid.operators.backtest import backtest_hot_spots
from hotgrid.operators.shifts import demand_shifts, level_segments
from hotgrid.plans.hot_spots import score_cube


def _cheapest(series):
    n = len(series)
    pairs = [(a - b) ** 2 / (a + b) for a, b in zip(series, series[1:]) if a + b]
    v = max(1, sum(pairs) / len(pairs)) if pairs else 1
    every = []
    for k in range(n):
        for cuts in combinations(range(1, n), k):
            edges = [0, *cuts, n]
            cost = 0
            for a, b in zip(edges, edges[1:]):
                s = sum(series[a:b])
                cost += (2 * s * log((b - a) / s) if s else 0) + 3 * v * log(n)
            every.append((cost, len(cuts), cuts, list(zip(edges, edges[1:]))))
    least = min(c for c, *_ in every)
    return min(e[1:] for e in every if e[0] <= least + 1e-9 * max(1, abs(least)))[2]


def test_segments_are_the_cheapest_of_all_cuts():
    rng = random.Random(3)
    for _ in range(60):
        levels = [rng.choice([0, 3, 20, 60]) for _ in range(3)]
        series = [max(0, levels[i * 3 // 9] + rng.randint(-2, 2)) for i in range(rng.randint(1, 9))]
        assert level_segments(series) == _cheapest(series), series
    assert level_segments([0] * 6) == [(0, 6)]


def test_shifts_use_whole_weeks(spark):
    first = date(2015, 1, 1)  # a Thursday
    rows = [(7, first + timedelta(i)) for i in range(60) for _ in range(2 if i < 32 else 30)] + [(9, first)]
    got = [tuple(r) for r in demand_shifts(spark.createDataFrame(rows, "zone_id int, day date")).orderBy("zone_id", "first_week").collect()]
    assert got == [(7, date(2015, 1, 5), 4, 14.0, None), (7, date(2015, 2, 2), 4, 210.0, 14.0), (9, date(2015, 1, 5), 8, 0.0, None)]


def test_backtest_scores_each_step_without_later_ones(spark):
    rng = random.Random(8)
    rows = list({(x, y, t): (x, y, t, rng.choice([0, 1, 2, 30])) for x, y, t in ((rng.randint(0, 9), rng.randint(0, 9), rng.choice([0, 1, 2, 4, 5])) for _ in range(260))}.values())
    cube = spark.createDataFrame(rows, "cell_x long, cell_y long, time_step long, value long")
    want = []
    for t in (0, 1, 4):
        scored = score_cube(cube.where(F.col("time_step") <= t)).where(F.col("time_step") == t).collect()
        hot = {(r.cell_x, r.cell_y) for r in scored if r.z_score is not None and r.z_score > 0 and r.p_value < 0.05}
        busiest = {(x, y) for _, x, y in sorted((-v, x, y) for x, y, s, v in rows if s == t)[: len(hot)]}
        after = {(x, y): v for x, y, s, v in rows if s == t + 1}
        want.append((t, len(hot), sum(after.values()), *(sum(after.get(c, 0) for c in cells) for cells in (hot, busiest))))
    got = [tuple(r) for r in backtest_hot_spots(cube).orderBy("time_step").collect()]
    assert got == want and any(w[1] for w in want)
    assert backtest_hot_spots(cube.limit(0)).count() == 0
