"""k-means centres against brute-force nearest assignment; forecasts against naive baselines on held-out steps."""

import math

import pytest
from pyspark.sql import functions as F

from hotgrid.operators.models import covered_steps, demand_features
from hotgrid.plans import jobs


@pytest.fixture(scope="module")
def tables(data_dir):
    return f"{data_dir}/sf0.01"


def test_kmeans_assignments_are_nearest_and_complete(spark, tables):
    centers = jobs.kmeans_dropoff_centers_job(spark, tables).collect()
    points = jobs.filter_study_area(jobs.trip_points(jobs._trips(spark, tables)), jobs.GRID.columns()) \
        .where("lon < 0 AND lat > 0").select("lon", "lat").collect()
    assert sum(c.trips for c in centers) == len(points)
    counts = {c.center_id: 0 for c in centers}
    for p in points:
        best = min(centers, key=lambda c: (p.lon - c.lon) ** 2 + (p.lat - c.lat) ** 2)
        counts[best.center_id] += 1
    assert counts == {c.center_id: c.trips for c in centers}
    assert all(-74.25 <= c.lon <= -73.7 and 40.5 <= c.lat <= 40.9 for c in centers)


def test_forecast_beats_naive_baselines_on_held_out_steps(spark, tables):
    rows = jobs.forecast_cell_demand_job(spark, tables).collect()
    cube = jobs._cube(spark, tables)
    first, last = covered_steps(jobs._trips(spark, tables))
    split = min(r.time_step for r in rows)
    assert first < split < last
    coming = [r for r in rows if r.time_step == last + 1]
    assert coming and all(r.actual is None for r in coming)
    rows = [r for r in rows if r.time_step <= last]
    feats = demand_features(cube, first, last)
    train_mean = feats.where(F.col("time_step") < split).agg(F.avg("target")).first()[0]
    mae = sum(abs(r.actual - r.predicted) for r in rows) / len(rows)
    mae_mean = sum(abs(r.actual - train_mean) for r in rows) / len(rows)
    assert mae < mae_mean
    assert all(r.predicted >= 0 and not math.isnan(r.predicted) for r in rows)


def test_forecast_features_use_only_earlier_steps(spark):
    cube = spark.createDataFrame([(0, 0, 0, 5), (1, 0, 0, 7), (0, 0, 1, 2)],
                                 "cell_x long, cell_y long, time_step long, value long")
    rows = {(r.cell_x, r.cell_y, r.time_step): r for r in demand_features(cube, 0, 3).collect()}
    r = rows[(0, 0, 1)]
    assert (r.target, r.lag1, r.nb_lag1) == (2.0, 5.0, 7.0)
    r = rows[(1, 0, 1)]
    assert (r.target, r.lag1, r.nb_lag1) == (0.0, 7.0, 5.0)


def test_quiet_steps_count_but_wrong_clocks_and_the_running_step_do_not(spark):
    # Made-up trips: many in the first steps, then one a step; two clocks are wrong.
    rows = [("2015-01-01 10:00:00", "2015-01-01 10:05:00")] * 50 + [
        ("2015-01-09 10:00:00", "2015-01-09 10:05:00"), ("2015-01-11 10:00:00", "2015-01-11 10:05:00"),
        ("2031-01-01 00:00:00", "2015-01-05 00:00:00"), ("2000-01-01 00:00:00", "2015-01-05 00:00:00"),
    ]
    trips = spark.createDataFrame(rows, "d string, r string").selectExpr("cast(d as timestamp_ntz) dropoff_ts", "cast(r as timestamp_ntz) received_at")
    assert covered_steps(trips) == (0, 4)
    assert covered_steps(trips.where("dropoff_ts > '2030-01-01'")) == (0, 0)


def test_features_come_from_one_aggregation(spark):
    cube = spark.createDataFrame([(0, 0, 0, 5)], "cell_x long, cell_y long, time_step long, value long")
    assert "Join" not in demand_features(cube, 0, 3)._jdf.queryExecution().executedPlan().toString()
