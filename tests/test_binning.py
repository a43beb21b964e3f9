from datetime import datetime

import pytest
from pyspark.sql import functions as F

from hotgrid.config import DEFAULT_GRID
from hotgrid.functions.binning import floor_index, seconds_since, truncating_index, truncating_step
from hotgrid.functions.box import in_abs_box

INDEX_CASES = [
    (-73.9845, -73985, -73985),
    (73.9845, 73984, 73984),
    (40.5, 40500, 40500),
    (-74.0, -74001, -74000),
    (-73.7, -73701, -73700),
    (-0.0005, 0, -1),
]

STEP_CASES = [
    (datetime(2015, 1, 3, 0, 0), 1),
    (datetime(2015, 1, 2, 23, 59), 0),
    (datetime(2014, 12, 31, 23, 59), 0),
    (datetime(2014, 12, 30, 0, 1), 0),
    (datetime(2014, 12, 30, 0, 0, 30), -1),
    (datetime(2014, 12, 30, 0, 0), -1),
    (datetime(2014, 12, 29, 23, 59), -2),
]


def test_truncating_index_is_not_floor(spark):
    df = spark.createDataFrame([(v,) for v, _, _ in INDEX_CASES], "v double")
    got = df.select(truncating_index(F.col("v"), 0.001).alias("t"), floor_index(F.col("v"), 0.001).alias("f")).collect()
    assert [(r.t, r.f) for r in got] == [(t, f) for _, t, f in INDEX_CASES]


def test_time_steps_cut_to_minute_with_negative_correction(spark):
    df = spark.createDataFrame([(ts,) for ts, _ in STEP_CASES], "ts timestamp_ntz")
    origin = DEFAULT_GRID.columns().origin
    got = df.select(truncating_step(seconds_since(origin, F.col("ts")), 172800).alias("s")).collect()
    assert [r.s for r in got] == [s for _, s in STEP_CASES]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_elapsed_seconds_ignore_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(datetime(2015, 3, 8, 2, 30, 45),)], "ts timestamp_ntz")
        got = df.select(seconds_since(DEFAULT_GRID.columns().origin, F.col("ts")).alias("d")).first().d
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == int((datetime(2015, 3, 8, 2, 30) - datetime(2015, 1, 1)).total_seconds())


def test_box_is_inclusive_on_absolute_values(spark):
    kept = [(-73.7, 40.5), (-74.25, 40.9), (73.98, 40.75), (-73.98, -40.75)]
    dropped = [(-73.699, 40.75), (-74.251, 40.75), (-73.98, 40.499), (-73.98, 40.901), (0.0, 0.0), (None, 40.7)]
    df = spark.createDataFrame(kept + dropped, "lon double, lat double")
    flags = df.select(in_abs_box(F.col("lon"), F.col("lat"), 73.7, 74.25, 40.5, 40.9).alias("k")).collect()
    assert [r.k for r in flags] == [True] * len(kept) + [False] * len(dropped)
