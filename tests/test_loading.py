"""Loading delivered files, map layers, drawn p-values and unusual days on small made-up inputs."""

import json
from datetime import datetime, timedelta
from itertools import combinations
from pathlib import Path

import numpy as np
import pytest

from hotgrid.config import DEFAULT_GRID
from hotgrid.operators.cleaning import split_valid_trips
from hotgrid.operators.permutation import drawn_sums, permutation_p_values
from hotgrid.operators.zones import unusual_zone_days
from hotgrid.plans.loading import TripStore
from hotgrid.sources.map_layer import map_layer, write_geojson
from tests.helpers import trip, trips_df

HEADER = "vendor,pickup,dropoff,passengers,distance,lon,lat,rate,flag,lon,lat"
GOOD = "1,2015/1/5 8:00,2015/1/5 8:10,2,1.0,-73.9,40.7,1,N,-73.95,40.75"


def _lines(spark, files):
    rows = [(name, i, line) for name, lines in files.items() for i, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_files_load_once(spark, tmp_path):
    store = TripStore(spark, str(tmp_path / "store"))
    files = {"a": [HEADER, GOOD, GOOD, "made-up bad line"], "b": [HEADER, GOOD, GOOD, "made-up bad line"], "c": [HEADER, GOOD, ""]}
    for _ in range(2):  # the second load adds nothing
        store.load(_lines(spark, files))
        got = {r.file_name: (r.status, r.copy_of, r.lines, r.trips, r.rejected) for r in store.files().collect()}
        assert got == {"a": ("loaded", None, 4, 2, 1), "b": ("copy", "a", 4, 0, 0), "c": ("loaded", None, 3, 1, 0)}
        assert store.trips().count() == 3
        assert [(r.file_name, r.line_no, r.reason) for r in store.quarantine().collect()] == [("a", 4, "too_few_fields")]
    store.load(_lines(spark, {"0": files["c"], "d": [HEADER, GOOD]}))
    later = {r.file_name: (r.status, r.copy_of) for r in store.files().collect()}
    assert later["0"] == ("copy", "c") and later["d"] == ("loaded", None) and len(later) == 5
    assert store.trips().count() == 4


def test_map_layer_is_geojson(spark, tmp_path):
    cells = spark.createDataFrame([(-73986, 40757, t, 7, 3.5) for t in (-2, -1, 0, 1)], "cell_x long, cell_y long, time_step long, value long, z_score double")
    zones = spark.createDataFrame([(4, 'The "Square"', -74.0, -73.9, 40.7, 40.8)], "zone_id int, zone_name string, min_lon double, max_lon double, min_lat double, max_lat double")
    layer = map_layer(cells, zones, DEFAULT_GRID)
    period = {r.time_step: (r.starts_at, r.ends_at) for r in layer.collect()}
    assert period == {
        -2: (datetime(2014, 12, 28), datetime(2014, 12, 30)), -1: (datetime(2014, 12, 30), datetime(2014, 12, 30, 0, 1)),
        0: (datetime(2014, 12, 30, 0, 1), datetime(2015, 1, 3)), 1: (datetime(2015, 1, 3), datetime(2015, 1, 5)),
    }
    write_geojson(layer, str(tmp_path / "layer"))
    found = [f for p in Path(tmp_path, "layer").glob("part-*") for f in json.loads(p.read_text())["features"]]
    assert len(found) == 4
    ring = found[0]["geometry"]["coordinates"][0]
    assert len(ring) == 5 and ring[0] == ring[-1] == pytest.approx([-73.986, 40.757])
    assert found[0]["properties"]["zone_name"] == 'The "Square"' and found[0]["properties"]["passengers"] == 7


def test_drawn_sums_match_all_subsets():
    values, counts = np.array([0, 1, 5, 40]), np.array([2, 3, 1, 1])
    cells = np.repeat(values, counts)
    sums = drawn_sums(values, counts, 26, 100_000, 1)
    assert len(sums) == len(cells)
    for k in range(1, len(cells) + 1):
        exact = np.array([sum(c) for c in combinations(cells.tolist(), k)])
        for a in np.unique(exact):
            assert (sums[k - 1] >= a).mean() == pytest.approx((exact >= a).mean(), abs=0.01)


def test_equal_cells_are_never_unusual(spark):
    cube = spark.createDataFrame([(i, 0, 0, 3) for i in range(4)], "cell_x long, cell_y long, time_step long, value long")
    scored = cube.selectExpr("cell_x", "cell_y", "time_step", "double(null) z_score", "2L neighbor_count", "6L neighbor_sum")
    assert {(r.z_score, r.p_hot, r.p_cold) for r in permutation_p_values(scored, cube, draws=100).collect()} == {(None, 1.0, 1.0)}


def test_unusual_days(spark):
    start = datetime(2015, 1, 5, 12)
    days = [4, 4, 4, 12, 4]  # trips on five Mondays
    rows = [trip(100 * w + i, start + timedelta(weeks=w), -73.9, 40.7, zone=9) for w, n in enumerate(days) for i in range(n)]
    rows.append(trip(999, start + timedelta(days=400), -73.9, 40.7, zone=9, received_at=start))  # a clock fault
    got = [tuple(r) for r in unusual_zone_days(trips_df(spark, rows)).collect()]
    assert got == [(9, datetime(2015, 1, 26).date(), 12, 4.0, 4.0)]


def test_mirrored_trips_are_usable(spark):
    ts = datetime(2015, 1, 5)
    clean, rejected = split_valid_trips(trips_df(spark, [trip(1, ts, 73.95, 40.7), trip(2, ts, -75.0, 40.7), trip(3, ts, -73.95, 40.7, None)]))
    assert [r.trip_id for r in clean.collect()] == [1] and "reasons" not in clean.columns
    assert {r.trip_id: r.reasons for r in rejected.collect()} == {2: ["outside_study_box"], 3: ["null_passengers"]}
