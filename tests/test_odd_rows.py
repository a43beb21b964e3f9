"""Jobs over a small, made-up trips table full of odd rows, against their SQL statements."""

import math
import random
from datetime import datetime, timedelta

import pytest

from hotgrid.plans import hot_spots_sql, jobs, trips_sql
from tests.helpers import trip, trips_df


def odd_trips():
    """Made-up trips: a dense cluster plus every kind of odd row the feed can hold."""
    rng = random.Random(11)
    rows = []
    base = datetime(2015, 1, 10, 12, 0)
    for i in range(400):
        lon = -73.985 + rng.randint(-4, 4) * 0.001 + rng.random() * 0.0009
        lat = 40.757 + rng.randint(-4, 4) * 0.001 + rng.random() * 0.0009
        ts = base + timedelta(days=rng.randint(-6, 6), seconds=rng.randint(0, 86399), microseconds=rng.randint(0, 999999))
        rows.append(trip(i, ts, lon, lat, rng.choice([0, 1, 1, 2, 3, 6, 9])))
    copy = rows[5]
    rows.append(copy)                                                     # exact repeat
    rows.append(copy[:-1] + (copy[-1] + timedelta(hours=3),))             # re-delivery, later arrival
    rows += [
        trip(1000, base, -73.985, 40.757, None),                          # no passenger count
        trip(1001, base, None, 40.757, 2),                                # no longitude
        trip(1002, base, 0.0, 0.0, 1),                                    # zero position
        trip(1003, base, 73.985, 40.757, 4),                              # mirrored longitude
        trip(1004, base, -74.0, 40.757, 1),                               # on a negative grid line
        trip(1005, datetime(2014, 12, 31, 23, 59, 30), -73.985, 40.757, 2),  # just before the origin
        trip(1006, datetime(2030, 6, 1, 8, 0), -73.985, 40.757, 1),       # clock fault
        trip(1007, base, -75.0, 40.757, 1),                               # outside the box
        trip(1008, base, -73.7, 40.5, 1),                                 # on the box corner
    ]
    return rows


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("odd_tables")
    trips_df(spark, odd_trips()).coalesce(2).write.parquet(str(folder / "trips.parquet"))
    return str(folder)


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime()
    return v


@pytest.mark.parametrize("name,sql", [
    ("hot_spots", hot_spots_sql.HOT_SPOTS_SQL),
    ("build_cube", hot_spots_sql.BUILD_CUBE_SQL),
    ("hot_spots_textbook_gi_star", hot_spots_sql.HOT_SPOTS_TEXTBOOK_GI_STAR_SQL),
    ("hot_spots_deduplicated", hot_spots_sql.HOT_SPOTS_DEDUPLICATED_SQL),
    ("dedupe_trips", trips_sql.DEDUPE_TRIPS_SQL),
    ("trip_quality_report", trips_sql.TRIP_QUALITY_REPORT_SQL),
    ("assign_time_steps", hot_spots_sql.ASSIGN_TIME_STEPS_SQL),
    ("assign_grid_cells", hot_spots_sql.ASSIGN_GRID_CELLS_SQL),
])
def test_odd_rows_match_sql(spark, odd_dir, name, sql):
    import duckdb

    con = duckdb.connect()
    con.sql(f"CREATE VIEW trips AS SELECT * FROM '{odd_dir}/trips.parquet/*.parquet'")
    got_df = getattr(jobs, f"{name}_job")(spark, odd_dir)
    cols = got_df.columns
    got = [tuple(_norm(v) for v in r) for r in got_df.collect()]
    exp = [tuple(_norm(r[c]) for c in cols) for r in con.sql(sql).df().to_dict("records")]
    key = lambda r: tuple((x is None, str(x)) for x in r if not isinstance(x, float))
    assert len(got) == len(exp)
    for g, e in zip(sorted(got, key=key), sorted(exp, key=key)):
        for a, b in zip(g, e):
            if isinstance(a, float) and b is not None:
                assert a == pytest.approx(b, rel=1e-9, abs=1e-12), (name, g, e)
            else:
                assert a == b, (name, g, e)


def test_odd_rows_land_where_expected(spark, odd_dir):
    cells = {r.trip_id: r for r in jobs.assign_grid_cells_job(spark, odd_dir).collect()}
    steps = {r.trip_id: r.time_step for r in jobs.assign_time_steps_job(spark, odd_dir).collect()}
    assert cells[1004].cell_x == -74001 and cells[1003].cell_x == 73985
    assert steps[1005] == 0 and steps[1006] > 2000
    assert 1001 not in cells
    kept = {r.trip_id for r in jobs.filter_study_area_job(spark, odd_dir).collect()}
    assert {1003, 1004, 1008} <= kept and not kept & {1001, 1002, 1007}
