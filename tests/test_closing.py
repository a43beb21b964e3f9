"""Windows of a stream: put out once closed, and unchanged by a batch that comes again."""

from datetime import datetime

from helpers import cell_trip, trip, trips_df
from pyspark.sql import functions as F

from hotgrid.operators.cube import KEY
from hotgrid.plans.hot_spots import rank_cube
from hotgrid.sources.sinks import BatchLog
from hotgrid.streaming.closing import ClosingTotals, FirstArrivals
from hotgrid.streaming.jobs import late_rows, read_cube, read_hot_spots, read_late_rows, start_streaming_cube, zone_hour_rows


def rows(spark, *made_up):
    return spark.createDataFrame(made_up, "zone int, weight int, _close timestamp_ntz")


def test_totals_close_once_and_replays_change_nothing(spark, tmp_path):
    noon, night = datetime(2015, 1, 1, 12), datetime(2015, 1, 1, 23)
    totals = ClosingTotals(spark, str(tmp_path / "totals"), ["zone"])
    first = rows(spark, (1, 2, noon), (1, None, noon), (2, 5, night))
    assert not totals.add(0, first, "2015-01-01 11:00:00")
    assert not totals.add(0, first, "2015-01-01 11:00:00")
    assert totals.add(1, rows(spark, (1, 4, noon), (2, 1, night)), "2015-01-01 13:30:00")
    assert [tuple(r) for r in totals.final.read("zone int, value bigint, trips bigint").collect()] == [(1, 6, 3)]
    assert not totals.add(2, rows(spark), None)
    assert sorted(tuple(r) for r in totals.read().collect()) == [(1, 6, 3), (2, 6, 2)]


def test_zone_hours_take_rows_until_two_hours_after_they_end(spark):
    at = lambda hour, minute=0: datetime(2015, 1, 5, hour, minute)
    made_up = [
        trip(1, at(9, 59), -73.95, 40.7, 2, received_at=at(11, 59), zone=7),
        trip(2, at(9), -73.95, 40.7, None, received_at=at(9, 5), zone=7),
        trip(3, at(9, 30), -73.95, 40.7, received_at=at(12), zone=7),
        trip(4, at(9, 30), -73.95, 40.7, zone=None),
    ]
    got = zone_hour_rows(trips_df(spark, made_up)).select("dropoff_zone_id", "window_start", "weight").collect()
    assert sorted(map(tuple, got), key=repr) == [(7, at(9), 2), (7, at(9), None)]


def test_redeliveries_are_dropped_for_two_days_after_the_last_kept_one(spark, tmp_path):
    at = lambda day, hour=0: datetime(2015, 1, day, hour)
    made_up = lambda *rows: spark.createDataFrame(rows, "trip_id bigint, received_at timestamp_ntz")
    first = made_up((1, at(1)), (1, at(1)), (1, at(3)), (2, at(3)))
    stream = FirstArrivals(spark, str(tmp_path / "first"))
    for epoch, batch in enumerate([first, first, made_up((1, at(3, 1)), (2, at(5)), (1, at(5))), made_up((2, at(5, 1)))]):
        stream.add(max(0, epoch - 1), batch)  # the first batch comes twice
    assert sorted(map(tuple, stream.read().collect())) == [(1, at(1)), (1, at(3, 1)), (2, at(3)), (2, at(5, 1))]


def deliver(spark, folder, trips, scores=False):
    """Add made-up trips to the feed in ``folder`` and process them."""
    trips.coalesce(1).write.mode("append").parquet(f"{folder}/feed")
    feed = spark.readStream.schema(trips.schema).parquet(f"{folder}/feed")
    start_streaming_cube(feed, f"{folder}/out", f"{folder}/checkpoint", scores=scores).awaitTermination()


def test_scores_of_the_newest_batch_are_ranked_without_scoring_again(spark, tmp_path):
    cells = [(-73900 + x, 40700 + y, t, 1 + (x * y + t) % 5) for x in range(3) for y in range(3) for t in (0, 4)]
    trips = trips_df(spark, [cell_trip(i, *cell) for i, cell in enumerate([*cells, cells[0], (-73800, 40600, 4, 2)])])
    later = trips_df(spark, [cell_trip(99, -73899, 40701, 4, 7)])
    for batch, scored_again in ((trips, False), (later, True)):  # the later trip closes no step
        deliver(spark, tmp_path, batch, scores=True)
        got = read_hot_spots(spark, f"{tmp_path}/out")
        assert ("Generate" in got._jdf.queryExecution().optimizedPlan().toString()) == scored_again
        want = rank_cube(read_cube(spark, f"{tmp_path}/out").select(*KEY, "value"))
        assert got.columns == want.columns and got.collect() == want.collect() != []


def test_a_batch_is_read_once_for_late_rows_and_once_for_totals(spark, tmp_path):
    used, unused = (spark.sparkContext.accumulator(0) for _ in range(2))
    counted = lambda seen, kind: F.udf(lambda x: (seen.add(1), x)[1], kind)
    in_order = [cell_trip(i, -73900, 40700, t, 1) for i, t in enumerate((0, 0, 1, 4))]
    late = trip(9, datetime(2015, 1, 2), -73.8995, 40.7005, 3, received_at=datetime(2015, 1, 9))
    nowhere = trip(10, datetime(2015, 1, 2), None, 40.7005, None, received_at=datetime(2015, 2, 1))  # arrives last
    trips_df(spark, [*in_order, late, nowhere]).coalesce(1).write.parquet(f"{tmp_path}/feed")
    feed = spark.readStream.schema(trips_df(spark, []).schema).parquet(f"{tmp_path}/feed")
    feed = feed.withColumns({"trip_id": counted(used, "bigint")("trip_id"), "vendor_id": counted(unused, "string")("vendor_id")})
    out = f"{tmp_path}/out"
    start_streaming_cube(feed, out, f"{tmp_path}/checkpoint").awaitTermination()
    assert (used.value, unused.value) == (2 * 6, 0)
    assert sorted(r.time_step for r in read_cube(spark, out).collect()) == [0, 1, 4]
    assert [r.trip_id for r in read_late_rows(spark, out).collect()] == [9]
    assert ClosingTotals(spark, f"{out}/cube", KEY).open.latest()["meta"]["clock"] == "2015-02-01 00:00:00"


def test_a_batch_whose_late_rows_were_written_before_a_stop_is_finished(spark, tmp_path):
    trips = trips_df(spark, [cell_trip(i, -73900, 40700, t, 1) for i, t in enumerate((0, 4))])
    BatchLog(spark, f"{tmp_path}/out/late").append("0", late_rows(trips))
    deliver(spark, tmp_path, trips)
    totals = ClosingTotals(spark, f"{tmp_path}/out/cube", KEY)
    assert totals.final.applied(["0"]) and totals.open.read().count() == 1 and totals.read().count() == 2
