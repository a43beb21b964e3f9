"""Streaming jobs over the trip feed: the cube, late rows, zone counts, re-delivery removal, scores.

Each ``start_*`` function takes a streaming DataFrame of trips rows, in
arrival order, and starts a query that writes to a folder with exactly-once
semantics (tables that know the micro-batches they have)
and keeps its progress and state in a checkpoint folder, so a stopped
query resumes where it left off. ``read_*`` functions turn a sink folder
into the current result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hotgrid.config import DEFAULT_GRID, GridSpec
from hotgrid.operators.cube import KEY, assign_cells
from hotgrid.operators.points import complete_points, filter_study_area, to_points
from hotgrid.operators.scoring import sort_by_score
from hotgrid.plans.hot_spots import RESULT_COLUMNS, rank_cube, score_cube
from hotgrid.sources.sinks import BatchLog
from hotgrid.streaming.closing import ARRIVAL, ClosingTotals, FirstArrivals, hour_start, latest_arrival, plus_seconds, started

STEP_GRACE_SECONDS = 48 * 3600
ZONE_GRACE_HOURS = 3
ZONE_HOUR = ("dropoff_zone_id", "window_start")
CUBE_INPUT = ("trip_id", ARRIVAL, "dropoff_ts", "dropoff_lon", "dropoff_lat", "passenger_count")
LATE_SCHEMA = "trip_id bigint, received_at timestamp_ntz, time_step bigint, lateness_seconds bigint"
SCORE_SCHEMA = "cell_x bigint, cell_y bigint, time_step bigint, z_score double, p_value double"


def cube_rows(trips: DataFrame, spec: GridSpec = DEFAULT_GRID) -> DataFrame:
    """Cell-indexed drop-off points with their step close time and on-time flag.

    A step closes ``STEP_GRACE_SECONDS`` after it ends; a row is on time if
    it arrives before its step closes.
    """
    g = spec.columns()
    points = complete_points(to_points(trips, keep=("trip_id", "received_at")))
    cells = assign_cells(filter_study_area(points, g), g, spec.binning)
    step_end = plus_seconds(g.origin, (F.col("time_step") + 1) * g.step_seconds)
    close = plus_seconds(step_end, F.lit(STEP_GRACE_SECONDS))
    return cells.withColumns({"_close": close, "_on_time": F.col("received_at") < close})


def late_rows(trips: DataFrame, spec: GridSpec = DEFAULT_GRID) -> DataFrame:
    """Rows reaching a cell after their step closed, with whole seconds of lateness."""
    rows = cube_rows(trips, spec).where(~F.col("_on_time"))
    return rows.select("trip_id", "received_at", "time_step",
                       (F.col("received_at") - F.col("_close")).cast("long").alias("lateness_seconds"))


def zone_hour_rows(trips: DataFrame) -> DataFrame:
    """On-time drop-offs by reported zone and clock hour; an hour takes rows until 2 hours after it ends."""
    rows = trips.where(F.col("dropoff_zone_id").isNotNull()).select(
        "dropoff_zone_id", "received_at",
        hour_start(F.col("dropoff_ts")).alias("window_start"),
        F.col("passenger_count").cast("long").alias("weight"),
    )
    close = plus_seconds(F.col("window_start"), F.lit(ZONE_GRACE_HOURS * 3600))
    return rows.withColumn("_close", close).where(F.col("received_at") < F.col("_close"))


def start_streaming_cube(trips: DataFrame, out: str, checkpoint: str, available_now: bool = True, scores: bool = False) -> StreamingQuery:
    """Maintain the cube under ``out/cube`` and set late rows aside under ``out/late``.

    With ``scores``, a batch that closes a step also writes the scores over
    the current cube as a new snapshot under ``out/scores``, unsorted; readers
    rank them.

    A batch is read twice: for its late rows, which also finds its latest
    arrival, and for its totals. Every read of a batch takes all columns of the
    stream, so the stream has only those that are used.
    """

    def add(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        arrivals = Observation()
        late = late_rows(batch.observe(arrivals, F.max(ARRIVAL).cast("string").alias("latest")))
        written = BatchLog(spark, f"{out}/late").append(str(epoch), late)
        arrived = arrivals.get["latest"] if written else latest_arrival(batch)
        totals = ClosingTotals(spark, f"{out}/cube", KEY)
        if totals.add(epoch, cube_rows(batch).where("_on_time"), arrived) and scores:
            found = score_cube(totals.read().select(*KEY, "value")).select(*RESULT_COLUMNS)
            BatchLog(spark, f"{out}/scores").append(str(epoch), found)

    return started(trips.select(*CUBE_INPUT).writeStream.foreachBatch(add), checkpoint, available_now)


def start_zone_counts(trips: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Count drop-offs per zone and hour under ``out``, each hour final once it takes no more rows."""

    def add(batch: DataFrame, epoch: int) -> None:
        ClosingTotals(batch.sparkSession, out, ZONE_HOUR).add(epoch, zone_hour_rows(batch), latest_arrival(batch))

    return started(trips.writeStream.foreachBatch(add), checkpoint, available_now)


def start_dedupe(trips: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the first arrivals of each trip under ``out``."""

    def add(batch: DataFrame, epoch: int) -> None:
        FirstArrivals(batch.sparkSession, out).add(epoch, batch.select("trip_id", "received_at"))

    return started(trips.writeStream.foreachBatch(add), checkpoint, available_now)


def read_cube(spark: SparkSession, out: str) -> DataFrame:
    """The cube of every on-time row processed so far."""
    return ClosingTotals(spark, f"{out}/cube", KEY).read()


def read_late_rows(spark: SparkSession, out: str) -> DataFrame:
    return BatchLog(spark, f"{out}/late").read(LATE_SCHEMA)


def read_first_arrivals(spark: SparkSession, out: str) -> DataFrame:
    return FirstArrivals(spark, out).read()


def read_zone_counts(spark: SparkSession, out: str) -> DataFrame:
    return ClosingTotals(spark, out, ZONE_HOUR).read().select(*ZONE_HOUR, "trips", F.col("value").alias("passengers"))


def read_hot_spots(spark: SparkSession, out: str) -> DataFrame:
    """Scores over the cube of every on-time row processed so far, hottest first.

    Scores that the newest batch wrote are those of the current cube and are
    only ranked; after a batch that closed no step the cube is scored anew.
    """
    totals = ClosingTotals(spark, f"{out}/cube", KEY)
    scores = BatchLog(spark, f"{out}/scores").read_batch(str(totals.newest_batch()), SCORE_SCHEMA)
    if scores is None:
        return rank_cube(totals.read().select(*KEY, "value"))
    return sort_by_score(scores)
