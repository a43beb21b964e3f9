"""Alerts for taxis that report no further trip for some time after a drop-off.

Each micro-batch joins a small table of the drop-offs still watched: the recent
ones, and the last one of each taxi that has not reported since. An alert is
written when it is due, and its end when the taxi reports again. Whether one is
due follows from the times of the rows alone, so the size of batches doesn't matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hotgrid.sources.sinks import BatchLog, VersionedTable
from hotgrid.streaming.closing import latest_arrival, plus_seconds, started

RAISED = "taxi_id bigint, idle_since timestamp_ntz, zone_id int"
ENDED = "taxi_id bigint, idle_since timestamp_ntz, back_at timestamp_ntz"


class IdleTaxis:
    """The alerts of a stream of trips, kept under ``root``; a batch that is processed again changes nothing."""

    def __init__(self, spark: SparkSession, root: str, seconds: int = 7200):
        self.seconds = F.lit(seconds)
        self.raised, self.ended = BatchLog(spark, f"{root}/raised"), BatchLog(spark, f"{root}/ended")
        self.watched = VersionedTable(spark, f"{root}/watched")

    def _drop_offs(self, trips: DataFrame) -> DataFrame:
        """The drop-offs of rows received before an alert for them could be due."""
        end, got = F.col("dropoff_ts"), F.col("received_at")
        rows = trips.where(F.col("taxi_id").isNotNull() & (end <= got) & (got < plus_seconds(end, self.seconds)))
        least = F.struct("trip_id", "received_at", F.col("dropoff_zone_id").alias("zone_id"))
        none = F.lit(None).cast("timestamp_ntz")
        return rows.select("taxi_id", end.alias("idle_since"), least.alias("row"), got.alias("received"), none.alias("back_at"), F.lit(False).alias("told"))

    def add(self, epoch: int, trips: DataFrame) -> None:
        """Take in a micro-batch of trips."""
        head = self.watched.latest()
        if head and head["meta"]["epoch"] >= epoch:
            return
        clock = max(filter(None, [latest_arrival(trips), head and head["meta"]["clock"]]), default=None)
        rows = self._drop_offs(trips)
        if head:
            rows = rows.unionByName(self.watched.read(head["version"]))
        each = rows.groupBy("taxi_id", "idle_since").agg(
            F.min("row").alias("row"), F.min("received").alias("received"), F.min("back_at").alias("back_at"), F.max("told").alias("told"))
        later = Window.partitionBy("taxi_id").orderBy(F.col("idle_since").desc()).rowsBetween(Window.unboundedPreceding, -1)  # a taxi's watched drop-offs
        due_at = plus_seconds(F.col("idle_since"), self.seconds)
        each = each.withColumn("back_at", F.least("back_at", F.min("received").over(later))).withColumns({
            "due": F.coalesce(due_at <= F.lit(clock).cast("timestamp_ntz"), F.lit(False)), "idle": F.col("back_at").isNull() | (F.col("back_at") >= due_at)})
        alerts = each.where("due and idle")
        self.raised.append(str(epoch), alerts.where("not told").select("taxi_id", "idle_since", "row.zone_id"))
        self.ended.append(str(epoch), alerts.where("back_at is not null").select("taxi_id", "idle_since", "back_at"))
        still = each.where("not due or back_at is null").withColumn("told", F.col("told") | (F.col("due") & F.col("idle")))
        self.watched.write(still.drop("due", "idle"), meta={"epoch": epoch, "clock": clock})

    def read(self) -> DataFrame:
        """taxi_id, idle_since, zone_id and back_at of every alert so far; ``back_at`` is null while it lasts."""
        return self.raised.read(RAISED).join(self.ended.read(ENDED), ["taxi_id", "idle_since"], "left")


def start_idle_taxis(trips: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Write alerts for idle taxis under ``out``."""

    def add(batch: DataFrame, epoch: int) -> None:
        IdleTaxis(batch.sparkSession, out).add(epoch, batch)

    return started(trips.writeStream.foreachBatch(add), checkpoint, available_now)


def read_idle_taxis(spark: SparkSession, out: str) -> DataFrame:
    return IdleTaxis(spark, out).read()
