"""Stateful streaming operators over the trip feed, read in arrival (received_at) order.

Lateness is decided per row by a fixed rule (a row is on time when it
arrives before its window closes), so the set of counted rows never
depends on how the stream is cut into micro-batches or where it stops and
restarts. The latest arrival only decides when a window's totals are final
and leave the open ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from hotgrid.sources.sinks import BatchLog, VersionedTable

ARRIVAL = "received_at"
# Rows reach the stream in arrival order; the delay only guards against
# equal arrival times that straddle two micro-batches.
ARRIVAL_DELAY = "1 hour"


def plus_seconds(ts: Column, seconds: Column) -> Column:
    """Wall-clock ``ts`` plus a whole number of seconds, without any time zone."""
    return ts + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds.cast("decimal(18,6)"))


def hour_start(ts: Column) -> Column:
    """``ts`` cut to the start of its clock hour, as wall-clock time."""
    return ts - F.make_dt_interval(F.lit(0), F.lit(0), F.minute(ts), F.date_part(F.lit("SECOND"), ts))


def latest_arrival(batch: DataFrame) -> str | None:
    return batch.agg(F.max(ARRIVAL).cast("string")).first()[0]


def started(writer: DataStreamWriter, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Start a stream that ends with the rows available now, or goes on every 10 seconds."""
    writer = writer.option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


class ClosingTotals:
    """Totals per key from a stream of on-time rows, each put out once its window takes no more.

    Every micro-batch is summed with built-in aggregates and merged into a small
    table of the windows still open. Those that have closed move to the final
    table. The sums are kept on disk until both tables are written. Both writes know the batch they belong to, so a batch that is
    processed again after a stop changes nothing.
    """

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str]):
        self.keys = list(keys)
        self.final = BatchLog(spark, f"{root}/final")
        self.open = VersionedTable(spark, f"{root}/open")

    def _summed(self, rows: DataFrame, *keys: str) -> DataFrame:
        return rows.groupBy(*self.keys, *keys).agg(F.sum("value").alias("value"), F.sum("trips").alias("trips"))

    def add(self, epoch: int, rows: DataFrame, arrived: str | None) -> bool:
        """Merge a micro-batch; True if windows closed, also when it is processed again.

        ``rows`` has the keys, ``weight`` and ``_close``, the time from which a
        window takes no more rows; ``arrived`` is the batch's latest arrival.
        """
        head = self.open.latest()
        if head and head["meta"]["epoch"] >= epoch:
            return bool(self.final.applied([str(epoch)]))
        clock = max(filter(None, [arrived, head and head["meta"]["clock"]]), default=None)
        totals = rows.select(*self.keys, "_close", F.coalesce("weight", F.lit(0)).cast("long").alias("value"), F.lit(1).cast("long").alias("trips"))
        totals = self._summed(totals, "_close")
        if head:
            totals = self._summed(totals.unionByName(self.open.read(head["version"])), "_close")
        over = F.coalesce(F.col("_close") <= F.lit(clock).cast("timestamp_ntz") - F.expr(f"interval {ARRIVAL_DELAY}"), F.lit(False))
        totals = totals.persist(StorageLevel.DISK_ONLY)
        try:
            closed = totals.where(over).drop("_close")
            some = not closed.isEmpty()
            if some:
                self.final.append(str(epoch), closed)
            self.open.write(totals.where(~over), meta={"epoch": epoch, "clock": clock})
        finally:
            totals.unpersist()
        return some

    def newest_batch(self) -> int | None:
        """The number of the last micro-batch merged; None before the first."""
        head = self.open.latest()
        return head and head["meta"]["epoch"]

    def read(self) -> DataFrame:
        """The final totals, and those so far of windows still open."""
        still_open = self.open.read().drop("_close")
        schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in still_open.schema)
        return self._summed(self.final.read(schema).unionByName(still_open))


class FirstArrivals:
    """Trips without their re-deliveries, from a stream of trip rows in arrival order.

    A row is kept unless the same trip_id was kept within the previous
    ``memory_hours``; of exact copies one is kept. Each micro-batch adds the
    arrivals it keeps to a table and writes the last one of each trip for the
    next batch, without those whose memory has ended. Both writes know the
    batch they belong to, so a batch that is processed again changes nothing.
    """

    def __init__(self, spark: SparkSession, root: str, memory_hours: int = 48):
        self.kept = BatchLog(spark, f"{root}/kept")
        self.last = VersionedTable(spark, f"{root}/last")
        self.memory = F.expr(f"interval {memory_hours} hours")

    def _keep(self, seen: Column, arrival: Column) -> Column:
        late = F.coalesce(arrival > seen["last"] + self.memory, F.lit(True))
        return F.when(late, F.struct(arrival.alias("last"), F.concat(seen["kept"], F.array(arrival)).alias("kept"))).otherwise(seen)

    def add(self, epoch: int, rows: DataFrame) -> None:
        """Merge a micro-batch of ``rows`` (trip_id, received_at)."""
        head = self.last.latest()
        if head and head["meta"]["epoch"] >= epoch:
            return
        clock = max(filter(None, [latest_arrival(rows), head and head["meta"]["clock"]]), default=None)
        never = F.lit(None).cast("timestamp_ntz")
        seen = rows.select("trip_id", ARRIVAL, never.alias("last"))
        if head:
            seen = seen.unionByName(self.last.read(head["version"]).select("trip_id", never.alias(ARRIVAL), "last"))
        of_trip = seen.groupBy("trip_id").agg(F.sort_array(F.collect_set(ARRIVAL)).alias("_arrivals"), F.max("last").alias("_last"))
        start = F.struct(F.col("_last").alias("last"), F.array().cast("array<timestamp_ntz>").alias("kept"))
        state = of_trip.select("trip_id", F.aggregate("_arrivals", start, self._keep).alias("_state"))
        self.kept.append(str(epoch), state.select("trip_id", F.explode("_state.kept").alias(ARRIVAL)))
        remembered = F.col("last") >= F.lit(clock).cast("timestamp_ntz") - self.memory - F.expr(f"interval {ARRIVAL_DELAY}")
        self.last.write(state.select("trip_id", "_state.last").where(remembered), meta={"epoch": epoch, "clock": clock})

    def read(self) -> DataFrame:
        return self.kept.read(f"trip_id bigint, {ARRIVAL} timestamp_ntz")
