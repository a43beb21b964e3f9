"""Loading delivered files into a stored trips table, each exactly once."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.session import written_once
from hotgrid.sources.lines import TRIP_LINE_SCHEMA, classify_lines, quarantine_split
from hotgrid.sources.sinks import BatchLog

FILE_SCHEMA = "file_name string, content string, status string, copy_of string, lines bigint, trips bigint, rejected bigint"


def file_contents(lines: DataFrame) -> DataFrame:
    """One row per file: ``content``, equal for files with the same lines at the same numbers, and its counts.

    ``content`` sums two 64-bit hashes of every numbered line, so it needs
    neither the order of the lines nor a whole file in one task.
    """
    part = lambda seed: F.sum(F.xxhash64(F.lit(seed), "line_no", F.col("line").isNull(), "line").cast("decimal(38,0)")).cast("string")
    return classify_lines(lines).groupBy("file_name").agg(
        F.concat_ws("/", F.count(F.lit(1)).cast("string"), part(1), part(2)).alias("content"),
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("outcome") == "valid").alias("trips"),
        F.count_if(~F.col("outcome").isin("valid", "header", "empty")).alias("rejected"),
    )


class TripStore:
    """A folder with the loaded trips, the lines set aside, and a log of the files.

    A load writes its trips and quarantined lines to folders of its own, then
    its files to the log in one commit that names the load. Readers only see
    committed loads, so one that stopped half-way is simply done again.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log = BatchLog(spark, f"{self.root}/files")

    def files(self) -> DataFrame:
        """One row per delivered file: its status, what it copies, and its lines, trips and rejected lines."""
        return self.log.read(FILE_SCHEMA)

    def _committed(self, name: str, schema: str) -> DataFrame:
        try:
            rows = self.spark.read.schema(f"{schema}, load string").parquet(f"{self.root}/{name}")
        except AnalysisException:
            return self.spark.createDataFrame([], schema)
        return rows.join(self.log.commits().select(F.col("batch_id").alias("load")), "load", "left_semi").drop("load")

    def trips(self) -> DataFrame:
        return self._committed("trips", TRIP_LINE_SCHEMA)

    def quarantine(self) -> DataFrame:
        return self._committed("quarantine", "file_name string, line_no bigint, line string, reason string")

    def load(self, lines: DataFrame) -> None:
        """Add the files in ``lines`` (file_name, line_no, line) that the store does not have.

        Of files with equal content only the one whose name sorts first is
        loaded, or none if an earlier load has that content; the others are
        logged as copies. A known name with new content counts as a new file.
        """
        known = self.files()
        new = file_contents(lines).join(known.select("file_name", "content"), ["file_name", "content"], "left_anti")
        first = new.groupBy("content").agg(F.min("file_name").alias("_first"))
        before = known.where(F.col("status") == "loaded").groupBy("content").agg(F.min("file_name").alias("_before"))
        loads = F.col("_before").isNull() & (F.col("file_name") == F.col("_first"))
        logged = written_once(new.join(first, "content").join(before, "content", "left").select(
            "file_name", "content", F.when(loads, "loaded").otherwise("copy").alias("status"),
            F.when(~loads, F.coalesce("_before", "_first")).alias("copy_of"), "lines",
            *[F.when(loads, F.col(c)).otherwise(0).alias(c) for c in ("trips", "rejected")],
        ), "file_log")
        if logged.isEmpty():
            return
        name = uuid.uuid4().hex
        for table, rows in zip(("trips", "quarantine"), quarantine_split(lines), strict=True):  # the header is that of all files
            fresh = rows.join(logged.where("status = 'loaded'").select("file_name"), "file_name", "left_semi")
            fresh.write.mode("errorifexists").parquet(f"{self.root}/{table}/load={name}")
        self.log.add_new(name, logged)
