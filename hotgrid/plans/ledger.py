"""A stored cube that batches of trips are merged into, each exactly once.

Every batch contributes a delta: the passenger sum and row count of each
cell it touches, added to a log that refuses a batch it has. The current cube
is the stored cube plus the deltas since; ``compact`` merges these into a new
version of the stored cube, so that reads don't add up all of history. Summing
is associative, so the result equals the cube built in one pass over all
batches, whatever the order or grouping in which they were applied.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.operators.cube import KEY
from hotgrid.sources.sinks import BatchLog, VersionedTable

CUBE_SCHEMA = "cell_x bigint, cell_y bigint, time_step bigint, value bigint, trips bigint"


class CubeLedger:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log = BatchLog(spark, f"{self.root}/deltas")
        self.stored = VersionedTable(spark, f"{self.root}/stored")

    @staticmethod
    def _delta(cells: DataFrame) -> DataFrame:
        return cells.groupBy(*KEY).agg(F.sum("weight").alias("value"), F.count(F.lit(1)).alias("trips"))

    def apply(self, batch_id: str, cells: DataFrame) -> bool:
        """Add one batch of cell-indexed points (``KEY`` and ``weight``); False if already applied."""
        return self.log.append(batch_id, self._delta(cells))

    def apply_all(self, batches: Iterable[tuple[str, DataFrame]], stop_after: int | None = None) -> int:
        """Apply batches in order; with ``stop_after``, stop once that many new batches are applied."""
        batches = dict(batches)
        applied = self.log.applied(list(batches))
        new = [b for b in batches if b not in applied][:stop_after]
        for batch_id in new:
            self.log.add_new(batch_id, self._delta(batches[batch_id]))
        return len(new)

    def _merged(self, attempts: DataFrame) -> DataFrame:
        """The stored cube and those deltas of ``attempts`` that it lacks, summed."""
        head = self.stored.latest()
        if head:
            attempts = attempts.join(self.spark.read.parquet(head["meta"]["merged"]), "attempt", "left_anti")
        rows = self.log.read(CUBE_SCHEMA, attempts)
        if head:
            rows = rows.unionByName(self.stored.read(head["version"]))
        return rows.groupBy(*KEY).agg(F.sum("value").alias("value"), F.sum("trips").alias("trips"))

    def cube(self) -> DataFrame:
        """The current cube: cell_x, cell_y, time_step, value, trips."""
        return self._merged(self.log.commits())

    def compact(self) -> None:
        """Merge the deltas applied so far into the stored cube."""
        names = f"{self.root}/merged/{uuid.uuid4().hex}"
        self.log.commits().select("attempt").write.mode("errorifexists").parquet(names)
        self.stored.write(self._merged(self.spark.read.parquet(names)), meta={"merged": names})
