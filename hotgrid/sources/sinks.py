"""Result sinks: ranked hot spot text lines and versioned tables.

Text lines look like ``(cell_x,cell_y,time_step,z,p)``. Doubles are written
as the shortest decimal that reads back to the same value, always with a
fractional digit, in ``d.dddE-n`` form below 0.001 or from 1E7 up, e.g.
-1.0, 0.5, 1.234E-5; a null score is written NaN. All of it is JVM string
formatting inside Spark expressions; no Python runs per row.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.operators.cube import KEY

SCI_RE = r"^(-?)([0-9])(?:[.]([0-9]+))?e([+-][0-9]+)$"


def _scientific(x: Column, digits_after_point: Column) -> Column:
    fmt = F.concat(F.lit("%."), digits_after_point.cast("string"), F.lit("e"))
    return F.call_function("format_string", fmt, x)


def shortest_scientific(x: Column) -> Column:
    """``x`` as ``d.ddde+XX`` text with the fewest digits that read back to the same double."""
    texts = F.transform(F.sequence(F.lit(0), F.lit(16)), lambda p: _scientific(x, p))
    return F.get(F.filter(texts, lambda t: t.try_cast("double") == x), 0)


def layout_double(x: Column, sci: Column) -> Column:
    """Lay out the shortest digits ``sci`` of ``x`` as the JVM's Double.toString does."""
    sign = F.regexp_extract(sci, SCI_RE, 1)
    lead = F.regexp_extract(sci, SCI_RE, 2)
    frac = F.regexp_replace(F.regexp_extract(sci, SCI_RE, 3), "0+$", "")
    exp = F.regexp_extract(sci, SCI_RE, 4).try_cast("int")
    digits = F.concat(lead, frac)
    nd = F.length(digits)
    int_len = exp + 1
    padded = F.rpad(digits, F.greatest(nd, int_len + 1), "0")
    whole_part = F.substr(padded, F.lit(1), int_len)
    frac_part = F.substr(padded, int_len + 1, F.greatest(nd - int_len, F.lit(1)))
    plain_big = F.concat(whole_part, F.lit("."), frac_part)
    plain_small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    plain = F.when(exp >= 0, plain_big).otherwise(plain_small)
    scientific = F.concat(lead, F.lit("."), F.when(frac == "", "0").otherwise(frac), F.lit("E"), exp.cast("string"))
    body = F.when((exp >= -3) & (exp < 7), plain).otherwise(scientific)
    return F.concat(sign, body)


def double_text(x: Column) -> Column:
    """Shortest round-trip decimal text of a double, in the layout of the JVM's Double.toString.

    The JVM's own text (a cast to string) has that layout and is shortest
    for almost every value; it is kept unless a decimal one digit shorter
    also reads back to the same double, and only then are the digits
    searched for. A null or NaN is written NaN.
    """
    jvm = x.cast("string")
    significant = F.regexp_replace(
        F.regexp_replace(F.regexp_replace(F.regexp_replace(jvm, "E.*$", ""), "[-.]", ""), "^0+", ""), "0+$", ""
    )
    n = F.length(significant)
    shorter = (n >= 2) & (_scientific(x, n - 2).try_cast("double") == x)
    return (
        F.when(x.isNull() | F.isnan(x), F.lit("NaN"))
        .when(F.coalesce(shorter, F.lit(False)), layout_double(x, shortest_scientific(x)))
        .otherwise(jvm)
    )


def hot_spot_lines(ranked: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """One ``(cell_x,cell_y,time_step,z,p)`` line per row as ``value``; integers plain, doubles shortest."""
    parts = [F.col(k).cast("string") for k in key] + [double_text(F.col("z_score")), double_text(F.col("p_value"))]
    return ranked.select(F.concat(F.lit("("), F.concat_ws(",", *parts), F.lit(")")).alias("value"))


def write_hot_spot_lines(ranked: DataFrame, path: str) -> None:
    """Write ranked rows as text part files in rank order; fails if ``path`` exists.

    ``ranked`` must be globally sorted; part files follow its range
    partitions, so reading them in name order gives the rank order.
    """
    hot_spot_lines(ranked).write.mode("errorifexists").text(path)


class VersionedTable:
    """A table folder whose content is replaced atomically by writing a new version.

    Each write goes to a fresh ``data/<version>`` folder; only when it is
    complete is a one-row commit record written under ``_commits``. Readers
    take the newest committed version, so a reader never sees a half-written
    table and a failed write leaves the previous version in place. Old
    versions are left for the owner of the folder to expire.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def commits(self, newest: int | None = None) -> list[dict]:
        """Commit records, newest first; all of them or the ``newest`` few."""
        try:
            rows = self.spark.read.schema("seq long, version string, meta string").option("recursiveFileLookup", "true").json(
                f"{self.root}/_commits")
            rows = rows.orderBy(F.col("seq").desc())
            latest = (rows if newest is None else rows.limit(newest)).collect()
        except AnalysisException:
            return []
        return [{"seq": r.seq, "version": r.version, "meta": json.loads(r.meta or "{}")} for r in latest]

    def latest(self) -> dict | None:
        commits = self.commits(newest=1)
        return commits[0] if commits else None

    def write(self, df: DataFrame, partition_by: Sequence[str] = (), meta: dict | None = None) -> str:
        head = self.latest()
        seq = (head["seq"] + 1) if head else 1
        version = f"{seq:08d}-{uuid.uuid4().hex[:12]}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.root}/data/{version}")
        record = self.spark.createDataFrame(
            [(seq, version, json.dumps(meta or {}))], "seq long, version string, meta string"
        )
        record.coalesce(1).write.mode("errorifexists").json(f"{self.root}/_commits/{version}")
        return version

    def read(self, version: str | None = None) -> DataFrame:
        if version is None:
            head = self.latest()
            if head is None:
                raise FileNotFoundError(f"no committed version under {self.root}")
            version = head["version"]
        return self.spark.read.parquet(f"{self.root}/data/{version}")


class BatchLog:
    """A table that batches of rows are added to, each exactly once.

    A batch is written to a fresh attempt folder and then named in a one-row
    commit record. A batch whose record exists is not added again, so reruns
    after a stop neither repeat nor skip rows, and readers ignore an attempt that
    died before its record.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def commits(self) -> DataFrame:
        """batch_id and attempt of every batch, one small row each."""
        schema = "batch_id string, attempt string"
        try:
            found = self.spark.read.schema(schema).option("recursiveFileLookup", "true").json(f"{self.root}/_commits")
        except AnalysisException:
            return self.spark.createDataFrame([], schema)
        return found.dropDuplicates(["batch_id"])

    def applied(self, batch_ids: Sequence[str]) -> set[str]:
        """Those of ``batch_ids`` that the table has."""
        return {r.batch_id for r in self.commits().where(F.col("batch_id").isin(list(batch_ids))).select("batch_id").collect()}

    def append(self, batch_id: str, rows: DataFrame) -> bool:
        """Add a batch; False if the table has it already."""
        if self.applied([batch_id]):
            return False
        self.add_new(batch_id, rows)
        return True

    def add_new(self, batch_id: str, rows: DataFrame) -> str:
        """Add a batch that the table is known not to have; returns its attempt."""
        attempt = f"a-{uuid.uuid4().hex}"
        rows.write.mode("errorifexists").parquet(f"{self.root}/rows/attempt={attempt}")
        record = self.spark.createDataFrame([(batch_id, attempt)], "batch_id string, attempt string")
        record.coalesce(1).write.mode("errorifexists").json(f"{self.root}/_commits/{attempt}")
        return attempt

    def read(self, schema: str, attempts: DataFrame | None = None) -> DataFrame:
        """The rows of all batches, or of those whose ``attempt`` is in ``attempts``."""
        try:
            rows = self.spark.read.schema(f"{schema}, attempt string").parquet(f"{self.root}/rows")
        except AnalysisException:
            return self.spark.createDataFrame([], schema)
        wanted = self.commits() if attempts is None else attempts
        return rows.join(wanted.select("attempt"), "attempt", "left_semi").drop("attempt")

    def read_batch(self, batch_id: str, schema: str) -> DataFrame | None:
        """The rows of one batch; None if the table lacks it."""
        commit = self.commits().where(F.col("batch_id") == batch_id).first()
        return commit and self.spark.read.schema(schema).parquet(f"{self.root}/rows/attempt={commit.attempt}")
