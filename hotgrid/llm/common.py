"""What the text operations share: words, folds, written intermediate tables, link components."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Iterator
from contextvars import ContextVar
from types import TracebackType

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.session import fresh_dir

#: A word is a run of anything but ASCII white space; ``bytes.split()`` cuts at the same characters.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
#: Spark's setting to delete a query's shuffle files as soon as it ends.
_TIDY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Passing:
    """Deletes tables that are ``written`` inside it and of no further use.

    When it is left, only the last one stays, which must be all that is read
    later. That one then belongs to the enclosing ``Passing``, if there is one.
    """

    _current: ContextVar[Passing | None] = ContextVar("passing", default=None)

    def __init__(self) -> None:
        self.made: list[tuple[SparkSession, str, str | None]] = []

    def __enter__(self) -> Passing:
        self._before = self._current.set(self)
        return self

    def __exit__(self, kind: type[BaseException] | None, error: BaseException | None, trace: TracebackType | None) -> None:
        self._current.reset(self._before)
        if kind is None:
            self.keep_last()
        if outer := self._current.get():
            outer.made += self.made

    def keep_last(self) -> None:
        """Delete all tables written so far but the last one."""
        for spark, path, table in self.made[:-1]:
            if table:
                spark.sql(f"DROP TABLE IF EXISTS {table}")
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
        self.made = self.made[-1:]


def written(df: DataFrame, name: str, by: str | None = None) -> DataFrame:
    """``df`` written once under the session's shared folder and read back.

    Cuts the lineage, so a lost executor costs a re-read instead of a
    recomputation, and several later reads share one evaluation. The shuffle
    files behind it are of no more use and go at once, not when the session
    happens to collect garbage. A table written ``by`` a column is bucketed by
    it and registered in the catalog: groups of that column then need no
    further shuffle of its rows.
    """
    spark: SparkSession = df.sparkSession
    path, before = fresh_dir(spark, "llm", name), spark.conf.get(_TIDY, "false")
    table = f"{name}_{path.rsplit('/', 1)[-1]}" if by else None
    spark.conf.set(_TIDY, "true")
    try:
        writer = df.write.mode("errorifexists").option("compression", "zstd")
        if table:
            buckets = min(int(spark.conf.get("spark.sql.shuffle.partitions")), 100_000)  # Spark allows no more
            writer.format("parquet").bucketBy(buckets, by).option("path", path).saveAsTable(table)
        else:
            writer.parquet(path)
    finally:
        spark.conf.set(_TIDY, before)
    if passing := Passing._current.get():
        passing.made.append((spark, path, table))
    if table:
        return spark.table(table)
    return spark.read.schema(df.schema).parquet(path)


def keeping_columns(docs: DataFrame, used: Collection[str], operation: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``operation`` makes of ``docs``, with their columns alone.

    Those not ``used`` by it go through under names that no operation adds.
    """
    names = {c: c if c in used else f"_other{i}" for i, c in enumerate(docs.columns)}
    found = operation(docs.select(*(docs[c].alias(name) for c, name in names.items())))
    return found.select(*(F.col(name).alias(c) for c, name in names.items()))


def fold(doc_id: str | Column, folds: int) -> Column:
    """crc32 of the id's decimal text modulo ``folds``; -1 for a null id, which is in no fold."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(column.cast("string").cast("binary")) % folds, F.lit(-1)).cast("int")


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow string column as UTF-8; null is empty."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def n_code_points(text: bytes) -> int:
    """How many characters UTF-8 ``text`` has."""
    return len(text.decode("utf-8", "replace"))


class Forest:
    """Union-find over integer labels; the root of a set is its smallest label."""

    def __init__(self) -> None:
        self.parent: dict[int, int] = {}

    def find(self, x: int) -> int:
        root = x
        while (up := self.parent.get(root, root)) != root:
            root = up
        while (up := self.parent.get(x, x)) != root:
            self.parent[x], x = root, up
        return root

    def union(self, a: int, b: int) -> None:
        a, b = self.find(a), self.find(b)
        if a != b:
            self.parent[max(a, b)] = min(a, b)

    def stars(self) -> list[tuple[int, int]]:
        """(member, root) for every member that is not its own root."""
        return [(x, r) for x in list(self.parent) if (r := self.find(x)) != x]


def _local_stars(batches: Iterator[pa.RecordBatch], flush: int = 1_000_000) -> Iterator[pa.RecordBatch]:
    forest = Forest()

    def out() -> pa.RecordBatch:
        pairs = np.array(forest.stars(), dtype=np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            forest.union(a, b)
        if len(forest.parent) >= flush:
            yield out()
            forest = Forest()
    yield out()


def components(links: DataFrame) -> DataFrame:
    """(id, component_id) of every id in ``links`` (long columns a, b): the smallest id it can reach.

    Alternates the large-star and small-star steps: each links an id's
    neighbours to the smallest of them, until every id hangs on its
    component's smallest id. A step is one aggregate and one join, both on
    the id, so a hub with very many links is pre-aggregated and its join can
    be split; nothing is gathered by component. Every round is written to the
    shared folder. Links inside one partition are first thinned to a forest.
    """
    with Passing() as tables:
        links = written(links.select("a", "b").where("a <> b").mapInArrow(_local_stars, "a long, b long"), "links")
        before = None
        while True:
            both = links.union(links.select("b", "a"))
            least = both.groupBy(F.col("a").alias("u")).agg(F.min("b").alias("m")).withColumn("m", F.least("u", "m"))
            large = (
                both.join(least, both["a"] == least["u"])
                .where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
            )
            # Every row now points from a larger to a smaller id; the small-star step joins those below an id.
            below = large.groupBy(F.col("a").alias("u")).agg(F.min("b").alias("m"))
            small = (
                large.join(below, large["a"] == below["u"])
                .select(F.explode(F.array(F.struct("b", "m"), F.struct(F.col("a").alias("b"), "m"))).alias("r"))
                .select(F.col("r.b").alias("a"), F.col("r.m").alias("b")).where("a <> b").distinct()
            )
            links = written(small, "links")
            now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
            if now == before:
                break
            before = now
            tables.keep_last()
    return links.select(F.col("a").alias("id"), F.col("b").alias("component_id")).union(
        links.select(F.col("b").alias("id"), F.col("b").alias("component_id")).distinct()
    )


def batch_of(names: Iterable[str], columns: Iterable[pa.Array]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(list(columns), names=list(names))
