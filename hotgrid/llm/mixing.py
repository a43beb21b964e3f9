"""Mixing sources to target weights by weighted sampling without replacement.

Each document draws an exponential key divided by its quality weight
(Efraimidis and Spirakis): sorted by key, the documents of a source form a
weighted random order. A source's word budget is met by complete passes over
it, then by the documents at the head of that order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hotgrid.llm.common import WORD_PATTERN, written

#: Slices of the key's range. Sizes are summed by slice, so that no task sorts a whole source.
SLICES = 4096
SYMBOLS = "#*$%&|<>!{}[]\\^~="


def n_words(text: str = "text") -> Column:
    """Words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def plain_share(text: str = "text") -> Column:
    """A quality weight from 0.1 to 1 that falls with the share of symbols in the text."""
    left = F.length(F.translate(F.col(text), SYMBOLS, ""))
    return F.greatest(F.lit(0.1), F.coalesce(1 - 5 * (1 - left / F.nullif(F.length(text), F.lit(0))), F.lit(1.0)))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: float = 3.0) -> DataFrame:
    """Add ``target`` to one row per source (source, source_size).

    Sources in code point order, null last, take ``weights`` in turn and share
    the whole size by them. No target exceeds ``most`` times its source; what
    is cut goes to the others by weight. With the sources sorted by
    most * size / weight, those cut are the first ones, and the rest share
    what these leave, so one running sum finds the level. The windows hold one
    short row per source, never documents.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    by_cap = Window.orderBy("_ratio", "_turn").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("_turn") % len(weights) + 1).cast("int"))
    cap = F.col("source_size") * most
    rows = (
        sizes.withColumn("_turn", F.row_number().over(in_order) - 1).withColumn("_weight", weight)
        .withColumn("_ratio", cap / F.col("_weight"))
        .withColumn("_left", F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(by_cap), F.lit(0.0)))
        .withColumn("_sharing", F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(by_cap), F.lit(0.0)))
        .withColumn("_level", F.col("_left") / F.col("_sharing"))
        .withColumn("_level", F.max(F.when(F.col("_level") <= F.col("_ratio"), F.col("_level"))).over(everything))
    )
    return rows.select("source", "source_size", F.least(cap, F.col("_level") * F.col("_weight")).alias("target"))


def mix_sources(
    docs: DataFrame, quality: Column | None = None, weights: tuple[float, ...] = (1, 2, 3), most: float = 3.0, seed: int = 11,
    with_text: bool = False,
) -> DataFrame:
    """``docs`` (doc_id, source, text, ...) with size, source_size, target and taken, in words.

    ``taken`` counts the words the mix takes from a document: its size times
    the complete passes over its source, plus, for the documents first in the
    source's weighted order, its size once more. The document at the budget's
    edge is taken if at least half its words are still wanted. ``quality`` is the positive weight
    of a document (default: ``plain_share``). Null and empty texts have size 0
    and give nothing; a null source is a source of its own. Keys are hashes of
    id and text, so reruns agree; equal rows share a key and are told apart by
    position. Columns named as the added ones are replaced. The text itself is
    only carried along ``with_text``.
    """
    docs = docs.drop("size", "source_size", "target", "taken").withColumn("size", n_words())
    draw = (F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit(seed)), 11) + 0.5) / float(1 << 53)
    key = -F.log(draw) / (quality if quality is not None else plain_share())
    docs = docs.withColumn("_key", key).withColumn("_slice", F.least(F.floor((1 - F.exp(-F.col("_key"))) * SLICES), F.lit(SLICES - 1)).cast("int"))
    docs = written(docs if with_text else docs.drop("text"), "sizes")  # texts are read and counted once
    slices = docs.groupBy("source", "_slice").agg(F.sum("size").alias("_size"))
    targets = source_targets(slices.groupBy("source").agg(F.sum("_size").alias("source_size")), weights, most)
    running = Window.partitionBy("source").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = slices.withColumn("_start", F.coalesce(F.sum("_size").over(running), F.lit(0)))
    plan = starts.alias("s").join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source"))).select(
        F.col("s.source").alias("_source"), F.col("_slice").alias("_its"), "_start", "source_size", "target"
    )
    inside = Window.partitionBy("source", "_slice").orderBy("_key", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = docs.withColumn("_before", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    joined = placed.join(plan, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_slice") == F.col("_its")))
    passes = F.coalesce(F.floor(F.col("target") / F.nullif("source_size", F.lit(0))), F.lit(0)).cast("long")
    rest = F.round(F.col("target") - passes * F.col("source_size")).cast("long")
    first = 2 * (rest - F.col("_start") - F.col("_before")) >= F.col("size")
    return joined.withColumn("taken", F.col("size") * (passes + first.cast("long"))).drop("_key", "_slice", "_before", "_source", "_its", "_start")


def repeated(mixed: DataFrame) -> DataFrame:
    """The mix as documents: each as often as it is taken."""
    times = F.coalesce(F.floor(F.col("taken") / F.nullif("size", F.lit(0))), F.lit(0)).cast("int")
    return (
        mixed.withColumn("_turn", F.explode(F.array_repeat(F.lit(0), times)))
        .drop("_turn", "size", "source_size", "target", "taken")
    )
