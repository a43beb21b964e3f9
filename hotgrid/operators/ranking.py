"""Global positions and significance classes of scored cells."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hotgrid.operators.cube import KEY
from hotgrid.operators.scoring import score_order
from hotgrid.session import written_once


def with_position(df: DataFrame, order: Sequence[Column], name: str = "rank", keep_parts: bool = False) -> DataFrame:
    """Add the 1-based position of each row in a global order.

    A window without a partition key would pull every row into one task.
    Instead the rows are range-partitioned and sorted by the order; the
    monotonically increasing id then holds each row's partition (high bits)
    and its place in that partition (low 33 bits). A row's position is its
    place plus the row count of all earlier partitions. The count table has
    one row per partition, so it is safe to broadcast. The sorted rows are
    written once under the session's shared folder and read by both branches:
    sorted twice, the two could differ in where their partitions end.
    """
    parted = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).withColumns({
        "_part": F.shiftright(F.col("_mid"), 33),
        "_local": F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)) + 1,
    }).drop("_mid")
    parted = written_once(parted, "positions")
    counts = parted.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0).cast("long"),
        ).alias("_offset"),
        F.sum("_n").over(Window.partitionBy()).alias("_total"),
    )
    out = parted.join(F.broadcast(offsets), "_part").withColumn(name, F.col("_offset") + F.col("_local"))
    out = out.drop("_offset")
    return out if keep_parts else out.drop("_part", "_local", "_total")


def rank_scored(scored: DataFrame, by: Sequence[str] = (), key: Sequence[str] = KEY) -> DataFrame:
    """Scored rows with their 1-based ``rank`` in score order, sorted by it."""
    return with_position(scored, score_order(by, key)).orderBy("rank")


def top_cells(scored: DataFrame, k: int = 100, key: Sequence[str] = KEY) -> DataFrame:
    """The ``k`` hottest rows with rank 1..k; each task keeps at most k rows."""
    top = scored.orderBy(*score_order((), key)).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*score_order((), key)))).orderBy("rank")


def is_hot(alpha: float = 0.05) -> Column:
    return (F.col("z_score") > 0) & (F.col("p_value") < alpha)


def is_cold(alpha: float = 0.05) -> Column:
    return (F.col("z_score") < 0) & (F.col("p_value") < alpha)


def cold_spots(scored: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Significant cold cells, coldest first."""
    return scored.where(is_cold(alpha)).orderBy(F.col("z_score").asc(), *KEY)


def significant_cells(scored: DataFrame) -> DataFrame:
    """Cells with p < 0.10, with kind hot/cold and confidence 90/95/99."""
    p = F.col("p_value")
    return scored.where(p.isNotNull() & (p < 0.10)).withColumns({
        "kind": F.when(F.col("z_score") > 0, "hot").otherwise("cold"),
        "confidence": F.when(p < 0.01, 99).when(p < 0.05, 95).otherwise(90),
    })


def significance_band() -> Column:
    z, p = F.col("z_score"), F.col("p_value")
    level = F.when(p < 0.01, "99").when(p < 0.05, "95").otherwise("90")
    return (
        F.when(z.isNull(), "undefined")
        .when((p >= 0.10) | (z == 0), "not significant")
        .when(z > 0, F.concat(F.lit("hot "), level))
        .otherwise(F.concat(F.lit("cold "), level))
    )


def significance_bands(scored: DataFrame) -> DataFrame:
    """Cells and passengers per confidence band of one run."""
    return scored.groupBy(significance_band().alias("band")).agg(
        F.count(F.lit(1)).alias("cells"), F.sum("value").alias("passengers")
    )


def benjamini_hochberg(scored: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Add ``q_value`` (Benjamini-Hochberg adjusted p) and keep rows with q <= alpha.

    q at the i-th smallest p is min over j >= i of N * p_j / j, capped at 1.
    The suffix minimum is taken inside each range partition and combined
    with the minimum of all later partitions, so no task sees all rows. Both
    run from the largest p down, where a running minimum takes one pass.
    """
    valid = scored.where(F.col("p_value").isNotNull())
    pos = with_position(valid, [F.col("p_value").asc(), *[F.col(k).asc() for k in KEY]], "_j", keep_parts=True)
    pos = pos.withColumn("_v", F.col("_total").cast("double") * F.col("p_value") / F.col("_j"))
    within = Window.partitionBy("_part").orderBy(F.desc("_local")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    pos = pos.withColumn("_suffix", F.min("_v").over(within))
    later = (
        pos.groupBy("_part").agg(F.min("_v").alias("_pmin"))
        .withColumn("_later", F.min("_pmin").over(Window.orderBy(F.desc("_part")).rowsBetween(Window.unboundedPreceding, -1)))
        .drop("_pmin")
    )
    q = F.least(F.col("_suffix"), F.coalesce(F.col("_later"), F.col("_suffix")), F.lit(1.0))
    out = pos.join(F.broadcast(later), "_part").withColumn("q_value", q)
    return out.where(F.col("q_value") <= alpha).drop("_part", "_local", "_j", "_v", "_suffix", "_later", "_total")
