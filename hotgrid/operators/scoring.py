"""Global moments of the cube and the Getis-Ord style local z-score.

With x_i the value of occupied cell i, n the number of occupied cells,
m their mean and s their population standard deviation, k_i the number
of occupied cells among the 26 around i and a_i the sum of their values:

    z_i = (a_i - k_i * m) / (s * sqrt((n * k_i - k_i^2) / (n - 1)))
    p_i = 2 * (1 - Phi(|z_i|))

The local sum leaves the cell itself out while n, m and s include every
occupied cell, isolated ones too (``statistic='neighbors'``); it is not
textbook Gi*. The textbook form (own value and the cell itself included,
K = k + 1, A = a + x) is available as ``statistic='gi_star'``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from hotgrid.functions.normal import two_tailed_p
from hotgrid.operators.cube import KEY

MOMENT_COLUMNS = ("n", "total", "mean", "stddev")


def cell_moments(cube: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """n, total, mean and population standard deviation of cell values.

    Integer values are summed exactly: the total in 64 bits and the sum of
    squares as a decimal, so neither wraps and partitioning cannot change
    the last digits. Without ``by`` there is always one row; an empty cube
    gives n = 0, total 0 and null mean and stddev.
    """
    is_double = isinstance(cube.schema["value"].dataType, DoubleType)
    v = F.col("value")
    sq = v * v if is_double else v.cast("decimal(20,0)") * v.cast("decimal(20,0)")
    agg = cube.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(v).alias("total"),
        F.sum(sq).cast("double").alias("_sumsq"),
    )
    mean = F.try_divide(F.col("total").cast("double"), F.col("n").cast("double"))
    var = F.try_divide(F.col("_sumsq"), F.col("n").cast("double")) - mean * mean
    zero = F.lit(0.0) if is_double else F.lit(0).cast("long")
    return agg.select(
        *by,
        "n",
        F.coalesce(F.col("total"), zero).alias("total"),
        mean.alias("mean"),
        F.when(var.isNotNull(), F.sqrt(F.greatest(var, F.lit(0.0)))).alias("stddev"),
    )


def attach_moments(local: DataFrame, moments: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Put n, mean and stddev on every row.

    With ``by`` the moments are one row per group, a whole analysis each, so
    they are broadcast: a shuffle by group would put all cells of a group into
    one task. Without ``by`` they are exactly one row (a global aggregate),
    broadcast on a constant key. Both branches then hang off the same cube
    exchange, which Spark reuses: the trips are read once.
    """
    if by:
        return local.join(F.broadcast(moments.select(*by, "n", "mean", "stddev")), on=list(by), how="inner")
    return attach_one_row(local, moments.select("n", "mean", "stddev"))


def attach_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Put the columns of a one-row DataFrame (a global aggregate) on every row of ``df``.

    The row is broadcast on a constant key; it shares its lineage with
    ``df`` where both come from the same plan, so Spark reuses the exchange
    instead of computing the aggregate from the input a second time.
    """
    return df.withColumn("_g", F.lit(0)).join(F.broadcast(one_row.withColumn("_g", F.lit(0))), "_g").drop("_g")


def z_score(k: Column, a: Column, n: Column, m: Column, s: Column) -> Column:
    """Null whenever the statistic is undefined (s = 0, n = 1, ...); never NaN or infinite."""
    k, a, n = k.cast("double"), a.cast("double"), n.cast("double")
    spread = F.sqrt(F.try_divide(n * k - k * k, n - 1.0))
    return F.try_divide(a - k * m, s * spread)


def getis_ord_scores(local: DataFrame, moments: DataFrame, by: Sequence[str] = (),
                     statistic: str = "neighbors") -> DataFrame:
    """Add ``z_score`` to occupied cells with at least one occupied neighbour."""
    if statistic not in ("neighbors", "gi_star"):
        raise ValueError("statistic must be 'neighbors' or 'gi_star'")
    rows = attach_moments(local, moments, by)
    k, a = F.col("neighbor_count"), F.col("neighbor_sum")
    if statistic == "gi_star":
        k, a = k + 1, a + F.col("value")
    z = z_score(k, a, F.col("n"), F.col("mean"), F.col("stddev"))
    return rows.withColumn("z_score", z).drop("n", "mean", "stddev")


def add_p_values(scored: DataFrame) -> DataFrame:
    """Add the two-tailed normal ``p_value``; no threshold, no multiple-test correction."""
    return scored.withColumn("p_value", two_tailed_p(F.col("z_score")))


def score_order(by: Sequence[str] = (), key: Sequence[str] = KEY) -> list[Column]:
    """Hottest first, undefined scores last, ties broken by the key."""
    return [*[F.col(b).asc() for b in by], F.col("z_score").desc_nulls_last(), *[F.col(k).asc() for k in key]]


def sort_by_score(scored: DataFrame, by: Sequence[str] = (), key: Sequence[str] = KEY) -> DataFrame:
    """Global sort by descending z; the order holds across partitions and part files."""
    return scored.orderBy(*score_order(by, key))
