"""Per-map-cell series over time steps: persistence, trend, moving sums, patterns."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hotgrid.operators.ranking import is_cold, is_hot
from hotgrid.operators.scoring import attach_one_row

MAP_KEY = ("cell_x", "cell_y")

# The Arrow functions below run in Python workers, which need not have this
# package installed: ship this module's code with each function.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def hot_spot_persistence(scored: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Per (cell_x, cell_y): scored steps, hot steps, first and last hot step, largest z."""
    hot = is_hot(alpha)
    return scored.groupBy(*MAP_KEY).agg(
        F.count(F.lit(1)).alias("scored_steps"),
        F.count_if(F.coalesce(hot, F.lit(False))).alias("hot_steps"),
        F.min(F.when(hot, F.col("time_step"))).alias("first_hot_step"),
        F.max(F.when(hot, F.col("time_step"))).alias("last_hot_step"),
        F.max("z_score").alias("max_z"),
    )


def cell_time_series(cube: DataFrame) -> DataFrame:
    """Each occupied cell with its centred three-step moving sum and previous occupied step.

    The window partitions by map cell, so a partition holds one cell's
    steps, bounded by the number of steps in the data, not by its volume.
    """
    by_cell = Window.partitionBy(*MAP_KEY).orderBy("time_step")
    return cube.select(
        "cell_x", "cell_y", "time_step", "value",
        F.sum("value").over(by_cell.rangeBetween(-1, 1)).alias("moving_sum"),
        F.lag("time_step").over(by_cell).alias("prev_step"),
    )


TREND_SCHEMA = "cell_x bigint, cell_y bigint, steps bigint, first_step bigint, last_step bigint, s_stat bigint"


def mann_kendall_s(z: np.ndarray, rel_tol: float) -> int:
    """Sum over i < j of sign(z[j] - z[i]); values equal within ``rel_tol`` count as ties."""
    s, m = 0, len(z)
    block = max(1, 2_000_000 // m)  # rows of the pairwise comparison held at a time
    for lo in range(0, m, block):
        own = z[lo : lo + block, None]
        d = z - own
        tie = np.abs(d) <= rel_tol * np.maximum(np.abs(own), np.abs(z))
        s += int(np.triu(np.where(tie, 0, np.sign(d)), lo + 1).sum())
    return s


def _trends(batches: Iterator[pa.RecordBatch], rel_tol: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [mann_kendall_s(z.values.to_numpy(), rel_tol) for z in batch.column("series")]
        known = batch.drop_columns(["series"])
        yield pa.RecordBatch.from_arrays([*known.columns, pa.array(found, pa.int64())], names=[*known.schema.names, "s_stat"])


def hot_spot_trend(scored: DataFrame, min_steps: int = 4, rel_tol: float = 1e-9) -> DataFrame:
    """Mann-Kendall S of each map cell's z-scores over time (cells with at least ``min_steps`` scores).

    S = sum over step pairs i < j of sign(z_j - z_i), with z values equal
    within ``rel_tol`` relative counted as ties. A series is one map cell's
    scored steps, bounded by the number of time steps.
    """
    in_order = F.sort_array(F.collect_list(F.struct("time_step", "z_score")))
    series = scored.where(F.col("z_score").isNotNull()).groupBy(*MAP_KEY).agg(
        F.count(F.lit(1)).alias("steps"), F.min("time_step").alias("first_step"), F.max("time_step").alias("last_step"),
        F.transform(in_order, lambda r: r["z_score"]).alias("series"),
    )
    return series.where(F.col("steps") >= min_steps).mapInArrow(partial(_trends, rel_tol=rel_tol), TREND_SCHEMA)


def mann_kendall_z(s: F.Column, n: F.Column) -> F.Column:
    """Normal approximation of the Mann-Kendall statistic (no tie correction)."""
    n = n.cast("double")
    var = n * (n - 1) * (n * 2 + 5) / 18.0
    adj = F.when(s > 0, s - 1).when(s < 0, s + 1).otherwise(F.lit(0))
    return F.try_divide(adj.cast("double"), F.sqrt(var))


def emerging_hot_spots(scored: DataFrame, trend: DataFrame, last_step: F.Column | None = None,
                       alpha: float = 0.05) -> DataFrame:
    """Label each map cell with an emerging hot spot pattern from its significance series.

    Patterns, tested in this order over the cell's scored steps, with the
    analysis end taken as the latest scored step of the run (or
    ``last_step``) and "trend" the Mann-Kendall z beyond +-1.96:

    none          never hot
    new           hot in the final step and in no other
    intensifying  hot in the final step and in at least 90% of steps, upward trend
    diminishing   hot in the final step and in at least 90% of steps, downward trend
    persistent    hot in the final step and in at least 90% of steps, no trend
    consecutive   hot in the final step, all hot steps in one unbroken run
    oscillating   hot in the final step, hot steps in several runs, cold in some step
    sporadic      hot in the final step, hot steps in several runs, never cold
    historical    hot before but not in the final step
    """
    hot, cold = F.coalesce(is_hot(alpha), F.lit(False)), F.coalesce(is_cold(alpha), F.lit(False))
    w = Window.partitionBy(*MAP_KEY).orderBy("time_step")
    marked = scored.select(*MAP_KEY, "time_step", hot.alias("_hot"), cold.alias("_cold"))
    if last_step is None:
        marked = attach_one_row(marked, scored.agg(F.max("time_step").alias("_end")))
    else:
        marked = marked.withColumn("_end", last_step)
    end = F.col("_end")
    marked = marked.withColumn(
        "_run", F.sum(F.when(F.col("_hot") != F.lag("_hot", 1, False).over(w), 1).otherwise(0)).over(w)
    )
    per_cell = marked.groupBy(*MAP_KEY).agg(
        F.count(F.lit(1)).alias("steps"),
        F.count_if("_hot").alias("hot_steps"),
        F.count_if("_cold").alias("cold_steps"),
        F.max(F.when(F.col("time_step") == end, F.col("_hot"))).alias("hot_at_end"),
        F.max("_end").alias("_end"),
        F.countDistinct(F.when(F.col("_hot"), F.col("_run"))).alias("hot_runs"),
        F.min(F.when(F.col("_hot"), F.col("time_step"))).alias("first_hot"),
    )
    tz = mann_kendall_z(F.col("s_stat"), F.col("t_steps"))
    rows = per_cell.join(trend.select(*MAP_KEY, F.col("s_stat"), F.col("steps").alias("t_steps")), list(MAP_KEY), "left")
    at_end = F.coalesce(F.col("hot_at_end"), F.lit(False))
    share = F.col("hot_steps") / F.col("steps")
    up, down = F.coalesce(tz > 1.96, F.lit(False)), F.coalesce(tz < -1.96, F.lit(False))
    pattern = (
        F.when(F.col("hot_steps") == 0, "none")
        .when(at_end & (F.col("hot_steps") == 1) & (F.col("first_hot") == end), "new")
        .when(at_end & (share >= 0.9) & up, "intensifying")
        .when(at_end & (share >= 0.9) & down, "diminishing")
        .when((share >= 0.9) & at_end, "persistent")
        .when(at_end & (F.col("hot_runs") == 1), "consecutive")
        .when(at_end & (F.col("cold_steps") > 0), "oscillating")
        .when(at_end, "sporadic")
        .otherwise("historical")
    )
    return rows.select(*MAP_KEY, "steps", "hot_steps", "cold_steps", F.col("s_stat"), tz.alias("trend_z"),
                       pattern.alias("pattern"))
