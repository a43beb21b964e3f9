"""Approximate summaries in bounded memory: distinct counts, quantiles and heavy cells."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from math import ceil

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotgrid.operators.cube import KEY
from hotgrid.operators.scoring import attach_one_row

# Relative standard deviation of the HyperLogLog++ sketches: 1%, so a 5%
# error is five standard deviations away.
DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10000

# The pandas functions below run in Python workers, which need not have this
# package installed: ship this module's code with each function.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def approx_cells_per_step(cells: DataFrame) -> DataFrame:
    """Estimated distinct (cell_x, cell_y) per time step, straight from the points.

    Each task sends one small sketch per step to the shuffle, whatever the
    number of points, so no cube needs to be built.
    """
    return cells.groupBy("time_step").agg(
        F.approx_count_distinct(F.struct("cell_x", "cell_y"), DISTINCT_RSD).alias("cells")
    )


def approx_value_quantiles(cube: DataFrame, qs=(0.5, 0.9, 0.99, 0.999)) -> DataFrame:
    """Approximate quantiles of cell values; each is an actual value, rank error at most n / accuracy."""
    q = F.percentile_approx(F.col("value"), list(qs), QUANTILE_ACCURACY)
    return cube.agg(q.alias("_v")).select(
        F.inline(F.arrays_zip(F.array(*[F.lit(float(x)) for x in qs]).alias("q"), F.col("_v").alias("value_at")))
    )


def approx_distinct_per_group(df: DataFrame, keys, value: str, name: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.approx_count_distinct(value, DISTINCT_RSD).alias(name))


HEAVY_SCHEMA = "cell_x bigint, cell_y bigint, time_step bigint, count bigint, total bigint, error bigint"


def _misra_gries(counters: int):
    """Weighted Misra-Gries summary of one partition, at most ``counters`` cells kept.

    Each kept count is a lower bound that falls short of the true count by
    at most the partition's ``error`` (the sum of all decrements), which is
    at most total / (counters + 1).
    """

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        total = 0
        error = 0
        for pdf in batches:
            if pdf.empty:
                continue
            total += int(pdf["weight"].sum())
            batch = pdf.groupby(list(KEY))["weight"].sum()
            summary = summary.add(batch, fill_value=0).astype("int64") if len(summary) else batch.astype("int64")
            if len(summary) > counters:
                cut = int(summary.nlargest(counters + 1).iloc[-1])
                error += cut
                summary = summary - cut
                summary = summary[summary > 0]
        if not len(summary):  # an empty or pruned split
            return
        out = summary.reset_index()
        out.columns = [*KEY, "count"]
        out["total"] = 0
        out["error"] = 0
        meta = pd.DataFrame({"cell_x": [None], "cell_y": [None], "time_step": [None],
                             "count": [0], "total": [total], "error": [error]})
        yield pd.concat([out, meta], ignore_index=True).astype(
            {"count": "int64", "total": "int64", "error": "int64"}
        )

    return summarize


def approx_heavy_cells(cells: DataFrame, share: float = 0.001, counters: int | None = None) -> DataFrame:
    """Cells holding at least ``share`` of all weight, from one pass in bounded memory.

    Every partition keeps a Misra-Gries summary of at most ``counters``
    cells (default: four times as many as can hold that share); the summaries are added per cell. With T the total weight and E
    the summed error (E <= T / (counters + 1)), every cell of true value
    v >= share * T has a lower bound >= share * T - E and is reported, and
    the estimate is the lower bound plus E / 2, within E / 2 of v.
    """
    counters = counters or ceil(4 / share)
    summaries = cells.select(*KEY, "weight").mapInPandas(_misra_gries(counters), HEAVY_SCHEMA)
    merged = summaries.groupBy(*KEY).agg(
        F.sum("count").alias("count"), F.sum("total").alias("total"), F.sum("error").alias("error")
    )
    totals = merged.where(F.col("cell_x").isNull()).agg(F.sum("total").alias("_T"), F.sum("error").alias("_E"))
    rows = attach_one_row(merged.where(F.col("cell_x").isNotNull()), totals)
    heavy = rows.where(F.col("count") >= F.lit(share) * F.col("_T") - F.col("_E"))
    return heavy.select(*KEY, (F.col("count") + F.floor(F.col("_E") / 2)).cast("long").alias("est_value"))
