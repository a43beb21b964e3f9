"""Hot spot tests by random draws of cells, for values too skewed for a normal approximation."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotgrid.operators.cube import KEY

# Runs in Python workers, which need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def drawn_sums(values: np.ndarray, counts: np.ndarray, most: int, draws: int, seed: int) -> np.ndarray:
    """Sorted sums of k distinct cells drawn at random, in row k - 1 for k from 1 to ``most``.

    ``counts`` says how many cells have each of ``values``. A draw picks among
    the cells that are left: its number skips those already taken.
    """
    rng, ends = np.random.default_rng(seed), np.cumsum(counts)
    taken = np.empty((0, draws), np.int64)
    sums, total = [], np.zeros(draws, values.dtype)
    for k in range(min(most, int(ends[-1]))):
        pick = rng.integers(0, ends[-1] - k, draws)
        for other in taken:
            pick += pick >= other
        taken = np.sort(np.vstack([taken, pick]), axis=0)
        total = total + values[np.searchsorted(ends, pick, side="right")]
        sums.append(np.sort(total))
    return np.array(sums)


def _shares(batches: Iterator[pa.RecordBatch], values: np.ndarray, counts: np.ndarray, most: int, draws: int, seed: int) -> Iterator[pa.RecordBatch]:
    sums = None
    for batch in batches:
        if not batch.num_rows:
            continue
        if sums is None:
            sums = drawn_sums(values, counts, most, draws, seed)
        k, a = batch.column("neighbor_count").to_numpy(), batch.column("neighbor_sum").to_numpy()
        hot, cold = np.empty(len(k)), np.empty(len(k))
        for size in np.unique(k):
            rows = k == size
            hot[rows] = 1 - np.searchsorted(sums[size - 1], a[rows], side="left") / draws
            cold[rows] = np.searchsorted(sums[size - 1], a[rows], side="right") / draws
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(hot), pa.array(cold)], names=[*batch.schema.names, "p_hot", "p_cold"])


def permutation_p_values(scored: DataFrame, cube: DataFrame, draws: int = 400_000, seed: int = 5) -> DataFrame:
    """How often as many cells as a cell has neighbours, drawn at random, reach its neighbour sum.

    ``p_hot`` is the share of draws with a sum at least as large, ``p_cold`` at
    most as large. All tasks use the same draws, whose standard error is at most
    0.0008, and 0.00035 for shares below 0.05. Only the distinct cell values and
    their counts leave the cluster: no more than about the square root of twice
    the passenger total.
    """
    histogram = cube.groupBy("value").agg(F.count(F.lit(1)).alias("n")).orderBy("value").toArrow()
    most = 26  # a cell has 3 * 3 * 3 - 1 neighbours
    shares = partial(_shares, values=histogram["value"].to_numpy(), counts=histogram["n"].to_numpy(), most=most, draws=draws, seed=seed)
    rows = scored.select(*KEY, "z_score", F.col("neighbor_count").cast("long").alias("neighbor_count"), F.col("neighbor_sum").cast("long").alias("neighbor_sum"))
    schema = "cell_x long, cell_y long, time_step long, z_score double, neighbor_count long, neighbor_sum long, p_hot double, p_cold double"
    return rows.mapInArrow(shares, schema).select(*KEY, "z_score", "p_hot", "p_cold")
