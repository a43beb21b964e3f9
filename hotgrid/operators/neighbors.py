"""Queen contiguity in space and time: the 26 cells within one step on every axis.

The neighbourhood is a three-dimensional moving sum, which no single
window frame can express. It is computed as a band self-join turned into
an aggregation: each occupied cell sends its value to the 27 positions
around it (itself included) and the receiving positions are grouped.

Sending every copy through a hash exchange costs 27 shuffled rows per
occupied cell, and the map-side partial aggregate rarely combines them,
because neighbouring cells sit in different partitions. Instead the cells
are first hash-partitioned by a coarse tile of ``TILE`` cells, with each
cell copied into every adjacent tile that one of its 27 positions falls
in (a one-cell halo). The 27-fold expansion and the aggregation then run
inside each tile's partition with no further exchange: a cell is shuffled
about once (plus halo copies), not 27 times, and a tile holds a bounded
number of cells whatever the skew of the input points.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotgrid.operators.cube import KEY

OFFSETS = [(dx, dy, dt) for dx in (-1, 0, 1) for dy in (-1, 0, 1) for dt in (-1, 0, 1)]

# Tile edge in cells along cell_x, cell_y and time_step.
TILE = (64, 64, 16)


# Offsets within the same time step only: the 8 spatial neighbours and the cell itself.
SPATIAL_OFFSETS = [(dx, dy, 0) for dx in (-1, 0, 1) for dy in (-1, 0, 1)]


def _offsets(offsets=OFFSETS) -> Column:
    return F.array(*[
        F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"), F.lit(dt).alias("dt")) for dx, dy, dt in offsets
    ])


def expand_neighborhood(cube: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """27 rows per occupied cell: the receiving position (its key plus the offset), the offset and the value."""
    return (
        cube.select(*by, *KEY, "value", F.inline(_offsets()))
        .select(
            *by,
            (F.col("cell_x") + F.col("dx")).alias("cell_x"),
            (F.col("cell_y") + F.col("dy")).alias("cell_y"),
            (F.col("time_step") + F.col("dt")).alias("time_step"),
            "dx", "dy", "dt", "value",
        )
    )


def _parallelism(df: DataFrame) -> int:
    """Partitions for the tile exchange: the session's shuffle partitions.

    The count is given explicitly because the expansion multiplies the rows
    27-fold after the exchange; adaptive execution would otherwise merge the
    small pre-expansion partitions and run the expansion in a few tasks.
    """
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _tile(c: Column, size: int) -> Column:
    return F.floor(c / F.lit(size)).cast("long")


def _tiles_touching(c: Column, size: int) -> Column:
    return F.array_distinct(F.array(_tile(c - 1, size), _tile(c, size), _tile(c + 1, size)))


def neighbor_sums(cube: DataFrame, by: Sequence[str] = (), tile: tuple[int, int, int] = TILE,
                  offsets=OFFSETS) -> DataFrame:
    """Occupied-neighbour count and sum for every position near an occupied cell.

    One row per position within one step on every axis of some occupied
    cell, the cell itself included: ``value`` is the position's own value
    (null if unoccupied), ``neighbor_count`` the number of occupied cells
    among its 26 neighbours and ``neighbor_sum`` their total (0 if none).
    ``offsets`` may narrow the neighbourhood, e.g. to ``SPATIAL_OFFSETS``.
    """
    sx, sy, st = tile
    tiles = ["_tx", "_ty", "_tt"]
    halo = (
        cube.select(*by, *KEY, "value")
        .withColumn("_tx", F.explode(_tiles_touching(F.col("cell_x"), sx)))
        .withColumn("_ty", F.explode(_tiles_touching(F.col("cell_y"), sy)))
        .withColumn("_tt", F.explode(_tiles_touching(F.col("time_step"), st)))
        .repartition(_parallelism(cube), *by, *tiles)
    )
    own = (F.col("dx") == 0) & (F.col("dy") == 0) & (F.col("dt") == 0)
    received = (
        halo.select(*by, *tiles, *KEY, "value", F.inline(_offsets(offsets)))
        .select(
            *by, *tiles, "value",
            own.alias("_own"),
            (F.col("cell_x") + F.col("dx")).alias("_rx"),
            (F.col("cell_y") + F.col("dy")).alias("_ry"),
            (F.col("time_step") + F.col("dt")).alias("_rt"),
        )
        .where(
            (_tile(F.col("_rx"), sx) == F.col("_tx"))
            & (_tile(F.col("_ry"), sy) == F.col("_ty"))
            & (_tile(F.col("_rt"), st) == F.col("_tt"))
        )
    )
    return (
        received.groupBy(*by, *tiles, "_rx", "_ry", "_rt")
        .agg(
            F.max(F.when(F.col("_own"), F.col("value"))).alias("value"),
            F.count_if(~F.col("_own")).alias("neighbor_count"),
            F.sum(F.when(F.col("_own"), F.lit(0)).otherwise(F.col("value"))).alias("neighbor_sum"),
        )
        .select(
            *by,
            F.col("_rx").alias("cell_x"),
            F.col("_ry").alias("cell_y"),
            F.col("_rt").alias("time_step"),
            "value", "neighbor_count", "neighbor_sum",
        )
    )


def keep_occupied_cells(sums: DataFrame) -> DataFrame:
    """Keep positions that are occupied cells; exactly one row per occupied cell."""
    return sums.where(F.col("value").isNotNull())


def drop_isolated_cells(local: DataFrame) -> DataFrame:
    """Drop cells with no occupied neighbour; they still count in the global moments."""
    return local.where(F.col("neighbor_count") > 0)


def occupied_neighborhoods(cube: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Occupied cells with their own value and occupied-neighbour count and sum."""
    return keep_occupied_cells(neighbor_sums(cube, by))
