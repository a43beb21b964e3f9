"""Sums over the neighbours of cells with any number of coordinates, such as origin-destination flows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Edge of a tile along each coordinate.
TILE = 16


def _tile(c: Column) -> Column:
    return F.floor(c / TILE).cast("long")


def neighbors_around(cells: DataFrame, key: Sequence[str]) -> DataFrame:
    """``key``, value, neighbor_count and neighbor_sum of every row of ``cells`` (``key``, value).

    Neighbours differ by at most 1 on every coordinate. Cells are shuffled once, by
    tile, with copies for the tiles that they border on. Inside a tile the sums are
    taken along one coordinate after the other, so a cell is sent 3 times for each
    of them and not once to every neighbour, and nothing is shuffled again.
    """
    tiles = [f"_tile_{k}" for k in key]
    spread = cells.select(*key, "value")
    for k, tile in zip(key, tiles, strict=True):
        spread = spread.withColumn(tile, F.explode(F.array_distinct(F.array(*(_tile(F.col(k) + d) for d in (-1, 0, 1))))))
    parts = int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sums = spread.repartition(parts, *tiles).select(*tiles, *key, F.col("value").alias("own"), F.col("value").alias("total"), F.lit(1).cast("long").alias("n"))
    for k, tile in zip(key, tiles, strict=True):
        moved = sums.withColumn("_by", F.explode(F.array(*map(F.lit, (-1, 0, 1))))).withColumn(k, F.col(k) + F.col("_by")).where(_tile(F.col(k)) == F.col(tile))
        sums = moved.groupBy(*tiles, *key).agg(
            F.max(F.when(F.col("_by") == 0, F.col("own"))).alias("own"), F.sum("total").alias("total"), F.sum("n").alias("n"))
    return sums.where("own is not null").select(
        *key, F.col("own").alias("value"), (F.col("n") - 1).alias("neighbor_count"), (F.col("total") - F.col("own")).alias("neighbor_sum"))
