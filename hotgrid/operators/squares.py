"""Squares of similar demand: a quadtree over map cells."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotgrid.operators.scoring import attach_one_row


def adaptive_squares(cells: DataFrame, one_in: int = 1000, top: int = 10) -> DataFrame:
    """Squares over ``cells`` (cell_x, cell_y, passenger_count; one row a trip) with at most one in ``one_in`` trips.

    A square of level L is 2 ** L cells wide. Those of level ``top`` with more trips
    are split into four, and these again, down to single cells. Returns level,
    square_x, square_y, trips, passengers and density, the trips per cell.

    Trips are counted per cell once; a cell then counts in one square of each
    level. Whether a square is reached depends only on the one around it, since
    those further out hold even more.
    """
    counts = cells.groupBy("cell_x", "cell_y").agg(F.count(F.lit(1)).alias("trips"), F.sum("passenger_count").alias("passengers"))
    square = lambda level: F.struct(
        F.lit(level).alias("level"), F.shiftright("cell_x", level).alias("square_x"), F.shiftright("cell_y", level).alias("square_y"))
    squares = (
        counts.select(F.inline(F.array(*map(square, range(top + 1)))), "trips", "passengers")
        .groupBy("level", "square_x", "square_y").agg(F.sum("trips").alias("trips"), F.coalesce(F.sum("passengers"), F.lit(0)).alias("passengers"))
    )
    known = attach_one_row(squares, counts.agg(F.sum("trips").alias("_all")))
    many = F.col("trips") * one_in > F.col("_all")
    split = known.where(many & (F.col("level") > 0)).select(
        (F.col("level") - 1).alias("level"), F.col("square_x").alias("_x"), F.col("square_y").alias("_y"))
    inside = known.where(~many | (F.col("level") == 0)).withColumns({"_x": F.shiftright("square_x", 1), "_y": F.shiftright("square_y", 1)})
    whole = inside.where(F.col("level") == top).unionByName(inside.where(F.col("level") < top).join(split, ["level", "_x", "_y"], "left_semi"))
    return whole.select("level", "square_x", "square_y", "trips", "passengers", (F.col("trips") / F.pow(F.lit(4.0), "level")).alias("density"))
