"""How well hot spots foretell the next step, against simply taking the busiest cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hotgrid.functions.normal import two_tailed_p
from hotgrid.operators.neighbors import SPATIAL_OFFSETS, keep_occupied_cells, neighbor_sums
from hotgrid.operators.scoring import z_score

#: What a cell of the latest step sees: cells of its own step and of the one before.
PAST_OFFSETS = [(dx, dy, dt) for dx, dy, _ in SPATIAL_OFFSETS for dt in (0, 1)]


def backtest_hot_spots(cube: DataFrame, alpha: float = 0.05) -> DataFrame:
    """For every step of ``cube`` that the next one follows: hot_cells, next_passengers, caught_by_hot and caught_by_busiest.

    Cells are scored as if later steps had not happened: their neighbours lie in
    their own and the previous step, and the moments are running sums over the steps.
    Nothing is computed twice for it. The busiest cells are as many as the hot ones.
    """
    value = F.col("value")
    steps = cube.groupBy("time_step").agg(F.count(F.lit(1)).alias("n"), F.sum("value").alias("total"), F.sum(value.cast("decimal(20,0)") * value.cast("decimal(20,0)")).alias("squares"))
    so_far = Window.orderBy("time_step").rowsBetween(Window.unboundedPreceding, 0)  # one row a step
    sums = steps.select("time_step", *(F.sum(c).over(so_far).cast("double").alias(c) for c in ("n", "total", "squares")))
    mean = F.col("total") / F.col("n")
    moments = sums.select("time_step", "n", mean.alias("mean"), F.sqrt(F.greatest(F.lit(0.0), F.col("squares") / F.col("n") - mean * mean)).alias("stddev"))
    local = keep_occupied_cells(neighbor_sums(cube, offsets=PAST_OFFSETS)).join(moments, "time_step")
    z = F.when(F.col("neighbor_count") > 0, z_score(F.col("neighbor_count"), F.col("neighbor_sum"), F.col("n"), F.col("mean"), F.col("stddev")))
    hot = F.coalesce((z > 0) & (two_tailed_p(z) < alpha), F.lit(False))
    step = Window.partitionBy("time_step")  # the cells of the study area
    marked = local.withColumn("hot", hot).withColumns({
        "hot_cells": F.count_if("hot").over(step), "place": F.row_number().over(step.orderBy(F.col("value").desc(), "cell_x", "cell_y"))})
    following = cube.select("cell_x", "cell_y", (F.col("time_step") - 1).alias("time_step"), F.col("value").alias("next"))
    caught = marked.where("hot or place <= hot_cells").join(following, ["cell_x", "cell_y", "time_step"]).groupBy("time_step").agg(
        F.sum(F.when(F.col("hot"), F.col("next"))).alias("by_hot"), F.sum(F.when(F.col("place") <= F.col("hot_cells"), F.col("next"))).alias("by_busiest"))
    after = steps.select((F.col("time_step") - 1).alias("time_step"), F.col("total").alias("next_passengers"))
    found = marked.groupBy("time_step").agg(F.max("hot_cells").alias("hot_cells")).join(after, "time_step").join(caught, "time_step", "left")
    none = F.lit(0).cast("long")
    return found.select("time_step", "hot_cells", "next_passengers", F.coalesce("by_hot", none).alias("caught_by_hot"), F.coalesce("by_busiest", none).alias("caught_by_busiest"))
