"""Learned summaries of the drop-off data: k-means centres and next-step demand forecasts.

Both train with Spark ML, which distributes the work over the partitions
(k-means|| initialisation and Lloyd steps; least squares by distributed
normal equations), so only the fitted parameters reach the driver.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hotgrid.config import DEFAULT_GRID, GridSpec
from hotgrid.functions.binning import seconds_since, step_index
from hotgrid.operators.cleaning import with_sound_clock
from hotgrid.operators.cube import KEY
from hotgrid.operators.neighbors import SPATIAL_OFFSETS, neighbor_sums
from hotgrid.session import written_once


def kmeans_centers(points: DataFrame, k: int = 8, seed: int = 1, max_iter: int = 30) -> DataFrame:
    """k centres of the points (``lon``, ``lat``, ``weight``) with the trips and passengers nearest each.

    Returns center_id, lon, lat (the fitted centre), trips, passengers,
    mean_distance_deg (mean distance of the assigned points to the centre).
    """
    features = VectorAssembler(inputCols=["lon", "lat"], outputCol="features").transform(points)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="center_id").fit(features)
    centers = points.sparkSession.createDataFrame(
        [(i, float(c[0]), float(c[1])) for i, c in enumerate(model.clusterCenters())],
        "center_id int, lon double, lat double",
    )
    assigned = model.transform(features).select("center_id", "lon", "lat", "weight")
    joined = assigned.join(F.broadcast(centers.withColumnsRenamed({"lon": "c_lon", "lat": "c_lat"})), "center_id")
    dist = F.sqrt((F.col("lon") - F.col("c_lon")) ** 2 + (F.col("lat") - F.col("c_lat")) ** 2)
    stats = joined.groupBy("center_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("weight").alias("passengers"),
        F.avg(dist).alias("mean_distance_deg"),
    )
    return centers.join(stats, "center_id", "left").select(
        "center_id", "lon", "lat",
        F.coalesce("trips", F.lit(0).cast("long")).alias("trips"),
        F.coalesce("passengers", F.lit(0).cast("long")).alias("passengers"),
        "mean_distance_deg",
    )


FEATURES = ("lag1", "lag2", "lag3", "nb_lag1", "nb_lag2")


def demand_features(cube: DataFrame, first_step: int, last_step: int) -> DataFrame:
    """One row per (map cell, step) in [first_step, last_step] where the cell was occupied in one of
    the three steps before, with the step's value as ``target`` (0 if empty).

    Features use earlier steps only: the cell's values one, two and three
    steps back and the sum over its 8 spatial neighbours one and two steps
    back (a same-step neighbourhood, so no later step leaks in).
    """
    cube = cube.where(F.col("time_step").between(first_step - 3, last_step)).select(*KEY, "value")
    spatial = neighbor_sums(cube, offsets=SPATIAL_OFFSETS).select(*KEY, F.col("neighbor_sum").alias("nb"))
    later = lambda df, col, lags: df.select(
        "cell_x", "cell_y", F.explode(F.array(*map(F.lit, lags))).alias("_lag"), "time_step", F.col(col).alias("_value"), F.lit(col).alias("_of")
    ).withColumn("time_step", F.col("time_step") + F.col("_lag"))
    is_at = lambda col, lag: (F.col("_of") == col) & (F.col("_lag") == lag)
    parts = {"target": ("value", 0)} | {f"lag{i}": ("value", i) for i in (1, 2, 3)} | {f"nb_lag{i}": ("nb", i) for i in (1, 2)}
    rows = (
        later(cube, "value", (0, 1, 2, 3)).unionByName(later(spatial, "nb", (1, 2)))
        .where(F.col("time_step").between(first_step, last_step))
        .groupBy(*KEY).agg(*(F.max(F.when(is_at(*at), F.col("_value"))).alias(name) for name, at in parts.items()))
        .where("coalesce(lag1, lag2, lag3) is not null")
    )
    return rows.fillna(0, subset=["target", *FEATURES]).select(
        *KEY, *[F.col(c).cast("double").alias(c) for c in ("target", *FEATURES)]
    )


def covered_steps(trips: DataFrame, spec: GridSpec = DEFAULT_GRID) -> tuple[int, int]:
    """First and last time step that ``trips`` cover, however few they are; (0, 0) without trips.

    Trips of meters whose clock was wrong don't count: they were received long
    after their drop-off, or before it. A step that was still running at the
    latest delivery is left out.
    """
    grid = spec.columns()
    step = lambda ts: step_index(seconds_since(grid.origin, ts), grid.step_seconds, spec.binning)
    first, last, running = (
        with_sound_clock(trips).agg(F.min("dropoff_ts").alias("first"), F.max("dropoff_ts").alias("last"), F.max("received_at").alias("running"))
        .select(step(F.col("first")), step(F.col("last")), step(F.col("running"))).first()
    )
    return (0, 0) if first is None else (first, max(first, min(last, running - 1)))


def forecast_demand(cube: DataFrame, first_step: int, split_step: int, last_step: int) -> DataFrame:
    """Fit on steps before ``split_step`` and predict each later step's passengers per map cell.

    Returns cell_x, cell_y, time_step, actual, predicted (clipped at 0) for
    the held-out steps [split_step, last_step] and for the step after them,
    whose ``actual`` is null. The cube and its features are written once, as
    both are read several times.
    """
    cube = written_once(cube.where(F.col("time_step") <= last_step), "demand_cube")
    rows = written_once(demand_features(cube, first_step, last_step + 1), "demand_features")
    assembled = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows)
    train = assembled.where(F.col("time_step") < split_step)
    test = assembled.where(F.col("time_step") >= split_step)
    model = LinearRegression(featuresCol="features", labelCol="target", regParam=0.01).fit(train)
    return model.transform(test).select(
        *KEY, F.when(F.col("time_step") <= last_step, F.col("target").cast("long")).alias("actual"), F.greatest(F.col("prediction"), F.lit(0.0)).alias("predicted")
    )
