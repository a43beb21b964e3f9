"""From trip records to weighted space-time points."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotgrid.config import GridColumns
from hotgrid.functions.box import box_predicate

POINT_COLUMNS = ("ts", "lon", "lat", "weight")


def _col(x) -> Column:
    return x if isinstance(x, Column) else F.col(x)


def to_points(
    trips: DataFrame,
    ts="dropoff_ts",
    lon="dropoff_lon",
    lat="dropoff_lat",
    weight="passenger_count",
    keep: Sequence[str] = (),
    weight_type: str = "long",
) -> DataFrame:
    """One weighted point per trip row: ``ts, lon, lat, weight`` plus ``keep`` columns.

    ``weight`` is a column name or expression; it is widened to
    ``weight_type`` (64-bit integers by default) so that sums cannot wrap.
    Nothing is filtered here; nulls pass through.
    """
    return trips.select(
        *[F.col(k) for k in keep],
        _col(ts).alias("ts"),
        _col(lon).cast("double").alias("lon"),
        _col(lat).cast("double").alias("lat"),
        _col(weight).cast(weight_type).alias("weight"),
    )


def dropoff_points(trips: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The weighted drop-off event of each trip: time, place and passengers."""
    return to_points(trips, "dropoff_ts", "dropoff_lon", "dropoff_lat", "passenger_count", keep)


def pickup_points(trips: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The weighted pickup event of each trip."""
    return to_points(trips, "pickup_ts", "pickup_lon", "pickup_lat", "passenger_count", keep)


def complete_points(points: DataFrame) -> DataFrame:
    """Drop points with a null time, position or weight."""
    return points.where(
        F.col("ts").isNotNull() & F.col("lon").isNotNull() & F.col("lat").isNotNull() & F.col("weight").isNotNull()
    )


def filter_study_area(points: DataFrame, grid: GridColumns, lon: str = "lon", lat: str = "lat") -> DataFrame:
    """Keep points whose absolute coordinates lie in the inclusive study box."""
    return points.where(
        box_predicate(F.col(lon), F.col(lat), grid.min_abs_lon, grid.max_abs_lon, grid.min_abs_lat, grid.max_abs_lat)
    )
