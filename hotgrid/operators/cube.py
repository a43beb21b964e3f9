"""The sparse space-time cube: one row per occupied (cell_x, cell_y, time_step)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotgrid.config import GridColumns
from hotgrid.functions.binning import cell_index, seconds_since, step_index

KEY = ("cell_x", "cell_y", "time_step")


def assign_grid_cells(points: DataFrame, grid: GridColumns, binning: str = "truncate",
                      lon: str = "lon", lat: str = "lat") -> DataFrame:
    """Add ``cell_x`` and ``cell_y``: the point's cell on a square degree grid anchored at (0, 0)."""
    return points.withColumns({
        "cell_x": cell_index(F.col(lon), grid.cell_size, binning),
        "cell_y": cell_index(F.col(lat), grid.cell_size, binning),
    })


def assign_time_steps(points: DataFrame, grid: GridColumns, binning: str = "truncate", ts: str = "ts") -> DataFrame:
    """Add ``time_step``: the fixed-width step counted from the origin, negative before it.

    Times are cut to the minute before the elapsed seconds are taken.
    """
    return points.withColumn(
        "time_step", step_index(seconds_since(grid.origin, F.col(ts)), grid.step_seconds, binning)
    )


def assign_cells(points: DataFrame, grid: GridColumns, binning: str = "truncate") -> DataFrame:
    return assign_time_steps(assign_grid_cells(points, grid, binning), grid, binning)


def build_cube(cells: DataFrame, by: Sequence[str] = (), with_trips: bool = False) -> DataFrame:
    """Sum weights per occupied cell.

    A partial (map-side) aggregate runs before the shuffle, so a cell that
    receives a large share of all points costs one row per input partition
    in the exchange, not one row per point. A cell whose points all weigh
    zero exists with value 0; cells without points are absent.
    """
    aggs = [F.sum("weight").alias("value")]
    if with_trips:
        aggs.append(F.count(F.lit(1)).alias("trips"))
    return cells.groupBy(*by, *KEY).agg(*aggs)
