"""The hot spot analysis composed from the operators, and its variants.

    trips -> points -> study box -> cells -> cube -> tile-local neighbour sums -> occupied cells ─┬─ k > 0 ──────┐
                                                                                                  └─ moments ────┴─> z, p -> sort

All of it is one lazy plan: Spark reads the trips once, the exchange of
the neighbour step feeds both branches (a reused exchange), and the
moments enter the scoring as a one-row broadcast (or a join on the group
key for grouped runs).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotgrid.config import DEFAULT_GRID, GridColumns, GridSpec
from hotgrid.operators.cube import KEY, assign_cells, build_cube
from hotgrid.operators.neighbors import drop_isolated_cells, occupied_neighborhoods
from hotgrid.operators.points import complete_points, filter_study_area, to_points
from hotgrid.operators.scoring import add_p_values, cell_moments, getis_ord_scores, sort_by_score

RESULT_COLUMNS = (*KEY, "z_score", "p_value")

_ENDS = {
    "dropoff": ("dropoff_ts", "dropoff_lon", "dropoff_lat"),
    "pickup": ("pickup_ts", "pickup_lon", "pickup_lat"),
}


def weight_column(weight) -> tuple[Column, str]:
    """Point weight: 'passengers' (passenger_count), 'trips' (1 per row),
    'total_amount' (dollars, as double) or any column expression."""
    if isinstance(weight, Column):
        return weight, "double"
    if weight == "passengers":
        return F.col("passenger_count"), "long"
    if weight == "trips":
        return F.lit(1), "long"
    if weight == "total_amount":
        return F.col("total_amount"), "double"
    raise ValueError(f"unknown weight {weight!r}")


def trip_points(trips: DataFrame, end: str = "dropoff", weight="passengers", keep: Sequence[str] = ()) -> DataFrame:
    """Weighted points of one end of each trip; rows with a null time, place or weight drop."""
    ts, lon, lat = _ENDS[end]
    w, wtype = weight_column(weight)
    return complete_points(to_points(trips, ts, lon, lat, w, keep, wtype))


def cube_of_points(points: DataFrame, grid: GridColumns | GridSpec = DEFAULT_GRID, binning: str | None = None,
                   by: Sequence[str] = (), with_trips: bool = False) -> DataFrame:
    """Study box, cell and step index, then the sum of weights per occupied cell."""
    if isinstance(grid, GridSpec):
        binning = binning or grid.binning
        grid = grid.columns()
    cells = assign_cells(filter_study_area(points, grid), grid, binning or "truncate")
    return build_cube(cells, by, with_trips)


def score_cube(cube: DataFrame, by: Sequence[str] = (), statistic: str = "neighbors") -> DataFrame:
    """Scored cells, unsorted: key, value, neighbor_count, neighbor_sum, z_score, p_value.

    The moments are taken over the occupied-cell rows of the neighbour
    step (one row per occupied cell, isolated ones included), so the scores
    and the moments hang off one subtree and Spark reads the trips once.
    """
    occupied = occupied_neighborhoods(cube, by)
    moments = cell_moments(occupied, by)
    return add_p_values(getis_ord_scores(drop_isolated_cells(occupied), moments, by, statistic))


def rank_cube(cube: DataFrame, by: Sequence[str] = (), statistic: str = "neighbors") -> DataFrame:
    """Scored cells in rank order with the result columns."""
    return sort_by_score(score_cube(cube, by, statistic), by).select(*by, *RESULT_COLUMNS)


def hot_spots(trips: DataFrame, spec: GridSpec = DEFAULT_GRID, end: str = "dropoff", weight="passengers",
              by: Sequence[str] = (), statistic: str = "neighbors") -> DataFrame:
    """The whole analysis, from trip rows to ranked cells.

    One row per occupied cell that has an occupied neighbour:
    cell_x, cell_y, time_step, z_score, p_value, by descending z (undefined
    scores last), ties by key. ``by`` runs one independent analysis per
    group (own cube and own moments), ordered by group first.
    """
    points = trip_points(trips, end, weight, keep=by)
    return rank_cube(cube_of_points(points, spec, by=by), by, statistic)
