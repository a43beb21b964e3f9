"""Study-box predicate on absolute coordinates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _signed_range(v: Column, lo: Column, hi: Column) -> Column:
    # abs(v) in [lo, hi] with lo >= 0, written as two signed ranges so that
    # Parquet min/max statistics can prune row groups.
    return v.between(lo, hi) | v.between(-hi, -lo)


def box_predicate(lon: Column, lat: Column, min_abs_lon, max_abs_lon, min_abs_lat, max_abs_lat) -> Column:
    """Filter condition: abs(lon) and abs(lat) in the inclusive box; null for null coordinates.

    Used in a filter, where null drops the row, it reaches the Parquet scan
    as a pushed filter.
    """
    c = lambda x: x if isinstance(x, Column) else F.lit(float(x))
    return _signed_range(lon, c(min_abs_lon), c(max_abs_lon)) & _signed_range(lat, c(min_abs_lat), c(max_abs_lat))


def in_abs_box(lon: Column, lat: Column, min_abs_lon, max_abs_lon, min_abs_lat, max_abs_lat) -> Column:
    """True when abs(lon) and abs(lat) lie in the inclusive box, false otherwise.

    Mirror images (positive longitude or negative latitude) pass and keep
    their sign; null or NaN coordinates fail.
    """
    return F.coalesce(box_predicate(lon, lat, min_abs_lon, max_abs_lon, min_abs_lat, max_abs_lat), F.lit(False))
