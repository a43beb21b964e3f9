"""Analysis settings: cell size, time step, time origin and study box."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def wall_clock(ts: datetime) -> Column:
    """A timestamp_ntz literal of the wall-clock value ``ts``; no session time zone is applied."""
    return F.lit(ts.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


@dataclass(frozen=True)
class GridColumns:
    """Analysis settings as column expressions.

    Literals for a fixed setting, or column references when the settings
    come from a table joined to the data (one setting per row group).
    """

    cell_size: Column
    step_seconds: Column
    origin: Column
    min_abs_lon: Column
    max_abs_lon: Column
    min_abs_lat: Column
    max_abs_lat: Column


@dataclass(frozen=True)
class GridSpec:
    """One analysis setting.

    cell_size     cell edge in degrees, used on both axes
    step_seconds  length of a time step
    origin        wall-clock start of time step 0
    box           (min_abs_lon, max_abs_lon, min_abs_lat, max_abs_lat), tested on
                  absolute coordinates, bounds inclusive
    binning       'truncate' for the quotient truncated toward zero with a
                  correction of -1 for negative, inexact quotients (index 0 is
                  then twice as wide), or 'floor' for plain floor division
    """

    cell_size: float = 0.001
    step_seconds: int = 2 * 86400
    origin: datetime = datetime(2015, 1, 1, 0, 0)
    box: tuple[float, float, float, float] = field(default=(73.7, 74.25, 40.5, 40.9))
    binning: str = "truncate"

    def __post_init__(self) -> None:
        if not self.cell_size > 0:
            raise ValueError("cell_size must be > 0")
        if not self.step_seconds > 0:
            raise ValueError("step_seconds must be > 0")
        if self.binning not in ("truncate", "floor"):
            raise ValueError("binning must be 'truncate' or 'floor'")
        lo_x, hi_x, lo_y, hi_y = self.box
        if not (0 <= lo_x <= hi_x and 0 <= lo_y <= hi_y):
            raise ValueError("box bounds must be absolute values with min <= max")

    @classmethod
    def days(cls, cell_size: float, step_days: int, **kw) -> "GridSpec":
        return cls(cell_size=cell_size, step_seconds=int(step_days) * 86400, **kw)

    def columns(self) -> GridColumns:
        lo_x, hi_x, lo_y, hi_y = self.box
        return GridColumns(
            cell_size=F.lit(float(self.cell_size)),
            step_seconds=F.lit(int(self.step_seconds)).cast("long"),
            origin=wall_clock(self.origin),
            min_abs_lon=F.lit(float(lo_x)),
            max_abs_lon=F.lit(float(hi_x)),
            min_abs_lat=F.lit(float(lo_y)),
            max_abs_lat=F.lit(float(hi_y)),
        )


# The default setting: 0.001-degree cells, 2-day steps from
# 2015-01-01 00:00 and the New York study box on absolute coordinates.
DEFAULT_GRID = GridSpec()
