"""Grid and time-step index expressions.

Cells index a value ``v`` on a grid of width ``w`` by
truncating the quotient toward zero and subtracting one when the quotient
is negative and the remainder is not zero. That is not ``floor``: index 0
covers (-w, w), and on a negative grid line such as -74.0 the double
remainder ``-74.0 % 0.001`` is not exactly zero, so the point lands one
cell further west than ``floor`` would put it. Both forms are offered.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return x if isinstance(x, Column) else F.lit(x)


def truncating_index(value, width) -> Column:
    """Cell index of a double ``value`` on a grid of ``width``, computed in doubles.

    q = value / width truncated toward zero; q - 1 if q < 0 and the double
    remainder value % width is not zero, else q.
    """
    v, w = _c(value), _c(width)
    q = (v / w).cast("long")
    return F.when((q < 0) & ((v % w) != 0), q - 1).otherwise(q)


def floor_index(value, width) -> Column:
    """Plain floor of the double quotient."""
    v, w = _c(value), _c(width)
    return F.floor(v / w).cast("long")


def truncating_step(seconds, step) -> Column:
    """Step index of whole ``seconds`` for an integer ``step``, in exact integer arithmetic."""
    d, s = _c(seconds).cast("long"), _c(step).cast("long")
    r = d % s
    q = ((d - r) / s).cast("long")
    return F.when((q < 0) & (r != 0), q - 1).otherwise(q)


def floor_step(seconds, step) -> Column:
    d, s = _c(seconds).cast("long"), _c(step).cast("long")
    r = F.pmod(d, s)
    return ((d - r) / s).cast("long")


def minutes_between(origin, ts) -> Column:
    """Whole minutes from ``origin`` to ``ts`` after cutting both to the minute.

    Built from the calendar date, hour and minute of each value, so it is
    wall-clock arithmetic: no session time zone or daylight-saving gap can
    shift it, and seconds and fractions are dropped, not rounded.
    """
    o, t = _c(origin), _c(ts)
    days = (F.unix_date(F.to_date(t)) - F.unix_date(F.to_date(o))).cast("long")
    return days * 1440 + (F.hour(t) - F.hour(o)) * 60 + (F.minute(t) - F.minute(o))


def seconds_since(origin, ts) -> Column:
    """Whole seconds from ``origin`` to ``ts``, both cut to the minute first."""
    return minutes_between(origin, ts) * 60


def cell_index(value, width, binning: str = "truncate") -> Column:
    return truncating_index(value, width) if binning == "truncate" else floor_index(value, width)


def step_index(seconds, step, binning: str = "truncate") -> Column:
    return truncating_step(seconds, step) if binning == "truncate" else floor_step(seconds, step)
