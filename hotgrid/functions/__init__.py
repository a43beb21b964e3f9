"""Column expressions shared by the operators."""

from hotgrid.functions.binning import (
    cell_index,
    floor_index,
    floor_step,
    minutes_between,
    seconds_since,
    step_index,
    truncating_index,
    truncating_step,
)
from hotgrid.functions.box import in_abs_box
from hotgrid.functions.normal import two_tailed_p

__all__ = [
    "cell_index",
    "floor_index",
    "floor_step",
    "minutes_between",
    "seconds_since",
    "step_index",
    "truncating_index",
    "truncating_step",
    "in_abs_box",
    "two_tailed_p",
]
