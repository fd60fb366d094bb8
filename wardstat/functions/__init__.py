"""Column-level helpers shared by all jobs: exact rounding, trailing-window
cutoffs, day arithmetic on timestamps without time zone, and name formats."""

from wardstat.functions.rounding import rounded_ratio, money_mean, money_value, round2
from wardstat.functions.dates import (
    months_before,
    ntz_literal,
    whole_days,
    padded_month_name,
    padded_weekday_name,
    year_month,
    trunc_div,
)
from wardstat.functions.text import full_name

__all__ = [
    "rounded_ratio",
    "money_mean",
    "money_value",
    "round2",
    "months_before",
    "ntz_literal",
    "whole_days",
    "padded_month_name",
    "padded_weekday_name",
    "year_month",
    "trunc_div",
    "full_name",
]
