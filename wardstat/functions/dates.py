"""Date helpers.

Timestamps are ``timestamp_ntz``; every helper works on local calendar values
so results never depend on the session time zone.
"""

import calendar
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value) -> date:
    """Accept a ``date``, ``datetime`` or ISO string as a calendar day."""
    if isinstance(value, datetime):
        return value.date()
    if isinstance(value, date):
        return value
    return date.fromisoformat(str(value)[:10])


def months_before(as_of, months: int) -> date:
    """``as_of`` minus ``months`` calendar months.

    A month-end date maps to the month end of the target month
    (2025-02-28 minus 12 months is 2024-02-29); other days are clipped to the
    target month's length.
    """
    d = as_date(as_of)
    total = d.year * 12 + (d.month - 1) - months
    year, month0 = divmod(total, 12)
    month = month0 + 1
    last = calendar.monthrange(year, month)[1]
    if d.day == calendar.monthrange(d.year, d.month)[1]:
        return date(year, month, last)
    return date(year, month, min(d.day, last))


def ntz_literal(day) -> Column:
    """Midnight of a calendar day as a ``timestamp_ntz`` literal."""
    return F.expr(f"TIMESTAMP_NTZ '{as_date(day).isoformat()} 00:00:00'")


def whole_days(start: Column, end: Column) -> Column:
    """Whole days from ``start`` to ``end`` (timestamps), truncated toward zero."""
    return F.timestamp_diff("DAY", start, end).cast("int")


def trunc_div(x: Column, y: int) -> Column:
    """Integer division of a whole-number column by a positive constant,
    truncated toward zero."""
    return ((x - x % F.lit(y)) / F.lit(y)).cast("long")


def year_month(ts: Column) -> Column:
    """'yyyy-MM' key of a timestamp or date."""
    return F.date_format(ts, "yyyy-MM")


def padded_month_name(ts: Column) -> Column:
    """English month name, blank-padded to nine characters ('May      ')."""
    return F.rpad(F.date_format(ts, "MMMM"), 9, " ")


def padded_weekday_name(ts: Column) -> Column:
    """English weekday name, blank-padded to nine characters ('Friday   ')."""
    return F.rpad(F.date_format(ts, "EEEE"), 9, " ")
