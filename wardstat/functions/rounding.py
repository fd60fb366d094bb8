"""Exact ratios rounded half away from zero.

Spark's decimal division keeps at most 38 digits and pre-rounds quotients to
six places, and a double mean such as 2.675 is stored just below the half
point, so both can round the wrong way.  Every measure here is a ratio of two
exact integers (counts, sums of whole days, sums of cents), so the rounding is
done in integer arithmetic:

    q = (2 * |n| * 10^k + |d|) div (2 * |d|),  result = sign(n * d) * q / 10^k

All operands are widened to decimal(38,0), which holds sums of cents for
petabyte-scale tables without overflow.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def _int_div(x: Column, y: Column) -> Column:
    """Integer quotient of two non-negative exact values, truncated."""
    return (x - x % y) / y


def rounded_ratio(num: Column, den: Column, places: int = 2) -> Column:
    """num / den rounded half away from zero to ``places`` digits, as double.

    Both arguments must hold whole numbers.  NULL when ``den`` is NULL or 0.
    """
    n = num.cast(_WIDE)
    d = den.cast(_WIDE)
    scale = F.lit(10**places).cast(_WIDE)
    two = F.lit(2).cast(_WIDE)
    q = _int_div(two * F.abs(n) * scale + F.abs(d), two * F.abs(d))
    signed = F.signum(n) * F.signum(d) * q.cast("double") / F.lit(float(10**places))
    return F.when(d != 0, signed)


def money_mean(total: Column, count: Column, places: int = 2) -> Column:
    """Mean of a money column from its exact sum (two decimals) and count."""
    return rounded_ratio(total.cast("decimal(38,2)") * 100, count.cast(_WIDE) * 100, places)


def money_value(amount: Column) -> Column:
    """An exact two-decimal amount as double (already rounded to cents)."""
    return amount.cast("double")


def round2(x: Column, places: int = 2) -> Column:
    """Half-away-from-zero rounding of an inexact double (deviations, quantiles)."""
    return F.round(x, places)
