"""Exact half-away-from-zero rounding of ratios.

Averages and percentages are rounded "from the exact value": the mean of
two-decimal doubles is summed as a decimal (exact) and the final rounding is
done with integer division, so a value lying exactly on .xx5 always rounds
away from zero, whatever the row count.  Double arithmetic or decimal division
would each introduce a second rounding.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def int_div(a: Column, b: Column) -> Column:
    """Exact integral division (`div`) for integer and decimal operands."""
    return F.call_function("div", a, b)


def round_ratio2(num: Column, den: Column) -> Column:
    """num / den rounded half away from zero to 2 decimals, as a double.

    ``num`` must be exact (integer or decimal) and ``den`` a whole number.
    round_half_up(100|n|/d) = floor((200|n| + d) / 2d).  Null when ``den`` is
    null or not positive.
    """
    q = int_div(F.abs(num) * F.lit(200) + den, den * F.lit(2))
    return F.when(den > 0, F.signum(num) * q / F.lit(100.0))


def exact_sum(col: Column) -> Column:
    """Sum of a double column as an exact decimal (values up to 6 decimals)."""
    return F.sum(col.cast("decimal(38,6)"))


def avg_round2(col: Column) -> Column:
    """Mean of the non-null values, rounded half away from zero to 2 decimals."""
    return round_ratio2(exact_sum(col), F.count(col))


def pct_round2(part: Column, whole: Column) -> Column:
    """100 * part / whole rounded half away from zero to 2 decimals."""
    return round_ratio2(part * F.lit(100), whole)


def delay_minutes_from_seconds(seconds: Column) -> Column:
    """Whole seconds to minutes, rounded half away from zero to 2 decimals.

    100 * s / 60 = 5s / 3, and rounding half up gives floor((10|s| + 3) / 6).
    """
    q = int_div(F.abs(seconds) * F.lit(10) + F.lit(3), F.lit(6))
    return F.signum(seconds) * q / F.lit(100.0)
