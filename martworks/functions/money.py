"""Exact money aggregation and the two rounding rules used by reports.

Whole cents are summed as exact decimals and divided once at the end, so a
total does not depend on how rows are split over partitions or on the order
in which partial sums are merged. What an amount holds beyond whole cents, and
amounts too large to have any, are summed beside them as doubles, so nothing
is lost. Means of money divide the sum by the count once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


#: Beyond this a double has no cents to keep.
LARGEST_IN_CENTS = 1e13


def cents(c: Column) -> Column:
    """A money amount as whole cents; null when it does not fit a bigint (an absurd amount)."""
    return F.round(c * 100).try_cast("bigint")


def by_cents(c: Column) -> Column:
    """What money amounts are compared by: whole cents, as a double, so that absurd amounts keep their order."""
    return F.round(c * 100)


def _total(c: Column, add: Callable[[Column], Column] = F.sum) -> Column:
    """Exact sum of the whole cents plus the sum of what they leave over; null when every value is null."""
    whole = F.when(F.abs(c) < LARGEST_IN_CENTS, cents(c)).otherwise(F.lit(0))
    left_over = c - whole / F.lit(100.0)
    return add(whole.cast("decimal(18,0)")).cast("double") / F.lit(100.0) + add(left_over)


def money_sum(c: Column) -> Column:
    """Sum of a money column; nulls skipped, 0.0 when every value is null."""
    return F.coalesce(_total(c), F.lit(0.0))


def money_grand_total(c: Column) -> Column:
    """``money_sum`` over all rows of a small result, beside each of them."""
    return F.coalesce(_total(c, lambda x: F.sum(x).over(Window.partitionBy())), F.lit(0.0))


def money_avg(c: Column) -> Column:
    """Mean of a money column; nulls skipped, null when every value is null."""
    return F.try_divide(_total(c), F.count(c))


def exact_avg(c: Column) -> Column:
    """Mean of an integer column, divided once from an exact sum."""
    return F.try_divide(F.sum(c).cast("double"), F.count(c))


def round_half_even(c: Column, places: int = 2) -> Column:
    """Round to ``places`` decimals, ties to even (marts and the quality report)."""
    scale = float(10**places)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def round_half_away(c: Column, places: int = 2) -> Column:
    """Round to ``places`` decimals, ties away from zero (report queries). Amounts too large for cents stay as they are."""
    scale = float(10**places)
    up = F.floor(F.abs(c) * F.lit(scale) + F.lit(0.5))
    return F.when(F.abs(c) >= LARGEST_IN_CENTS, c).otherwise(F.when(c < 0, -up).otherwise(up) / F.lit(scale))


def ratio(numerator: Column, denominator: Column) -> Column:
    """A fraction, null when the denominator is zero or null."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def pct(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator * 100`` rounded half-even to 2 places; null on zero."""
    return round_half_even(ratio(numerator, denominator) * F.lit(100.0))
