"""Calendar parts and whole-day counts of zone-less timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def purchase_date_parts(ts: Column) -> dict[str, Column]:
    """``order_purchase_date``, ``_month`` ('yyyy-MM') and ``_year`` of a purchase time."""
    day = F.to_date(ts)
    return {
        "order_purchase_date": day,
        "order_purchase_month": F.format_string("%04d-%02d", F.year(day), F.month(day)),
        "order_purchase_year": F.year(day).cast("bigint"),
    }


def elapsed_days(start: Column, end: Column) -> Column:
    """Floored whole days from ``start`` to ``end``: 6 hours early is -1, 18 hours late is 0.

    The difference of two zone-less timestamps is an exact interval, so no
    daylight-saving shift of the session time zone can enter the count.
    """
    seconds = (end - start).cast("decimal(20,6)")
    return F.floor(seconds / F.lit(86400)).cast("bigint")
