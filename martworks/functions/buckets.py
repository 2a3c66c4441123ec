"""Ordered buckets for delivery delay and installment counts.

Both bucketings close each range on its upper bound; values outside every
range get a null bucket.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Delay buckets in report order, with their inclusive whole-day ranges.
DELAY_BUCKETS = (
    ("on_time_or_early", -9999, 0),
    ("late_1_3_days", 1, 3),
    ("late_4_7_days", 4, 7),
    ("late_8_plus_days", 8, 10000),
)

# Installment buckets in report order, with their inclusive count ranges.
INSTALLMENT_BUCKETS = (
    ("1", 1, 1),
    ("2-3", 2, 3),
    ("4-6", 4, 6),
    ("7-12", 7, 12),
    ("13+", 13, 10000),
)

DELAY_LABELS = tuple(label for label, _, _ in DELAY_BUCKETS)
INSTALLMENT_LABELS = tuple(label for label, _, _ in INSTALLMENT_BUCKETS)


def _bucket(c: Column, buckets) -> Column:
    out = None
    for label, low, high in buckets:
        cond = c.between(low, high)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def delay_bucket(days: Column) -> Column:
    return _bucket(days, DELAY_BUCKETS)


def installment_bucket(installments: Column) -> Column:
    return _bucket(installments, INSTALLMENT_BUCKETS)


def bucket_position(c: Column, labels) -> Column:
    """1-based position of a label in its report order, for sorting."""
    return F.array_position(F.array(*[F.lit(x) for x in labels]), c)
