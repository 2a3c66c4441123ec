"""Deduplication that keeps the first row in arrival order.

Both helpers are one ``row_number() == 1`` window per key. Spark plans that
filter as a ``WindowGroupLimit`` on both sides of the shuffle, so each map
task already keeps a single row per key before anything is exchanged: a key
that holds a third of all rows (for example the group of null keys) is
reduced locally and never lands whole on one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per distinct ``keys`` value: the first by ``order_by``. Null keys form one group."""
    window = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_last() for c in order_by])
    return df.withColumn("_first", F.row_number().over(window)).where(F.col("_first") == 1).drop("_first")


def dedup_rows(df: DataFrame, columns: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Collapse rows equal in ``columns`` (nulls equal), keeping the earliest arrival's lineage."""
    return keep_first(df, columns, order_by)
