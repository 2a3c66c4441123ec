"""Global positions over a sorted column without a single-task window.

An unpartitioned ``Window.orderBy`` moves every row into one task. Here the
rows are range-partitioned on the sort value instead; each range partition
computes its local running total, and a table with one row per partition
(bounded by the partition count) gives every partition the total of all
partitions before it. The two are added to get a global position.

Used for dense ranks over many members (sellers) and for the exact median.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_UNBOUNDED = Window.unboundedPreceding


def positions_before(
    df: DataFrame,
    value: str,
    weight: str | None = None,
    descending: bool = False,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``_before``: total ``weight`` (1 per row when None) of the rows sorted ahead of each row.

    Rows must have distinct ``value``s (reduce with ``groupBy(value)`` first),
    so each range partition holds a bounded slice of the distinct values.
    """
    w = F.col(weight) if weight else F.lit(1).cast("bigint")
    order = F.col(value).desc() if descending else F.col(value).asc()
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, order).withColumns({"_part": F.spark_partition_id(), "_w": w})
    in_part = Window.partitionBy("_part").orderBy(order).rowsBetween(_UNBOUNDED, -1)
    local = ranged.withColumns(
        {
            "_local_before": F.coalesce(F.sum("_w").over(in_part), F.lit(0)),
            "_part_total": F.sum("_w").over(Window.partitionBy("_part")),
        }
    )
    if df.sparkSession.conf.get("spark.sql.exchange.reuse", "true").lower() != "true":
        # Both branches below must see the same range partitions; Spark normally reuses the one
        # exchange, and without that the partitioned rows are written once to the checkpoint folder.
        local = local.checkpoint()
    part_totals = local.groupBy("_part").agg(F.max("_part_total").alias("_part_total"))
    offsets = part_totals.select(
        "_part",
        F.coalesce(
            F.sum("_part_total").over(Window.orderBy("_part").rowsBetween(_UNBOUNDED, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn("_before", F.col("_offset") + F.col("_local_before"))
        .drop("_part", "_w", "_local_before", "_part_total", "_offset")
    )


def dense_rank_desc(df: DataFrame, value: str, rank_col: str) -> DataFrame:
    """Dense rank of ``value``, highest first; equal values share a rank."""
    distinct = df.select(value).where(F.col(value).isNotNull()).distinct()
    ranked = positions_before(distinct, value, descending=True).select(
        value, (F.col("_before") + 1).cast("bigint").alias(rank_col)
    )
    return df.join(ranked, value, "left")


def exact_median(df: DataFrame, column: str) -> Column:
    """Exact median of ``column`` (mean of the two middle values) as a scalar subquery."""
    values = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    placed = positions_before(values, "_v", weight="_n").withColumn("_total", values.agg(F.sum("_n")).scalar())
    placed = placed.withColumns(
        {"_low_pos": F.floor((F.col("_total") - 1) / 2), "_high_pos": F.floor(F.col("_total") / 2)}
    )

    def holds(pos: str) -> Column:
        return (F.col("_before") <= F.col(pos)) & (F.col("_before") + F.col("_n") > F.col(pos))

    return placed.agg(
        (F.min(F.when(holds("_low_pos"), F.col("_v"))) + F.min(F.when(holds("_high_pos"), F.col("_v")))) / F.lit(2.0)
    ).scalar()
