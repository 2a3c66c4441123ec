"""Report datasets: revenue ranks, growth, shares, distributions and pivots.

Each is a small aggregate over one mart. Grand totals of bounded groupings
(categories, payment types) are windows over the grouped rows; the histogram
range is a scalar subquery, which Spark runs once and inlines, instead of a
join against a one-row table.
Ranks of bounded dimensions (states, categories, months) use an ordinary
window; the seller rank, whose member count grows with the data, uses the
range-partitioned dense rank of ``martworks.operators.ranking``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martworks.functions import DELAY_LABELS, by_cents, money_grand_total, money_sum, ratio
from martworks.operators.ranking import dense_rank_desc
from martworks.schemas import PAYMENT_TYPES


def _rank_by_cents(totals: DataFrame, member: str, total: str) -> DataFrame:
    """Dense rank of members by a money total compared in whole cents (bounded member count)."""
    order = Window.orderBy(F.desc("_cents"))
    return (
        totals.withColumn("_cents", by_cents(F.col(total)))
        .withColumn("revenue_rank", F.dense_rank().over(order).cast("bigint"))
        .select(member, total, "revenue_rank")
    )


def revenue_rank_by_state(regional_sales: DataFrame) -> DataFrame:
    totals = regional_sales.groupBy("customer_state").agg(
        money_sum(F.col("total_payment_value")).alias("total_payment_value")
    )
    return _rank_by_cents(totals, "customer_state", "total_payment_value")


def revenue_rank_by_category(product_performance: DataFrame) -> DataFrame:
    totals = product_performance.groupBy("product_category_name_english").agg(
        money_sum(F.col("product_revenue")).alias("product_revenue")
    )
    return _rank_by_cents(totals, "product_category_name_english", "product_revenue")


def revenue_rank_by_seller(seller_performance: DataFrame) -> DataFrame:
    totals = seller_performance.groupBy("seller_id").agg(money_sum(F.col("product_revenue")).alias("product_revenue"))
    ranked = dense_rank_desc(totals.withColumn("_cents", by_cents(F.col("product_revenue"))), "_cents", "revenue_rank")
    return ranked.select("seller_id", "product_revenue", "revenue_rank")


def monthly_growth(monthly_revenue: DataFrame) -> DataFrame:
    """Change over the previous listed month, and each month's revenue rank."""
    by_month = Window.orderBy("order_purchase_month")
    prev = {
        "_prev_revenue": F.lag("total_payment_value").over(by_month),
        "_prev_customers": F.lag("unique_customers").over(by_month),
        "_prev_aov": F.lag("avg_order_value").over(by_month),
    }

    def usable(c: str):
        return F.col(c).isNotNull() & (F.col(c) != 0)

    out = monthly_revenue.select(
        "order_purchase_month", "total_payment_value", "unique_customers", "avg_order_value"
    ).withColumns(prev)
    return out.select(
        "order_purchase_month",
        "total_payment_value",
        "unique_customers",
        "avg_order_value",
        F.when(usable("_prev_revenue"), F.col("total_payment_value") / F.col("_prev_revenue") - 1).alias(
            "revenue_growth"
        ),
        F.when(
            usable("_prev_customers"),
            F.col("unique_customers").cast("double") / F.col("_prev_customers").cast("double") - 1,
        ).alias("customer_growth"),
        F.when(usable("_prev_aov"), F.col("avg_order_value") - F.col("_prev_aov")).alias("aov_change"),
        F.rank().over(Window.orderBy(F.desc("total_payment_value"))).cast("bigint").alias("revenue_rank"),
    )


def state_overview(regional_sales: DataFrame) -> DataFrame:
    return regional_sales.groupBy("customer_state").agg(
        F.coalesce(F.sum("total_orders"), F.lit(0)).cast("bigint").alias("total_orders"),
        money_sum(F.col("total_payment_value")).alias("total_payment_value"),
        F.avg("avg_review_score").alias("avg_review_score"),
        ratio(F.sum("late_orders"), F.sum("delivered_orders")).alias("late_delivery_rate"),
    )


def clv_histogram(clv: DataFrame, bins: int = 20) -> DataFrame:
    """Customers per equal-width bin of lifetime value; empty bins are listed with 0.

    Bin b holds lo + (b-1)w <= v < lo + bw with w = (hi - lo) / bins; the
    maximum falls in the last bin and equal values all fall in bin 1. The
    arithmetic guess ``floor((v - lo) / w) + 1`` is corrected against the
    published edges so a value on an edge lands where the edges say. The
    range is one scalar subquery attached once as a column.
    """
    values = clv.select(F.col("total_payment_value").alias("v")).where(F.col("v").isNotNull())
    edges = values.agg(
        F.struct(
            F.min("v").alias("lo"),
            ((F.max("v") - F.min("v")) / F.lit(float(bins))).alias("w"),
        )
    ).scalar()
    lo, width = F.col("_range.lo"), F.col("_range.w")

    def low_edge(b):
        return lo + (b - 1) * width

    guess = F.least(F.greatest(F.floor((F.col("v") - lo) / width) + 1, F.lit(1)), F.lit(bins))
    binned = values.withColumn("_range", edges).withColumn("_b", F.when(width > 0, guess).otherwise(F.lit(1)))
    binned = binned.withColumn(
        "_b",
        F.when((width > 0) & (F.col("_b") > 1) & (F.col("v") < low_edge(F.col("_b"))), F.col("_b") - 1)
        .when((width > 0) & (F.col("_b") < bins) & (F.col("v") >= low_edge(F.col("_b") + 1)), F.col("_b") + 1)
        .otherwise(F.col("_b")),
    )
    counts = binned.groupBy(F.col("_b").cast("bigint").alias("bin")).agg(F.count(F.lit(1)).alias("customers"))
    all_bins = values.sparkSession.range(1, bins + 1).select(F.col("id").alias("bin")).withColumn("_range", edges)
    return (
        all_bins.join(counts, "bin", "left")
        .select(
            "bin",
            low_edge(F.col("bin")).alias("bin_low"),
            (lo + F.col("bin") * width).alias("bin_high"),
            F.coalesce(F.col("customers"), F.lit(0)).cast("bigint").alias("customers"),
        )
        .orderBy("bin")
    )


def _share_of_total(grouped: DataFrame, value: str) -> Column:
    """``value`` over the sum of ``value`` across all rows of a grouped, bounded result.

    The grand total is a window over the grouped rows (one per category or
    payment type), summed in whole cents, so it equals the total over the mart
    without reading the mart a second time.
    """
    return ratio(F.col(value), money_grand_total(F.col(value)))


def category_share(product_performance: DataFrame) -> DataFrame:
    grouped = product_performance.groupBy("product_category_name_english").agg(
        money_sum(F.col("product_revenue")).alias("product_revenue"),
        F.coalesce(F.sum("total_items_sold"), F.lit(0)).cast("bigint").alias("units"),
    )
    return grouped.withColumn("revenue_share", _share_of_total(grouped, "product_revenue"))


def delay_mix_by_state(delivery_delay_analysis: DataFrame) -> DataFrame:
    pivoted = (
        delivery_delay_analysis.groupBy("customer_state")
        .pivot("delay_status", list(DELAY_LABELS))
        .agg(F.sum("total_orders"))
    )
    filled = pivoted.select(
        "customer_state",
        *[F.coalesce(F.col(b), F.lit(0)).cast("bigint").alias(b) for b in DELAY_LABELS],
    )
    return filled.withColumn("total", sum((F.col(b) for b in DELAY_LABELS), F.lit(0)).cast("bigint"))


def review_distribution(review_score_analysis: DataFrame) -> DataFrame:
    counts = review_score_analysis.groupBy("review_score").agg(
        F.coalesce(F.sum(F.when(F.col("has_comment"), F.col("review_count"))), F.lit(0))
        .cast("bigint")
        .alias("with_comment"),
        F.coalesce(F.sum(F.when(~F.col("has_comment"), F.col("review_count"))), F.lit(0))
        .cast("bigint")
        .alias("without_comment"),
    )
    return counts.withColumn("total_reviews", F.col("with_comment") + F.col("without_comment"))


def delay_vs_satisfaction(delivery_delay_analysis: DataFrame) -> DataFrame:
    """Per state, bucket means weighted by the bucket's order count."""

    def weighted(c: str):
        present = F.col(c).isNotNull()
        return F.try_divide(
            F.sum(F.when(present, F.col(c) * F.col("total_orders"))),
            F.sum(F.when(present, F.col("total_orders"))).cast("double"),
        ).alias(c)

    return delivery_delay_analysis.groupBy("customer_state").agg(
        F.coalesce(F.sum("total_orders"), F.lit(0)).cast("bigint").alias("total_orders"),
        weighted("avg_delay_days"),
        weighted("avg_review_score"),
    )


def payment_mix(payment_behavior: DataFrame) -> DataFrame:
    grouped = payment_behavior.groupBy("payment_type").agg(
        money_sum(F.col("total_payment_value")).alias("total_payment_value")
    )
    return grouped.withColumn("value_share", _share_of_total(grouped, "total_payment_value"))


def installment_mix(payment_behavior: DataFrame) -> DataFrame:
    pivoted = (
        payment_behavior.groupBy("installment_bucket")
        .pivot("payment_type", list(PAYMENT_TYPES))
        .agg(F.sum("total_orders"))
    )
    filled = pivoted.select(
        "installment_bucket",
        *[F.coalesce(F.col(t), F.lit(0)).cast("bigint").alias(t) for t in PAYMENT_TYPES],
    )
    return filled.withColumn("total", sum((F.col(t) for t in PAYMENT_TYPES), F.lit(0)).cast("bigint"))


def regional_drilldown(regional_sales: DataFrame) -> DataFrame:
    """City rows, state subtotals and a grand total (level 0, 1, 2) from one rollup."""
    rolled = regional_sales.rollup("customer_state", "customer_city").agg(
        F.grouping_id().alias("_gid"),
        F.coalesce(F.sum("total_orders"), F.lit(0)).cast("bigint").alias("total_orders"),
        F.coalesce(F.sum("unique_customers"), F.lit(0)).cast("bigint").alias("unique_customers"),
        money_sum(F.col("total_payment_value")).alias("total_payment_value"),
        F.coalesce(F.sum("late_orders"), F.lit(0)).cast("bigint").alias("_late"),
        F.coalesce(F.sum("delivered_orders"), F.lit(0)).cast("bigint").alias("_delivered"),
    )
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2).cast("bigint")
    return rolled.select(
        level.alias("level"),
        "customer_state",
        "customer_city",
        "total_orders",
        "unique_customers",
        "total_payment_value",
        ratio(F.col("total_payment_value"), F.col("total_orders")).alias("avg_order_value"),
        ratio(F.col("_late"), F.col("_delivered")).alias("late_order_rate"),
    )
