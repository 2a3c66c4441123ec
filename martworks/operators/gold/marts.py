"""The nine Gold marts.

Each mart is one ``groupBy().agg()`` over a base table (plus, for the payment
and review marts, one left join to the order grain). Aggregates are split
into partial and final steps by Spark, so a hot group (the very active
person, the seller with a tenth of all items) is pre-reduced inside every
map task; distinct counts are planned as an extra aggregate on
(group, value), which spreads a hot group over many reducers.

Groups with a null key are dropped, except in the product mart where null
keys are their own groups. No mart filters on order status.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martworks.functions import delay_bucket, exact_avg, installment_bucket, money_avg, money_sum, pct, round_half_even
from martworks.functions.buckets import DELAY_LABELS, bucket_position


def _order_measures() -> list[Column]:
    """Measures shared by the order-grain marts."""
    return [
        F.countDistinct("order_id").alias("total_orders"),
        F.count_if(F.col("is_delivered")).alias("delivered_orders"),
        F.countDistinct("customer_unique_id").alias("unique_customers"),
    ]


def _sum_count(c: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


def daily_sales(orders: DataFrame) -> DataFrame:
    """Sales per purchase day."""
    return orders.groupBy("order_purchase_date").agg(
        *_order_measures(),
        _sum_count("items_sold").alias("items_sold"),
        money_sum(F.col("product_revenue")).alias("product_revenue"),
        money_sum(F.col("freight_revenue")).alias("freight_revenue"),
        money_sum(F.col("payment_value")).alias("total_payment_value"),
        money_avg(F.col("payment_value")).alias("avg_order_value"),
    )


def monthly_revenue(orders: DataFrame) -> DataFrame:
    """Revenue per purchase month, with review score and revenue per customer."""
    monthly = orders.groupBy("order_purchase_month").agg(
        *_order_measures(),
        _sum_count("items_sold").alias("items_sold"),
        money_sum(F.col("product_revenue")).alias("product_revenue"),
        money_sum(F.col("freight_revenue")).alias("freight_revenue"),
        money_sum(F.col("payment_value")).alias("total_payment_value"),
        money_avg(F.col("payment_value")).alias("avg_order_value"),
        F.avg("avg_review_score").alias("avg_review_score"),
    )
    per_customer = round_half_even(F.try_divide(F.col("total_payment_value"), F.col("unique_customers").cast("double")))
    return monthly.withColumn("revenue_per_customer", per_customer)


def customer_lifetime_value(orders: DataFrame) -> DataFrame:
    """Value per person; location is the first non-null value in arrival order, per column."""
    arrival = F.struct(
        "order_source_file",
        "order_source_line",
        "customer_source_file",
        "customer_source_line",
    )

    def first_present(c: str) -> Column:
        return F.min_by(F.col(c), F.when(F.col(c).isNotNull(), arrival)).alias(c)

    return (
        orders.where(F.col("customer_unique_id").isNotNull())
        .groupBy("customer_unique_id")
        .agg(
            first_present("customer_state"),
            first_present("customer_city"),
            F.min("order_purchase_date").alias("first_order_date"),
            F.max("order_purchase_date").alias("last_order_date"),
            F.countDistinct("order_id").alias("total_orders"),
            F.count_if(F.col("is_delivered")).alias("delivered_orders"),
            _sum_count("items_sold").alias("total_items"),
            money_sum(F.col("payment_value")).alias("total_payment_value"),
            money_avg(F.col("payment_value")).alias("avg_order_value"),
            F.avg("avg_review_score").alias("avg_review_score"),
        )
        .withColumn("repeat_customer_flag", F.col("total_orders") > 1)
    )


def _item_measures() -> list[Column]:
    return [
        F.countDistinct("order_id").alias("total_orders"),
        F.count("order_item_id").alias("total_items_sold"),
        money_sum(F.col("price")).alias("product_revenue"),
        money_sum(F.col("freight_value")).alias("freight_revenue"),
        money_sum(F.col("item_total_value")).alias("total_value"),
        money_avg(F.col("price")).alias("avg_item_price"),
    ]


def product_performance(items: DataFrame) -> DataFrame:
    """Sales per product and category; null keys are kept, a null English name becomes 'unknown'."""
    keys = ["product_id", "product_category_name", "product_category_name_english"]
    grouped = items.groupBy(*keys).agg(
        *_item_measures(),
        F.countDistinct("seller_id").alias("unique_sellers"),
    )
    return grouped.withColumn(
        "product_category_name_english",
        F.coalesce(F.col("product_category_name_english"), F.lit("unknown")),
    )


def seller_performance(items: DataFrame) -> DataFrame:
    """Sales per seller location; items of unknown sellers or null locations are left out."""
    keys = ["seller_id", "seller_city", "seller_state"]
    known = items.where(F.col("seller_id").isNotNull() & F.col("seller_city").isNotNull() & F.col("seller_state").isNotNull())
    return known.groupBy(*keys).agg(
        *_item_measures(),
        F.countDistinct("product_id").alias("unique_products"),
        F.countDistinct("customer_unique_id").alias("unique_customers"),
    )


def delivery_delay_analysis(orders: DataFrame) -> DataFrame:
    """Delivered orders per customer state and delay bucket."""
    delivered = orders.where(F.col("order_delivered_customer_date").isNotNull()).withColumn(
        "delay_status", delay_bucket(F.col("delivery_delay_days"))
    )
    delivered = delivered.where(F.col("customer_state").isNotNull() & F.col("delay_status").isNotNull())
    return (
        delivered.groupBy("customer_state", "delay_status")
        .agg(
            F.countDistinct("order_id").alias("total_orders"),
            F.count_if(F.col("is_late_delivery")).alias("late_orders"),
            exact_avg(F.col("delivery_days")).alias("avg_delivery_days"),
            exact_avg(F.col("estimated_delivery_days")).alias("avg_estimated_delivery_days"),
            exact_avg(F.col("delivery_delay_days")).alias("avg_delay_days"),
            F.avg("avg_review_score").alias("avg_review_score"),
            money_sum(F.col("payment_value")).alias("total_payment_value"),
        )
        .withColumn("late_order_rate_pct", pct(F.col("late_orders"), F.col("total_orders")))
    )


def payment_behavior(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Silver payment rows per payment type and installment bucket."""
    scores = orders.select("order_id", "avg_review_score")
    rows = payments.join(scores, "order_id", "left").withColumn(
        "installment_bucket", installment_bucket(F.col("payment_installments"))
    )
    rows = rows.where(F.col("payment_type").isNotNull() & F.col("installment_bucket").isNotNull())
    return rows.groupBy("payment_type", "installment_bucket").agg(
        F.count(F.lit(1)).alias("payment_records"),
        F.countDistinct("order_id").alias("total_orders"),
        money_sum(F.col("payment_value")).alias("total_payment_value"),
        money_avg(F.col("payment_value")).alias("avg_payment_value"),
        exact_avg(F.col("payment_installments")).alias("avg_installments"),
        F.avg("avg_review_score").alias("avg_review_score"),
    )


def review_score_analysis(reviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Silver reviews per score and comment flag, with their orders' delivery figures."""
    facts = orders.select("order_id", "payment_value", "delivery_days", "delivery_delay_days", "is_late_delivery")
    rows = (
        reviews.select("order_id", "review_score", "review_comment_message")
        .join(facts, "order_id", "left")
        .withColumn("has_comment", F.col("review_comment_message").isNotNull())
        .where(F.col("review_score").isNotNull())
    )
    return (
        rows.groupBy("review_score", "has_comment")
        .agg(
            F.count(F.lit(1)).alias("review_count"),
            F.countDistinct("order_id").alias("total_orders"),
            money_avg(F.col("payment_value")).alias("avg_payment_value"),
            exact_avg(F.col("delivery_days")).alias("avg_delivery_days"),
            exact_avg(F.col("delivery_delay_days")).alias("avg_delay_days"),
            F.count_if(F.col("is_late_delivery")).alias("late_orders"),
        )
        .withColumn("late_order_rate_pct", pct(F.col("late_orders"), F.col("total_orders")))
    )


def regional_sales(orders: DataFrame) -> DataFrame:
    """Sales per customer state and city."""
    located = orders.where(F.col("customer_state").isNotNull() & F.col("customer_city").isNotNull())
    return (
        located.groupBy("customer_state", "customer_city")
        .agg(
            *_order_measures(),
            _sum_count("items_sold").alias("total_items"),
            money_sum(F.col("payment_value")).alias("total_payment_value"),
            money_avg(F.col("payment_value")).alias("avg_order_value"),
            F.avg("avg_review_score").alias("avg_review_score"),
            exact_avg(F.col("delivery_days")).alias("avg_delivery_days"),
            F.count_if(F.col("is_late_delivery")).alias("late_orders"),
        )
        .withColumn("late_order_rate_pct", pct(F.col("late_orders"), F.col("delivered_orders")))
    )


def in_report_order(name: str, mart: DataFrame) -> DataFrame:
    """A mart in the order in which it is written: delays by state, then from early to late; the others in any order."""
    if name != "delivery_delay_analysis":
        return mart
    return mart.orderBy("customer_state", bucket_position(F.col("delay_status"), DELAY_LABELS))


# Mart builders by name. The payment and review marts also take the order grain.
MARTS = {
    "daily_sales": daily_sales,
    "monthly_revenue": monthly_revenue,
    "customer_lifetime_value": customer_lifetime_value,
    "product_performance": product_performance,
    "seller_performance": seller_performance,
    "delivery_delay_analysis": delivery_delay_analysis,
    "payment_behavior": payment_behavior,
    "review_score_analysis": review_score_analysis,
    "regional_sales": regional_sales,
}
