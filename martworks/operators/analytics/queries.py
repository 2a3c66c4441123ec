"""Report queries over the Gold marts: trends, top-k lists and roll-ups.

Money and means are rounded half away from zero to 2 places (``R2``). Every
top-k sorts on the rounded value and then on the mart's key, so ties resolve
the same way on every run; Spark plans ``orderBy().limit(k)`` as a
``TakeOrderedAndProject`` that keeps only k rows per task before merging.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martworks.functions import exact_avg, money_avg, money_sum
from martworks.functions import round_half_away as r2


def _r2(c: str) -> Column:
    return r2(F.col(c)).alias(c)


def _sum_count(c: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)


def monthly_revenue_trend(monthly_revenue: DataFrame) -> DataFrame:
    return monthly_revenue.select(
        "order_purchase_month",
        "total_orders",
        "delivered_orders",
        r2(F.col("total_payment_value")).alias("total_revenue"),
        _r2("product_revenue"),
        _r2("freight_revenue"),
        _r2("avg_order_value"),
        "revenue_per_customer",
        _r2("avg_review_score"),
    ).orderBy("order_purchase_month")


def top_revenue_days(daily_sales: DataFrame, k: int = 20) -> DataFrame:
    return (
        daily_sales.select(
            "order_purchase_date",
            "total_orders",
            "unique_customers",
            r2(F.col("total_payment_value")).alias("total_revenue"),
            _r2("avg_order_value"),
        )
        .orderBy(F.desc("total_revenue"), F.asc("order_purchase_date"))
        .limit(k)
    )


def top_customers(clv: DataFrame, k: int = 50) -> DataFrame:
    return (
        clv.select(
            "customer_unique_id",
            "customer_state",
            "customer_city",
            "first_order_date",
            "last_order_date",
            "total_orders",
            "delivered_orders",
            "total_items",
            r2(F.col("total_payment_value")).alias("lifetime_value"),
            _r2("avg_order_value"),
            _r2("avg_review_score"),
            "repeat_customer_flag",
        )
        .orderBy(F.desc("lifetime_value"), F.asc("customer_unique_id"))
        .limit(k)
    )


def customer_value_by_state(clv: DataFrame) -> DataFrame:
    return (
        clv.groupBy("customer_state")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.count_if(F.col("repeat_customer_flag")).alias("repeat_customers"),
            r2(money_sum(F.col("total_payment_value"))).alias("total_lifetime_value"),
            r2(money_avg(F.col("total_payment_value"))).alias("avg_lifetime_value"),
            r2(exact_avg(F.col("total_orders"))).alias("avg_orders_per_customer"),
        )
        .orderBy(F.desc("total_lifetime_value"), F.asc_nulls_first("customer_state"))
    )


def top_sellers(seller_performance: DataFrame, k: int = 50) -> DataFrame:
    return (
        seller_performance.select(
            "seller_id",
            "seller_city",
            "seller_state",
            "total_orders",
            "total_items_sold",
            _r2("product_revenue"),
            _r2("freight_revenue"),
            _r2("total_value"),
            _r2("avg_item_price"),
            "unique_products",
            "unique_customers",
        )
        .orderBy(F.desc("product_revenue"), "seller_id", "seller_city", "seller_state")
        .limit(k)
    )


def sellers_by_state(seller_performance: DataFrame) -> DataFrame:
    return (
        seller_performance.groupBy("seller_state")
        .agg(
            F.count(F.lit(1)).alias("sellers"),
            _sum_count("total_orders"),
            r2(money_sum(F.col("product_revenue"))).alias("product_revenue"),
            r2(exact_avg(F.col("total_orders"))).alias("avg_orders_per_seller"),
        )
        .orderBy(F.desc("product_revenue"), "seller_state")
    )


def top_categories(product_performance: DataFrame, k: int = 30) -> DataFrame:
    return (
        product_performance.groupBy("product_category_name_english")
        .agg(
            F.countDistinct("product_id").alias("products"),
            _sum_count("total_orders"),
            _sum_count("total_items_sold"),
            r2(money_sum(F.col("product_revenue"))).alias("product_revenue"),
            r2(money_sum(F.col("freight_revenue"))).alias("freight_revenue"),
            r2(F.avg("avg_item_price")).alias("avg_item_price"),
        )
        .orderBy(F.desc("product_revenue"), F.asc("product_category_name_english"))
        .limit(k)
    )


def top_products(product_performance: DataFrame, k: int = 50) -> DataFrame:
    ranked = product_performance.select(
        "product_id",
        "product_category_name",
        "product_category_name_english",
        "total_orders",
        "total_items_sold",
        "unique_sellers",
        _r2("product_revenue"),
        _r2("avg_item_price"),
    )
    top = ranked.orderBy(
        F.desc("product_revenue"),
        F.asc_nulls_first("product_id"),
        F.asc_nulls_first("product_category_name"),
        F.asc_nulls_first("product_category_name_english"),
    ).limit(k)
    return top.select(
        "product_id",
        "product_category_name_english",
        "total_orders",
        "total_items_sold",
        "unique_sellers",
        "product_revenue",
        "avg_item_price",
    )


def review_score_profile(review_score_analysis: DataFrame) -> DataFrame:
    return review_score_analysis.select(
        "review_score",
        "has_comment",
        "review_count",
        "total_orders",
        _r2("avg_payment_value"),
        _r2("avg_delivery_days"),
        _r2("avg_delay_days"),
        "late_orders",
        "late_order_rate_pct",
    ).orderBy("review_score", "has_comment")


def worst_delivery_segments(delivery_delay_analysis: DataFrame, k: int = 50) -> DataFrame:
    return (
        delivery_delay_analysis.select(
            "customer_state",
            "delay_status",
            "total_orders",
            "late_orders",
            "late_order_rate_pct",
            _r2("avg_delivery_days"),
            _r2("avg_delay_days"),
            _r2("avg_review_score"),
        )
        .orderBy(
            F.desc_nulls_last("late_order_rate_pct"),
            F.desc("total_orders"),
            "customer_state",
            "delay_status",
        )
        .limit(k)
    )


def payment_installment_profile(payment_behavior: DataFrame) -> DataFrame:
    return payment_behavior.select(
        "payment_type",
        "installment_bucket",
        "payment_records",
        "total_orders",
        _r2("total_payment_value"),
        _r2("avg_payment_value"),
        _r2("avg_installments"),
        _r2("avg_review_score"),
    ).orderBy(F.desc("total_payment_value"), "payment_type", "installment_bucket")


def payment_type_summary(payment_behavior: DataFrame) -> DataFrame:
    return (
        payment_behavior.groupBy("payment_type")
        .agg(
            _sum_count("total_orders"),
            r2(money_sum(F.col("total_payment_value"))).alias("total_payment_value"),
            r2(F.avg("avg_payment_value")).alias("avg_payment_value"),
        )
        .orderBy(F.desc("total_payment_value"), "payment_type")
    )


def sales_by_state(regional_sales: DataFrame) -> DataFrame:
    return (
        regional_sales.groupBy("customer_state")
        .agg(
            F.countDistinct("customer_city").alias("cities"),
            _sum_count("total_orders"),
            _sum_count("delivered_orders"),
            _sum_count("unique_customers"),
            r2(money_sum(F.col("total_payment_value"))).alias("total_payment_value"),
            r2(F.avg("avg_order_value")).alias("avg_order_value"),
            r2(F.avg("avg_review_score")).alias("avg_review_score"),
            r2(F.avg("avg_delivery_days")).alias("avg_delivery_days"),
        )
        .orderBy(F.desc("total_payment_value"), "customer_state")
    )


def top_cities(regional_sales: DataFrame, k: int = 50) -> DataFrame:
    return (
        regional_sales.select(
            "customer_state",
            "customer_city",
            "total_orders",
            "unique_customers",
            _r2("total_payment_value"),
            _r2("avg_order_value"),
            "late_order_rate_pct",
        )
        .orderBy(F.desc("total_payment_value"), "customer_state", "customer_city")
        .limit(k)
    )
