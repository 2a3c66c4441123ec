"""KPI measures over the Gold marts, each group one single-row aggregate.

Ratios are fractions, unrounded, and null when the denominator is zero or
null. Sums over no rows are 0. Every measure aggregates its own mart, so a
slicer on one mart never changes a measure of another (see ``kpi_sliced``).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martworks.functions import money_avg, money_sum, ratio
from martworks.operators.ranking import exact_median


def _total(c: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


def kpi_sales(daily_sales: DataFrame) -> DataFrame:
    totals = daily_sales.agg(
        money_sum(F.col("total_payment_value")).alias("total_revenue"),
        money_sum(F.col("product_revenue")).alias("product_revenue"),
        money_sum(F.col("freight_revenue")).alias("freight_revenue"),
        _total("total_orders").alias("total_orders"),
        _total("delivered_orders").alias("delivered_orders"),
        _total("items_sold").alias("total_items_sold"),
    )
    return totals.withColumns(
        {
            "average_order_value": ratio(F.col("total_revenue"), F.col("total_orders")),
            "delivery_completion_rate": ratio(F.col("delivered_orders"), F.col("total_orders")),
            "freight_share": ratio(
                F.col("freight_revenue"),
                F.col("product_revenue") + F.col("freight_revenue"),
            ),
        }
    )


def kpi_customers(clv: DataFrame, daily_sales: DataFrame) -> DataFrame:
    revenue = daily_sales.agg(money_sum(F.col("total_payment_value"))).scalar()
    measures = clv.agg(
        F.countDistinct("customer_unique_id").alias("unique_customers"),
        F.countDistinct(F.when(F.col("repeat_customer_flag"), F.col("customer_unique_id"))).alias("repeat_customers"),
        F.max("total_payment_value").alias("top_customer_clv"),
    )
    return measures.select(
        "unique_customers",
        "repeat_customers",
        ratio(F.col("repeat_customers"), F.col("unique_customers")).alias("repeat_customer_rate"),
        ratio(revenue, F.col("unique_customers")).alias("revenue_per_customer"),
        "top_customer_clv",
        exact_median(clv, "total_payment_value").alias("median_customer_clv"),
    )


def kpi_review_score(monthly_revenue: DataFrame) -> DataFrame:
    return monthly_revenue.agg(F.avg("avg_review_score").alias("average_review_score"))


def kpi_delivery(regional_sales: DataFrame) -> DataFrame:
    totals = regional_sales.agg(
        _total("late_orders").alias("late_orders"),
        _total("delivered_orders").alias("delivered_orders"),
        F.avg("avg_delivery_days").alias("average_delivery_days"),
    )
    return totals.select(
        "late_orders",
        "delivered_orders",
        ratio(F.col("late_orders"), F.col("delivered_orders")).alias("late_delivery_rate"),
        "average_delivery_days",
    )


def kpi_products(product_performance: DataFrame) -> DataFrame:
    return product_performance.agg(
        F.countDistinct("product_id").alias("product_count"),
        F.avg("avg_item_price").alias("average_product_price"),
    )


def kpi_sellers(seller_performance: DataFrame) -> DataFrame:
    return seller_performance.agg(
        F.countDistinct("seller_id").alias("seller_count"),
        money_avg(F.col("product_revenue")).alias("average_seller_revenue"),
    )


def kpi_payments(payment_behavior: DataFrame) -> DataFrame:
    return payment_behavior.agg(
        _total("payment_records").alias("payment_records"),
        _total("total_orders").alias("payment_orders"),
        F.avg("avg_payment_value").alias("average_payment_value"),
    )


def kpi_reviews(review_score_analysis: DataFrame) -> DataFrame:
    totals = review_score_analysis.agg(
        F.coalesce(F.sum(F.when(F.col("review_score") == 5, F.col("review_count"))), F.lit(0))
        .cast("bigint")
        .alias("five_star_reviews"),
        _total("review_count").alias("total_reviews"),
    )
    return totals.withColumn("five_star_review_rate", ratio(F.col("five_star_reviews"), F.col("total_reviews")))


@dataclass(frozen=True)
class Slicers:
    """Report slicers. Each applies only to the marts that carry its column."""

    date_from: date | None = None
    date_to: date | None = None
    customer_states: Sequence[str] | None = None
    repeat_customer: bool | None = None
    categories: Sequence[str] | None = None
    seller_states: Sequence[str] | None = None
    delay_statuses: Sequence[str] | None = None
    review_scores: Sequence[int] | None = None
    payment_types: Sequence[str] | None = None
    installment_buckets: Sequence[str] | None = None


def _month(d: date) -> str:
    return f"{d.year:04d}-{d.month:02d}"


def slice_marts(marts: dict[str, DataFrame], s: Slicers) -> dict[str, DataFrame]:
    """Filter each mart by the slicers that name one of its columns."""
    out = dict(marts)

    def where(name: str, cond: Column | None) -> None:
        if cond is not None:
            out[name] = out[name].where(cond)

    def members(col: str, values) -> Column | None:
        return None if values is None else F.col(col).isin(*list(values))

    if s.date_from is not None:
        where("daily_sales", F.col("order_purchase_date") >= F.lit(s.date_from))
        where("monthly_revenue", F.col("order_purchase_month") >= F.lit(_month(s.date_from)))
    if s.date_to is not None:
        where("daily_sales", F.col("order_purchase_date") <= F.lit(s.date_to))
        where("monthly_revenue", F.col("order_purchase_month") <= F.lit(_month(s.date_to)))
    for mart in ("customer_lifetime_value", "delivery_delay_analysis", "regional_sales"):
        where(mart, members("customer_state", s.customer_states))
    if s.repeat_customer is not None:
        where("customer_lifetime_value", F.col("repeat_customer_flag") == F.lit(s.repeat_customer))
    where("product_performance", members("product_category_name_english", s.categories))
    where("seller_performance", members("seller_state", s.seller_states))
    where("delivery_delay_analysis", members("delay_status", s.delay_statuses))
    where("review_score_analysis", members("review_score", s.review_scores))
    where("payment_behavior", members("payment_type", s.payment_types))
    where("payment_behavior", members("installment_bucket", s.installment_buckets))
    return out


def kpi_sliced(marts: dict[str, DataFrame], slicers: Slicers) -> DataFrame:
    """Every report measure under ``slicers``, as (measure, mart, value) rows.

    Each measure is computed on its own mart after that mart's slicers, as a
    report page evaluates its cards; the per-group results are one-row
    aggregates unpivoted into long form and combined with ``unionByName``.
    """
    m = slice_marts(marts, slicers)
    groups = [
        ("daily_sales", kpi_sales(m["daily_sales"])),
        ("customer_lifetime_value", kpi_customers(m["customer_lifetime_value"], m["daily_sales"])),
        ("monthly_revenue", kpi_review_score(m["monthly_revenue"])),
        ("regional_sales", kpi_delivery(m["regional_sales"])),
        ("product_performance", kpi_products(m["product_performance"])),
        ("seller_performance", kpi_sellers(m["seller_performance"])),
        ("payment_behavior", kpi_payments(m["payment_behavior"])),
        ("review_score_analysis", kpi_reviews(m["review_score_analysis"])),
    ]
    long = None
    for mart, one_row in groups:
        cols = one_row.columns
        unpivoted = one_row.select(
            F.inline(
                F.array(
                    *[
                        F.struct(
                            F.lit(c).alias("measure"),
                            F.lit(mart).alias("mart"),
                            F.col(c).cast("double").alias("value"),
                        )
                        for c in cols
                    ]
                )
            )
        )
        long = unpivoted if long is None else long.unionByName(unpivoted)
    return long
