"""Retention of customers by the month of their first purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martworks.functions.money import money_sum, pct


def customer_cohorts(orders: DataFrame) -> DataFrame:
    """One row per month of first purchase and number of months since, if anyone of that cohort ordered then.

    ``orders`` is the order-grain base table; people are told apart by
    ``customer_unique_id``, and orders without one are left out. Who orders
    several times in a month counts once. Returns ``cohort_month``,
    ``months_since``, ``cohort_customers``, ``active_customers``,
    ``retention_pct``, ``total_orders`` and ``total_payment_value``.
    """
    person, month = "customer_unique_id", "month_number"
    bought = orders.where(F.col(person).isNotNull()).select(
        person,
        "order_id",
        "payment_value",
        (F.year("order_purchase_date") * 12 + F.month("order_purchase_date") - 1).cast("long").alias(month),
    )
    firsts = bought.groupBy(person).agg(F.min(month).alias("cohort"))
    since = (F.col(month) - F.col("cohort")).alias("months_since")
    cohort = F.format_string("%04d-%02d", F.floor(F.col("cohort") / 12), F.col("cohort") % 12 + 1)
    cell = ["cohort", "months_since"]
    active = (
        bought.select(person, month)
        .distinct()
        .join(firsts, person)
        .groupBy("cohort", since)
        .agg(F.count("*").alias("active_customers"))
    )
    spent = (
        bought.join(firsts, person)
        .groupBy("cohort", since)
        .agg(F.countDistinct("order_id").alias("total_orders"), money_sum(F.col("payment_value")).alias("total_payment_value"))
    )
    sizes = firsts.groupBy("cohort").agg(F.count("*").alias("cohort_customers"))
    return (
        active.join(spent, cell)
        .join(sizes, "cohort")
        .select(
            cohort.alias("cohort_month"),
            "months_since",
            "cohort_customers",
            "active_customers",
            pct(F.col("active_customers"), F.col("cohort_customers")).alias("retention_pct"),
            "total_orders",
            "total_payment_value",
        )
    )
