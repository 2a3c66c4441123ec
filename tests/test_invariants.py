"""Invariants across queries and settings on the smallest data folder."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from martworks.operators.silver import CLEANERS
from martworks.plans import catalog
from martworks.sources.raw import read_raw


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


def test_daily_and_monthly_revenue_agree(spark, folder):
    daily = catalog.daily_sales(spark, folder).agg(F.sum("total_payment_value"), F.sum("total_orders")).first()
    monthly = catalog.monthly_revenue(spark, folder).agg(F.sum("total_payment_value"), F.sum("total_orders")).first()
    assert round(daily[0], 2) == round(monthly[0], 2)
    assert daily[1] == monthly[1]


@pytest.mark.parametrize("name", ["customer_lifetime_value", "seller_performance", "regional_sales", "kpi_customers"])
def test_results_do_not_depend_on_partition_count(spark, folder, name):
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(sorted(map(tuple, getattr(catalog, name)(spark, folder).collect()), key=repr))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert results[0] == results[1]


@pytest.mark.parametrize("table", ["customers", "orders", "order_items", "payments", "reviews"])
def test_every_deduplicated_row_is_clean_or_rejected(spark, folder, table):
    tagged = CLEANERS[table].tagged(read_raw(spark, folder, table))
    clean = getattr(catalog, f"silver_{table}")(spark, folder).count()
    rejected = tagged.where(F.col("dq_rule_id").isNotNull()).count()
    assert clean + rejected == tagged.count() <= read_raw(spark, folder, table).count()
