"""Physical plan shape: JVM-only operators, partial dedup, pruned scans."""

from __future__ import annotations

import re
import tempfile
from datetime import date

from martworks.plans import catalog, jobs
from martworks.sources import bronze


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udf_in_any_query_plan(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    for name in ("orders_enriched", "customer_lifetime_value", "seller_performance", "kpi_customers", "regional_drilldown"):
        plan = _plan(getattr(catalog, name)(spark, folder))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_keep_first_limits_rows_before_the_shuffle(spark, data_dir):
    plan = _plan(catalog.silver_orders(spark, f"{data_dir}/sf0.001"))
    assert plan.count("WindowGroupLimit") >= 2


def test_scans_read_only_needed_columns(spark, data_dir):
    df = catalog.silver_sellers(spark, f"{data_dir}/sf0.001").select("seller_id")
    plan = _plan(df)
    assert "ReadSchema: struct<seller_id:string,source_file_name:string,source_line:bigint>" in plan


def test_newest_bronze_day_is_a_partition_filter(spark, data_dir):
    lake = tempfile.mkdtemp(prefix="martworks-lake-")
    for day in (date(2026, 1, 1), date(2026, 1, 2)):
        jobs.bronze_ingest(spark, f"{data_dir}/sf0.001", jobs.RunContext.start(lake, ingestion_date=day), tables=("sellers",))
    scan = bronze.latest_partition_scan(spark, lake, "sellers")
    plan = _plan(scan)
    assert "PartitionFilters: [isnotnull(ingestion_date" in plan and "2026-01-02" in plan
    assert scan.select("ingestion_date").distinct().count() == 1


def test_order_grain_join_shuffles_orders_once_by_order_id(spark, data_dir):
    """With broadcasts off (how large tables are joined), the per-order summaries share the orders' partitioning."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    previous = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        plan = _plan(catalog.orders_enriched(spark, f"{data_dir}/sf0.001"))
    finally:
        for k, v in previous.items():
            spark.conf.set(k, v)
    order_exchanges = re.findall(r"Exchange hashpartitioning\(order_id#\d+, \d+\)", plan)
    assert len(order_exchanges) == 4  # orders' keep-first, then one per payments, items and reviews summary
    assert plan.count("SortMergeJoin") == 4
    assert "WindowGroupLimit" in plan


def test_sliced_measures_shuffle_packed_ids(spark, data_dir):
    plan = _plan(catalog.kpi_sliced(spark, f"{data_dir}/sf0.001"))
    assert all(f"unhex({c}#" in plan for c in ("order_id", "customer_id", "customer_unique_id", "product_id", "seller_id"))
