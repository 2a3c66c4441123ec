"""Layer jobs: Bronze landing, Silver build, Gold build and the rerun law of a full refresh."""

from __future__ import annotations

import tempfile
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from martworks.plans import catalog, jobs
from martworks.schemas import TABLES
from martworks.sources import bronze, sinks
from martworks.sources.raw import csv_scan


def _contents(spark, lake, layer, table):
    df = sinks.read_current(spark, lake, layer, table)
    drop = [c for c in df.columns if c in ("rejection_timestamp", "execution_timestamp")]
    return sorted(map(tuple, df.drop(*drop).collect()), key=repr)


@pytest.fixture(scope="module")
def raw_root(data_dir):
    return f"{data_dir}/sf0.001"


def test_full_refresh_twice_gives_identical_results(spark, raw_root):
    lake = tempfile.mkdtemp(prefix="martworks-lake-")
    day = date(2026, 5, 5)
    first = jobs.full_refresh(spark, raw_root, lake, ingestion_date=day, clock=datetime(2026, 5, 5, 1, 0, 0))
    assert {r.status for r in first.collect()} == {"SUCCESS"}
    snapshot = {
        (layer, t): _contents(spark, lake, layer, t)
        for layer, t in [("silver", "orders"), ("rejected", "orders"), ("report", "dq_report"), ("gold", "daily_sales"),
                         ("gold", "customer_lifetime_value")]
    }
    jobs.full_refresh(spark, raw_root, lake, ingestion_date=day, clock=datetime(2026, 5, 5, 2, 0, 0))
    for (layer, t), rows in snapshot.items():
        assert _contents(spark, lake, layer, t) == rows, (layer, t)
    batches = spark.read.parquet(f"{lake}/bronze/orders").select("batch_id").distinct().count()
    assert batches == 2
    assert spark.sql("SELECT count(*) FROM daily_sales").first()[0] == len(snapshot[("gold", "daily_sales")])


def test_restart_after_a_stop_matches_a_clean_run(spark, raw_root):
    day = date(2026, 5, 6)
    clean = tempfile.mkdtemp(prefix="martworks-lake-")
    jobs.full_refresh(spark, raw_root, clean, ingestion_date=day)
    stopped = tempfile.mkdtemp(prefix="martworks-lake-")
    ctx = jobs.RunContext.start(stopped, ingestion_date=day)
    jobs.bronze_ingest(spark, raw_root, ctx, tables=("orders", "customers"))
    jobs.full_refresh(spark, raw_root, stopped, ingestion_date=day)
    for t in ("daily_sales", "regional_sales", "payment_behavior"):
        assert _contents(spark, stopped, "gold", t) == _contents(spark, clean, "gold", t)


def test_half_written_batch_changes_nothing(spark, raw_root):
    """A stopped landing left only the later repeat of each order, with another status; it is not in the log."""
    ctx = jobs.RunContext.start(tempfile.mkdtemp(prefix="martworks-lake-"), ingestion_date=date(2026, 5, 7))
    half = spark.read.parquet(f"{raw_root}/raw_orders.parquet").withColumn("order_status", F.lit("canceled"))
    stamped = bronze.add_audit_columns(half, TABLES["orders"], datetime(2020, 1, 1), "batch_half", ctx.ingestion_date)
    bronze.append_batch(stamped, ctx.lake, "orders")
    jobs.bronze_ingest(spark, raw_root, ctx, tables=("orders",))
    jobs.silver_build(spark, ctx, tables=("orders",))
    silver = sinks.read_current(spark, ctx.lake, "silver", "orders")
    clean = catalog.silver_orders(spark, raw_root)
    assert silver.groupBy("order_status").count().exceptAll(clean.groupBy("order_status").count()).isEmpty()


def test_bronze_marks_missing_and_empty_tables(spark, raw_root):
    empty_root = Path(tempfile.mkdtemp(prefix="martworks-raw-"))
    src = spark.read.parquet(f"{raw_root}/raw_sellers.parquet")
    src.limit(0).write.parquet(str(empty_root / "raw_sellers.parquet"))
    ctx = jobs.RunContext.start(tempfile.mkdtemp(prefix="martworks-lake-"))
    log = jobs.bronze_ingest(spark, str(empty_root), ctx, tables=("sellers", "orders"), fail_at_end=False)
    status = {r.table_name: (r.status, r.rows_ingested, r.error_message is None) for r in log.collect()}
    assert status == {"sellers": ("SKIPPED", 0, True), "orders": ("FAILED", 0, False)}
    with pytest.raises(jobs.JobFailed):
        jobs.bronze_ingest(spark, str(empty_root), ctx, tables=("orders",))


def test_silver_reads_only_the_newest_day(spark, raw_root):
    lake = tempfile.mkdtemp(prefix="martworks-lake-")
    jobs.bronze_ingest(spark, raw_root, jobs.RunContext.start(lake, ingestion_date=date(2026, 1, 1)))
    jobs.bronze_ingest(spark, raw_root, jobs.RunContext.start(lake, ingestion_date=date(2026, 1, 2)))
    log = {r.table_name: r for r in jobs.silver_build(spark, jobs.RunContext.start(lake)).collect()}
    raw_orders = spark.read.parquet(f"{raw_root}/raw_orders.parquet").count()
    assert log["orders"].bronze_rows == raw_orders
    assert all(r.status == "SUCCESS" for r in log.values())
    for r in log.values():
        assert r.silver_rows + r.rejected_rows <= r.bronze_rows


def test_csv_scan_reads_quoted_newlines_and_keeps_text(spark):
    folder = Path(tempfile.mkdtemp(prefix="martworks-csv-"))
    # Made-up landing file for the test.
    (folder / "sellers_000_0001.csv").write_text(
        'seller_id,seller_zip_code_prefix,seller_city,seller_state\n'
        's1,01037,"sao\npaulo",SP\n'
        's2,NA,"santos ""porto""",sp\n'
    )
    rows = csv_scan(spark, str(folder), "sellers").orderBy("source_line").collect()
    assert [(r.seller_id, r.seller_zip_code_prefix, r.seller_city, r.source_line) for r in rows] == [
        ("s1", "01037", "sao\npaulo", 2),
        ("s2", "NA", 'santos "porto"', 3),
    ]
    assert {r.source_file_name for r in rows} == {"sellers_000_0001.csv"}


def test_reports_from_the_lake_equal_reports_from_raw(spark, raw_root):
    from martworks.plans.model import Marketplace

    lake = tempfile.mkdtemp(prefix="martworks-lake-")
    jobs.full_refresh(spark, raw_root, lake)
    from_lake = Marketplace.from_lake(spark, lake).mart("regional_sales")
    from_raw = catalog.regional_sales(spark, raw_root)
    assert sorted(map(tuple, from_lake.collect())) == sorted(map(tuple, from_raw.collect()))


def test_orphan_rows_are_kept_apart(spark):
    from martworks.operators.quality import KeyRule, orphan_counts, orphan_rows, with_parents

    # Made-up child and parent keys for the test.
    child = spark.createDataFrame([("o1",), ("o2",), (None,), ("o1",)], "order_id string")
    parent = spark.createDataFrame([("o1",)], "order_id string")
    rule = KeyRule("DQ-PAY-005", "payments", "orders", "order_id")
    checked = with_parents(child, parent, rule)
    assert sorted(r.key_value or "" for r in orphan_rows(checked, rule).collect()) == ["", "o2"]
    (row,) = orphan_counts(checked, rule).collect()
    assert (row.total_records, row.passed_records, row.orphan_records) == (4, 2, 2)


def test_bronze_lands_csv_files(spark):
    raw = Path(tempfile.mkdtemp(prefix="martworks-raw-"))
    (raw / "raw_sellers").mkdir()
    (raw / "raw_category_translation").mkdir()
    # Made-up landing files for the test: two sellers, and a header-only translation file.
    (raw / "raw_sellers" / "sellers_000_0001.csv").write_text(
        "seller_id,seller_zip_code_prefix,seller_city,seller_state\ns1,1037,sao paulo,SP\ns2,01037,\"rio\nde janeiro\",RJ\n"
    )
    (raw / "raw_category_translation" / "translation_000_0001.csv").write_text(
        "product_category_name,product_category_name_english\n"
    )
    ctx = jobs.RunContext.start(tempfile.mkdtemp(prefix="martworks-lake-"))
    log = jobs.bronze_ingest(
        spark, str(raw), ctx, tables=("sellers", "product_category_translation", "orders"),
        fail_at_end=False, source_format="csv",
    )
    status = {r.table_name: (r.status, r.rows_ingested) for r in log.collect()}
    assert status == {"sellers": ("SUCCESS", 2), "product_category_translation": ("SKIPPED", 0), "orders": ("FAILED", 0)}
    landed = spark.read.parquet(f"{ctx.lake}/bronze/sellers").orderBy("source_line").collect()
    assert [(r.seller_zip_code_prefix, r.seller_city) for r in landed] == [("1037", "sao paulo"), ("01037", "rio\nde janeiro")]


def test_lake_tables_are_written_with_zstd(spark):
    lake = tempfile.mkdtemp(prefix="martworks-lake-")
    numbers = spark.range(3)
    published = sinks.publish(numbers, lake, "gold", "numbers", "run")
    bronze.append_batch(numbers.withColumn("ingestion_date", F.lit("2026-01-01")), lake, "numbers")
    for path in (published.path, bronze.bronze_path(lake, "numbers")):
        files = spark.read.parquet(path).inputFiles()
        assert files and all(".zstd." in file for file in files), path
