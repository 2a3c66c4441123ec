"""Incremental landing takes each landing file exactly once, across restarts."""

from __future__ import annotations

import tempfile
from datetime import date
from pathlib import Path

from martworks.streaming import land_new_files


def test_new_files_are_landed_once(spark, data_dir):
    landing = Path(tempfile.mkdtemp(prefix="martworks-landing-")) / "sellers"
    lake = tempfile.mkdtemp(prefix="martworks-lake-")
    raw = spark.read.parquet(f"{data_dir}/sf0.001/raw_sellers.parquet")
    first, second = raw.randomSplit([0.5, 0.5], seed=7)
    first.write.parquet(str(landing / "part=1"))

    land_new_files(spark, str(landing / "*"), lake, "sellers", ingestion_date=date(2026, 1, 1)).awaitTermination()
    land_new_files(spark, str(landing / "*"), lake, "sellers", ingestion_date=date(2026, 1, 1)).awaitTermination()
    landed_once = spark.read.parquet(f"{lake}/bronze/sellers")
    assert landed_once.count() == first.count()

    second.write.parquet(str(landing / "part=2"))
    land_new_files(spark, str(landing / "*"), lake, "sellers", ingestion_date=date(2026, 1, 1)).awaitTermination()
    landed = spark.read.parquet(f"{lake}/bronze/sellers")
    assert landed.count() == raw.count()
    assert landed.select("source_file_name", "source_line").distinct().count() == raw.select(
        "source_file_name", "source_line"
    ).distinct().count()


def test_csv_files_are_landed_with_lineage(spark):
    landing = Path(tempfile.mkdtemp(prefix="martworks-landing-"))
    lake = tempfile.mkdtemp(prefix="martworks-lake-")
    # Made-up landing file for the test.
    (landing / "sellers_000_0001.csv").write_text(
        "seller_id,seller_zip_code_prefix,seller_city,seller_state,source_file_name,source_line\n"
        "s1,1037,sao paulo,SP,sellers_000_0001.csv,2\n"
    )
    land_new_files(spark, str(landing), lake, "sellers", file_format="csv").awaitTermination()
    (row,) = spark.read.parquet(f"{lake}/bronze/sellers").collect()
    assert (row.seller_id, row.seller_zip_code_prefix, row.source_line) == ("s1", "1037", 2)
    assert row.batch_id.startswith("batch_")
