"""The Bronze layer: landed rows as text with audit columns, one folder per day.

Bronze is append-only. Every run lands each table once under a fresh
``batch_id`` into ``<lake>/bronze/<table>/ingestion_date=<day>/``; running
twice on one day adds a second batch to that day, which Silver collapses
again because the repeated rows are exact copies.
"""

from __future__ import annotations

import re
import secrets
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks.schemas import LINEAGE, TableSpec
from martworks.sources.sinks import COMPRESSION


# A day partition folder inside a Bronze table path.
_DAY_FOLDER = re.compile(r"/ingestion_date=(\d{4}-\d{2}-\d{2})/")


def bronze_path(lake: str, table: str) -> str:
    return f"{lake.rstrip('/')}/bronze/{table}"


def new_batch_id(ingestion_date: date) -> str:
    """``batch_`` + the day as yyyyMMdd + ``_`` + six lower-case hex digits."""
    return f"batch_{ingestion_date:%Y%m%d}_{secrets.token_hex(3)}"


def add_audit_columns(
    df: DataFrame, spec: TableSpec, clock: datetime, batch_id: str, ingestion_date: date
) -> DataFrame:
    """Business columns as unchanged text, lineage, then the audit columns."""
    present = set(df.columns)
    business = [
        (F.col(c).cast("string") if c in present else F.lit(None).cast("string")).alias(c) for c in spec.column_names
    ]
    return df.select(
        *business,
        *LINEAGE,
        F.lit(clock.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz").alias("ingestion_timestamp"),
        F.lit(batch_id).alias("batch_id"),
        F.lit(ingestion_date).alias("ingestion_date"),
    )


def append_batch(df: DataFrame, lake: str, table: str) -> None:
    df.write.mode("append").partitionBy("ingestion_date").parquet(bronze_path(lake, table), compression=COMPRESSION)


def latest_partition_scan(spark: SparkSession, lake: str, table: str, batches: Sequence[str] | None = None) -> DataFrame:
    """Every batch of the greatest ``ingestion_date``; a table with no partition is an error.

    With ``batches``, only these count: what a stopped run left behind is not read.

    The greatest day is read from the partition folders Spark listed when it
    opened the table (no job runs), then used as a literal partition filter,
    so the scan reads only that day's folder.
    """
    path = bronze_path(lake, table)
    landed = spark.read.parquet(path)
    if batches is not None:
        landed = landed.where(F.col("batch_id").isin(list(batches)))
        newest = landed.agg(F.max("ingestion_date")).first()[0]
        if newest is None:
            raise FileNotFoundError(f"{path} has no complete batch")
        return landed.where(F.col("ingestion_date") == F.lit(newest))
    days = {m.group(1) for f in landed.inputFiles() if (m := _DAY_FOLDER.search(f))}
    if not days:
        raise FileNotFoundError(f"{path} has no ingestion_date partition")
    newest = date.fromisoformat(max(days))
    return landed.where(F.col("ingestion_date") == F.lit(newest))
