"""Layer jobs: land raw tables in Bronze, build Silver and quarantine, build Gold.

Each job returns its log as a small DataFrame (one row per table or mart)
and writes it to the lake. Stages read only what the previous stage wrote,
so a full refresh can be restarted after a stop at any point: Bronze only
gains exact repeats, which Silver removes, and every Silver, quarantine,
report and Gold table is written as a new version and made current by one
commit at the end of its job (see ``martworks.sources.sinks``), so the final
contents equal those of one uninterrupted run.

Independent tables are processed concurrently from a small thread pool:
Spark schedules the jobs of different threads side by side, which keeps the
cluster busy while small tables run next to large ones.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from datetime import date, datetime

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from martworks.functions import pack_ids, unpack_ids
from martworks.operators.gold.marts import MARTS, in_report_order
from martworks.operators.quality import RULE_REPORT_SCHEMA, clock_literal, rule_report
from martworks.operators.silver import RULES
from martworks.plans.model import Marketplace, RawSilver, SilverSource, StoredSilver
from martworks.schemas import BRONZE_ROW_ORDER, LINEAGE, TABLES
from martworks.sources import bronze, sinks
from martworks.sources.raw import csv_scan, raw_path

INGESTION_LOG_SCHEMA = (
    "table_name string, source_file string, rows_ingested bigint, status string, "
    "error_message string, batch_id string, ingestion_timestamp timestamp_ntz"
)
SILVER_LOG_SCHEMA = "table_name string, bronze_rows bigint, silver_rows bigint, rejected_rows bigint, status string"
GOLD_LOG_SCHEMA = (
    "table_name string, rows_written bigint, status string, error_message string, execution_timestamp timestamp_ntz"
)

# Gold reads every Silver table except geolocation.
GOLD_INPUTS = tuple(name for name in TABLES if name != "geolocation")

SUCCESS, SKIPPED, FAILED = "SUCCESS", "SKIPPED", "FAILED"

# Tables processed at the same time within one job.
DEFAULT_PARALLELISM = 4


class JobFailed(RuntimeError):
    """Raised at the end of a job when at least one table failed."""


@dataclass(frozen=True)
class RunContext:
    """Where a run writes and how it is stamped."""

    lake: str
    clock: datetime
    ingestion_date: date
    run_id: str
    parallelism: int = DEFAULT_PARALLELISM
    bronze: str = ""

    @property
    def landing(self) -> str:
        """The folder that holds Bronze: the lake, unless the run has one of its own."""
        return self.bronze or self.lake

    def with_own_bronze(self) -> RunContext:
        """This run with a Bronze folder that holds nothing but its own batches."""
        return replace(self, bronze=f"{self.lake.rstrip('/')}/landings/run={self.run_id}")

    @classmethod
    def start(
        cls,
        lake: str,
        clock: datetime | None = None,
        ingestion_date: date | None = None,
        parallelism: int = DEFAULT_PARALLELISM,
    ) -> RunContext:
        clock = clock or datetime.now()
        day = ingestion_date or clock.date()
        return cls(lake, clock, day, f"{clock:%Y%m%dT%H%M%S%f}_{secrets.token_hex(3)}", parallelism)


def each(ctx: RunContext, names: Iterable, work: Callable) -> list:
    """Run ``work`` for every name, a few at a time, keeping the input order of results."""
    names = list(names)
    with ThreadPoolExecutor(max_workers=max(1, min(ctx.parallelism, len(names) or 1))) as pool:
        return list(pool.map(work, names))


def _error(exc: Exception) -> str:
    return f"{type(exc).__name__}: {exc}"


def ingestion_log_path(lake: str) -> str:
    return f"{lake.rstrip('/')}/logs/ingestion_log"


def log_landed(spark: SparkSession, lake: str, rows: list[tuple]) -> DataFrame:
    """Append rows to the lake's ingestion log and return them."""
    result = spark.createDataFrame(rows, INGESTION_LOG_SCHEMA)
    result.coalesce(1).write.mode("append").parquet(ingestion_log_path(lake))
    return result


def logged_sources(spark: SparkSession, lake: str, table: str) -> set[str]:
    """The sources of ``table`` that have been landed in full; none before the first log."""
    try:
        log = spark.read.schema(INGESTION_LOG_SCHEMA).parquet(ingestion_log_path(lake))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return set()
    return {r[0] for r in log.where((F.col("table_name") == table) & (F.col("status") == SUCCESS)).select("source_file").collect()}


def complete_batches(spark: SparkSession, lake: str) -> dict[str, list[str]]:
    """The batches of each table that the ingestion log records as landed in full."""
    log = spark.read.schema(INGESTION_LOG_SCHEMA).parquet(ingestion_log_path(lake))
    rows = log.where(F.col("status") == SUCCESS).groupBy("table_name").agg(F.collect_set("batch_id").alias("batches"))
    return {r["table_name"]: r["batches"] for r in rows.collect()}


def bronze_ingest(
    spark: SparkSession,
    raw_root: str,
    ctx: RunContext,
    tables: tuple[str, ...] = tuple(TABLES),
    fail_at_end: bool = True,
    source_format: str = "parquet",
) -> DataFrame:
    """Land every raw table under one batch and log each table's outcome.

    ``source_format`` is ``parquet`` (``raw_<table>.parquet`` datasets) or
    ``csv`` (a ``raw_<table>`` folder of headed CSV files). SUCCESS when
    written, SKIPPED when the table has no rows (nothing is written), FAILED
    when it cannot be read or written. The log rows are appended to the
    lake's persistent ingestion log.
    """
    batch_id = bronze.new_batch_id(ctx.ingestion_date)

    def read(name: str) -> tuple[str, DataFrame]:
        spec = TABLES[name]
        if source_format == "csv":
            source = f"{raw_root.rstrip('/')}/{spec.raw_name}"
            return source, csv_scan(spark, source, name)
        source = raw_path(raw_root, spec)
        return source, spark.read.parquet(source)

    def land(name: str) -> tuple:
        spec = TABLES[name]
        source = name
        try:
            source, landed = read(name)
            if landed.isEmpty():
                return (name, source, 0, SKIPPED, None, batch_id, ctx.clock)
            counted = Observation()
            stamped = bronze.add_audit_columns(landed, spec, ctx.clock, batch_id, ctx.ingestion_date)
            bronze.append_batch(stamped.observe(counted, F.count(F.lit(1)).alias("rows")), ctx.landing, name)
            return (name, source, int(counted.get["rows"]), SUCCESS, None, batch_id, ctx.clock)
        except Exception as exc:
            return (name, source, 0, FAILED, _error(exc), batch_id, ctx.clock)

    log = each(ctx, tables, land)
    result = log_landed(spark, ctx.lake, log)
    if fail_at_end and any(row[3] == FAILED for row in log):
        raise JobFailed(f"bronze ingestion failed for {[r[0] for r in log if r[3] == FAILED]}")
    return result


def silver_build(
    spark: SparkSession,
    ctx: RunContext,
    tables: tuple[str, ...] = tuple(TABLES),
    fail_at_end: bool = True,
) -> DataFrame:
    """Clean the newest Bronze day of every table into Silver, quarantine and the quality report.

    Rows of several batches are ordered by landing time, batch, then file
    order. Each table's tagged frame is persisted once and feeds the Silver
    write, the quarantine write and the rule counts. A failed table does not
    stop the others; the versions of the tables that succeeded are committed
    together at the end. Only batches that the ingestion log records as
    complete are read, so a landing that stopped halfway changes nothing.
    """
    batches = complete_batches(spark, ctx.lake)
    errors: dict[str, str] = {}

    def build(name: str):
        spec = TABLES[name]
        tagged = None
        try:
            landed = bronze.latest_partition_scan(spark, ctx.landing, name, batches.get(name, []))
            bronze_rows = landed.count()
            source = RawSilver(lambda _: pack_ids(landed), order_by=BRONZE_ROW_ORDER)
            tagged = source.tagged(name).persist(StorageLevel.MEMORY_AND_DISK)
            clean = tagged.where(F.col("dq_rule_id").isNull()).select(*spec.column_names, *LINEAGE)
            rejected = tagged.where(F.col("dq_rule_id").isNotNull()).select(
                *spec.column_names,
                "dq_failure_reason",
                "dq_rule_id",
                clock_literal(ctx.clock).alias("rejection_timestamp"),
            )
            silver = sinks.write_version(unpack_ids(clean), ctx.lake, "silver", name, ctx.run_id)
            quarantine = sinks.write_version(unpack_ids(rejected), ctx.lake, "rejected", name, ctx.run_id)
            report = rule_report(tagged, name, RULES[name], ctx.clock).collect()
            row = (name, bronze_rows, silver.rows, quarantine.rows, SUCCESS)
            return row, [silver, quarantine], report
        except Exception as exc:
            errors[name] = _error(exc)
            return (name, 0, 0, 0, FAILED), [], []
        finally:
            if tagged is not None:
                tagged.unpersist()

    results = each(ctx, tables, build)
    versions = [v for _, vs, _ in results for v in vs]
    report_rows = [r for _, _, rows in results for r in rows]
    if report_rows:
        report = spark.createDataFrame(report_rows, RULE_REPORT_SCHEMA)
        versions.append(sinks.write_version(report, ctx.lake, "report", "dq_report", ctx.run_id))
    sinks.commit(spark, ctx.lake, versions)
    log = [row for row, _, _ in results]
    result = spark.createDataFrame(log, SILVER_LOG_SCHEMA)
    if fail_at_end and any(row[4] == FAILED for row in log):
        raise JobFailed(f"silver build failed: {errors}")
    return result


def with_stored_base(silver: SilverSource, write: Callable[[DataFrame, str], DataFrame]) -> Marketplace:
    """The model over base tables that ``write`` stores and reads back: the order grain first, as the item grain is built on it."""
    orders = write(Marketplace(silver).orders, "orders")
    return Marketplace(silver, orders, write(Marketplace(silver, orders).items, "order_items"))


def gold_build(spark: SparkSession, ctx: RunContext, fail_at_end: bool = True) -> DataFrame:
    """Build the nine marts from the current Silver tables, publish them and register views.

    The order-grain and item-grain base tables are written once and read
    back, so the item grain and the nine marts share them and their lineage
    is cut there.
    """
    silver_paths = sinks.current_paths(spark, ctx.lake, "silver")
    missing = [name for name in GOLD_INPUTS if name not in silver_paths]
    if missing:
        raise FileNotFoundError(f"Silver tables {missing} are missing from {ctx.lake}")
    base: list[sinks.Published] = []

    def write_base(df: DataFrame, name: str) -> DataFrame:
        base.append(sinks.write_version(unpack_ids(df), ctx.lake, "gold_base", name, ctx.run_id))
        return pack_ids(spark.read.schema(df.schema).parquet(base[-1].path))

    model = with_stored_base(StoredSilver(lambda name: pack_ids(spark.read.parquet(silver_paths[name]))), write_base)

    def build(name: str):
        try:
            mart = in_report_order(name, unpack_ids(model.mart(name)))
            version = sinks.write_version(mart, ctx.lake, "gold", name, ctx.run_id)
            return (name, version.rows, SUCCESS, None, ctx.clock), version
        except Exception as exc:
            return (name, 0, FAILED, _error(exc), ctx.clock), None

    results = each(ctx, MARTS, build)
    log = [row for row, _ in results]
    result = spark.createDataFrame(log, GOLD_LOG_SCHEMA)
    versions = [*base, *(v for _, v in results if v is not None)]
    versions.append(sinks.write_version(result, ctx.lake, "logs", "gold_log", ctx.run_id))
    sinks.commit(spark, ctx.lake, versions)
    sinks.register_views(spark, ctx.lake, "gold", [r[0] for r in log if r[2] == SUCCESS])
    if fail_at_end and any(row[2] == FAILED for row in log):
        raise JobFailed(f"gold build failed: { {r[0]: r[3] for r in log if r[2] == FAILED} }")
    return result


def full_refresh(
    spark: SparkSession,
    raw_root: str,
    lake: str,
    ingestion_date: date | None = None,
    clock: datetime | None = None,
    ctx: RunContext | None = None,
) -> DataFrame:
    """Raw to Bronze to Silver to Gold with one ingestion date; returns the Gold log.

    Each stage starts only after the previous one has written its output.
    """
    ctx = ctx or RunContext.start(lake, clock, ingestion_date)
    bronze_ingest(spark, raw_root, ctx)
    silver_build(spark, ctx)
    return gold_build(spark, ctx)
