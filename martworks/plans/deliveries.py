"""Landing of delivered CSV files in Bronze, each file once however often it arrives."""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martworks.plans import jobs
from martworks.schemas import TABLES
from martworks.sources import bronze, csv_records, sinks

FILES_SCHEMA = "source_file_name string, table_name string, content string"


def file_log(spark: SparkSession, lake: str) -> DataFrame:
    """The rows of the ingestion log, one per file that was landed, skipped or found unreadable; empty before the first."""
    try:
        return spark.read.schema(jobs.INGESTION_LOG_SCHEMA).parquet(jobs.ingestion_log_path(lake))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], jobs.INGESTION_LOG_SCHEMA)


def land_files(spark: SparkSession, files: DataFrame, ctx: jobs.RunContext) -> None:
    """Append the records of all ``files`` that the ingestion log doesn't name yet to Bronze, then log each file.

    ``files`` have ``table_name``, ``source_file_name`` and ``content``. An
    unreadable file lands nothing and is logged as FAILED with its error, one
    without records as SKIPPED; neither stops the others. The log comes
    last: what a stopped run left in Bronze is in a batch that no log names,
    and is never read.
    """
    batch_id = bronze.new_batch_id(ctx.ingestion_date)
    known = file_log(spark, ctx.lake).select(F.col("source_file").alias("source_file_name"))
    new = files.join(known, "source_file_name", "left_anti").dropDuplicates(["source_file_name"])
    staged = sinks.table_path(ctx.lake, "csv_records", "all", ctx.run_id)
    csv_records.read_files(new).write.partitionBy("table_name").parquet(staged)
    read = spark.read.schema(csv_records.RECORDS_SCHEMA).parquet(staged)

    outcomes = read.groupBy("table_name", F.col("source_file_name").alias("source_file")).agg(
        F.count("source_line").alias("rows_ingested"), F.max("error").alias("error_message")
    )
    status = F.when(F.isnotnull("error_message"), jobs.FAILED).when(F.col("rows_ingested") == 0, jobs.SKIPPED)
    found = {r[0] for r in read.where("source_line IS NOT NULL").select("table_name").distinct().collect()}

    def append(name: str) -> None:
        spec = TABLES[name]
        rows = read.where((F.col("table_name") == spec.raw_name.removeprefix("raw_")) & F.isnotnull("source_line"))
        columns = [F.col("fields")[i].alias(c) for i, c in enumerate(spec.column_names)]
        stamped = bronze.add_audit_columns(
            rows.select(*columns, "source_file_name", "source_line"), spec, ctx.clock, batch_id, ctx.ingestion_date
        )
        bronze.append_batch(stamped, ctx.lake, name)

    jobs.each(ctx, [name for name, spec in TABLES.items() if spec.raw_name.removeprefix("raw_") in found], append)
    stamps = {
        "status": F.coalesce(status, F.lit(jobs.SUCCESS)),
        "batch_id": F.lit(batch_id),
        "ingestion_timestamp": jobs.clock_literal(ctx.clock),
    }
    log = spark.createDataFrame([], jobs.INGESTION_LOG_SCHEMA)
    outcomes.withColumns(stamps).select(*log.columns).write.mode("append").parquet(jobs.ingestion_log_path(ctx.lake))


def landed_records(spark: SparkSession, lake: str) -> DataFrame:
    """Every record in Bronze that a logged batch brought: table, file, line and the texts of its fields."""
    log = file_log(spark, lake).where(F.col("status") == jobs.SUCCESS)
    found = {r[0] for r in log.select("table_name").distinct().collect()}
    batches = log.select("batch_id").distinct()

    def read(name: str, delivered: str) -> DataFrame:
        rows = spark.read.parquet(bronze.bronze_path(lake, name)).join(batches, "batch_id", "left_semi")
        fields = F.array(*TABLES[name].column_names).alias("fields")
        return rows.select(F.lit(delivered).alias("table_name"), "source_file_name", "source_line", fields)

    names = {name: spec.raw_name.removeprefix("raw_") for name, spec in TABLES.items()}
    none = spark.createDataFrame([], csv_records.RECORDS_SCHEMA).drop("error")
    return reduce(DataFrame.union, [read(name, delivered) for name, delivered in names.items() if delivered in found], none)


def landed_files(spark: SparkSession, lake: str) -> DataFrame:
    """Every logged file with its table, its records as counted in Bronze and its status."""
    counts = landed_records(spark, lake).groupBy(F.col("source_file_name").alias("source_file")).count()
    return file_log(spark, lake).join(counts, "source_file", "left").select(
        "table_name",
        F.col("source_file").alias("source_file_name"),
        F.coalesce("count", F.lit(0)).alias("rows_ingested"),
        "status",
    )


def follow_deliveries(spark: SparkSession, folder: str, lake: str, files_per_batch: int = 100) -> StreamingQuery:
    """Land what has arrived in ``folder`` since the last run, then stop.

    ``folder`` holds Parquet files with delivered CSV files as rows. The
    stream's checkpoint in the lake knows which Parquet files were taken, and
    the ingestion log which CSV files. So a run that was stopped anywhere,
    also between writing records and noting progress, is made good by the
    next one.
    """
    stream = spark.readStream.schema(FILES_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(folder)
    return (
        stream.writeStream.foreachBatch(lambda batch, _: land_files(batch.sparkSession, batch, jobs.RunContext.start(lake)))
        .option("checkpointLocation", f"{lake.rstrip('/')}/_streams/deliveries")
        .trigger(availableNow=True)
        .start()
    )
