"""Incremental Bronze landing with Structured Streaming.

Raw files keep arriving in a landing folder. ``land_new_files`` starts a
file-source stream over that folder with the table's landing schema,
stamps each micro-batch with its own ``batch_id`` and the ingestion day,
and appends it to the same Bronze folder the batch job writes. The stream's
checkpoint records which files were taken, and each micro-batch enters the
ingestion log once it is complete, so:

* a file counts exactly once, however often the landing is started: after a
  stop between the append and the checkpoint the micro-batch is not taken
  again, and one that was appended only in part is in no log and not read;
* a landing stopped part-way resumes from its checkpoint;
* ``availableNow`` takes everything present now and stops, which suits a
  scheduled refresh; ``processing_time`` keeps the stream running.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martworks.plans import jobs
from martworks.schemas import TABLES
from martworks.sources import bronze


def land_new_files(
    spark: SparkSession,
    landing_dir: str,
    lake: str,
    table: str,
    file_format: str = "parquet",
    ingestion_date: date | None = None,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Append every not-yet-landed file of ``table`` under ``landing_dir`` to Bronze."""
    spec = TABLES[table]
    reader = spark.readStream.schema(spec.raw_schema).format(file_format)
    if file_format == "csv":
        reader = reader.option("header", "true").option("multiLine", "true").option("escape", '"')
    stream = reader.load(landing_dir)

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        source = f"{landing_dir.rstrip('/')}#{epoch_id}"
        if source in jobs.logged_sources(spark, lake, table):
            return
        clock = datetime.now()
        day = ingestion_date or clock.date()
        batch_id, counted = bronze.new_batch_id(day), Observation()
        stamped = bronze.add_audit_columns(batch, spec, clock, batch_id, day)
        bronze.append_batch(stamped.observe(counted, F.count(F.lit(1)).alias("rows")), lake, table)
        rows = int(counted.get["rows"])
        jobs.log_landed(spark, lake, [(table, source, rows, jobs.SUCCESS, None, batch_id, clock)])

    writer = stream.writeStream.foreachBatch(write_batch).option(
        "checkpointLocation", f"{lake.rstrip('/')}/_streams/bronze_{table}"
    )
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.queryName(f"bronze_landing_{table}").start()
