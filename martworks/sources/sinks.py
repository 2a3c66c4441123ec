"""Writing lake tables: verified, versioned publishes and named views.

A job never deletes or overwrites files in place. Each publish writes the
table to a new folder ``<lake>/<layer>/<table>/run=<run_id>``, checks the
row count it read back against the count observed while writing, and only
then appends one row to the lake's commit log. Readers resolve a table to
its newest committed run. This gives "overwrite" semantics that survive a
stop at any point: a run that dies before committing leaves the previous
version current, and rerunning simply commits a newer one.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

COMMIT_SCHEMA = "layer string, table_name string, run_id string, path string, row_count bigint, committed_at timestamp_ntz"

#: Codec of the lake's tables. Ids are most of their bytes, and only a codec that also codes single characters shortens these.
COMPRESSION = "zstd"


@dataclass(frozen=True)
class Published:
    layer: str
    table: str
    run_id: str
    path: str
    rows: int


class WriteCheckFailed(RuntimeError):
    """The rows read back differ from the rows written."""


def _commit_log(lake: str) -> str:
    return f"{lake.rstrip('/')}/_commits"


def table_path(lake: str, layer: str, table: str, run_id: str) -> str:
    return f"{lake.rstrip('/')}/{layer}/{table}/run={run_id}"


def verified_parquet_write(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> int:
    """Write ``df`` to a new Parquet folder and return the verified row count.

    The count is observed on the write itself and compared with a count of
    the files read back (a count that reads no columns).
    """
    observed = Observation()
    counted = df.observe(observed, F.count(F.lit(1)).alias("rows"))
    counted.write.partitionBy(*partition_by).mode("errorifexists").parquet(path, compression=COMPRESSION)
    written = int(observed.get["rows"])
    read_back = df.sparkSession.read.schema(df.schema).parquet(path).count()
    if read_back != written:
        raise WriteCheckFailed(f"{path}: wrote {written} rows, read back {read_back}")
    return read_back


def write_version(
    df: DataFrame, lake: str, layer: str, table: str, run_id: str, partition_by: Sequence[str] = ()
) -> Published:
    """Write a new, not yet current, version of ``layer/table`` and verify its row count."""
    path = table_path(lake, layer, table, run_id)
    return Published(layer, table, run_id, path, verified_parquet_write(df, path, partition_by))


def commit(spark: SparkSession, lake: str, versions: list[Published]) -> None:
    """Make the given versions current with one append to the commit log. The latest commit counts, whenever its run began."""
    if not versions:
        return
    now = datetime.now()
    rows = [(v.layer, v.table, v.run_id, v.path, v.rows, now) for v in versions]
    spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(_commit_log(lake))


def publish(df: DataFrame, lake: str, layer: str, table: str, run_id: str) -> Published:
    """Write a new version of ``layer/table`` and make it current."""
    version = write_version(df, lake, layer, table, run_id)
    commit(df.sparkSession, lake, [version])
    return version


def current_paths(spark: SparkSession, lake: str, layer: str) -> dict[str, str]:
    """Folder of the newest committed version of every table of ``layer``, from one read of the log."""
    try:
        commits = spark.read.schema(COMMIT_SCHEMA).parquet(_commit_log(lake))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    newest = Window.partitionBy("table_name").orderBy(F.desc("committed_at"), F.desc("run_id"))
    rows = (
        commits.where(F.col("layer") == layer)
        .withColumn("_rank", F.row_number().over(newest))
        .where(F.col("_rank") == 1)
        .select("table_name", "path")
        .collect()
    )
    return {r["table_name"]: r["path"] for r in rows}


def current_path(spark: SparkSession, lake: str, layer: str, table: str) -> str | None:
    """Folder of the newest committed version of ``layer/table``, or None."""
    return current_paths(spark, lake, layer).get(table)


def read_current(spark: SparkSession, lake: str, layer: str, table: str) -> DataFrame:
    path = current_path(spark, lake, layer, table)
    if path is None:
        raise FileNotFoundError(f"no committed version of {layer}/{table} in {lake}")
    return spark.read.parquet(path)


def register_views(spark: SparkSession, lake: str, layer: str, tables) -> None:
    """Expose each table's current version as a temporary view of the same name."""
    paths = current_paths(spark, lake, layer)
    for name in tables:
        spark.read.parquet(paths[name]).createOrReplaceTempView(name)
