"""Intermediate tables in storage that every executor can reach."""

from __future__ import annotations

import secrets
import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks.session import checkpoint_dir


def scratch_folder(spark: SparkSession) -> str:
    """A new folder name under the session's checkpoint directory.

    Only a local session without a checkpoint directory gets a temporary
    folder of this machine; on a cluster the setting is required.
    """
    base = checkpoint_dir(spark)
    if not base:
        if not spark.sparkContext.master.startswith("local["):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        base = tempfile.mkdtemp(prefix="martworks-scratch-")
        spark.sparkContext.setCheckpointDir(base)
    return f"{base.rstrip('/')}/llm-{secrets.token_hex(8)}"


def written(df: DataFrame) -> DataFrame:
    """``df`` written once to shared storage and read back.

    What is read later never depends on files that only one executor holds,
    and no later step computes ``df`` again.
    """
    path = scratch_folder(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame) -> tuple[DataFrame, str]:
    """``df`` with one more column that holds a different number for every row, also for equal rows, and its name.

    Whole ``doc_id``s that are neither null nor repeated are the numbers
    themselves. Others need a copy of ``df`` in storage, so that rows keep
    their numbers however often they are read.
    """
    name = "row"
    while name in (c.lower() for c in df.columns):
        name = f"_{name}"
    if df.schema["doc_id"].dataType.typeName() in ("integer", "long"):
        found = df.groupBy("doc_id").count().where("doc_id IS NULL OR count > 1")
        if found.isEmpty():
            return df.withColumn(name, F.col("doc_id").cast("long")), name
    return written(df.withColumn(name, F.monotonically_increasing_id())), name
