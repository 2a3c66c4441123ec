"""Readers for landed marketplace files.

Raw tables arrive either as Parquet (one dataset per table, business
columns as text) or as headed CSV files. Both are read with every business
column as text, so nothing is lost to type inference (a ZIP ``01234`` stays
``01234``) and the Silver cleaners decide what each value means.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martworks.schemas import LINEAGE, TABLES, TableSpec


def raw_path(root: str, spec: TableSpec) -> str:
    return f"{root.rstrip('/')}/{spec.raw_name}.parquet"


def read_raw(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The landed rows of one table (business columns as text, plus lineage).

    The landing schema is declared rather than inferred, so no file footer is
    read to plan the scan and a column missing from a file reads as null.
    """
    spec = TABLES[table]
    return spark.read.schema(spec.raw_schema).parquet(raw_path(root, spec))


def parquet_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read one Parquet table; a missing path is an error."""
    return spark.read.parquet(path)


def multi_file_scan(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Append several Parquet files by column name; an empty list is an error."""
    if not paths:
        raise ValueError("multi_file_scan needs at least one path")
    return spark.read.option("mergeSchema", "true").parquet(*paths)


def csv_scan(spark: SparkSession, path: str, table: str, multiline: bool = True) -> DataFrame:
    """Read headed CSV landing files of ``table`` with every business column as text.

    Quoted fields may hold doubled quotes and line breaks. Lineage is taken
    from the file itself: ``source_file_name`` is the file's name and
    ``source_line`` the record's position in its file, counting the header as
    line 1. A multi-line file cannot be split between tasks, so line numbers
    are exact; set ``multiline=False`` for large single-line files, which are
    then split and numbered from the start of each split.
    """
    spec = TABLES[table]
    schema = ", ".join(f"`{c}` string" for c in spec.column_names)
    df = (
        spark.read.schema(schema)
        .option("header", "true")
        .option("multiLine", str(multiline).lower())
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    file_name = F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+)$", 1)
    ordinal = F.monotonically_increasing_id()
    df = df.withColumns({"source_file_name": file_name, "_ordinal": ordinal})
    return df.withColumn(
        "source_line",
        (F.col("_ordinal") - F.min("_ordinal").over(Window.partitionBy("source_file_name")) + 2).cast("bigint"),
    ).select(*spec.column_names, *LINEAGE)

