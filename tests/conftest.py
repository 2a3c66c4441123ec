"""Shared fixtures: one local Spark session and the test-data folder.

TEST_DATA_DIR names the folder that holds sf0.001, sf0.01 and sf0.1.
"""

from __future__ import annotations

import os
import tempfile
from itertools import count

import pytest
from pyspark.sql import DataFrame, SparkSession

from martworks.schemas import TABLES


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .appName("martworks-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="martworks-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


_lines = count(2)


def landed(spark: SparkSession, table: str, rows: list[dict], file_name: str | None = None) -> DataFrame:
    """A landed frame of ``table``: given business values as text, others null, lineage in row order."""
    spec = TABLES[table]
    name = file_name or f"{table}_000_0000.csv"
    data = []
    for row in rows:
        values = [None if row.get(c) is None else str(row.get(c)) for c in spec.column_names]
        data.append((*values, row.get("source_file_name", name), row.get("source_line", next(_lines))))
    return spark.createDataFrame(data, spec.raw_schema)
