"""Records of delivered CSV files, with the physical line on which each one starts.

Spark's own CSV reader neither numbers physical lines nor rejects a broken
file as a whole, so the files are read as whole texts and taken apart here.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from martworks.schemas import TABLES

# The reader travels to the executors with its tasks, so a cluster needs no copy of this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Business columns by the name that deliveries give a table.
COLUMNS = {spec.raw_name.removeprefix("raw_"): spec.column_names for spec in TABLES.values()}

#: One field with what ends it. A field in quotes ends at the next quotation mark that isn't doubled.
FIELD = re.compile(r'(?:"((?:[^"]++|"")*+)("?))?((?:[^,\r\n]|\r(?!\n))*+)(,|\r?\n|\Z)')

RECORDS = pa.schema(
    {
        "table_name": pa.string(),
        "source_file_name": pa.string(),
        "source_line": pa.int64(),
        "fields": pa.list_(pa.string()),
        "error": pa.string(),
    }
)
RECORDS_SCHEMA = "table_name string, source_file_name string, source_line bigint, fields array<string>, error string"
#: Records that leave the reader at once.
CHUNK = 20_000


class UnreadableFile(ValueError):
    """A file of which nothing can be landed."""


def records(content: str) -> Iterator[tuple[int, list[str]]]:
    """The line and the fields of every record, the header included; an empty line has no fields."""
    at, line, start, fields = 0, 1, 1, []
    while at < len(content):
        found = FIELD.match(content, at)
        quoted, closed, plain, end = found.groups()
        if quoted is not None and not closed:
            raise UnreadableFile(f"line {start}: a quotation mark is never closed")
        fields.append(plain if quoted is None else quoted.replace('""', '"') + plain)
        line += content.count("\n", at, found.end())
        at = found.end()
        if end == "," and at < len(content):
            continue
        if end == ",":
            fields.append("")
        yield start, [] if len(fields) == 1 and found.end(3) == found.start() else fields
        start, fields = line, []


def table_records(table: str, content: str) -> Iterator[tuple[int, list[str | None]]]:
    """The line and the values of every record below the header, in the order of the table's columns."""
    columns = COLUMNS.get(table)
    if columns is None:
        raise UnreadableFile(f"there is no table {table}")
    rows = records(content.removeprefix("﻿"))
    _, header = next(rows, (1, []))
    if sorted(header) != sorted(columns):
        raise UnreadableFile(f"the header names {header}, not the columns of {table}")
    order = [header.index(c) for c in columns]
    for line, fields in rows:
        if len(fields) > len(columns):
            raise UnreadableFile(f"line {line}: {len(fields)} fields, {len(columns)} columns")
        if fields:
            yield line, [fields[i] or None if i < len(fields) else None for i in order]


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each file is read twice, so that a broken one lands nothing and no file's records are held at once."""
    for batch in batches:
        for row in batch.to_pylist():
            table, name, content = row["table_name"], row["source_file_name"], row["content"]
            rows, error = [], None
            try:
                for _ in table_records(table, content):
                    pass
            except UnreadableFile as broken:
                error = str(broken)
            if not error:
                for line, fields in table_records(table, content):
                    rows.append((table, name, line, fields, None))
                    if len(rows) == CHUNK:
                        yield _batch(rows)
                        rows = []
            yield _batch([*rows, (table, name, None, None, error)])


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), RECORDS)], schema=RECORDS)


def read_files(files: DataFrame) -> DataFrame:
    """The records of ``files`` (``table_name``, ``source_file_name``, ``content``), whose names don't repeat.

    Returns ``table_name``, ``source_file_name``, ``source_line`` and
    ``fields``, the texts in the order of the table's columns; an empty field
    is null. Each file also has one row without a line, whose ``error`` says
    why nothing of it was read, or is null.
    """
    return files.select("table_name", "source_file_name", "content").mapInArrow(_read, RECORDS_SCHEMA)
