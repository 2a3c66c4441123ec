"""Landing of delivered CSV files. All files are made up, some broken on purpose."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.errors import StreamingQueryException

from martworks.plans import deliveries, jobs
from martworks.sources.csv_records import UnreadableFile, records, table_records

HEAD = "seller_id,seller_zip_code_prefix,seller_city,seller_state"


def test_records_know_their_lines():
    text = 'a,"b ""x"""\r\n"1\r\n2",\n\n""\n x ,"y"\rz,\n"",""\nlast'
    assert list(records(text)) == [
        (1, ["a", 'b "x"']), (2, ["1\r\n2", ""]), (4, []), (5, [""]), (6, [" x ", "y\rz", ""]), (7, ["", ""]), (8, ["last"]),
    ]
    assert list(records("")) == [] and list(records("a,")) == [(1, ["a", ""])]
    assert list(records('"' + '""' * 300_000 + '"')) == [(1, ['"' * 300_000])]
    with pytest.raises(UnreadableFile):
        list(records('a\n"b""'))


def test_columns_go_by_the_header():
    text = "﻿seller_state,seller_id,seller_city,seller_zip_code_prefix\nSP,s1, NA ,01\n\nRJ,s2\n"
    assert list(table_records("sellers", text)) == [(2, ["s1", "01", " NA ", "SP"]), (4, ["s2", None, None, "RJ"])]
    for table, broken in [
        ("sellers", f"{HEAD}\n1,2,3,4,5"), ("sellers", "seller_id\n1"), ("sellers", f"{HEAD},seller_id\n"), ("sellers", ""), ("nothing", HEAD),
    ]:
        with pytest.raises(UnreadableFile):
            list(table_records(table, broken))


FILES = [
    ("s1.csv", "sellers", f'{HEAD}\ns1,"1\n2",x,SP\ns2,,,'), ("s1.csv", "sellers", f'{HEAD}\ns1,"1\n2",x,SP\ns2,,,'),
    ("s2.csv", "sellers", f"{HEAD}\r\n"), ("s3.csv", "sellers", f'{HEAD}\ns3,"open'), ("s4.csv", "sellers", f"{HEAD}\ns4,1,y,RJ\n"),
    ("g.csv", "geolocation", "geolocation_zip_code_prefix,geolocation_lat,geolocation_lng,geolocation_city,geolocation_state\n1,2,3,4,5\n"),
    ("u.csv", "unknown", "a\n1\n"),
]
OUTCOMES = {
    ("sellers", "s1.csv", 2, "SUCCESS"), ("sellers", "s2.csv", 0, "SKIPPED"), ("sellers", "s3.csv", 0, "FAILED"),
    ("sellers", "s4.csv", 1, "SUCCESS"), ("geolocation", "g.csv", 1, "SUCCESS"), ("unknown", "u.csv", 0, "FAILED"),
}


def test_files_land_once(spark):
    lake = tempfile.mkdtemp(prefix="martworks-lake-")
    files = spark.createDataFrame(FILES, deliveries.FILES_SCHEMA)
    for some in (files.limit(0), files.where("table_name <> 'geolocation'"), files):
        deliveries.land_files(spark, some, jobs.RunContext.start(lake))
    assert sorted(map(tuple, deliveries.landed_records(spark, lake).collect())) == [
        ("geolocation", "g.csv", 2, ["1", "2", "3", "4", "5"]), ("sellers", "s1.csv", 2, ["s1", "1\n2", "x", "SP"]),
        ("sellers", "s1.csv", 4, ["s2", None, None, None]), ("sellers", "s4.csv", 2, ["s4", "1", "y", "RJ"]),
    ]
    found = deliveries.landed_files(spark, lake).collect()
    assert set(map(tuple, found)) == OUTCOMES and len(found) == len(OUTCOMES)


def test_stream_resumes_after_a_stop_before_the_log(spark, monkeypatch):
    lake = tempfile.mkdtemp(prefix="martworks-lake-")
    for i, row in enumerate(FILES):
        spark.createDataFrame([row], deliveries.FILES_SCHEMA).coalesce(1).write.parquet(f"{lake}/arrivals/part={i}")
    with monkeypatch.context() as stopped:
        stopped.setattr(jobs, "clock_literal", lambda _: 1 / 0)
        with pytest.raises(StreamingQueryException):
            deliveries.follow_deliveries(spark, f"{lake}/arrivals/*", lake, 3).awaitTermination()
    for _ in range(2):
        deliveries.follow_deliveries(spark, f"{lake}/arrivals/*", lake, 3).awaitTermination()
    # Bronze still holds the records of the stopped run, but no log names their batch.
    assert spark.read.parquet(f"{lake}/bronze/sellers").count() == 5
    found = deliveries.landed_files(spark, lake).collect()
    assert set(map(tuple, found)) == OUTCOMES and len(found) == len(OUTCOMES)
