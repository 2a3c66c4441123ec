"""Refreshes from batches of files give the same tables as a full rebuild."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from martworks.operators.gold.marts import MARTS
from martworks.plans import incremental, jobs
from martworks.plans.model import Marketplace, RawSilver
from martworks.schemas import TABLES
from martworks.sources import sinks
from martworks.sources.raw import read_raw


def rows(df, columns=None):
    """Sorted rows; means of means may differ in the last digits, since their order of summing isn't fixed."""
    shown = lambda v: f"{v:.9g}" if isinstance(v, float) else repr(v)
    return sorted(tuple(shown(v) for v in r) for r in df.select(*(columns or df.columns)).collect())


def assert_equals_rebuild(spark, lake, landed):
    source = RawSilver(landed)
    for name, spec in TABLES.items():
        assert rows(sinks.read_current(spark, lake, "silver", name), spec.column_names) == rows(source.public(name)), name
        columns = [*spec.column_names, "dq_failure_reason", "dq_rule_id"]
        assert rows(sinks.read_current(spark, lake, "rejected", name), columns) == rows(source.rejected(name), columns), name
    model = Marketplace(source)
    for name in MARTS:
        mart = model.mart(name)
        assert rows(sinks.read_current(spark, lake, "gold", name), mart.columns) == rows(mart), name


def test_batches_in_any_order_equal_a_full_rebuild(spark, data_dir, monkeypatch):
    landed = {name: read_raw(spark, f"{data_dir}/sf0.001", name).cache() for name in TABLES}
    lake = tempfile.mkdtemp(prefix="martworks-lake-")
    part = F.pmod(F.hash("source_file_name"), F.lit(8))

    def take(some):
        incremental.refresh(spark, lambda name: landed[name].where(some), jobs.RunContext.start(lake))

    take(part >= 4)
    commits = spark.read.parquet(f"{lake}/_commits").count()
    take(part >= 4)
    assert spark.read.parquet(f"{lake}/_commits").count() == commits
    # The run stops when everything is landed and cleaned; the next one must take its files in, each once.
    with monkeypatch.context() as stopped:
        stopped.setattr(incremental, "_rebuild_gold", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            take(part == 1)
    take((part == 1) | (part == 0))
    take(part < 4)
    assert_equals_rebuild(spark, lake, landed.get)
    for name, raw in landed.items():
        assert spark.read.parquet(f"{lake}/bronze/{name}").count() == raw.count()


def test_late_file_replaces_the_first_row_of_an_order(spark):
    empty = {name: spark.createDataFrame([], spec.raw_schema) for name, spec in TABLES.items()}
    lake = tempfile.mkdtemp(prefix="martworks-lake-")

    def order(file, status, day):
        values = {"order_id": "o1", "customer_id": "c1", "order_status": status, "order_purchase_timestamp": f"{day} 10:00:00"}
        row = [values.get(c) for c in TABLES["orders"].column_names]
        return spark.createDataFrame([(*row, file, 2)], TABLES["orders"].raw_schema)

    late, early = order("orders_1.csv", "shipped", "2018-01-31"), order("orders_2.csv", "delivered", "2018-02-01")
    for batch in (early, late):
        clock = datetime(2026, 5, 5)
        incremental.refresh(spark, lambda name: batch if name == "orders" else empty[name], jobs.RunContext.start(lake, clock))
    assert sinks.read_current(spark, lake, "silver", "orders").select("order_status").collect() == [("shipped",)]
    daily = sinks.read_current(spark, lake, "gold", "daily_sales").select(F.col("order_purchase_date").cast("string"), "total_orders")
    assert daily.collect() == [("2018-01-31", 1)]


def test_gold_is_built_anew_only_when_a_batch_changes_many_orders(spark):
    empty = {name: spark.createDataFrame([], spec.raw_schema) for name, spec in TABLES.items()}
    lake = tempfile.mkdtemp(prefix="martworks-lake-")

    def take(file, day, ids):
        values = {"customer_id": "c1", "order_status": "shipped", "order_purchase_timestamp": f"{day} 10:00:00"}
        rows = [(*[{**values, "order_id": i}.get(c) for c in TABLES["orders"].column_names], file, 2) for i in ids]
        batch = spark.createDataFrame(rows, TABLES["orders"].raw_schema)
        incremental.refresh(spark, lambda name: batch if name == "orders" else empty[name], jobs.RunContext.start(lake))
        daily = sinks.read_current(spark, lake, "gold", "daily_sales").select(F.col("order_purchase_date").cast("string"), "total_orders")
        picked = os.listdir(f"{lake}/touched/orders") if os.path.exists(f"{lake}/touched") else []
        return sorted(map(tuple, daily.collect())), len(picked)

    orders = [f"{i:032x}" for i in range(4)]
    assert take("orders_3.csv", "2018-02-03", orders) == ([("2018-02-03", 4)], 0)
    assert take("orders_2.csv", "2018-02-02", orders[:1]) == ([("2018-02-02", 1), ("2018-02-03", 3)], 1)
    assert take("orders_1.csv", "2018-02-01", orders[1:]) == ([("2018-02-01", 3), ("2018-02-02", 1)], 1)
