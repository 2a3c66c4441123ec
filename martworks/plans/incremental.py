"""Bring the lake up to date from newly arrived files, without cleaning old ones again.

A refresh lands the files it hasn't seen in Bronze and cleans only these. Of
each key, the row that comes first in file order stays, whichever batch
brought it, so a late file can replace a row. What changed decides what is
recomputed: the orders whose own or related rows changed, and the groups of
each mart in which such an order is or was. Everything else is carried over.
So the tables always equal a full rebuild from all files, however these are
divided and in whatever order they come.

All tables of a refresh become current with one commit. After a stop, the
next refresh first takes in what was landed in full but not committed;
rows that a stop cut off are in no log and are never read.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks.functions import pack_ids, unpack_ids
from martworks.operators.gold.marts import MARTS, in_report_order
from martworks.operators.quality import clock_literal
from martworks.operators.silver.cleaners import CLEANERS, ROW_KEY, with_row_key
from martworks.plans import jobs
from martworks.plans.model import Marketplace, StoredSilver
from martworks.schemas import LINEAGE, TABLES, TableSpec
from martworks.sources import bronze, sinks

TAGS = ("dq_failure_reason", "dq_rule_id")

#: The base table of each mart, and the columns by which its groups are found again. The other two marts have few
#: groups, which nearly every batch touches, and are built anew.
MART_GROUPS = {
    "daily_sales": ("orders", ["order_purchase_date"]),
    "monthly_revenue": ("orders", ["order_purchase_month"]),
    "customer_lifetime_value": ("orders", ["customer_unique_id"]),
    "delivery_delay_analysis": ("orders", ["customer_state"]),
    "regional_sales": ("orders", ["customer_state", "customer_city"]),
    "product_performance": ("items", ["product_id"]),
    "seller_performance": ("items", ["seller_id"]),
}

#: From this share of changed orders on, Gold is built anew. Each order also has rows in four other tables, so a batch
#: that large touches nearly all of them, and picking them out would cost more than it saves.
MOST_ORDERS = 0.4


def _matching(df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Rows of ``df`` that have (``left_semi``) or lack (``left_anti``) a row in ``keys``; nulls equal nulls."""
    other = keys.toDF(*[f"_{c}" for c in keys.columns])
    return df.join(other, reduce(lambda a, b: a & b, [df[c].eqNullSafe(other[f"_{c}"]) for c in keys.columns]), how)


class _Lake:
    """The current tables of a lake at the start of a refresh, and the versions it has written since.

    Ids are packed between a read and a write.
    """

    def __init__(self, spark: SparkSession, ctx: jobs.RunContext) -> None:
        self.spark, self.ctx = spark, ctx
        layers = ("files", "silver", "rejected", "gold_base", "gold")
        self.paths = {layer: sinks.current_paths(spark, ctx.lake, layer) for layer in layers}
        self.versions: list[sinks.Published] = []

    def read(self, layer: str, table: str) -> DataFrame | None:
        path = self.paths[layer].get(table)
        return path and pack_ids(self.spark.read.parquet(path))

    def write(self, df: DataFrame, layer: str, table: str) -> DataFrame:
        version = sinks.write_version(unpack_ids(df), self.ctx.lake, layer, table, self.ctx.run_id)
        self.versions.append(version)
        return pack_ids(self.spark.read.schema(df.schema).parquet(version.path))

    def rows(self, layer: str, table: str) -> int:
        """Rows that this refresh has written of a table."""
        return sum(v.rows for v in self.versions if (v.layer, v.table) == (layer, table))


def _uncommitted(lake: _Lake) -> dict[str, list[str]]:
    """Batches of each table that a stopped refresh landed in full but did not take in."""
    try:
        log = lake.spark.read.schema(jobs.INGESTION_LOG_SCHEMA).parquet(jobs.ingestion_log_path(lake.ctx.lake))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    taken = [files.select("batch_id") for name in TABLES if (files := lake.read("files", name))]
    landed = log.where(F.col("status") == jobs.SUCCESS).select("table_name", "batch_id")
    left = landed.join(reduce(DataFrame.union, taken), "batch_id", "left_anti") if taken else landed
    return {r[0]: r[1] for r in left.groupBy("table_name").agg(F.collect_set("batch_id")).collect()}


def _batches(lake: _Lake, spec: TableSpec, batch_ids: Sequence[str]) -> DataFrame:
    """The Bronze rows of some batches, read from the folders of their days."""
    columns = [f"{c} string" for c in spec.column_names] + ["source_file_name string", "source_line bigint"]
    audit = ["ingestion_timestamp timestamp_ntz", "batch_id string", "ingestion_date date"]
    landed = lake.spark.read.schema(", ".join(columns + audit)).parquet(bronze.bronze_path(lake.ctx.lake, spec.name))
    days = sorted({datetime.strptime(i.split("_")[1], "%Y%m%d").date() for i in batch_ids})
    return landed.where(F.col("ingestion_date").isin(days) & F.col("batch_id").isin(list(batch_ids)))


def _land(lake: _Lake, spec: TableSpec, arrived: DataFrame, batch_id: str, left: Sequence[str]) -> tuple:
    """Append the rows of files that Bronze doesn't hold yet; returns their row of the ingestion log."""
    known = [_batches(lake, spec, left).select("source_file_name")] if left else []
    if files := lake.read("files", spec.name):
        known.append(files.select("source_file_name"))
    if known:
        arrived = arrived.join(reduce(DataFrame.union, known).distinct(), "source_file_name", "left_anti")
    ctx = lake.ctx
    bronze.append_batch(bronze.add_audit_columns(arrived, spec, ctx.clock, batch_id, ctx.ingestion_date), ctx.lake, spec.name)
    rows = _batches(lake, spec, [batch_id]).count()
    return (spec.name, spec.raw_name, rows, jobs.SUCCESS if rows else jobs.SKIPPED, None, batch_id, ctx.clock)


def _clean(lake: _Lake, spec: TableSpec, batch_ids: Sequence[str]) -> DataFrame:
    """Clean new Bronze rows and let them join or replace the kept ones; returns the Silver rows that came or went."""
    landed = _batches(lake, spec, batch_ids)
    columns = [*spec.column_names, *LINEAGE, ROW_KEY, *TAGS]
    found = CLEANERS[spec.name].tagged(pack_ids(with_row_key(landed, spec))).select(*columns)
    files = landed.select("source_file_name", "batch_id").distinct()
    silver, rejected = lake.read("silver", spec.name), lake.read("rejected", spec.name)
    kept = None
    if silver:
        kept = silver.withColumns({c: F.lit(None).cast("string") for c in TAGS}).select(*columns).union(rejected.select(*columns))
        files = files.union(lake.read("files", spec.name))
        first = kept.select(ROW_KEY, F.struct(*LINEAGE).alias("first"))
        found = found.join(first, ROW_KEY, "left").where(F.isnull("first") | (F.struct(*LINEAGE) < F.col("first"))).select(*columns)
    changed = lake.write(found, "changes", spec.name)
    lake.write(files, "files", spec.name)
    passed, touched, merged = F.isnull("dq_rule_id"), changed, changed
    if kept:
        keys = changed.select(ROW_KEY)
        touched = changed.union(_matching(kept, keys, "left_semi"))
        merged = _matching(kept, keys, "left_anti").union(changed)
    lake.write(merged.where(passed).drop(*TAGS), "silver", spec.name)
    stamped = merged.where(~passed).withColumn("rejection_timestamp", clock_literal(lake.ctx.clock))
    lake.write(stamped.select(*spec.column_names, *TAGS, "rejection_timestamp", *LINEAGE, ROW_KEY), "rejected", spec.name)
    return touched.where(passed).drop(*TAGS)


def _touched_orders(silver: Callable[[str], DataFrame], changes: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Ids of the orders whose rows of the order base table can differ now, and of those of the item base table."""

    def orders_of(table: str, column: str, keys: DataFrame) -> DataFrame:
        return _matching(silver(table), keys.select(column).distinct(), "left_semi").select("order_id")

    ids = {name: changes[name].select("order_id") for name in ("orders", "payments", "order_items", "reviews") if name in changes}
    if "customers" in changes:
        ids["customers"] = orders_of("orders", "customer_id", changes["customers"])
    none = silver("orders").select("order_id").limit(0)
    orders = reduce(DataFrame.union, ids.values(), none)
    items = [ids[name] for name in ("orders", "order_items", "customers") if name in ids]
    products = [changes["products"].select("product_id")] if "products" in changes else []
    if "product_category_translation" in changes:
        names = changes["product_category_translation"].select("product_category_name").distinct()
        products.append(_matching(silver("products"), names, "left_semi").select("product_id"))
    items += [orders_of("order_items", "product_id", found) for found in products]
    if "sellers" in changes:
        items.append(orders_of("order_items", "seller_id", changes["sellers"]))
    return orders.distinct(), reduce(DataFrame.union, items, none).distinct()


def _rebuild_gold(lake: _Lake, changes: dict[str, DataFrame]) -> None:
    """Recompute the base rows of touched orders and the mart groups they are or were in."""
    written = {v.table: v.path for v in lake.versions if v.layer == "silver"}
    silver = lambda name: pack_ids(lake.spark.read.parquet(written.get(name) or lake.paths["silver"][name]))
    old = {"orders": lake.read("gold_base", "orders"), "items": lake.read("gold_base", "order_items")}
    names = {"orders": "orders", "items": "order_items"}
    whole = not old["orders"] or lake.rows("changes", "orders") >= MOST_ORDERS * lake.rows("silver", "orders") > 0
    if whole:
        model = jobs.with_stored_base(StoredSilver(silver), lambda df, name: lake.write(df, "gold_base", name))
        base, groups = {"orders": model.orders, "items": model.items}, {}
    else:
        ids = dict(zip(names, _touched_orders(silver, changes), strict=True))
        ids = {k: lake.write(v, "touched", names[k]) for k, v in ids.items()}
        base, groups = {}, {}
        for k in names:
            def related(name: str, k: str = k) -> DataFrame:
                table = silver(name)
                return _matching(table, ids[k], "left_semi") if "order_id" in table.columns else table

            new = lake.write(getattr(Marketplace(StoredSilver(related)), k), "recomputed", names[k])
            base[k] = lake.write(_matching(old[k], ids[k], "left_anti").union(new), "gold_base", names[k])
            groups[k] = _matching(old[k], ids[k], "left_semi").union(new)
    model = Marketplace(StoredSilver(silver), base["orders"], base["items"])

    def build(name: str) -> None:
        mart = lake.read("gold", name)
        if mart and not whole and name in MART_GROUPS:
            table, keys = MART_GROUPS[name]
            touched = groups[table].select(*keys).distinct()
            fresh = MARTS[name](_matching(base[table], touched, "left_semi"))
            lake.write(in_report_order(name, _matching(mart, touched, "left_anti").unionByName(fresh)), "gold", name)
        else:
            lake.write(in_report_order(name, model.mart(name)), "gold", name)

    jobs.each(lake.ctx, MARTS, build)


def refresh(spark: SparkSession, arrived: Callable[[str], DataFrame], ctx: jobs.RunContext) -> None:
    """Take in a batch of whole files: ``arrived`` gives the rows of each table, as landed.

    Files that were taken in before are ignored, so a batch that comes again
    changes nothing. If the refresh fails, the tables before it stay current.
    """
    lake = _Lake(spark, ctx)
    left, batch_id = _uncommitted(lake), bronze.new_batch_id(ctx.ingestion_date)
    log = jobs.each(ctx, TABLES, lambda name: _land(lake, TABLES[name], arrived(name), batch_id, left.get(name, [])))
    jobs.log_landed(spark, ctx.lake, log)
    new = {row[0]: [*left.get(row[0], []), *([batch_id] if row[3] == jobs.SUCCESS else [])] for row in log}
    new = {name: ids for name, ids in new.items() if ids or name not in lake.paths["silver"]}
    if new:
        changes = dict(zip(new, jobs.each(ctx, new, lambda name: _clean(lake, TABLES[name], new[name])), strict=True))
        _rebuild_gold(lake, changes)
        sinks.commit(spark, ctx.lake, [version for version in lake.versions if version.layer in lake.paths])


def contents(spark: SparkSession, lake: str) -> DataFrame:
    """``layer``, ``table_name``, ``row_count`` and, of marts, the sum of ``total_orders``, of the current tables."""

    def counted(layer: str, name: str, path: str) -> DataFrame:
        table = spark.read.parquet(path)
        orders = F.sum("total_orders") if "total_orders" in table.columns else F.lit(None)
        return table.agg(F.count(F.lit(1)).alias("row_count"), orders.cast("bigint").alias("total_orders")).select(
            F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count", "total_orders"
        )

    unchecked = [name for name, cleaner in CLEANERS.items() if not any(rule.filtering for rule in cleaner.rules)]
    found = [
        counted(layer, name, path)
        for layer in ("silver", "rejected", "gold")
        for name, path in sorted(sinks.current_paths(spark, lake, layer).items())
        if layer != "rejected" or name not in unchecked
    ]
    return reduce(DataFrame.union, found)
