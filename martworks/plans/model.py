"""The lake as a lazy model: Silver tables, Gold base tables and marts.

``Marketplace`` composes the whole chain as DataFrames without running
anything. Its Silver tables come from a ``SilverSource``: either cleaned on
the fly from landed raw files (``RawSilver``) or read from Silver tables a
job has written (``StoredSilver``). Everything above Silver is the same
plan in both cases, so a query answered from raw files and one answered
from the written lake go through identical operators.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from martworks.operators.gold import base as gold_base
from martworks.operators.gold import marts as gold_marts
from martworks.operators.quality import passed_rows, rejected_rows
from martworks.operators.silver import CLEANERS
from martworks.schemas import LINEAGE, TABLES
from martworks.sources import sinks
from martworks.sources.raw import read_raw


class SilverSource:
    """Something that yields a Silver table (typed columns plus lineage) by name."""

    def table(self, name: str) -> DataFrame:
        raise NotImplementedError


class RawSilver(SilverSource):
    """Silver tables cleaned on the fly from landed frames.

    ``landed`` maps a table name to its landed DataFrame (raw Parquet, CSV or
    the newest Bronze day). ``order_by`` names the columns that give arrival
    order for keep-first deduplication.
    """

    def __init__(self, landed: Callable[[str], DataFrame], order_by: Sequence[str] = LINEAGE):
        self._landed = landed
        self.order_by = tuple(order_by)

    @classmethod
    def from_raw_files(cls, spark: SparkSession, raw_root: str) -> RawSilver:
        return cls(lambda name: read_raw(spark, raw_root, name))

    def tagged(self, name: str) -> DataFrame:
        return CLEANERS[name].tagged(self._landed(name), self.order_by)

    def table(self, name: str) -> DataFrame:
        return passed_rows(self.tagged(name))

    def public(self, name: str) -> DataFrame:
        """The Silver table with its declared columns only."""
        return self.table(name).select(*TABLES[name].column_names)

    def rejected(self, name: str, clock: datetime | None = None) -> DataFrame:
        return rejected_rows(self.tagged(name), TABLES[name].column_names, clock)


class StoredSilver(SilverSource):
    """Silver tables read back from where a job wrote them."""

    def __init__(self, read: Callable[[str], DataFrame]):
        self._read = read

    def table(self, name: str) -> DataFrame:
        return self._read(name)


class Marketplace:
    """Gold base tables and marts over a Silver source, built lazily and once."""

    def __init__(self, silver: SilverSource, orders: DataFrame | None = None, items: DataFrame | None = None):
        """``orders`` and ``items`` replace the base tables, for example when read back from the lake."""
        self.silver = silver
        self._orders = orders
        self._items = items

    @cached_property
    def payments_by_order(self) -> DataFrame:
        return gold_base.payments_by_order(self.silver.table("payments"))

    @cached_property
    def items_by_order(self) -> DataFrame:
        return gold_base.items_by_order(self.silver.table("order_items"))

    @cached_property
    def reviews_by_order(self) -> DataFrame:
        return gold_base.reviews_by_order(self.silver.table("reviews"))

    @cached_property
    def product_dim(self) -> DataFrame:
        return gold_base.product_dim(self.silver.table("products"), self.silver.table("product_category_translation"))

    @cached_property
    def orders(self) -> DataFrame:
        """Order-grain base table with row-order lineage."""
        if self._orders is not None:
            return self._orders
        s = self.silver
        return gold_base.orders_base(
            s.table("orders"),
            s.table("customers"),
            s.table("payments"),
            s.table("order_items"),
            s.table("reviews"),
        )

    @cached_property
    def items(self) -> DataFrame:
        """Item-grain base table."""
        if self._items is not None:
            return self._items
        s = self.silver
        orders = self._orders
        if orders is None:
            orders = gold_base.orders_with_customers(s.table("orders"), s.table("customers"))
        return gold_base.order_items_enriched(s.table("order_items"), orders, self.product_dim, s.table("sellers"))

    def mart(self, name: str) -> DataFrame:
        if name == "payment_behavior":
            return gold_marts.payment_behavior(self.silver.table("payments"), self.orders)
        if name == "review_score_analysis":
            return gold_marts.review_score_analysis(self.silver.table("reviews"), self.orders)
        if name in ("product_performance", "seller_performance"):
            return gold_marts.MARTS[name](self.items)
        return gold_marts.MARTS[name](self.orders)

    def marts(self) -> dict[str, DataFrame]:
        return {name: self.mart(name) for name in gold_marts.MARTS}

    @classmethod
    def from_lake(cls, spark: SparkSession, lake: str) -> Marketplace:
        """The model over the current Silver tables (and Gold base tables, when built) of a lake.

        This is how reports run at scale: the jobs clean and join once, and
        every mart or report query starts from the written tables.
        """
        silver = sinks.current_paths(spark, lake, "silver")
        base = sinks.current_paths(spark, lake, "gold_base")
        return cls(
            StoredSilver(lambda name: spark.read.parquet(silver[name])),
            orders=spark.read.parquet(base["orders"]) if "orders" in base else None,
            items=spark.read.parquet(base["order_items"]) if "order_items" in base else None,
        )
