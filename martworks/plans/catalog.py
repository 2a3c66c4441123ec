"""Named queries over a folder of landed raw tables.

Every function takes ``(spark, raw_root)``, where ``raw_root`` holds the
nine ``raw_<table>.parquet`` datasets, and returns a lazy DataFrame that
reads those tables whole: the Silver cleaning, Gold base tables, marts and
report queries are composed into one plan per query and left to Catalyst.

The job functions at the end (``bronze_ingest`` ... ``gold_log``) also write:
they run the layer jobs into the session's lake (see
``martworks.session.lake_root``), where each run replaces what the one before
published, and return the job log. Each call lands its own Bronze folder.
"""

from __future__ import annotations

import secrets
from datetime import date
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martworks.functions import pack_ids
from martworks.operators import quality
from martworks.operators.analytics import baskets, cohorts, late_risk, measures, queries, reports, shipping
from martworks.operators.analytics.review_words import review_words as words_of_reviews
from martworks.operators.dedup import dedup_rows as collapse_equal_rows
from martworks.operators.dedup import keep_first
from martworks.operators.gold import base as gold_base
from martworks.operators.silver import RULES, read_tokens
from martworks.plans import deliveries, incremental, jobs
from martworks.plans.model import Marketplace, RawSilver
from martworks.schemas import LINEAGE, TABLES
from martworks.session import lake_root
from martworks.sources import sinks
from martworks.sources.raw import read_raw


def _silver(spark: SparkSession, raw_root: str) -> RawSilver:
    return RawSilver.from_raw_files(spark, raw_root)


def _lake(spark: SparkSession, raw_root: str) -> Marketplace:
    return Marketplace(_silver(spark, raw_root))


def _mart(spark: SparkSession, raw_root: str, name: str) -> DataFrame:
    return _lake(spark, raw_root).mart(name)


# Silver tables ---------------------------------------------------------------


def silver_customers(spark, raw_root):
    return _silver(spark, raw_root).public("customers")


def silver_orders(spark, raw_root):
    return _silver(spark, raw_root).public("orders")


def silver_order_items(spark, raw_root):
    return _silver(spark, raw_root).public("order_items")


def silver_products(spark, raw_root):
    return _silver(spark, raw_root).public("products")


def silver_sellers(spark, raw_root):
    return _silver(spark, raw_root).public("sellers")


def silver_payments(spark, raw_root):
    return _silver(spark, raw_root).public("payments")


def silver_reviews(spark, raw_root):
    return _silver(spark, raw_root).public("reviews")


def silver_geolocation(spark, raw_root):
    return _silver(spark, raw_root).public("geolocation")


def silver_category_translation(spark, raw_root):
    return _silver(spark, raw_root).public("product_category_translation")


# Quarantine ------------------------------------------------------------------


def _quarantine(spark: SparkSession, raw_root: str, table: str) -> DataFrame:
    """Write the table's rejected rows as the current quarantine version and return them."""
    ctx = jobs.RunContext.start(lake_root(spark))
    rejected = _silver(spark, raw_root).rejected(table, ctx.clock)
    published = sinks.publish(rejected, ctx.lake, "rejected", table, ctx.run_id)
    return spark.read.schema(rejected.schema).parquet(published.path)


def customers_rejected(spark, raw_root):
    return _quarantine(spark, raw_root, "customers")


def orders_rejected(spark, raw_root):
    return _quarantine(spark, raw_root, "orders")


def order_items_rejected(spark, raw_root):
    return _quarantine(spark, raw_root, "order_items")


def products_rejected(spark, raw_root):
    return _quarantine(spark, raw_root, "products")


def sellers_rejected(spark, raw_root):
    return _quarantine(spark, raw_root, "sellers")


def payments_rejected(spark, raw_root):
    return _quarantine(spark, raw_root, "payments")


def reviews_rejected(spark, raw_root):
    return _quarantine(spark, raw_root, "reviews")


# Quality reports -------------------------------------------------------------


def dq_report(spark, raw_root):
    """Rule counts of all nine tables, published as the current quality report."""
    ctx = jobs.RunContext.start(lake_root(spark))
    silver = _silver(spark, raw_root)
    report = None
    for table, rules in RULES.items():
        part = quality.rule_report(silver.tagged(table), table, rules, ctx.clock)
        report = part if report is None else report.unionByName(part)
    published = sinks.publish(report, ctx.lake, "report", "dq_report", ctx.run_id)
    return spark.read.schema(report.schema).parquet(published.path)


# Documented cross-table key rules, checked on Silver tables.
KEY_RULES = (
    quality.KeyRule("DQ-ORD-006", "orders", "customers", "customer_id"),
    quality.KeyRule("DQ-ITM-006", "order_items", "orders", "order_id"),
    quality.KeyRule("DQ-ITM-007", "order_items", "products", "product_id"),
    quality.KeyRule("DQ-ITM-008", "order_items", "sellers", "seller_id"),
    quality.KeyRule("DQ-PAY-005", "payments", "orders", "order_id"),
    quality.KeyRule("DQ-REV-004", "reviews", "orders", "order_id"),
)


def _key_checks(spark: SparkSession, raw_root: str) -> list[tuple[quality.KeyRule, DataFrame]]:
    """Publish the child rows of each key rule, passed and orphan rows in folders apart, and read them back."""
    ctx = jobs.RunContext.start(lake_root(spark))
    silver = _silver(spark, raw_root)

    def check(rule: quality.KeyRule) -> tuple[sinks.Published, tuple[quality.KeyRule, DataFrame]]:
        rows = quality.with_parents(silver.table(rule.child_table), silver.table(rule.parent_table), rule)
        version = sinks.write_version(rows, ctx.lake, "key_rules", rule.rule_id, ctx.run_id, ["has_parent"])
        return version, (rule, spark.read.schema(rows.schema).parquet(version.path))

    checked = jobs.each(ctx, KEY_RULES, check)
    sinks.commit(spark, ctx.lake, [version for version, _ in checked])
    return [found for _, found in checked]


def dq_referential_integrity(spark, raw_root):
    """Child rows, passed rows and orphans of each key rule."""
    return reduce(DataFrame.unionByName, [quality.orphan_counts(rows, rule) for rule, rows in _key_checks(spark, raw_root)])


def orphan_records(spark, raw_root):
    """Every Silver row whose key has no parent, once per rule it breaks."""
    return reduce(DataFrame.unionByName, [quality.orphan_rows(rows, rule) for rule, rows in _key_checks(spark, raw_root)])


# Gold base tables ------------------------------------------------------------


def payments_by_order(spark, raw_root):
    return _lake(spark, raw_root).payments_by_order


def items_by_order(spark, raw_root):
    return _lake(spark, raw_root).items_by_order


def reviews_by_order(spark, raw_root):
    return _lake(spark, raw_root).reviews_by_order


def product_dim(spark, raw_root):
    return _lake(spark, raw_root).product_dim.drop("source_file_name", "source_line")


def orders_enriched(spark, raw_root):
    return gold_base.orders_enriched(_lake(spark, raw_root).orders)


def order_items_enriched(spark, raw_root):
    return _lake(spark, raw_root).items


# Gold marts ------------------------------------------------------------------


def daily_sales(spark, raw_root):
    return _mart(spark, raw_root, "daily_sales")


def monthly_revenue(spark, raw_root):
    return _mart(spark, raw_root, "monthly_revenue")


def customer_lifetime_value(spark, raw_root):
    return _mart(spark, raw_root, "customer_lifetime_value")


def product_performance(spark, raw_root):
    return _mart(spark, raw_root, "product_performance")


def seller_performance(spark, raw_root):
    return _mart(spark, raw_root, "seller_performance")


def delivery_delay_analysis(spark, raw_root):
    return _mart(spark, raw_root, "delivery_delay_analysis")


def payment_behavior(spark, raw_root):
    return _mart(spark, raw_root, "payment_behavior")


def review_score_analysis(spark, raw_root):
    return _mart(spark, raw_root, "review_score_analysis")


def regional_sales(spark, raw_root):
    return _mart(spark, raw_root, "regional_sales")


# Report queries --------------------------------------------------------------


def monthly_revenue_trend(spark, raw_root):
    return queries.monthly_revenue_trend(monthly_revenue(spark, raw_root))


def top_revenue_days(spark, raw_root):
    return queries.top_revenue_days(daily_sales(spark, raw_root))


def top_customers(spark, raw_root):
    return queries.top_customers(customer_lifetime_value(spark, raw_root))


def customer_value_by_state(spark, raw_root):
    return queries.customer_value_by_state(customer_lifetime_value(spark, raw_root))


def top_sellers(spark, raw_root):
    return queries.top_sellers(seller_performance(spark, raw_root))


def sellers_by_state(spark, raw_root):
    return queries.sellers_by_state(seller_performance(spark, raw_root))


def top_categories(spark, raw_root):
    return queries.top_categories(product_performance(spark, raw_root))


def top_products(spark, raw_root):
    return queries.top_products(product_performance(spark, raw_root))


def review_score_profile(spark, raw_root):
    return queries.review_score_profile(review_score_analysis(spark, raw_root))


def worst_delivery_segments(spark, raw_root):
    return queries.worst_delivery_segments(delivery_delay_analysis(spark, raw_root))


def payment_installment_profile(spark, raw_root):
    return queries.payment_installment_profile(payment_behavior(spark, raw_root))


def payment_type_summary(spark, raw_root):
    return queries.payment_type_summary(payment_behavior(spark, raw_root))


def sales_by_state(spark, raw_root):
    return queries.sales_by_state(regional_sales(spark, raw_root))


def top_cities(spark, raw_root):
    return queries.top_cities(regional_sales(spark, raw_root))


# KPI measures and ranks ------------------------------------------------------


def kpi_sales(spark, raw_root):
    return measures.kpi_sales(daily_sales(spark, raw_root))


def kpi_customers(spark, raw_root):
    lake = _lake(spark, raw_root)
    return measures.kpi_customers(lake.mart("customer_lifetime_value"), lake.mart("daily_sales"))


def kpi_review_score(spark, raw_root):
    return measures.kpi_review_score(monthly_revenue(spark, raw_root))


def kpi_delivery(spark, raw_root):
    return measures.kpi_delivery(regional_sales(spark, raw_root))


def kpi_products(spark, raw_root):
    return measures.kpi_products(product_performance(spark, raw_root))


def kpi_sellers(spark, raw_root):
    return measures.kpi_sellers(seller_performance(spark, raw_root))


def kpi_payments(spark, raw_root):
    return measures.kpi_payments(payment_behavior(spark, raw_root))


def kpi_reviews(spark, raw_root):
    return measures.kpi_reviews(review_score_analysis(spark, raw_root))


# Slicers of the example report page: one purchase year, the three largest states.
EXAMPLE_SLICERS = measures.Slicers(
    date_from=date(2018, 1, 1),
    date_to=date(2018, 12, 31),
    customer_states=("SP", "RJ", "MG"),
)


def kpi_sliced(spark, raw_root):
    landed = RawSilver(lambda name: pack_ids(read_raw(spark, raw_root, name)))
    return measures.kpi_sliced(Marketplace(landed).marts(), EXAMPLE_SLICERS)


def revenue_rank_by_state(spark, raw_root):
    return reports.revenue_rank_by_state(regional_sales(spark, raw_root))


def revenue_rank_by_seller(spark, raw_root):
    return reports.revenue_rank_by_seller(seller_performance(spark, raw_root))


def revenue_rank_by_category(spark, raw_root):
    return reports.revenue_rank_by_category(product_performance(spark, raw_root))


# Report datasets -------------------------------------------------------------


def monthly_growth(spark, raw_root):
    return reports.monthly_growth(monthly_revenue(spark, raw_root))


def state_overview(spark, raw_root):
    return reports.state_overview(regional_sales(spark, raw_root))


def clv_histogram(spark, raw_root):
    return reports.clv_histogram(customer_lifetime_value(spark, raw_root))


def category_share(spark, raw_root):
    return reports.category_share(product_performance(spark, raw_root))


def delay_mix_by_state(spark, raw_root):
    return reports.delay_mix_by_state(delivery_delay_analysis(spark, raw_root))


def review_distribution(spark, raw_root):
    return reports.review_distribution(review_score_analysis(spark, raw_root))


def delay_vs_satisfaction(spark, raw_root):
    return reports.delay_vs_satisfaction(delivery_delay_analysis(spark, raw_root))


def payment_mix(spark, raw_root):
    return reports.payment_mix(payment_behavior(spark, raw_root))


def installment_mix(spark, raw_root):
    return reports.installment_mix(payment_behavior(spark, raw_root))


def regional_drilldown(spark, raw_root):
    return reports.regional_drilldown(regional_sales(spark, raw_root))


# Analyses --------------------------------------------------------------------


def bought_together(spark, raw_root):
    return baskets.bought_together(_silver(spark, raw_root).table("order_items"))


def customer_cohorts(spark, raw_root):
    return cohorts.customer_cohorts(_lake(spark, raw_root).orders)


def shipping_lanes(spark, raw_root):
    silver = _silver(spark, raw_root)
    return shipping.shipping_lanes(*map(silver.table, ("order_items", "orders", "customers", "sellers", "geolocation")))


def review_words(spark, raw_root):
    return words_of_reviews(_silver(spark, raw_root).table("reviews"))


def late_delivery_risk(spark, raw_root):
    """Learn lateness from deliveries before 2018, score newer orders; the model and its quality go to the lake."""
    ctx, cutoff = jobs.RunContext.start(lake_root(spark)), date(2018, 1, 1)
    features = late_risk.order_features(_silver(spark, raw_root), cutoff)
    version = sinks.publish(features, ctx.lake, "features", "late_delivery_risk", ctx.run_id)
    features = spark.read.schema(features.schema).parquet(version.path)
    saved = sinks.table_path(ctx.lake, "models", "late_delivery_risk", ctx.run_id)
    late_risk.learn_late_risk(features).save(saved)
    scored = late_risk.score_late_risk(PipelineModel.load(saved), features, cutoff)
    sinks.publish(late_risk.quality(scored), ctx.lake, "report", "late_delivery_risk", ctx.run_id)
    return scored.drop("late")


# Layer jobs ------------------------------------------------------------------


def _run(spark: SparkSession) -> jobs.RunContext:
    return jobs.RunContext.start(lake_root(spark)).with_own_bronze()


def bronze_ingest(spark, raw_root):
    """Land the raw tables beside the batches of earlier runs and return this run's rows of the ingestion log."""
    return jobs.bronze_ingest(spark, raw_root, jobs.RunContext.start(lake_root(spark)))


def silver_build(spark, raw_root):
    """Land the raw tables, then build Silver from the newest Bronze day; returns the Silver log."""
    ctx = _run(spark)
    jobs.bronze_ingest(spark, raw_root, ctx)
    return jobs.silver_build(spark, ctx)


def gold_build(spark, raw_root):
    """Land, clean and build the nine marts; returns the Gold log."""
    return full_refresh(spark, raw_root)


def full_refresh(spark, raw_root):
    """Raw to Bronze to Silver to Gold; returns the Gold log."""
    ctx = _run(spark)
    return jobs.full_refresh(spark, raw_root, ctx.lake, ctx=ctx)


def incremental_refresh(spark, raw_root):
    """Two deliveries of whole files, taken in one after the other; returns what every table then holds."""
    lake = f"{lake_root(spark)}/incremental/{secrets.token_hex(8)}"
    delivery = F.pmod(F.xxhash64("source_file_name"), F.lit(2))
    for turn in range(2):
        arrived = lambda name, turn=turn: read_raw(spark, raw_root, name).where(delivery == turn)
        incremental.refresh(spark, arrived, jobs.RunContext.start(lake))
    return incremental.contents(spark, lake)


def csv_landing(spark, raw_root):
    """Land all delivered CSV files; returns every record as it then stands in Bronze."""
    lake = f"{lake_root(spark)}/deliveries/{secrets.token_hex(8)}"
    deliveries.land_files(spark, spark.read.parquet(f"{raw_root}/raw_csv_files.parquet"), jobs.RunContext.start(lake))
    return deliveries.landed_records(spark, lake)


def incremental_landing(spark, raw_root):
    """Follow a folder in which the delivered CSV files arrive in two parts, with a stop between; returns every file's outcome."""
    lake = f"{lake_root(spark)}/deliveries/{secrets.token_hex(8)}"
    delivered = spark.read.parquet(f"{raw_root}/raw_csv_files.parquet")
    for turn in range(2):
        part = delivered.where(F.pmod(F.xxhash64("source_file_name"), F.lit(2)) == turn)
        part.write.mode("append").parquet(f"{lake}/arrivals")
        deliveries.follow_deliveries(spark, f"{lake}/arrivals", lake).awaitTermination()
    return deliveries.landed_files(spark, lake)


def ingestion_log(spark, raw_root):
    """The lasting log of two landings into a lake of their own, as read back after the second."""
    lake = f"{lake_root(spark)}/logged/{secrets.token_hex(8)}"
    for _ in range(2):
        jobs.bronze_ingest(spark, raw_root, jobs.RunContext.start(lake))
    log = spark.read.schema(jobs.INGESTION_LOG_SCHEMA).parquet(jobs.ingestion_log_path(lake))
    run = F.dense_rank().over(Window.orderBy("ingestion_timestamp", "batch_id")).cast("bigint")
    return log.select(run.alias("run_no"), *log.columns)


def gold_log(spark, raw_root):
    """The published log of the second of two Gold builds."""
    ctx = _run(spark)
    jobs.full_refresh(spark, raw_root, ctx.lake, ctx=ctx)
    again = jobs.RunContext.start(ctx.lake)
    jobs.gold_build(spark, again)
    return sinks.read_current(spark, ctx.lake, "logs", "gold_log")


# Building blocks over whole raw tables ----------------------------------------


def dedup_keep_first(spark, raw_root):
    """Raw orders (null tokens mapped) reduced to the first row per order_id in arrival order."""
    spec = TABLES["orders"]
    landed = read_tokens(read_raw(spark, raw_root, "orders"), spec)
    return keep_first(landed, ["order_id"], LINEAGE).select(*spec.column_names, *LINEAGE)


def dedup_rows(spark, raw_root):
    """Raw payments (null tokens mapped) with rows equal in every business column collapsed."""
    spec = TABLES["payments"]
    landed = read_tokens(read_raw(spark, raw_root, "payments"), spec)
    return collapse_equal_rows(landed, spec.column_names, LINEAGE).select(*spec.column_names, *LINEAGE)


def dq_split(spark, raw_root):
    """Every deduplicated, typed order with the first rule it fails (null when it passes)."""
    return _silver(spark, raw_root).tagged("orders")
