"""Gold base tables: per-order child summaries, the product dimension and the
order-grain and item-grain joins every mart is built from.

Payments, items and reviews are reduced to one row per order *before* they
are joined, so an order with several of each never multiplies its sums. The
three summaries come out of their aggregates hash-partitioned by
``order_id``; joined to orders on that key they form one co-partitioned
sort-merge chain with a single exchange of the orders side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martworks.functions import elapsed_days, exact_avg, money_sum, purchase_date_parts

# Order-grain columns, in output order.
ORDERS_ENRICHED_COLUMNS = (
    "order_id",
    "customer_id",
    "order_status",
    "order_purchase_timestamp",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
    "customer_unique_id",
    "customer_city",
    "customer_state",
    "payment_value",
    "payment_count",
    "max_installments",
    "payment_types",
    "items_sold",
    "product_revenue",
    "freight_revenue",
    "item_total_value",
    "avg_review_score",
    "review_count",
    "has_review_comment",
    "order_purchase_date",
    "order_purchase_month",
    "order_purchase_year",
    "is_delivered",
    "delivery_days",
    "estimated_delivery_days",
    "delivery_delay_days",
    "is_late_delivery",
)

# Arrival order of an order-grain row: the kept order row, then its customer row.
ROW_ORDER_COLUMNS = ("order_source_file", "order_source_line", "customer_source_file", "customer_source_line")

ORDER_ITEMS_ENRICHED_COLUMNS = (
    "order_id",
    "order_item_id",
    "product_id",
    "seller_id",
    "price",
    "freight_value",
    "item_total_value",
    "order_status",
    "order_purchase_date",
    "order_purchase_month",
    "customer_unique_id",
    "customer_state",
    "product_category_name",
    "product_category_name_english",
    "seller_city",
    "seller_state",
)


def payments_by_order(payments: DataFrame) -> DataFrame:
    """Total paid, payment count, most installments and sorted distinct types per order."""
    return payments.groupBy("order_id").agg(
        money_sum(F.col("payment_value")).alias("payment_value"),
        F.count("payment_sequential").alias("payment_count"),
        F.max("payment_installments").alias("max_installments"),
        F.array_join(F.array_sort(F.collect_set("payment_type")), ", ").alias("payment_types"),
    )


def items_by_order(items: DataFrame) -> DataFrame:
    """Line count, product and freight revenue and their total per order."""
    return (
        items.groupBy("order_id")
        .agg(
            F.count("order_item_id").alias("items_sold"),
            money_sum(F.col("price")).alias("product_revenue"),
            money_sum(F.col("freight_value")).alias("freight_revenue"),
        )
        .withColumn("item_total_value", F.col("product_revenue") + F.col("freight_revenue"))
    )


def reviews_by_order(reviews: DataFrame) -> DataFrame:
    """Mean score, review count and whether any review carries a message, per order."""
    return reviews.groupBy("order_id").agg(
        exact_avg(F.col("review_score")).alias("avg_review_score"),
        F.count(F.lit(1)).alias("review_count"),
        F.bool_or(F.col("review_comment_message").isNotNull()).alias("has_review_comment"),
    )


def product_dim(products: DataFrame, translations: DataFrame) -> DataFrame:
    """Products with an English category: the translation, else the source name, else 'unknown'.

    The join is null-safe, so a product without a category picks up a
    translation row whose source name is also null. The translation list is
    a fixed, tiny table, which the planner broadcasts from its size estimate.
    """
    names = translations.select(
        F.col("product_category_name").alias("_translated_name"),
        "product_category_name_english",
    )
    joined = products.join(
        names,
        products["product_category_name"].eqNullSafe(names["_translated_name"]),
        "left",
    )
    english = F.coalesce(F.col("product_category_name_english"), F.col("product_category_name"), F.lit("unknown"))
    return joined.withColumn("product_category_name_english", english).drop("_translated_name")


def orders_base(
    orders: DataFrame,
    customers: DataFrame,
    payments: DataFrame,
    items: DataFrame,
    reviews: DataFrame,
) -> DataFrame:
    """Order-grain base table with day counts and delivery flags, plus row-order lineage.

    A customer_id that repeats in Silver customers repeats the order row.
    """
    o = orders.select(
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
        F.col("source_file_name").alias("order_source_file"),
        F.col("source_line").alias("order_source_line"),
    )
    c = customers.select(
        "customer_id",
        "customer_unique_id",
        "customer_city",
        "customer_state",
        F.col("source_file_name").alias("customer_source_file"),
        F.col("source_line").alias("customer_source_line"),
    )
    joined = (
        o.join(payments_by_order(payments), "order_id", "left")
        .join(items_by_order(items), "order_id", "left")
        .join(reviews_by_order(reviews), "order_id", "left")
        .join(c, "customer_id", "left")
    )
    zero_when_missing = {
        "payment_value": 0.0,
        "payment_count": 0,
        "items_sold": 0,
        "product_revenue": 0.0,
        "freight_revenue": 0.0,
        "item_total_value": 0.0,
        "review_count": 0,
    }
    joined = joined.fillna(zero_when_missing)
    purchased = F.col("order_purchase_timestamp")
    delivered = F.col("order_delivered_customer_date")
    estimated = F.col("order_estimated_delivery_date")
    derived = purchase_date_parts(purchased)
    derived.update(
        {
            "is_delivered": F.coalesce(F.col("order_status") == F.lit("delivered"), F.lit(False)),
            "delivery_days": elapsed_days(purchased, delivered),
            "estimated_delivery_days": elapsed_days(purchased, estimated),
            "delivery_delay_days": elapsed_days(estimated, delivered),
        }
    )
    joined = joined.withColumns(derived).withColumn(
        "is_late_delivery", F.coalesce(F.col("delivery_delay_days") > 0, F.lit(False))
    )
    return joined.select(*ORDERS_ENRICHED_COLUMNS, *ROW_ORDER_COLUMNS)


def orders_enriched(base: DataFrame) -> DataFrame:
    """The order-grain base table as published (lineage dropped)."""
    return base.select(*ORDERS_ENRICHED_COLUMNS)


def orders_with_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Each order with its dates and its customer: what the item grain takes from the order-grain base table."""
    o = orders.select(
        "order_id",
        "customer_id",
        "order_status",
        *[v.alias(k) for k, v in purchase_date_parts(F.col("order_purchase_timestamp")).items() if k != "order_purchase_year"],
    )
    c = customers.select("customer_id", "customer_unique_id", "customer_state")
    return o.join(c, "customer_id", "left")


def order_items_enriched(items: DataFrame, orders: DataFrame, products: DataFrame, sellers: DataFrame) -> DataFrame:
    """Item-grain base table: each item with its order, customer, product dimension and seller.

    ``orders`` is the order-grain base table or ``orders_with_customers``,
    ``products`` the product dimension. Items of unknown orders, products
    or sellers keep null attributes; repeated right-side keys repeat the item.
    """
    o = orders.select(
        "order_id", "order_status", "order_purchase_date", "order_purchase_month", "customer_unique_id", "customer_state"
    )
    p = products.select("product_id", "product_category_name", "product_category_name_english")
    s = sellers.select("seller_id", "seller_city", "seller_state")
    joined = (
        items.select("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value")
        .join(o, "order_id", "left")
        .join(p, "product_id", "left")
        .join(s, "seller_id", "left")
        .withColumn("item_total_value", F.col("price") + F.col("freight_value"))
    )
    return joined.select(*ORDER_ITEMS_ENRICHED_COLUMNS)
