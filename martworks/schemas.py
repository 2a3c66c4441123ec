"""Table specifications of the marketplace lake.

Every raw table lands with its business columns as text plus two lineage
columns, ``source_file_name`` and ``source_line``; sorting by them gives the
order in which rows arrived ("file order"). Silver tables carry the typed
business columns listed here, followed by the same lineage columns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Lineage columns present on every raw, Bronze and Silver row.
LINEAGE = ("source_file_name", "source_line")

# Audit columns that Bronze adds to every landed row.
BRONZE_AUDIT = ("ingestion_timestamp", "batch_id", "ingestion_date")

# Row order inside the newest Bronze day: batches by landing time, then file order.
BRONZE_ROW_ORDER = ("ingestion_timestamp", "batch_id", "source_file_name", "source_line")

# Valid Brazilian state codes (27), as the customer state rule accepts them.
BRAZILIAN_STATES = (
    "AC", "AL", "AP", "AM", "BA", "CE", "DF", "ES", "GO", "MA", "MT", "MS", "MG", "PA",
    "PB", "PR", "PE", "PI", "RJ", "RN", "RS", "RO", "RR", "SC", "SP", "SE", "TO",
)

# Order statuses the order status rule accepts.
ORDER_STATUSES = (
    "delivered", "shipped", "canceled", "unavailable", "processing", "invoiced", "approved", "created",
)

# Payment types the payment type rule accepts, in the order reports list them.
PAYMENT_TYPES = ("credit_card", "boleto", "voucher", "debit_card", "not_defined")


@dataclass(frozen=True)
class TableSpec:
    """A lake table: its Silver name, raw landing name and typed business columns."""

    name: str
    raw_name: str
    columns: tuple[tuple[str, T.DataType], ...]

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, t, True) for c, t in self.columns])

    @property
    def raw_schema(self) -> T.StructType:
        """Landing schema: every business column as text, plus lineage."""
        fields = [T.StructField(c, T.StringType(), True) for c in self.column_names]
        fields += [
            T.StructField("source_file_name", T.StringType(), False),
            T.StructField("source_line", T.LongType(), False),
        ]
        return T.StructType(fields)


_S = T.StringType()
_L = T.LongType()
_D = T.DoubleType()
_TS = T.TimestampNTZType()

CUSTOMERS = TableSpec(
    "customers",
    "raw_customers",
    (
        ("customer_id", _S),
        ("customer_unique_id", _S),
        ("customer_zip_code_prefix", _S),
        ("customer_city", _S),
        ("customer_state", _S),
    ),
)

ORDERS = TableSpec(
    "orders",
    "raw_orders",
    (
        ("order_id", _S),
        ("customer_id", _S),
        ("order_status", _S),
        ("order_purchase_timestamp", _TS),
        ("order_approved_at", _TS),
        ("order_delivered_carrier_date", _TS),
        ("order_delivered_customer_date", _TS),
        ("order_estimated_delivery_date", _TS),
    ),
)

ORDER_ITEMS = TableSpec(
    "order_items",
    "raw_order_items",
    (
        ("order_id", _S),
        ("order_item_id", _L),
        ("product_id", _S),
        ("seller_id", _S),
        ("shipping_limit_date", _TS),
        ("price", _D),
        ("freight_value", _D),
    ),
)

PRODUCTS = TableSpec(
    "products",
    "raw_products",
    (
        ("product_id", _S),
        ("product_category_name", _S),
        ("product_name_lenght", _L),
        ("product_description_lenght", _L),
        ("product_photos_qty", _L),
        ("product_weight_g", _D),
        ("product_length_cm", _D),
        ("product_height_cm", _D),
        ("product_width_cm", _D),
    ),
)

SELLERS = TableSpec(
    "sellers",
    "raw_sellers",
    (
        ("seller_id", _S),
        ("seller_zip_code_prefix", _S),
        ("seller_city", _S),
        ("seller_state", _S),
    ),
)

PAYMENTS = TableSpec(
    "payments",
    "raw_payments",
    (
        ("order_id", _S),
        ("payment_sequential", _L),
        ("payment_type", _S),
        ("payment_installments", _L),
        ("payment_value", _D),
    ),
)

REVIEWS = TableSpec(
    "reviews",
    "raw_reviews",
    (
        ("review_id", _S),
        ("order_id", _S),
        ("review_score", _L),
        ("review_comment_title", _S),
        ("review_comment_message", _S),
        ("review_creation_date", _TS),
        ("review_answer_timestamp", _TS),
    ),
)

GEOLOCATION = TableSpec(
    "geolocation",
    "raw_geolocation",
    (
        ("geolocation_zip_code_prefix", _S),
        ("geolocation_lat", _D),
        ("geolocation_lng", _D),
        ("geolocation_city", _S),
        ("geolocation_state", _S),
    ),
)

CATEGORY_TRANSLATION = TableSpec(
    "product_category_translation",
    "raw_category_translation",
    (
        ("product_category_name", _S),
        ("product_category_name_english", _S),
    ),
)

TABLES: dict[str, TableSpec] = {
    t.name: t
    for t in (
        CUSTOMERS,
        ORDERS,
        ORDER_ITEMS,
        PRODUCTS,
        SELLERS,
        PAYMENTS,
        REVIEWS,
        GEOLOCATION,
        CATEGORY_TRANSLATION,
    )
}

# Columns added to quarantined rows.
REJECTED_COLUMNS = ("dq_failure_reason", "dq_rule_id", "rejection_timestamp")
