"""The nine Silver cleaners: deduplicate, normalise, type and validate landed rows.

Each cleaner takes a landed frame (raw or Bronze: business columns as text
plus lineage) and the columns that give arrival order, and returns a
*tagged* frame: the typed Silver columns, the lineage of the kept row, and
``dq_rule_id`` / ``dq_failure_reason`` of the first failed rule. The clean
and rejected outputs are two filters of that one frame.

Steps run in a fixed order per table. Deduplication comes first (except for
geolocation, whose rows are normalised before one point per ZIP is kept), so
an invalid first row of a key wins over a valid later one.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martworks import schemas
from martworks.functions.parse import parse_columns
from martworks.functions.text import null_if_token_sql, strip_sql
from martworks.operators.dedup import dedup_rows, keep_first
from martworks.operators.quality import Rule, passed_rows, rejected_rows, tag_failures
from martworks.schemas import LINEAGE, TableSpec


#: A column with what a cleaner deduplicates by, where rows of several cleanings are to be compared.
ROW_KEY = "row_key"

#: Tables that keep one row per value of a column; the others keep one of each set of equal rows.
KEY_COLUMNS = {
    "orders": "order_id",
    "products": "product_id",
    "sellers": "seller_id",
    "reviews": "review_id",
    "geolocation": "geolocation_zip_code_prefix",
}


def _in_list(column: str, values: Sequence[str]) -> str:
    return f"{column} IN ({', '.join(repr(v) for v in values)})"


# The rules of each table, in the order they are applied.
RULES: dict[str, tuple[Rule, ...]] = {
    "customers": (
        Rule("DQ-CUST-001", "customers", "customer_id must not be null", "customer_id IS NOT NULL"),
        Rule("DQ-CUST-002", "customers", "customer_unique_id must not be null", "customer_unique_id IS NOT NULL"),
        Rule(
            "DQ-CUST-003",
            "customers",
            "customer_state must be a valid Brazilian state code",
            f"customer_state IS NULL OR {_in_list('customer_state', schemas.BRAZILIAN_STATES)}",
        ),
    ),
    "orders": (
        Rule("DQ-ORD-001", "orders", "order_id must not be null", "order_id IS NOT NULL"),
        Rule("DQ-ORD-002", "orders", "customer_id must not be null", "customer_id IS NOT NULL"),
        Rule(
            "DQ-ORD-003",
            "orders",
            "order_status must be a known value",
            _in_list("order_status", schemas.ORDER_STATUSES),
        ),
        Rule(
            "DQ-ORD-004",
            "orders",
            "order_purchase_timestamp must not be null",
            "order_purchase_timestamp IS NOT NULL",
        ),
        Rule(
            "DQ-ORD-005",
            "orders",
            "delivered date must be >= purchase date",
            "order_delivered_customer_date IS NULL OR order_delivered_customer_date >= order_purchase_timestamp",
        ),
    ),
    "order_items": (
        Rule("DQ-ITM-001", "order_items", "order_id must not be null", "order_id IS NOT NULL"),
        Rule("DQ-ITM-002", "order_items", "product_id must not be null", "product_id IS NOT NULL"),
        Rule("DQ-ITM-003", "order_items", "seller_id must not be null", "seller_id IS NOT NULL"),
        Rule("DQ-ITM-004", "order_items", "price must be >= 0", "price IS NULL OR price >= 0"),
        Rule(
            "DQ-ITM-005",
            "order_items",
            "freight_value must be >= 0",
            "freight_value IS NULL OR freight_value >= 0",
        ),
    ),
    "products": (
        Rule("DQ-PRD-001", "products", "product_id must not be null", "product_id IS NOT NULL"),
        Rule(
            "DQ-PRD-002",
            "products",
            "product_weight_g must be > 0 if present",
            "product_weight_g IS NULL OR product_weight_g > 0",
        ),
    ),
    "sellers": (Rule("DQ-SEL-001", "sellers", "seller_id must not be null", "seller_id IS NOT NULL"),),
    "payments": (
        Rule("DQ-PAY-001", "payments", "order_id must not be null", "order_id IS NOT NULL"),
        Rule(
            "DQ-PAY-002",
            "payments",
            "payment_value must be >= 0",
            "payment_value IS NULL OR payment_value >= 0",
        ),
        Rule(
            "DQ-PAY-003",
            "payments",
            "payment_installments must be >= 1",
            "payment_installments IS NULL OR payment_installments >= 1",
        ),
        Rule(
            "DQ-PAY-004",
            "payments",
            "payment_type must be a known value",
            _in_list("payment_type", schemas.PAYMENT_TYPES),
        ),
    ),
    "reviews": (
        Rule("DQ-REV-001", "reviews", "review_id must not be null", "review_id IS NOT NULL"),
        Rule("DQ-REV-002", "reviews", "order_id must not be null", "order_id IS NOT NULL"),
        Rule(
            "DQ-REV-003",
            "reviews",
            "review_score must be between 1 and 5",
            "review_score BETWEEN 1 AND 5",
        ),
    ),
    "geolocation": (
        Rule(
            "DQ-GEO-001",
            "geolocation",
            "geolocation_zip_code_prefix deduplication",
            filtering=False,
        ),
    ),
    "product_category_translation": (
        Rule("DQ-CAT-001", "product_category_translation", "All records valid", filtering=False),
    ),
}


def read_tokens(landed: DataFrame, spec: TableSpec) -> DataFrame:
    """Business columns with null tokens mapped to null; missing optional columns as nulls."""
    present = set(landed.columns)
    exprs = [
        (f"{null_if_token_sql(c)} AS `{c}`" if c in present else f"CAST(NULL AS STRING) AS `{c}`")
        for c in spec.column_names
    ]
    others = [f"`{c}`" for c in landed.columns if c not in spec.column_names]
    return landed.selectExpr(*exprs, *others)


def with_row_key(landed: DataFrame, spec: TableSpec) -> DataFrame:
    """``landed`` with a ``ROW_KEY`` that two rows share exactly if the table's cleaner keeps only one of them.

    It is a hash of 128 bits of the landed text, so ids must not be packed yet.
    """
    texts = [null_if_token_sql(c) for c in spec.column_names]
    if spec.name in KEY_COLUMNS:
        texts = [null_if_token_sql(KEY_COLUMNS[spec.name])]
    if spec.name == "geolocation":
        texts = [f"lpad({t}, greatest(length({t}), 5), '0')" for t in texts]
    named = ", ".join(f"'{i}', {text}" for i, text in enumerate(texts))
    return landed.withColumn(ROW_KEY, F.expr(f"unhex(left(sha2(to_json(named_struct({named})), 256), 32))"))


def _finish(df: DataFrame, spec: TableSpec, typed: dict[str, str]) -> DataFrame:
    """Project the Silver columns in spec order, applying ``typed`` SQL expressions, plus lineage and row key, if any."""
    exprs = [
        f"CAST({typed.get(name, f'`{name}`')} AS {dtype.simpleString()}) AS `{name}`" for name, dtype in spec.columns
    ]
    return df.selectExpr(*exprs, *[f"`{c}`" for c in (*LINEAGE, ROW_KEY) if c in df.columns])


def _lower(c: str) -> str:
    return f"lower({strip_sql(f'`{c}`')})"


def _upper(c: str) -> str:
    return f"upper({strip_sql(f'`{c}`')})"


def _zip(c: str) -> str:
    return f"lpad(`{c}`, greatest(length(`{c}`), 5), '0')"


def prepare_customers(landed: DataFrame, order_by: Sequence[str] = LINEAGE) -> DataFrame:
    spec = schemas.CUSTOMERS
    df = dedup_rows(read_tokens(landed, spec), spec.column_names, order_by)
    return _finish(
        df,
        spec,
        {
            "customer_zip_code_prefix": _zip("customer_zip_code_prefix"),
            "customer_city": _lower("customer_city"),
            "customer_state": _upper("customer_state"),
        },
    )


def prepare_orders(landed: DataFrame, order_by: Sequence[str] = LINEAGE) -> DataFrame:
    spec = schemas.ORDERS
    df = keep_first(read_tokens(landed, spec), ["order_id"], order_by)
    stamps = [c for c, t in spec.columns if isinstance(t, T.TimestampNTZType)]
    df = parse_columns(df, timestamps=stamps)
    return _finish(df, spec, {"order_status": _lower("order_status")})


def prepare_order_items(landed: DataFrame, order_by: Sequence[str] = LINEAGE) -> DataFrame:
    spec = schemas.ORDER_ITEMS
    df = dedup_rows(read_tokens(landed, spec), spec.column_names, order_by)
    df = parse_columns(
        df,
        doubles=["price", "freight_value"],
        integers=["order_item_id"],
        timestamps=["shipping_limit_date"],
    )
    return _finish(df, spec, {})


def prepare_products(landed: DataFrame, order_by: Sequence[str] = LINEAGE) -> DataFrame:
    spec = schemas.PRODUCTS
    df = keep_first(read_tokens(landed, spec), ["product_id"], order_by)
    df = parse_columns(
        df,
        doubles=[c for c, t in spec.columns if isinstance(t, T.DoubleType)],
        integers=[c for c, t in spec.columns if isinstance(t, T.LongType)],
    )
    return _finish(df, spec, {"product_category_name": _lower("product_category_name")})


def prepare_sellers(landed: DataFrame, order_by: Sequence[str] = LINEAGE) -> DataFrame:
    spec = schemas.SELLERS
    df = keep_first(read_tokens(landed, spec), ["seller_id"], order_by)
    return _finish(
        df,
        spec,
        {
            "seller_zip_code_prefix": _zip("seller_zip_code_prefix"),
            "seller_city": _lower("seller_city"),
            "seller_state": _upper("seller_state"),
        },
    )


def prepare_payments(landed: DataFrame, order_by: Sequence[str] = LINEAGE) -> DataFrame:
    spec = schemas.PAYMENTS
    df = dedup_rows(read_tokens(landed, spec), spec.column_names, order_by)
    df = parse_columns(
        df,
        doubles=["payment_value"],
        integers=["payment_sequential", "payment_installments"],
    )
    return _finish(df, spec, {"payment_type": _lower("payment_type")})


def prepare_reviews(landed: DataFrame, order_by: Sequence[str] = LINEAGE) -> DataFrame:
    spec = schemas.REVIEWS
    df = keep_first(read_tokens(landed, spec), ["review_id"], order_by)
    df = parse_columns(
        df,
        integers=["review_score"],
        timestamps=["review_creation_date", "review_answer_timestamp"],
    )
    return _finish(
        df,
        spec,
        {
            "review_comment_title": strip_sql("`review_comment_title`"),
            "review_comment_message": strip_sql("`review_comment_message`"),
        },
    )


def prepare_geolocation(landed: DataFrame, order_by: Sequence[str] = LINEAGE) -> DataFrame:
    spec = schemas.GEOLOCATION
    df = parse_columns(read_tokens(landed, spec), doubles=["geolocation_lat", "geolocation_lng"]).withColumns(
        {
            "geolocation_zip_code_prefix": F.expr(_zip("geolocation_zip_code_prefix")),
            "geolocation_city": F.expr(_lower("geolocation_city")),
            "geolocation_state": F.expr(_upper("geolocation_state")),
        }
    )
    df = keep_first(df, ["geolocation_zip_code_prefix"], order_by)
    return _finish(df, spec, {})


def prepare_category_translation(landed: DataFrame, order_by: Sequence[str] = LINEAGE) -> DataFrame:
    spec = schemas.CATEGORY_TRANSLATION
    df = dedup_rows(read_tokens(landed, spec), spec.column_names, order_by)
    return _finish(
        df,
        spec,
        {
            "product_category_name": _lower("product_category_name"),
            "product_category_name_english": _lower("product_category_name_english"),
        },
    )


@dataclass(frozen=True)
class Cleaner:
    """A table's cleaning recipe: preparation steps and ordered rules."""

    spec: TableSpec
    prepare: Callable[..., DataFrame]

    @property
    def rules(self) -> tuple[Rule, ...]:
        return RULES[self.spec.name]

    def tagged(self, landed: DataFrame, order_by: Sequence[str] = LINEAGE) -> DataFrame:
        """Deduplicated, typed rows with the first failed rule (if any) attached."""
        return tag_failures(self.prepare(landed, order_by), self.rules)

    def clean(self, landed: DataFrame, order_by: Sequence[str] = LINEAGE) -> DataFrame:
        """Rows passing every rule, with lineage."""
        return passed_rows(self.tagged(landed, order_by))

    def rejected(self, landed: DataFrame, order_by: Sequence[str] = LINEAGE, clock=None) -> DataFrame:
        return rejected_rows(self.tagged(landed, order_by), self.spec.column_names, clock)


CLEANERS: dict[str, Cleaner] = {
    "customers": Cleaner(schemas.CUSTOMERS, prepare_customers),
    "orders": Cleaner(schemas.ORDERS, prepare_orders),
    "order_items": Cleaner(schemas.ORDER_ITEMS, prepare_order_items),
    "products": Cleaner(schemas.PRODUCTS, prepare_products),
    "sellers": Cleaner(schemas.SELLERS, prepare_sellers),
    "payments": Cleaner(schemas.PAYMENTS, prepare_payments),
    "reviews": Cleaner(schemas.REVIEWS, prepare_reviews),
    "geolocation": Cleaner(schemas.GEOLOCATION, prepare_geolocation),
    "product_category_translation": Cleaner(schemas.CATEGORY_TRANSLATION, prepare_category_translation),
}
