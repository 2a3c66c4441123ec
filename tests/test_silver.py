"""Silver cleaners: exact clean and rejected rows, rule ids and the quality report.

All rows are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from martworks.operators.quality import rule_report
from martworks.operators.silver import CLEANERS, RULES
from tests.conftest import landed

CUSTOMER = {
    "customer_id": "c1",
    "customer_unique_id": "u1",
    "customer_zip_code_prefix": "01310",
    "customer_city": "sao paulo",
    "customer_state": "SP",
}
PAYMENT = {
    "order_id": "o1",
    "payment_sequential": "1",
    "payment_type": "credit_card",
    "payment_installments": "1",
    "payment_value": "50.0",
}
ITEM = {
    "order_id": "o1",
    "order_item_id": "1",
    "product_id": "p1",
    "seller_id": "s1",
    "shipping_limit_date": "2017-01-01 00:00:00",
    "price": "100.0",
    "freight_value": "10.0",
}


def _split(spark, table, rows):
    tagged = CLEANERS[table].tagged(landed(spark, table, rows))
    clean = tagged.where(F.col("dq_rule_id").isNull()).collect()
    rejected = [r.dq_rule_id for r in tagged.where(F.col("dq_rule_id").isNotNull()).collect()]
    return clean, sorted(rejected)


def test_item_rules_name_the_first_failure(spark):
    """One item breaks two rules, one has a free product, one lacks a seller and one is sound."""
    rows = [
        {**ITEM, "order_id": "a", "product_id": None, "price": "-1"},
        {**ITEM, "order_id": "b", "price": "0", "freight_value": "0.00"},
        {**ITEM, "order_id": "c", "seller_id": "N/A"},
        {**ITEM, "order_id": "d", "freight_value": "-0.01"},
    ]
    clean, rejected = _split(spark, "order_items", rows)
    assert [r.order_id for r in clean] == ["b"]
    assert rejected == ["DQ-ITM-002", "DQ-ITM-003", "DQ-ITM-005"]


def test_seller_and_translation_values(spark):
    sellers = [
        {"seller_id": "s9", "seller_zip_code_prefix": "87", "seller_city": " Belém ", "seller_state": "pa "},
        {"seller_id": "s9", "seller_zip_code_prefix": "87", "seller_city": "other", "seller_state": "PA"},
        {"seller_id": "", "seller_zip_code_prefix": "1", "seller_city": "x", "seller_state": "SP"},
    ]
    clean, rejected = _split(spark, "sellers", sellers)
    assert [(r.seller_zip_code_prefix, r.seller_city, r.seller_state) for r in clean] == [("00087", "belém", "PA")]
    assert rejected == ["DQ-SEL-001"]


def test_first_row_wins_even_if_invalid(spark):
    orders = [
        {"order_id": "o1", "customer_id": "c1", "order_status": "returned", "order_purchase_timestamp": "2017-01-01 10:00:00"},
        {"order_id": "o1", "customer_id": "c1", "order_status": "delivered", "order_purchase_timestamp": "2017-01-01 10:00:00"},
    ]
    clean, rejected = _split(spark, "orders", orders)
    assert clean == [] and rejected == ["DQ-ORD-003"]


def test_later_files_do_not_replace_the_first_row(spark):
    rows = [
        {"order_id": "o1", "customer_id": "c1", "order_status": "shipped", "order_purchase_timestamp": "2017-01-01",
         "source_file_name": "orders_000_0002.csv", "source_line": 2},
        {"order_id": "o1", "customer_id": "c1", "order_status": "delivered", "order_purchase_timestamp": "2017-01-01",
         "source_file_name": "orders_000_0001.csv", "source_line": 9},
    ]
    clean, _ = _split(spark, "orders", rows)
    assert [r.order_status for r in clean] == ["delivered"]


def test_null_score_is_rejected(spark):
    clean, rejected = _split(spark, "reviews", [{"review_id": "r1", "order_id": "o1", "review_score": None}])
    assert clean == [] and rejected == ["DQ-REV-003"]


def test_installment_text_forms(spark):
    rows = [{**PAYMENT, "order_id": f"o{i}", "payment_installments": v} for i, v in enumerate(["3.0", "2.5", "x"])]
    clean, rejected = _split(spark, "payments", rows)
    assert rejected == []
    assert sorted((r.payment_installments for r in clean), key=lambda v: (v is None, v)) == [3, None, None]


def test_blank_comment_becomes_empty_text(spark):
    rows = [{"review_id": "r1", "order_id": "o1", "review_score": "5", "review_comment_message": "\t"}]
    clean, _ = _split(spark, "reviews", rows)
    assert clean[0].review_comment_message == ""


def test_customers_normalise_after_dedup_and_keep_ids(spark):
    rows = [
        {**CUSTOMER, "customer_city": " SÃO PAULO ", "customer_state": " sp", "customer_zip_code_prefix": "1310"},
        {**CUSTOMER, "customer_city": "são paulo", "customer_state": "SP", "customer_zip_code_prefix": "01310"},
    ]
    clean, _ = _split(spark, "customers", rows)
    assert len(clean) == 2
    assert {(r.customer_city, r.customer_state, r.customer_zip_code_prefix) for r in clean} == {("são paulo", "SP", "01310")}


def test_geolocation_keeps_first_row_per_normalised_zip(spark):
    rows = [
        {"geolocation_zip_code_prefix": "1037", "geolocation_lat": "-23.5", "geolocation_lng": "-46.6", "geolocation_city": "A"},
        {"geolocation_zip_code_prefix": "01037", "geolocation_lat": "-23,5", "geolocation_lng": "-46.7", "geolocation_city": "b"},
    ]
    clean, rejected = _split(spark, "geolocation", rows)
    assert rejected == [] and len(clean) == 1
    assert (clean[0].geolocation_zip_code_prefix, clean[0].geolocation_lat, clean[0].geolocation_city) == ("01037", -23.5, "a")


def test_rule_totals_follow_earlier_failures(spark):
    rows = [{**ITEM, "order_item_id": str(i), "price": "1.0"} for i in range(99)]
    rows.append({**ITEM, "order_id": None, "order_item_id": "100", "price": "-1.0"})
    tagged = CLEANERS["order_items"].tagged(landed(spark, "order_items", rows))
    report = {r.rule_id: r for r in rule_report(tagged, "order_items", RULES["order_items"]).collect()}
    assert report["DQ-ITM-001"].failed_records == 1
    assert report["DQ-ITM-001"].pass_rate_pct == 99.0 and report["DQ-ITM-001"].status == "PASS"
    assert report["DQ-ITM-004"].total_records == 99 and report["DQ-ITM-004"].failed_records == 0


def test_empty_table_reports_zero_and_fail(spark):
    tagged = CLEANERS["sellers"].tagged(landed(spark, "sellers", []))
    (row,) = rule_report(tagged, "sellers", RULES["sellers"]).collect()
    assert (row.total_records, row.pass_rate_pct, row.status) == (0, 0.0, "FAIL")


def test_missing_optional_columns_read_as_null(spark):
    df = spark.createDataFrame(
        [("p1", "x", "0", "a.csv", 2)],
        "product_id string, product_category_name string, product_weight_g string, source_file_name string, source_line bigint",
    )
    tagged = CLEANERS["products"].tagged(df).collect()
    assert tagged[0].dq_rule_id == "DQ-PRD-002" and tagged[0].product_width_cm is None


def test_customer_rules(spark):
    rows = [
        {**CUSTOMER, "customer_id": None},
        {**CUSTOMER, "customer_id": "c2", "customer_unique_id": "NaN", "customer_state": "XX"},
        {**CUSTOMER, "customer_id": "c3", "customer_state": "XX"},
        {**CUSTOMER, "customer_id": "c4", "customer_state": " rj "},
        {**CUSTOMER, "customer_id": "c5", "customer_state": None},
    ]
    clean, rejected = _split(spark, "customers", rows)
    assert sorted((r.customer_id, r.customer_state) for r in clean) == [("c4", "RJ"), ("c5", None)]
    assert rejected == ["DQ-CUST-001", "DQ-CUST-002", "DQ-CUST-003"]


def test_payment_rules(spark):
    rows = [
        {**PAYMENT, "order_id": None, "payment_type": "bitcoin"},
        {**PAYMENT, "order_id": "a", "payment_value": "-0.01"},
        {**PAYMENT, "order_id": "b", "payment_type": "bitcoin"},
        {**PAYMENT, "order_id": "c", "payment_type": " BOLETO ", "payment_value": "0"},
    ]
    clean, rejected = _split(spark, "payments", rows)
    assert [(r.order_id, r.payment_type) for r in clean] == [("c", "boleto")]
    assert len(rejected) == 3 and rejected[0] == "DQ-PAY-001"
