"""Gold base tables, marts, measures and ranks on small made-up tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from martworks.operators.analytics import measures, queries, reports
from martworks.operators.ranking import dense_rank_desc, exact_median
from martworks.plans.model import Marketplace, RawSilver, StoredSilver
from martworks.schemas import TABLES
from tests.conftest import landed


def _order(oid, cust, purchased, delivered=None, estimated="2017-01-20 00:00:00", status="delivered", line=None):
    row = {
        "order_id": oid,
        "customer_id": cust,
        "order_status": status,
        "order_purchase_timestamp": purchased,
        "order_delivered_customer_date": delivered,
        "order_estimated_delivery_date": estimated,
    }
    if line is not None:
        row["source_line"] = line
    return row


def _customer(cid, person, city="sao paulo", state="SP"):
    return {"customer_id": cid, "customer_unique_id": person, "customer_zip_code_prefix": "01310",
            "customer_city": city, "customer_state": state}


def _payment(oid, value, seq="1", kind="credit_card", installments="1"):
    return {"order_id": oid, "payment_sequential": seq, "payment_type": kind,
            "payment_installments": installments, "payment_value": value}


def _item(oid, n, price, freight="1.0", product="p1", seller="s1"):
    return {"order_id": oid, "order_item_id": n, "product_id": product, "seller_id": seller,
            "shipping_limit_date": "2017-01-05 00:00:00", "price": price, "freight_value": freight}


def _review(rid, oid, score, message=None):
    return {"review_id": rid, "order_id": oid, "review_score": score, "review_comment_message": message}


def lake(spark, **tables):
    frames = {name: landed(spark, name, tables.get(name, [])) for name in TABLES}
    return Marketplace(RawSilver(lambda name: frames[name]))


def test_children_do_not_multiply_order_sums(spark):
    m = lake(
        spark,
        orders=[_order("o1", "c1", "2017-01-01 10:00:00")],
        customers=[_customer("c1", "u1")],
        payments=[_payment("o1", "10.00"), _payment("o1", "5.50", seq="2", kind="voucher")],
        order_items=[_item("o1", "1", "4.00"), _item("o1", "2", "4.00"), _item("o1", "3", "4.00")],
        reviews=[_review("r1", "o1", "5"), _review("r2", "o1", "4", "  ")],
    )
    (row,) = m.orders.collect()
    assert (row.payment_value, row.payment_count, row.payment_types) == (15.5, 2, "credit_card, voucher")
    assert (row.items_sold, row.product_revenue, row.freight_revenue, row.item_total_value) == (3, 12.0, 3.0, 15.0)
    assert (row.avg_review_score, row.review_count, row.has_review_comment) == (4.5, 2, True)


def test_item_grain_is_built_on_stored_orders(spark):
    m = lake(
        spark,
        orders=[_order("o1", "c1", "2017-01-01 10:00:00"), _order("o2", "c2", "2017-02-01 10:00:00")],
        customers=[_customer("c1", "u1"), _customer("c1", "u2", state="RJ")],
        order_items=[_item("o1", "1", "4.00"), _item("o2", "1", "5.00"), _item("o3", "1", "6.00")],
    )
    others = {name: m.silver.table(name) for name in TABLES if name not in ("orders", "customers")}
    stored = Marketplace(StoredSilver(others.__getitem__), orders=m.orders)
    assert sorted(stored.items.collect(), key=str) == sorted(m.items.collect(), key=str)
    assert stored.items.count() == 4


def test_day_counts_and_late_flag(spark):
    m = lake(
        spark,
        orders=[
            _order("early", "c1", "2017-01-01 00:00:00", "2017-01-19 18:00:00"),
            _order("same", "c1", "2017-01-01 00:00:00", "2017-01-20 18:00:00"),
            _order("late", "c1", "2017-01-01 00:00:00", "2017-01-21 00:00:00"),
        ],
        customers=[_customer("c1", "u1")],
    )
    got = {r.order_id: (r.delivery_delay_days, r.is_late_delivery) for r in m.orders.collect()}
    assert got == {"early": (-1, False), "same": (0, False), "late": (1, True)}


def test_unpaid_orders_count_as_zero_in_means(spark):
    m = lake(
        spark,
        orders=[_order("o1", "c1", "2017-01-01 10:00:00"), _order("o2", "c2", "2017-01-01 11:00:00")],
        customers=[_customer("c1", "u1"), _customer("c2", "u2")],
        payments=[_payment("o1", "10")],
    )
    (day,) = m.mart("daily_sales").collect()
    assert (day.total_orders, day.total_payment_value, day.avg_order_value) == (2, 10.0, 5.0)


def test_repeated_customer_row_doubles_revenue_not_orders(spark):
    m = lake(
        spark,
        orders=[_order("o1", "c1", "2017-01-01 10:00:00")],
        customers=[_customer("c1", "u1"), _customer("c1", "u1", city="santos")],
        payments=[_payment("o1", "10")],
    )
    (day,) = m.mart("daily_sales").collect()
    assert (day.total_orders, day.total_payment_value) == (1, 20.0)


def test_first_location_is_per_column_in_arrival_order(spark):
    m = lake(
        spark,
        orders=[_order("o1", "c1", "2017-01-01 10:00:00", line=2), _order("o2", "c2", "2017-02-01 10:00:00", line=3)],
        customers=[_customer("c1", "u1", city=None, state="RJ"), _customer("c2", "u1", city="niteroi", state="SP")],
    )
    (person,) = m.mart("customer_lifetime_value").collect()
    assert (person.customer_city, person.customer_state, person.total_orders, person.repeat_customer_flag) == (
        "niteroi", "RJ", 2, True,
    )


def test_unknown_products_and_sellers(spark):
    m = lake(
        spark,
        orders=[_order("o1", "c1", "2017-01-01 10:00:00")],
        customers=[_customer("c1", "u1")],
        order_items=[_item("o1", "1", "10", product="ghost", seller="nobody")],
    )
    (product,) = m.mart("product_performance").collect()
    assert (product.product_id, product.product_category_name, product.product_category_name_english) == (
        "ghost", None, "unknown",
    )
    assert m.mart("seller_performance").count() == 0


def test_null_price_drops_item_from_total_value(spark):
    m = lake(
        spark,
        products=[{"product_id": "p1", "product_category_name": "x"}],
        order_items=[_item("o1", "1", None, freight="2.0"), _item("o1", "2", "3.0", freight="2.0")],
    )
    (product,) = m.mart("product_performance").collect()
    assert (product.product_revenue, product.freight_revenue, product.total_value) == (3.0, 4.0, 5.0)


def test_city_without_delivery_has_null_late_rate(spark):
    m = lake(
        spark,
        orders=[_order("o1", "c1", "2017-01-01 10:00:00", status="shipped")],
        customers=[_customer("c1", "u1")],
    )
    (city,) = m.mart("regional_sales").collect()
    assert city.delivered_orders == 0 and city.late_order_rate_pct is None


def test_report_rounding_is_half_away_from_zero(spark):
    df = spark.createDataFrame([("2017-01", 1, 1, 1.0, 0.0, 0.0, 0.125, None, 0.125)],
                               "order_purchase_month string, total_orders bigint, delivered_orders bigint, "
                               "total_payment_value double, product_revenue double, freight_revenue double, "
                               "avg_order_value double, revenue_per_customer double, avg_review_score double")
    (row,) = queries.monthly_revenue_trend(df).collect()
    assert row.avg_order_value == 0.13


def test_dense_rank_ties_and_top_k_tie_break(spark):
    sellers = spark.createDataFrame(
        [("b", "x", "SP", 10.0), ("a", "x", "SP", 10.0), ("c", "x", "SP", 5.0)],
        "seller_id string, seller_city string, seller_state string, product_revenue double",
    )
    ranks = {r.seller_id: r.revenue_rank for r in reports.revenue_rank_by_seller(sellers).collect()}
    assert ranks == {"a": 1, "b": 1, "c": 2}
    full = sellers.select(
        "*",
        *[F.lit(0).cast("bigint").alias(c) for c in ("total_orders", "total_items_sold", "unique_products", "unique_customers")],
        *[F.lit(0.0).alias(c) for c in ("freight_revenue", "total_value", "avg_item_price")],
    )
    assert [r.seller_id for r in queries.top_sellers(full, k=1).collect()] == ["a"]


def test_distributed_dense_rank_matches_window(spark):
    df = spark.range(0, 500).select((F.col("id") % 37).cast("double").alias("v"), F.col("id"))
    ranked = {r.id: r.rank for r in dense_rank_desc(df, "v", "rank").collect()}
    expected = {r.id: r.rank for r in df.selectExpr("id", "dense_rank() OVER (ORDER BY v DESC) AS rank").collect()}
    assert ranked == expected


@pytest.mark.parametrize("values, median", [([1.0, 3.0, 2.0], 2.0), ([4.0, 1.0, 2.0, 10.0], 3.0), ([5.0, 5.0], 5.0)])
def test_exact_median(spark, values, median):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    assert spark.range(1).select(exact_median(df, "v")).first()[0] == median


def test_slicer_only_filters_its_own_mart(spark):
    m = lake(
        spark,
        orders=[_order("o1", "c1", "2017-01-01 10:00:00"), _order("o2", "c1", "2017-01-02 10:00:00")],
        customers=[_customer("c1", "u1")],
        reviews=[_review("r1", "o1", "5"), _review("r2", "o2", "1")],
    )
    base = {r.measure: r.value for r in measures.kpi_sliced(m.marts(), measures.Slicers()).collect()}
    sliced = {r.measure: r.value for r in measures.kpi_sliced(m.marts(), measures.Slicers(review_scores=[1])).collect()}
    assert base["five_star_reviews"] == 1 and sliced["five_star_reviews"] == 0
    assert sliced["total_orders"] == base["total_orders"] == 2


def test_histogram_lists_empty_bins_and_puts_max_in_last(spark):
    clv = spark.createDataFrame([(0.0,), (1.0,), (10.0,), (10.0,)], "total_payment_value double")
    bins = {r.bin: r.customers for r in reports.clv_histogram(clv).collect()}
    assert len(bins) == 20 and (bins[1], bins[3], bins[20]) == (1, 1, 2) and sum(bins.values()) == 4
