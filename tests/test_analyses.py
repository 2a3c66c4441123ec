"""Baskets and the risk of late delivery, on small made-up orders with worked-out results."""

from __future__ import annotations

import tempfile
from datetime import date, datetime, timedelta

import pytest
from pyspark.ml import PipelineModel

from martworks.operators.analytics import late_risk
from martworks.operators.analytics.baskets import bought_together
from martworks.operators.analytics.cohorts import customer_cohorts
from martworks.operators.analytics.review_words import review_words
from martworks.operators.analytics.shipping import shipping_lanes
from martworks.plans.model import RawSilver
from martworks.schemas import TABLES
from tests.conftest import landed


@pytest.mark.parametrize("share", [1, 2, 200])
def test_bought_together(spark, share):
    baskets = {"o1": "abc", "o2": "aab", "o3": "a", "o4": "d", None: "ab"}
    rows = [(order, product) for order, products in baskets.items() for product in products] + [("o1", None)]
    found = bought_together(spark.createDataFrame(rows, "order_id string, product_id string"), share).collect()
    assert sorted(map(tuple, found)) == [
        ("a", "b", 2, 3, 2, pytest.approx(2 * 4 / 6)), ("a", "c", 1, 3, 1, pytest.approx(4 / 3)), ("b", "c", 1, 2, 1, 2.0),
    ]


def test_customer_cohorts(spark):
    rows = [
        ("p", "o1", date(2017, 11, 3), 10.0), ("p", "o2", date(2017, 11, 9), 5.5), ("p", "o3", date(2018, 1, 1), 1.0),
        ("q", "o4", date(2017, 11, 30), 2.0), ("r", "o5", date(2018, 1, 31), None), (None, "o6", date(2017, 1, 1), 9.0),
    ]
    orders = spark.createDataFrame(rows, "customer_unique_id string, order_id string, order_purchase_date date, payment_value double")
    assert sorted(map(tuple, customer_cohorts(orders).collect())) == [
        ("2017-11", 0, 2, 2, 100.0, 3, 17.5), ("2017-11", 2, 2, 1, 50.0, 1, 1.0), ("2018-01", 0, 1, 1, 100.0, 1, 0.0),
    ]


def test_review_words(spark):
    rows = [(5, "Ótimo", "ótimo, muito BOM!"), (1, None, "muito-ruim\n2x"), (3, " ", None), (4, None, "e\u0301 bom")]
    reviews = spark.createDataFrame(rows, "review_score long, review_comment_title string, review_comment_message string")
    found = {r["word"]: tuple(r)[1:] for r in review_words(reviews).collect()}
    gap = lambda n, mean: (n, mean, pytest.approx(mean - 10 / 3))
    assert found == {
        "ótimo": gap(1, 5.0), "muito": gap(2, 3.0), "bom": gap(2, 4.5), "ruim": gap(1, 1.0), "x": gap(1, 1.0), "e\u0301": gap(1, 4.0),
    }


def test_shipping_lanes(spark):
    day = lambda n: datetime(2018, 1, n)
    table = lambda rows, columns: spark.createDataFrame(rows, columns)
    orders = [("o1", "c1", day(1), day(5), day(9)), ("o2", "c2", day(1), day(11), day(9)), ("o3", "c1", day(1), None, day(9)), ("o4", "c3", day(1), day(2), day(9))]
    items = [("o1", "s1", 10.0), ("o1", "s1", 20.0), ("o2", "s1", None), ("o3", "s1", 1.0), ("o4", "s1", 1.0), ("o1", "none", 1.0)]
    found = shipping_lanes(
        table(items, "order_id string, seller_id string, freight_value double"),
        table(orders, "order_id string, customer_id string, order_purchase_timestamp timestamp, order_delivered_customer_date timestamp, order_estimated_delivery_date timestamp"),
        table([("c1", "1", "SP"), ("c2", "2", "SP"), ("c3", "1", None)], "customer_id string, customer_zip_code_prefix string, customer_state string"),
        table([("s1", "3", "RJ")], "seller_id string, seller_zip_code_prefix string, seller_state string"),
        table([("1", 0.0, 90.0), ("2", 91.0, 0.0), ("3", 0.0, 0.0)], "geolocation_zip_code_prefix string, geolocation_lat double, geolocation_lng double"),
    )
    # A quarter of the equator; the second order's ZIP code has an impossible point.
    assert [tuple(r) for r in found.collect()] == [("RJ", "SP", 2, 3, 15.0, pytest.approx(6371 * 3.14159265 / 2), 7.0, 50.0)]


CUTOFF = date(2018, 1, 1)


def market(spark, hide_outcomes: bool) -> RawSilver:
    """Orders of two sellers, one of whom is often late; newer ones with or without what happened after purchase."""
    orders, items = [], []
    for i in range(400):
        new, slow = i >= 300, i % 2
        bought = datetime(2018, 2, 1) if new else datetime(2017, 3, 1) + timedelta(days=i % 90)
        days = 12 if slow and i % 3 else 5
        row = {"order_id": f"o{i}", "customer_id": f"c{i}", "order_purchase_timestamp": bought, "order_status": "delivered"}
        row["order_estimated_delivery_date"] = None if i == 399 else bought + timedelta(days=9)
        if not (new and hide_outcomes):
            row |= {"order_approved_at": bought, "order_delivered_customer_date": bought + timedelta(days=days)}
        orders.append(row)
        if i != 398:
            items.append({"order_id": f"o{i}", "order_item_id": 1, "product_id": "unknown", "seller_id": f"s{slow}", "price": 5, "freight_value": 1})
    if hide_outcomes:
        orders = [row | {"order_status": "created"} if row["order_id"] >= "o3" else row for row in orders]
    given = {"orders": orders, "order_items": items}
    tables = {name: landed(spark, name, given.get(name, [])) for name in TABLES}
    return RawSilver(tables.get)


def test_late_risk_uses_only_what_is_known_at_purchase(spark):
    folder, scores = tempfile.mkdtemp(prefix="martworks-model-"), []
    features = late_risk.order_features(market(spark, False), CUTOFF)
    late_risk.learn_late_risk(features).save(f"{folder}/model")
    model = PipelineModel.load(f"{folder}/model")
    for hidden in (False, True):
        scored = late_risk.score_late_risk(model, late_risk.order_features(market(spark, hidden), CUTOFF), CUTOFF)
        scores.append({r[0]: r[1] for r in scored.collect()})
        if not hidden:
            found = late_risk.quality(scored).first()
            assert found["delivered_orders"] == 100 and found["late_orders"] > 20 and found["area_under_curve"] > 0.75
    assert scores[0] == scores[1] and set(scores[0]) == {f"o{i}" for i in range(300, 400)}
    assert all(0 <= p <= 1 for p in scores[0].values()) and scores[0]["o301"] > 2 * scores[0]["o300"]
