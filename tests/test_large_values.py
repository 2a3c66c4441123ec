"""Numbers at the edge of what doubles and whole cents hold, and the order of a written mart. All values are made up."""

from __future__ import annotations

from pyspark.sql import functions as F

from martworks.functions import round_half_away
from martworks.functions.parse import parse_columns, parse_integer
from martworks.operators.analytics import reports
from martworks.operators.gold.marts import in_report_order


def test_integers_beyond_doubles_stay_exact(spark):
    texts = {
        "9007199254740993": 9007199254740993, "9223372036854775807": 2**63 - 1, "9223372036854775808": None, "-2.0": -2,
        "2.5": None, "1e3": 1000, " 7. ": 7, ".5": None, "1e400": None, "x": None, "0." + "0" * 30: 0,
    }
    table = spark.createDataFrame([(t, t) for t in texts], "text string, n string")
    for found in (parse_columns(table, integers=["n"]), table.withColumn("n", parse_integer(F.col("n")))):
        assert dict(map(tuple, found.collect())) == texts


def test_absurd_amounts_keep_rank_share_and_size(spark):
    states = [("SP", "a", 1e17), ("RJ", "b", 3e16), ("MG", "c", 10.0), ("BA", "d", 10.0)]
    ranks = reports.revenue_rank_by_state(spark.createDataFrame(states, "customer_state string, customer_city string, total_payment_value double"))
    assert {r[0]: r[2] for r in ranks.collect()} == {"SP": 1, "RJ": 2, "MG": 3, "BA": 3}
    sellers = spark.createDataFrame([(s, v) for s, _, v in states], "seller_id string, product_revenue double")
    assert {r[0]: r[2] for r in reports.revenue_rank_by_seller(sellers).collect()} == {"SP": 1, "RJ": 2, "MG": 3, "BA": 3}
    products = spark.createDataFrame([(s, v, 1) for s, _, v in states], "product_category_name_english string, product_revenue double, total_items_sold long")
    shares = [r["revenue_share"] for r in reports.category_share(products).collect()]
    assert abs(sum(shares) - 1) < 1e-9 and all(0 <= s <= 1 for s in shares)
    rounded = spark.range(1).select(*[round_half_away(F.lit(x)) for x in (1e17, -1e17, 0.125, -2.345678)]).first()
    assert tuple(rounded) == (1e17, -1e17, 0.13, -2.35)


def test_delays_are_written_from_early_to_late(spark, tmp_path):
    labels = ["on_time_or_early", "late_1_3_days", "late_4_7_days", "late_8_plus_days"]
    rows = [(state, label) for label in sorted(labels) for state in ("SP", "BA")]
    mart = spark.createDataFrame(rows, "customer_state string, delay_status string").repartition(4)
    in_report_order("delivery_delay_analysis", mart).write.parquet(f"{tmp_path}/mart")
    files = sorted((tmp_path / "mart").glob("part-*"))
    found = [tuple(r) for file in files for r in spark.read.parquet(str(file)).collect()]
    assert found == [(state, label) for state in ("BA", "SP") for label in labels]
