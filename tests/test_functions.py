"""Scalar column functions: null tokens, stripping, ZIPs, parsing, day counts, buckets, rounding."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from martworks.functions import (
    delay_bucket,
    elapsed_days,
    installment_bucket,
    null_if_token,
    pack_ids,
    pad_zip,
    parse_double,
    parse_integer,
    parse_timestamp,
    pct,
    round_half_away,
    round_half_even,
    strip,
    strip_lower,
    unpack_ids,
)
from martworks.functions.parse import parse_columns


def _one(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_null_tokens_are_whole_cell_only(spark):
    got = _one(spark, ["NA", "n/a", "", "None", " NA", "nan", "x", None], null_if_token)
    assert got == [None, None, None, None, " NA", None, "x", None]


def test_strip_removes_unicode_whitespace_and_keeps_case(spark):
    got = _one(spark, ["　 São \t", "\r\n", " a b "], strip)
    assert got == ["São", "", "a b"]
    assert _one(spark, ["  RIO  de janeiro "], strip_lower) == ["rio  de janeiro"]


def test_pad_zip_pads_and_never_truncates(spark):
    assert _one(spark, ["123", "1234567", None, "01037"], pad_zip) == ["00123", "1234567", None, "01037"]


def test_parse_numbers(spark):
    got = _one(spark, ["12.90", " 3 ", "12,90", "abc", "-1e2", ".5", "+4", "NaN", "Infinity", "1e999"], parse_double)
    assert got == [12.9, 3.0, None, None, -100.0, 0.5, 4.0, None, None, None]


def test_parse_integers_accept_whole_values_only(spark):
    got = _one(spark, ["3.0", "2.5", "x", "", "7", "1e1"], parse_integer)
    assert got == [3, None, None, None, 7, 10]


def test_parse_timestamps(spark):
    got = _one(
        spark,
        [" 2017-01-02 03:04:05 ", "2017-02-30 00:00:00", "2017-01-02", "2017-01-02T03:04:05", "31/12/2017", "2017-1-2 3:4:5"],
        parse_timestamp,
    )
    assert got == [
        dt.datetime(2017, 1, 2, 3, 4, 5),
        None,
        dt.datetime(2017, 1, 2),
        dt.datetime(2017, 1, 2, 3, 4, 5),
        None,
        None,
    ]


def test_parse_columns_matches_single_column_parsers(spark):
    values = ["3.0", "2.5", " 12.90 ", "abc", "1e2", None]
    df = spark.createDataFrame([(v, v, v) for v in values], "a string, b string, c string")
    staged = parse_columns(df, doubles=["a"], integers=["b"]).collect()
    single = df.select(parse_double(F.col("a")).alias("a"), parse_integer(F.col("b")).alias("b")).collect()
    assert [(r.a, r.b) for r in staged] == [(r.a, r.b) for r in single]


@pytest.mark.parametrize(
    "start, end, days",
    [
        ("2017-01-02 12:00:00", "2017-01-02 06:00:00", -1),
        ("2017-01-01 00:00:00", "2017-01-01 18:00:00", 0),
        ("2017-01-01 00:00:00", "2017-01-02 00:00:00", 1),
        ("2017-10-15 00:00:00", "2017-10-16 00:30:00", 1),
    ],
)
def test_elapsed_days_are_floored_and_zone_free(spark, start, end, days):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        df = spark.createDataFrame([(start, end)], "a string, b string").select(
            F.col("a").cast("timestamp_ntz").alias("a"), F.col("b").cast("timestamp_ntz").alias("b")
        )
        assert df.select(elapsed_days(F.col("a"), F.col("b"))).first()[0] == days
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_bucket_upper_bounds_are_inclusive(spark):
    delays = _one(spark, [0, 1, 3, 4, 7, 8, -9999, -10000, 10001], delay_bucket, "bigint")
    assert delays == [
        "on_time_or_early",
        "late_1_3_days",
        "late_1_3_days",
        "late_4_7_days",
        "late_4_7_days",
        "late_8_plus_days",
        "on_time_or_early",
        None,
        None,
    ]
    installments = _one(spark, [1, 2, 3, 4, 6, 7, 12, 13, 0, None], installment_bucket, "bigint")
    assert installments == ["1", "2-3", "2-3", "4-6", "4-6", "7-12", "7-12", "13+", None, None]


def test_rounding_rules(spark):
    assert _one(spark, [0.125, 0.135, -0.125, 2.675], round_half_even, "double")[:3] == [0.12, 0.14, -0.12]
    assert _one(spark, [0.125, -0.125, 0.0, None], round_half_away, "double") == [0.13, -0.13, 0.0, None]
    df = spark.createDataFrame([(1, 8), (3, 0)], "a bigint, b bigint")
    assert [r[0] for r in df.select(pct(F.col("a"), F.col("b"))).collect()] == [12.5, None]


@pytest.mark.parametrize(
    "amounts, total, mean",
    [
        ([1.25, 9e99, 2.5], 9e99, 3e99),
        ([10.0, 9e99], 9e99, 4.5e99),
        ([0.004, 0.004, 0.004], 0.012, 0.004),
        ([5e16, 6e16], 1.1e17, 5.5e16),
        ([0.1, 0.2, None], 0.3, 0.15),
        ([None], 0.0, None),
    ],
)
def test_money_sums_and_means_keep_every_amount(spark, amounts, total, mean):
    from martworks.functions import money_avg, money_sum

    df = spark.createDataFrame([(a,) for a in amounts], "v double")
    got = df.agg(money_sum(F.col("v")), money_avg(F.col("v"))).first()
    assert got[0] == pytest.approx(total)
    assert got[1] == (None if mean is None else pytest.approx(mean))


def test_packed_ids_stay_different_and_come_back(spark):
    digits = "00ff" * 8
    ids = [digits, digits.upper(), digits[:-1], digits + "00", "", "o1", "fifteen bytes..", "sixteen bytes...", "é" * 8, "x" * 32, None]
    packed = pack_ids(spark.createDataFrame([(i, i) for i in ids], "order_id string, text string"))
    assert packed.select("order_id").distinct().count() == len(ids)
    assert packed.where(f"text = '{digits}'").select(F.octet_length("order_id")).first()[0] == 16
    assert unpack_ids(packed).where("order_id <=> text").count() == len(ids)
