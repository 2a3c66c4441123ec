"""The risk that an order arrives late, learned from past deliveries and known at purchase."""

from __future__ import annotations

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martworks.functions import elapsed_days
from martworks.operators.gold.base import payments_by_order
from martworks.plans.model import SilverSource

#: Past deliveries of a seller or state count as much as so many of average lateness.
PRIOR = 20
FEATURES = (
    "promised_days", "no_promise", "weekend", "lines", "price", "freight", "weight", "installments", "seller_rate", "state_rate",
)


def _lateness(past: DataFrame, key: str) -> DataFrame:
    """How many past orders each ``key`` had, and how many of them came late."""
    return past.groupBy(key).agg(F.count("*").alias(f"{key}_orders"), F.sum("late").alias(f"{key}_late"))


def _rate(key: str, average: Column) -> Column:
    """The late rate of ``key`` in past orders, without the order itself, drawn towards the average."""
    own, known = F.col("is_past").cast("int"), F.coalesce(f"{key}_orders", F.lit(0))
    late = F.coalesce(f"{key}_late", F.lit(0)) - F.when(F.col("is_past"), F.col("late")).otherwise(0)
    return (late + PRIOR * average) / (F.greatest(known - own, F.lit(0)) + PRIOR)


def order_features(silver: SilverSource, cutoff: date) -> DataFrame:
    """Features of every order with ``order_id``, ``purchased``, ``is_past`` (delivered before ``cutoff``) and ``late``.

    An order's features hold only what is known at purchase, and what had
    happened to other orders before ``cutoff``. Its seller is that of its
    dearest item. What is missing or unknown counts as average.
    """
    orders, delivered = silver.table("orders"), F.col("order_delivered_customer_date")
    purchased, promised = F.col("order_purchase_timestamp"), F.col("order_estimated_delivery_date")
    items = silver.table("order_items").join(silver.table("products").select("product_id", "product_weight_g"), "product_id", "left")
    baskets = items.groupBy("order_id").agg(
        F.count("*").alias("lines"),
        F.sum("price").alias("price"),
        F.sum("freight_value").alias("freight"),
        F.sum("product_weight_g").alias("weight"),
        F.max_by("seller_id", F.struct("price", "seller_id")).alias("seller"),
    )
    states = silver.table("customers").groupBy("customer_id").agg(F.min("customer_state").alias("state"))
    payments = payments_by_order(silver.table("payments")).select("order_id", F.col("max_installments").alias("installments"))
    days = F.timestamp_diff("SECOND", purchased, promised) / 86400
    known = (
        orders.select(
            "order_id",
            "customer_id",
            purchased.alias("purchased"),
            F.coalesce(delivered < F.lit(cutoff).cast("timestamp_ntz"), F.lit(False)).alias("is_past"),
            F.when(delivered.isNotNull(), F.coalesce(elapsed_days(promised, delivered) > 0, F.lit(False)).cast("int")).alias("late"),
            days.alias("promised_days"),
            F.isnull(promised).cast("int").alias("no_promise"),
            F.dayofweek(purchased).isin(1, 7).cast("int").alias("weekend"),
        )
        .join(baskets, "order_id", "left")
        .join(payments, "order_id", "left")
        .join(states, "customer_id", "left")
    )
    past = known.where("is_past")
    average = F.coalesce(past.agg(F.avg("late")).scalar(), F.lit(0.0))
    rated = known.join(_lateness(past, "seller"), "seller", "left").join(_lateness(past, "state"), "state", "left")
    rates = {f"{key}_rate": _rate(key, average) for key in ("seller", "state")}
    return rated.withColumns(rates).fillna(0, list(FEATURES)).select("order_id", "purchased", "is_past", "late", *FEATURES)


def learn_late_risk(features: DataFrame) -> PipelineModel:
    """A logistic model of lateness, learned from the past orders among ``features``.

    Save it and load it again before scoring: a model that was just fitted
    still holds its session, which Spark can't send to other machines.
    """
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    past = features.where("is_past").withColumn("label", F.col("late").cast("double"))
    model = LogisticRegression(regParam=0.001, maxIter=50).fit(assembler.transform(past))
    return PipelineModel([assembler, model])


def score_late_risk(model: PipelineModel, features: DataFrame, cutoff: date) -> DataFrame:
    """``order_id``, ``late_probability`` and, once delivered, ``late`` of every order bought from ``cutoff`` on."""
    newer = features.where(F.col("purchased") >= F.lit(cutoff).cast("timestamp_ntz"))
    return model.transform(newer).select("order_id", vector_to_array("probability")[1].alias("late_probability"), "late")


def quality(scored: DataFrame) -> DataFrame:
    """How many scored orders were delivered and late, and how often a late one scores above another: one row."""
    delivered = scored.where("late IS NOT NULL").withColumn("late", F.col("late").cast("double"))
    area = BinaryClassificationEvaluator(rawPredictionCol="late_probability", labelCol="late", numBins=0).evaluate(delivered)
    return delivered.agg(F.count("*").alias("delivered_orders"), F.sum("late").cast("bigint").alias("late_orders"), F.lit(area).alias("area_under_curve"))
