"""Freight, distance, delivery time and lateness between the states of sellers and customers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martworks.functions.dates import elapsed_days
from martworks.functions.money import money_sum, pct, ratio

EARTH_RADIUS_KM = 6371.0


def great_circle_km(lat_a: Column, lng_a: Column, lat_b: Column, lng_b: Column) -> Column:
    """Distance of two points on a sphere, in degrees; null for a null or impossible coordinate."""
    a, b = F.radians(lat_a), F.radians(lat_b)
    half = lambda x: F.pow(F.sin(x / 2), 2)
    chord = half(b - a) + F.cos(a) * F.cos(b) * half(F.radians(lng_b - lng_a))
    possible = (F.abs(lat_a) <= 90) & (F.abs(lat_b) <= 90) & (F.abs(lng_a) <= 180) & (F.abs(lng_b) <= 180)
    return F.when(possible, 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0)))))


def _placed(parties: DataFrame, points: DataFrame, who: str, *columns: str) -> DataFrame:
    """``columns`` and the state of customers or sellers, with the point of their ZIP code where it is known."""
    at = points.select(
        F.col("geolocation_zip_code_prefix").alias("zip"),
        F.col("geolocation_lat").alias(f"{who}_lat"),
        F.col("geolocation_lng").alias(f"{who}_lng"),
    )
    return (
        parties.where(F.col(f"{who}_state").isNotNull())
        .join(at, F.col(f"{who}_zip_code_prefix") == F.col("zip"), "left")
        .select(*columns, f"{who}_state", f"{who}_lat", f"{who}_lng")
    )


def shipping_lanes(items: DataFrame, orders: DataFrame, customers: DataFrame, sellers: DataFrame, points: DataFrame) -> DataFrame:
    """One row per seller state and customer state with delivered items between them.

    Freight and distance are means over items, delivery days and the share
    of late deliveries over orders. Items are combined per order first, so
    that no later step has to tell orders apart.
    """
    bought, delivered = F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date")
    late = F.coalesce(elapsed_days(F.col("order_estimated_delivery_date"), delivered) > 0, F.lit(False))
    sent = orders.where(delivered.isNotNull()).select(
        "order_id", "customer_id", elapsed_days(bought, delivered).alias("days"), late.alias("late")
    )
    moved = (
        items.select("order_id", "seller_id", "freight_value")
        .join(sent.join(_placed(customers, points, "customer", "customer_id"), "customer_id"), "order_id")
        .join(_placed(sellers, points, "seller", "seller_id"), "seller_id")
        .withColumn("km", great_circle_km(*map(F.col, ("seller_lat", "seller_lng", "customer_lat", "customer_lng"))))
    )
    lane = ["seller_state", "customer_state"]
    by_order = moved.groupBy(*lane, "order_id").agg(
        F.count("*").alias("items"),
        money_sum(F.col("freight_value")).alias("freight"),
        F.count("freight_value").alias("n_freight"),
        F.sum("km").alias("km"),
        F.count("km").alias("n_km"),
        F.max("days").alias("days"),
        F.max("late").alias("late"),
    )
    return by_order.groupBy(*lane).agg(
        F.count("*").alias("total_orders"),
        F.sum("items").alias("total_items"),
        ratio(money_sum(F.col("freight")), F.sum("n_freight")).alias("avg_freight_value"),
        ratio(F.sum("km"), F.sum("n_km")).alias("avg_distance_km"),
        ratio(F.sum("days"), F.count("days")).alias("avg_delivery_days"),
        pct(F.count_if("late"), F.count("*")).alias("late_order_rate_pct"),
    )
