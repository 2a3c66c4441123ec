"""Products bought in the same order, and how much more often than chance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Products of an order that one task pairs with each other. A larger order is dealt out over several.
SHARE = 200


def bought_together(items: DataFrame, share: int = SHARE) -> DataFrame:
    """One row per pair of different products that share at least one order of ``items`` (``order_id``, ``product_id``).

    An order's basket is the set of its products. Returns ``product_a`` <
    ``product_b``, ``orders_together``, ``orders_a``, ``orders_b`` and
    ``lift``, the number of shared baskets over what chance would give.

    Each product meets only the products of its own orders, and pairs are
    counted within tasks before they are shuffled, so very popular products
    cost no more than their orders. The first products of a very large order
    are dealt out by a hash, and each share meets all the others.
    """
    baskets = items.select("order_id", "product_id").where("order_id IS NOT NULL AND product_id IS NOT NULL").distinct()
    sizes = baskets.groupBy("order_id").agg(F.ceil(F.count("*") / share).cast("int").alias("shares"))
    dealt = baskets.join(sizes, "order_id")
    a = dealt.select("order_id", F.col("product_id").alias("product_a"), F.pmod(F.hash("product_id"), "shares").alias("share"))
    every = F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share")
    b = dealt.select("order_id", F.col("product_id").alias("product_b"), every)
    together = (
        a.join(b, ["order_id", "share"])
        .where("product_a < product_b")
        .groupBy("product_a", "product_b")
        .agg(F.count("*").alias("orders_together"))
    )
    orders = baskets.groupBy("product_id").agg(F.count("*").alias("n"))
    lift = F.col("orders_together") * F.lit(1.0) * baskets.agg(F.countDistinct("order_id")).scalar()
    return (
        together.join(orders.toDF("product_a", "orders_a"), "product_a")
        .join(orders.toDF("product_b", "orders_b"), "product_b")
        .select(
            "product_a",
            "product_b",
            "orders_together",
            "orders_a",
            "orders_b",
            (lift / (F.col("orders_a") * F.col("orders_b"))).alias("lift"),
        )
    )
