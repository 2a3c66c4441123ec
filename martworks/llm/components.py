"""Connected components of links between rows."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martworks.llm.scratch import written


def _through(rows: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    """``rows`` with each value of ``column`` replaced by its parent, if it has one."""
    joined = rows.join(parents, rows[column] == parents["node"], "left")
    return joined.select(
        *[F.coalesce("parent", column).alias(column) if c == column else rows[c] for c in rows.columns]
    )


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component_id`` (its smallest reachable node) for every end of ``links`` (``a``, ``b``).

    Each round joins every node to the least of its neighbours in an order
    drawn anew, which shrinks the graph by a constant factor on average,
    whatever its shape. Rounds are written out, so a lost executor costs no
    earlier round, and no step gathers a component or the neighbours of a
    node. Loops and repeated links do no harm.
    """
    links = written(links.select(F.col("a").cast("long"), F.col("b").cast("long")).where("a <> b").distinct())
    labels = links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
    labels = labels.withColumn("label", F.col("node"))
    for turn in count():
        if links.isEmpty():
            break
        ends = links.union(links.select("b", "a")).toDF("node", "other")
        rank = F.xxhash64(F.lit(turn), "other")
        least = ends.groupBy("node").agg(F.min(rank).alias("rank"), F.min_by("other", rank).alias("parent"))
        parents = written(least.where(F.col("rank") < F.xxhash64(F.lit(turn), "node")).select("node", "parent"))
        links = written(_through(_through(links, "a", parents), "b", parents).where("a <> b").distinct())
        labels = _through(labels, "label", parents)
    labels = written(labels)
    smallest = written(labels.groupBy("label").agg(F.min("node").alias("component_id")))
    return labels.join(smallest, "label").select("node", "component_id")
