"""Near-duplicate embeddings by cosine similarity within each label."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martworks.llm.components import connected_components
from martworks.llm.scratch import written

THRESHOLD = 0.98
#: Vectors in a tile, about.
TILE = 1500
#: Pairs that are computed in full precision at once.
PAIRS = 50_000


def quantised(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unit vectors as 8-bit integers, the scale of each, and a bound on each one's rounding error (its length)."""
    scale = np.abs(unit).max(1) / 127
    whole = np.rint(unit / scale[:, None]).astype(np.int8)
    return whole, scale, np.linalg.norm(unit - whole * scale[:, None], axis=1) + 1e-9


def similar_pairs(a: np.ndarray, b: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of rows of ``a`` and ``b`` with a cosine of ``threshold`` or more.

    The cosine of two vectors differs from that of their 8-bit forms by at
    most the first one's error plus the second's times the first one's
    rounded length. Only pairs that can reach the threshold within this bound
    are computed in double precision.
    """
    length_a, length_b = np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1)
    (qa, scale_a, error_a), (qb, scale_b, error_b) = quantised(a / length_a[:, None]), quantised(b / length_b[:, None])
    # Products of 8-bit integers summed in 32-bit floats are exact up to a thousand dimensions; beyond, 64 bits.
    exact = np.float32 if a.shape[1] <= 1000 else np.float64
    rough = (qa.astype(exact) @ qb.T.astype(exact)) * scale_a[:, None] * scale_b
    left, right = np.nonzero(rough + error_a[:, None] + (1 + error_a)[:, None] * error_b >= threshold - 1e-6)
    keep = np.zeros(len(left), bool)
    for i in range(0, len(left), PAIRS):
        x, y = left[i : i + PAIRS], right[i : i + PAIRS]
        keep[i : i + PAIRS] = np.einsum("ij,ij->i", a[x], b[y]) / (length_a[x] * length_b[y]) >= threshold
    return left[keep], right[keep]


def least_reachable(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``n`` positions the smallest one that the pairs lead to."""
    least = np.arange(n)
    while True:
        before = least.copy()
        low = np.minimum(least[left], least[right])
        np.minimum.at(least, left, low)
        np.minimum.at(least, right, low)
        least = least[least]
        if (least == before).all():
            return least


def _tile_links(table: pa.Table, threshold: float) -> pa.Table:
    """For the linked vectors of one pair of tiles: how many others they link with, and one they are connected to."""
    table = table.combine_chunks().sort_by("vec_id")
    ids, copies, block = (table.column(c).to_numpy() for c in ("vec_id", "copies", "block"))
    vectors = table.column("embedding").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    first = np.flatnonzero(block == block.min())
    second = np.flatnonzero(block != block.min())
    left, right = similar_pairs(vectors[first], vectors[second if len(second) else first], threshold)
    left, right = first[left], (second if len(second) else first)[right]
    if not len(second):
        left, right = left[left < right], right[left < right]
    n_links = np.bincount(left, copies[right], len(ids)) + np.bincount(right, copies[left], len(ids))
    least, linked = least_reachable(len(ids), left, right), np.flatnonzero(n_links)
    return pa.table({"vec_id": ids[linked], "n_links": n_links[linked].astype(np.int64), "to": ids[least[linked]]})


def embedding_duplicates(vectors: DataFrame, threshold: float = THRESHOLD, tile: int = TILE) -> DataFrame:
    """Links between ``vectors`` (``vec_id``, ``embedding``, ``label``) of the same label and their groups.

    Equal vectors are one from the start, with their number as a weight. The
    others are dealt into tiles of about ``tile``, and each pair of tiles of
    a label is one task's group, so a label of any size is spread evenly. A
    tile pair returns link counts and one connection for each linked vector,
    never its pairs.

    Returns ``vec_id``, ``n_links``, ``component_id`` (the smallest connected
    id) and ``kept`` (it is that one), one row per input row. Vectors link
    with nothing when their label is null or they are null, empty, zero or
    hold null or non-finite components; vectors of different lengths don't
    link with each other.
    """
    rows = vectors.select(
        F.col("vec_id").cast("long"), F.col("label"), F.col("embedding").cast("array<double>").alias("embedding")
    )
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    usable = F.coalesce(usable, F.lit(False))
    same = ["label", "embedding"]
    distinct = written(
        rows.where(usable).groupBy(*same).agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    ).withColumn("dims", F.size("embedding"))
    sizes = written(distinct.groupBy("label", "dims").agg(F.ceil(F.count("*") / tile).alias("blocks")))
    dealt = (
        distinct.join(sizes, ["label", "dims"])
        .withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    )
    found = written(
        dealt.select("label", "dims", "low", "high", "vec_id", "copies", "block", "embedding")
        .groupBy("label", "dims", "low", "high")
        .applyInArrow(lambda t: _tile_links(t, threshold), "vec_id long, n_links long, to long")
    )
    groups = connected_components(found.select(F.col("vec_id").alias("a"), F.col("to").alias("b")))
    counts = found.groupBy("vec_id").agg(F.sum("n_links").alias("others"))
    firsts = written(
        distinct.join(counts, "vec_id", "left")
        .join(groups, F.col("vec_id") == F.col("node"), "left")
        .select(
            *same,
            (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component_id", "vec_id").alias("component_id"),
        )
    )
    linked = rows.where(usable).join(firsts, same).select("vec_id", "n_links", "component_id")
    alone = rows.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))
