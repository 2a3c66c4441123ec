"""Hard negatives for contrastive training: vectors of other labels that score nearly as high as a positive."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from martworks.llm.cover_tree import CoverTree
from martworks.llm.scratch import written

POSITIVES = 5
NEGATIVES = 3
#: A negative scores from so many to so many hundredths of its positive.
LEAST, MOST = 50, 95
#: Candidates in a tree, and anchors that search it in one task, about.
BLOCK, ANCHORS = 8192, 2048
GROUP = ["dims", "anchor_block", "block"]
FOUND = pa.schema({"anchor_id": pa.int64(), "window": pa.int32(), "found_id": pa.int64(), "score": pa.float64()})


def _vectors(table: pa.Table) -> np.ndarray:
    return table["vector"].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)


def _search(anchors: pa.Table, candidates: pa.Table, same_label: bool, k: int) -> pa.Table:
    """What the windows of a block of anchors find in a block of candidates: at most ``k`` each."""
    if not anchors.num_rows or not candidates.num_rows:
        return FOUND.empty_table()
    ids, own = candidates["vec_id"].to_numpy(), anchors["vec_id"].to_numpy()
    labels = pa.chunked_array([*anchors["label"].chunks, *candidates["label"].chunks]).combine_chunks()
    own_label, label = np.split(labels.dictionary_encode().indices.to_numpy(), [len(own)])

    def allowed(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
        same = own_label[queries, None] == label[points]
        return same & (own[queries, None] != ids[points]) if same_label else ~same

    # Anchors with fewer positives than others have fewer windows; the rest are closed.
    limits = [anchors[c].to_pylist() for c in ("low", "high")]
    most = max(map(len, limits[0]))
    low, high = (np.array([x + [fill] * (most - len(x)) for x in c]) for c, fill in zip(limits, (np.inf, -np.inf)))
    query, window, found, scores = CoverTree(_vectors(candidates)).best(_vectors(anchors), low, high, k, ids, allowed)
    return pa.table([own[query], window.astype(np.int32), found, scores], schema=FOUND)


def _best(anchors: DataFrame, candidates: DataFrame, same_label: bool, k: int) -> DataFrame:
    """``anchor_id``, ``window``, ``found_id``, ``score`` and ``rank`` of the ``k`` best candidates for each window.

    ``anchors`` have arrays ``low`` and ``high`` with their windows' limits.
    Each block of anchors meets each block of candidates in a task of its
    own, whose result is as small as the number of windows.
    """
    blocks, anchor_blocks = candidates.count() // BLOCK + 1, anchors.count() // ANCHORS + 1
    numbers = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    own = lambda n: F.pmod(F.xxhash64("vec_id", "vector"), F.lit(n)).cast("int")
    left = anchors.withColumn("anchor_block", own(anchor_blocks)).withColumn("block", numbers(blocks))
    right = candidates.withColumn("block", own(blocks)).withColumn("anchor_block", numbers(anchor_blocks))
    found = (
        left.groupBy(*GROUP)
        .cogroup(right.groupBy(*GROUP))
        .applyInArrow(partial(_search, same_label=same_label, k=k), "anchor_id long, window int, found_id long, score double")
    )
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame,
    anchor: Column,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    least: int = LEAST,
    most: int = MOST,
) -> DataFrame:
    """Hard negatives for the rows of ``vectors`` (``vec_id``, ``embedding``, ``label``) where ``anchor`` holds.

    A row scores its inner product with the anchor; ties go to the smaller
    id. An anchor's positives are the ``positives`` best other rows of its
    label. The negatives of a positive are the ``negatives`` best rows of
    other labels that score ``least`` to ``most`` hundredths of what the
    positive does, so none that are too easy, or so near that they may be
    mislabelled. Both are found in cover trees, one for each block of
    vectors, and are exact.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``. Rows without an id or label
    take no part, nor do vectors that are null, empty or hold null or
    non-finite components. Rows that are equal count once. Vectors of
    different lengths don't meet. An anchor without positives or negatives
    gives no row, as does an empty table; other columns are ignored.
    """
    values = F.col("embedding").cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (
        vectors.select(
            F.col("vec_id").cast("long"), F.col("label").cast("string"), values.alias("vector"), anchor.alias("is_anchor")
        )
        .where(F.isnotnull("vec_id") & F.isnotnull("label") & (F.size("vector") > 0) & finite)
        .distinct()
        .withColumn("dims", F.size("vector"))
    )
    rows = written(rows)
    candidates = rows.drop("is_anchor")
    anchors = rows.where("is_anchor").drop("is_anchor")
    everything = {"low": F.array(F.lit(float("-inf"))), "high": F.array(F.lit(float("inf")))}
    best = written(_best(anchors.withColumns(everything), candidates, True, positives))
    windows = best.groupBy("anchor_id").agg(
        F.sort_array(F.collect_list(F.struct("rank", F.col("found_id").alias("id"), "score"))).alias("positives")
    )
    limits = {
        "low": F.transform("positives.score", lambda score: score * least / 100),
        "high": F.transform("positives.score", lambda score: score * most / 100),
    }
    searching = written(anchors.join(windows, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id").withColumns(limits))
    found = _best(searching.drop("positives"), candidates, False, negatives)
    positive = best.select("anchor_id", (F.col("rank") - 1).alias("window"), F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(positive, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
