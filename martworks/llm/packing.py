"""Packing documents into training sequences of several permitted lengths."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterable, Mapping

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martworks.llm.mixing import word_count

#: Permitted sequence lengths in words and what one sequence of that length costs to train on:
#: its length, and attention that grows with the square.
COSTS = {n: n * (1 + n / 16384) for n in (512, 1024, 2048, 4096)}
#: Pieces that are packed together in one task.
GROUP_PIECES = 4_000

PACKS = "capacity int, used int, doc_ids array<long>, starts array<long>, lengths array<int>"


def best_fit(lengths: Iterable[int], costs: Mapping[int, float]) -> list[tuple[int, list[int]]]:
    """Bins as (capacity, positions of the pieces in ``lengths``).

    Pieces go from long to short into the open bin that they fill best. Where
    none has room, a new bin opens with the capacity of the least cost per
    word it can expect to hold, given the words still to come. In the end
    each bin shrinks to the smallest permitted length that holds its pieces.
    """
    lengths, sizes = list(lengths), sorted(costs)
    order = sorted(range(len(lengths)), key=lambda i: (-lengths[i], i))
    room: list[int] = []  # distinct free spaces of open bins, sorted
    bins_with: dict[int, list[int]] = defaultdict(list)
    bins: list[list[int]] = []
    used: list[int] = []
    to_come, free = sum(lengths), 0
    for i in order:
        n = lengths[i]
        at = bisect_left(room, n)
        if at < len(room):
            space = room[at]
            b = bins_with[space].pop()
            if not bins_with[space]:
                room.pop(at)
            free -= n
        else:
            spare = max(0, to_come - n - free)
            space = min((c for c in sizes if c >= n), key=lambda c: (costs[c] / (n + min(c - n, spare)), c))
            b = len(bins)
            bins.append([])
            used.append(0)
            free += space - n
        bins[b].append(i)
        used[b] += n
        to_come -= n
        if rest := space - n:
            if not bins_with[rest]:
                insort(room, rest)
            bins_with[rest].append(b)
    return [(sizes[bisect_left(sizes, u)], b) for u, b in zip(used, bins, strict=True)]


def pack_documents(
    docs: DataFrame, costs: Mapping[int, float] = COSTS, group_pieces: int = GROUP_PIECES
) -> DataFrame:
    """Training sequences that hold every word of ``docs`` (``doc_id``, ``text``) once per row.

    A document longer than the longest permitted length is cut: its full
    pieces are sequences of their own, the rest is packed with others. Pieces
    are dealt by a hash into groups of about ``group_pieces``, and best-fit
    packing runs within each group, so that tasks stay equally small however
    large the corpus is.

    Returns one row per sequence: ``capacity`` (a permitted length), ``used``
    words, and for its pieces ``doc_ids``, ``starts`` (first word, from 0) and
    ``lengths``. Null, empty and blank texts have no words and appear in no
    sequence; repeated rows are packed as often as they occur; an empty table
    gives an empty result.
    """
    longest = max(costs)
    sized = docs.select(F.col("doc_id").cast("long"), F.xxhash64("doc_id", "text").alias("key"), word_count("text").alias("words")).where("words > 0")
    pieces = sized.select(
        "doc_id",
        "key",
        F.explode(F.sequence(F.lit(0), F.expr(f"(words - 1) div {longest}"))).alias("piece"),
        "words",
    ).select(
        "doc_id",
        "key",
        (F.col("piece") * longest).alias("start"),
        F.least(F.lit(longest), F.col("words") - F.col("piece") * longest).cast("int").alias("length"),
    )
    full = pieces.where(F.col("length") == longest).select(
        F.lit(longest).alias("capacity"),
        F.col("length").alias("used"),
        F.array("doc_id").alias("doc_ids"),
        F.array("start").alias("starts"),
        F.array("length").alias("lengths"),
    )
    groups = max(1, -(-docs.select("doc_id").count() // group_pieces))

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "start", "length"], ignore_index=True)
        ids, starts, lengths = (rows[c].to_numpy() for c in ("doc_id", "start", "length"))
        found = best_fit(lengths.tolist(), costs)
        return pd.DataFrame(
            {
                "capacity": [c for c, _ in found],
                "used": [int(lengths[b].sum()) for _, b in found],
                "doc_ids": [ids[b] for _, b in found],
                "starts": [starts[b] for _, b in found],
                "lengths": [lengths[b] for _, b in found],
            }
        )

    rest = pieces.where(F.col("length") < longest)
    packed = rest.groupBy(F.pmod(F.xxhash64("key", "start"), F.lit(groups)).alias("group")).applyInPandas(pack, PACKS)
    return full.unionByName(packed)
