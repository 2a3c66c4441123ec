"""Mixing the sources of a corpus to target weights."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from martworks.llm.scratch import written

#: Relative weights of the sources in order of their names, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
#: No source is repeated more often than this.
MOST_COPIES = 3
#: Up to so many sources the target table is broadcast.
BROADCAST_SOURCES = 5_000
#: Draws fall into so many slots.
SLOTS = 4096
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str | Column) -> Column:
    """Words between white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: Sequence[int], weights: Sequence[float], most_copies: float) -> list[float]:
    """Words to take from each source.

    The sum of all sizes is shared by weight. A source stops at
    ``most_copies`` times its size; what it can't take is shared among the
    others again until none is above its limit.
    """
    targets, left = [0.0] * len(sizes), float(sum(sizes))
    # Sources reach their limits in this order, whatever is shared.
    by_limit = sorted((i for i, n in enumerate(sizes) if n), key=lambda i: sizes[i] / weights[i])
    open_weight = sum(weights[i] for i in by_limit)
    for i in by_limit:
        targets[i] = min(float(most_copies * sizes[i]), left * weights[i] / open_weight)
        left -= targets[i]
        open_weight -= weights[i]
    return targets


def _chosen_slots(slots: DataFrame, rates: DataFrame, seed: int) -> DataFrame:
    """For each source a map from size class to the number of leading draw slots that get one more copy.

    The documents of a source stand in order of their size class. As many of
    each class are chosen as whole numbers are passed when the fraction is
    added up over them from a random start: every document keeps its
    probability, and every class its share.
    """
    start = F.pmod(F.xxhash64("source_name", F.lit(seed)), F.lit(1 << 53)) / F.lit(float(1 << 53))
    by_source = Window.partitionBy("source_name").orderBy("class")
    of_class = Window.partitionBy("source_name", "class").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    fraction = F.col("rate") - F.floor("rate")
    upto = F.sum("n").over(by_source)
    n_class = F.sum("n").over(Window.partitionBy("source_name", "class"))
    wanted = F.floor(fraction * upto + start) - F.floor(fraction * (upto - n_class) + start)
    before = F.coalesce(F.sum("n").over(of_class), F.lit(0))
    return (
        slots.join(rates, F.col("name").eqNullSafe(F.col("source_name")))
        .select("source_name", "class", "slot", (before + F.col("n") / 2 <= wanted).alias("chosen"))
        .groupBy("source_name", "class")
        .agg(F.coalesce(F.max(F.when(F.col("chosen"), F.col("slot") + 1)), F.lit(0)).alias("slots"))
        .groupBy(F.col("source_name").alias("chosen_name"))
        .agg(F.map_from_entries(F.collect_list(F.struct("class", "slots"))).alias("chosen"))
    )


def _with_copies(docs: DataFrame, weights: Sequence[float], most_copies: int, seed: int) -> DataFrame:
    """``row`` (all columns of ``docs``) with its id, sizes, target and number of ``copies``."""
    sized = docs.select(
        F.struct(*docs.columns).alias("row"),
        "doc_id",
        F.col("source").alias("name"),
        word_count("text").alias("size"),
        F.pmod(F.xxhash64("doc_id", "text", F.lit(seed)), F.lit(SLOTS)).alias("slot"),
    ).withColumn("class", F.floor(2 * F.log2(F.greatest("size", F.lit(1)))))
    slots = written(sized.groupBy("name", "class", "slot").agg(F.count("*").alias("n"), F.sum("size").alias("size")))
    totals = slots.groupBy("name").agg(F.sum("size").alias("size")).collect()
    totals.sort(key=lambda r: (r["name"] is None, r["name"] or ""))
    sizes = [r["size"] for r in totals]
    targets = source_targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))], most_copies)
    rates = docs.sparkSession.createDataFrame(
        [(r["name"], n, t, min(t / n, float(most_copies)) if n else 1.0) for r, n, t in zip(totals, sizes, targets, strict=True)],
        "source_name string, source_size long, target double, rate double",
    )
    chosen = _chosen_slots(slots, rates, seed)
    rates = written(rates.join(chosen, F.col("source_name").eqNullSafe(F.col("chosen_name"))).drop("chosen_name"))
    if len(totals) <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    once_more = F.col("slot") < F.col("chosen")[F.col("class")]
    return sized.join(rates, F.col("name").eqNullSafe(F.col("source_name"))).withColumn(
        "copies", (F.floor("rate") + once_more.cast("long")).cast("int")
    )


def mixing_plan(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, most_copies: int = MOST_COPIES, seed: int = 0
) -> DataFrame:
    """How often the mix takes each row of ``docs`` (``doc_id``, ``text``, ``source``).

    A source's repetition rate is its target over its size in words. Each
    document is taken floor(rate) times, and once more with a probability of
    the remaining fraction, drawn from a hash of its id, its text and the
    seed, so that reruns agree. The draws are spread evenly over documents of
    similar size, which keeps a source of few or very long documents near its
    target. Only one total per source reaches the driver.

    Returns ``doc_id``, ``size``, ``source_size``, ``target``, ``copies`` and
    ``taken`` (words, repeats counted), one row per input row. A null source
    is a source of its own, last in order. Documents without words have size
    0 and take no words; a source without any words is taken once. Rows equal
    in id and text are taken equally often. An empty table gives an empty
    result.
    """
    return _with_copies(docs, weights, most_copies, seed).select(
        "doc_id", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken")
    )


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, most_copies: int = MOST_COPIES, seed: int = 0
) -> DataFrame:
    """``docs`` with all its columns, each row as often as ``mixing_plan`` takes it."""
    taken = _with_copies(docs, weights, most_copies, seed).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
