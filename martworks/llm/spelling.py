"""Grouping of the spelling variants of words: misspelt forms with the common word they stand for."""

from __future__ import annotations

from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martworks.llm.scratch import written

LETTERS = r"A-Za-zÀ-ÿ"
#: Words of fewer letters have too many neighbours that are words of their own.
LEAST_LETTERS = 7
LEAST_COUNT = 2
#: A word is a variant of one that is at least so many times as frequent.
TIMES = 10
#: Letters are dealt over these parts, each with frequent and rare ones, and one more with all letters that aren't
#: here. Two words that are one edit apart differ in at most two parts.
PARTS = ("ntlgw", "aoubq", "irdfy")


def document_words(docs: DataFrame, least_letters: int = LEAST_LETTERS) -> DataFrame:
    """``doc_id`` and ``word`` of every run of at least ``least_letters`` letters in ``docs`` (``doc_id``, ``text``).

    A to Z are in lower case, other letters unchanged. Null and empty texts have no words.
    """
    runs = F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{least_letters},}}+"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("run")).select(
        "doc_id", F.translate("run", ascii_uppercase, ascii_lowercase).alias("word")
    )


def _signatures(word: Column) -> Column:
    """Hashes, at least one of which two words share if a single edit leads from one to the other.

    A word's letters, each with its number, are a binary vector. An edit
    changes at most two places of it, so of the parts into which letters are
    dealt all but two stay the same: a signature is what is left without two
    parts. An edit also leaves the first or the second half of the word as it
    is, and that half joins the signature. Halves go by the shorter word, so
    a word of even length has those of one letter less, too.
    """
    letters = F.array_join(F.sort_array(F.split(word, "")), "")
    without = [f"[{a}{b}]" for a, b in combinations(PARTS, 2)] + [f"[^{a}{b}]" for a, b in combinations(PARTS, 2)]
    left = [F.regexp_replace(letters, some, "") for some in without]
    length = F.length(word)
    keys = []
    for half, applies in ((F.floor(length / 2), F.lit(True)), (F.floor(length / 2) - 1, length % 2 == 0)):
        ends = (F.left(word, half), F.right(word, half))
        found = [F.xxhash64(F.lit(i), F.lit(j), half, x, end) for i, x in enumerate(left) for j, end in enumerate(ends)]
        keys.append(F.when(applies, F.array(*found)).otherwise(F.array().cast("array<bigint>")))
    return F.concat(*keys)


def near_words(words: DataFrame) -> DataFrame:
    """All pairs ``a`` < ``b`` of ``words`` (``word``, ``n``; no word twice) that one inserted, deleted or replaced letter sets apart.

    Returns ``a``, ``b``, ``n_a`` and ``n_b``. Words that share a signature
    are compared within the join, which passes on only those that are near.
    """
    signed = words.select("word", "n", F.explode(_signatures(F.col("word"))).alias("signature"))
    a, b = signed.toDF("a", "n_a", "signature"), signed.toDF("b", "n_b", "other")
    near = (F.col("a") < F.col("b")) & (F.levenshtein("a", "b", 1) == 1)
    return a.join(b, (F.col("signature") == F.col("other")) & near).select("a", "b", "n_a", "n_b").distinct()


def _roots(words: DataFrame) -> DataFrame:
    """``word`` and ``root`` of every word of ``words`` that has a ``form``.

    Every turn doubles the number of forms that are followed. A form is
    several times as frequent as its word, so chains are short.
    """
    ways = written(words.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    while True:
        further = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = ways.join(further, "root", "left")
        if longer.where("next IS NOT NULL").isEmpty():
            return ways
        ways = written(longer.select("word", F.coalesce("next", "root").alias("root")))


def group_variants(
    words: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT, times: int = TIMES
) -> DataFrame:
    """The spelling variants among ``words`` (``word``, one row for each time it occurs).

    Only words with at least ``least_letters`` letters that occur at least
    ``least_count`` times count. Two are near if one inserted, deleted or
    replaced letter sets them apart.

    Returns, one row per distinct word: ``word``, ``form`` (its most frequent
    near word, the first in code-point order if several are, if it occurs at
    least ``times`` times as often; else null), ``root`` (where following
    forms ends; the word itself without a form), ``n``, ``n_near`` (near
    words) and ``form_n``. Null words are left out; an empty table gives an
    empty result; other columns are ignored.
    """
    counted = words.where(F.length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n"))
    counted = written(counted.where(F.col("n") >= least_count))
    pairs = written(near_words(counted))
    best = F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("best")
    neighbours = (
        pairs.select("a", F.col("b").alias("other"), F.col("n_b").alias("other_n"))
        .union(pairs.select("b", "a", "n_a"))
        .groupBy(F.col("a").alias("word"))
        .agg(F.count("*").alias("n_near"), best)
    )
    often = -F.col("best.less") >= times * F.col("n")
    found = written(
        counted.join(neighbours, "word", "left").select(
            "word",
            F.when(often, F.col("best.other")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(often, -F.col("best.less")).alias("form_n"),
        )
    )
    return found.join(_roots(found), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
