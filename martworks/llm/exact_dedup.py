"""Exact duplicate removal that stays even when one text fills much of a corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martworks.llm.scratch import numbered

#: Characters that do not count when texts are compared: blank, tab, line feed, vertical tab, form feed, return.
IGNORED = " \t\n\x0b\x0c\r"
SALTS = 32


def normal_text(text: str | Column) -> Column:
    """The text without white space; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), IGNORED, "")


def _compared(docs: DataFrame, *others: str) -> DataFrame:
    """``doc_id``, ``others`` and what the texts of ``docs`` are compared by."""
    return docs.select(
        "doc_id",
        *others,
        normal_text("text").alias("normal"),
        F.coalesce(F.length("text"), F.lit(0)).alias("n_chars"),
    ).withColumns({"text_sha256": F.sha2("normal", 256), "check": F.xxhash64("normal")})


def _winners(texts: DataFrame, salts: int, *others: str) -> DataFrame:
    """The digests, the number of rows and the ``winner`` (``keep_id`` and ``others``) of each distinct text."""
    winner = F.struct(
        (-F.col("n_chars")).alias("shorter"), F.isnull("doc_id").alias("no_id"), F.col("doc_id").alias("keep_id"), *others
    )
    content = ["text_sha256", "check", "normal"]
    salted = (
        texts.withColumn("salt", F.spark_partition_id() % salts)
        .groupBy(*content, "salt")
        .agg(F.min(winner).alias("winner"), F.count("*").alias("n"))
    )
    return (
        salted.groupBy(*content)
        .agg(F.min("winner").alias("winner"), F.sum("n").alias("group_size"))
        .select("text_sha256", "check", "winner", "group_size")
    )


def exact_duplicates(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """Which document stays for every row of ``docs`` (``doc_id``, ``text``).

    Texts are equal when they are identical without white space. Equal texts
    are combined three times, by digest and whole text each time: within the
    input task, within a salted group that several tasks share, and over the
    winners of the salts. A text that fills a third of the corpus so reaches
    the last step as at most ``salts`` rows.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``, one row per input row. The longest original text stays,
    then the smallest id, null last. Null and empty texts are one group of equal texts;
    rows that repeat an id are kept or dropped alike; an empty table gives an
    empty result; other columns are ignored.
    """
    texts = _compared(docs)
    groups = _winners(texts, salts).select("text_sha256", "check", "winner.keep_id", "group_size")
    return texts.join(groups, ["text_sha256", "check"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with all its columns, one row for each distinct text, whether ids are null, repeated or neither."""
    rows, row = numbered(docs)
    kept = _winners(_compared(rows, row), SALTS, row).select(f"winner.{row}")
    return rows.join(kept, row, "left_semi").drop(row)
