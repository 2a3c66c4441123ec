"""The corpus operators applied to whole tables.

Every function takes the session and a folder with the tables as Parquet
(``documents``, ``labels``, ``pages``, ``embeddings``) and returns one row
per document, page or vector, or per training sequence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks.llm import (
    embedding_links,
    exact_dedup,
    language,
    main_text,
    mixing,
    ngram_join,
    packing,
    quality,
    repeats,
    url_filter,
)


def table(spark: SparkSession, raw_root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{raw_root}/{name}.parquet")


def fold(folds: int) -> Column:
    """A document's fold, from a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_languages(spark: SparkSession, raw_root: str) -> DataFrame:
    """The language of every document; one fold in four is held out of learning."""
    docs = table(spark, raw_root, "documents")
    found = language.identify_languages(docs, language.learn_dictionaries(docs, fold(4) != 2))
    return found.select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score", "rejected")


def exact_duplicate_documents(spark: SparkSession, raw_root: str) -> DataFrame:
    """For every document the one that stays of all with the same text."""
    return exact_dedup.exact_duplicates(table(spark, raw_root, "documents"))


def packed_sequences(spark: SparkSession, raw_root: str) -> DataFrame:
    """Training sequences that hold every word of every document."""
    return packing.pack_documents(table(spark, raw_root, "documents"))


def document_quality(spark: SparkSession, raw_root: str) -> DataFrame:
    """The quality score of every document; one fold in five is held out of learning."""
    docs, labels = table(spark, raw_root, "documents"), table(spark, raw_root, "labels")
    scored = quality.score_quality(docs, quality.learn_quality(docs, labels, fold(5) != 0))
    return scored.select("doc_id", (fold(5) == 0).alias("held_out"), "score", "predicted")


def source_mix(spark: SparkSession, raw_root: str) -> DataFrame:
    """How many words of every document the mix of sources takes."""
    return mixing.mixing_plan(table(spark, raw_root, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken"
    )


def near_duplicate_documents(spark: SparkSession, raw_root: str) -> DataFrame:
    """The group of near duplicates of every document, by its five-word n-grams."""
    return ngram_join.near_duplicates(table(spark, raw_root, "documents"))


def near_duplicate_embeddings(spark: SparkSession, raw_root: str) -> DataFrame:
    """The links and the group of every embedding among those with its label."""
    return embedding_links.embedding_duplicates(table(spark, raw_root, "embeddings"))


def judged_urls(spark: SparkSession, raw_root: str) -> DataFrame:
    """A crawl verdict on the address of every page; host names with telling words are the examples to learn from."""
    pages = table(spark, raw_root, "pages")
    host, _ = url_filter.host_and_path("url")
    return url_filter.filter_urls(pages, pages.select("url", url_filter.label_by_host_words(host).alias("label")))


def page_texts(spark: SparkSession, raw_root: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract_main_text(table(spark, raw_root, "pages"))


def documents_without_repeats(spark: SparkSession, raw_root: str) -> DataFrame:
    """What is left of every document without the passages of earlier ones."""
    return repeats.remove_repeats(table(spark, raw_root, "documents")).drop("kept")
