"""Words of reviews and the scores they go with."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martworks.functions.money import exact_avg

#: A word: letters of any script with their combining marks.
WORD = r"[\p{L}\p{M}]+"


def review_words(reviews: DataFrame) -> DataFrame:
    """One row per word of review titles and messages, in lower case.

    Returns ``word``, ``review_count`` (reviews that hold it, however often),
    ``avg_review_score`` of these, and ``score_gap``, by how much that mean
    is above the one of all reviews that hold any word.
    """
    text = F.lower(F.concat_ws("\n", "review_comment_title", "review_comment_message"))
    words = F.array_distinct(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)))
    worded = reviews.select("review_score", words.alias("words")).where(F.size("words") > 0)
    mean = exact_avg(F.col("review_score"))
    return (
        worded.select("review_score", F.explode("words").alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("review_count"), mean.alias("avg_review_score"))
        .withColumn("score_gap", F.col("avg_review_score") - worded.agg(mean).scalar())
    )
