"""The words of review texts against the scores that go with them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions.text import without_accents
from emporium.sources.tables import Tables, tables

_REVIEW = ("review_id", "review_score", "review_comment_title", "review_comment_message")


def complaint_words(spark: SparkSession, source: str | Tables, low_score: int = 2) -> DataFrame:
    """Each word of the review texts with the reviews that use it and how many of them score low.

    ``lift`` compares the word's share of low scores with that of all reviews with a word.  Words
    are runs of letters without case and accents.  A review that stands on several orders, or
    twice, counts once, as does a word that it repeats.
    """
    reviews = tables(spark, source).order_reviews.select(*_REVIEW).distinct()
    text = F.concat_ws("\n", "review_comment_title", "review_comment_message")
    words = reviews.select((F.col("review_score") <= low_score).alias("low"), F.array_distinct(F.regexp_extract_all(
        without_accents(F.lower(text)), F.lit(r"\p{L}+"), F.lit(0))).alias("words")).where(F.size("words") > 0)
    overall = words.agg(F.avg(F.col("low").cast("double"))).scalar()
    found = words.select("low", F.explode("words").alias("word")).groupBy("word").agg(
        F.count("*").alias("reviews"), F.count_if("low").alias("low_reviews"))
    share = F.col("low_reviews") / F.col("reviews").cast("double")
    return found.select("word", "reviews", "low_reviews", share.alias("low_share"),
                        F.try_divide(share, F.nullif(overall, F.lit(0.0))).alias("lift"))
