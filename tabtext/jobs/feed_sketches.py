"""Approximate and similarity jobs over the comment feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabtext.functions.text import letter_words
from tabtext.jobs.feed import COMMENT_WORD_COUNT_SQL, comment_word_count, comments
from tabtext.operators import feed as fd
from tabtext.operators.similarity import similar_pairs
from tabtext.session import materialize


APPROX_DISTINCT_AUTHORS_BY_PAGE_SQL = """
SELECT page_id, count(DISTINCT author)::DOUBLE AS authors_estimate FROM comments GROUP BY page_id
"""

APPROX_TOP_WORDS_SQL = f"""
WITH c AS ({COMMENT_WORD_COUNT_SQL})
SELECT word, count::DOUBLE AS count_estimate FROM c WHERE count >= 0.005 * (SELECT sum(count) FROM c)
"""


def approx_distinct_authors_by_page(spark: SparkSession, base: str) -> DataFrame:
    """Distinct non-null authors per page, within 5% for every page.

    A HyperLogLog++ sketch at 1% relative standard deviation is off by more
    than 5% on some pages with a dozen authors (one register collision is a
    large share of a small count), so the count is exact, in two stages:
    ``(page_id, author)`` pairs are first made distinct, combined map-side and
    spread by both keys so a busy page is not one task, then counted per
    page. Pages whose rows are all anonymous get 0."""
    pairs = comments(spark, base).select("page_id", "author")
    distinct_authors = pairs.where(F.col("author").isNotNull()).distinct()
    counts = distinct_authors.groupBy("page_id").agg(F.count("*").alias("n"))
    pages = pairs.select("page_id").distinct()
    return pages.join(counts, "page_id", "left").select(
        "page_id", F.coalesce(F.col("n"), F.lit(0)).cast("double").alias("authors_estimate")
    )


def approx_comment_length_quantiles(spark: SparkSession, base: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of distinct revisions'
    text length (rank error about 1 / accuracy)."""
    qs = [0.5, 0.9, 0.99]
    texts = fd.distinct_revisions(comments(spark, base).select("comment_id", "revision", "comment_text"))
    row = texts.where(F.col("comment_text").isNotNull()).agg(
        F.percentile_approx(F.char_length("comment_text"), qs, accuracy).alias("v")
    )
    return row.select(F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("quantile"),
                                            F.col("v").cast("array<int>").alias("length"))))


def approx_top_words(spark: SparkSession, base: str, support: float = 0.005) -> DataFrame:
    """Tokens making up at least ``support`` of all tokens. Counts come from a
    combining word count, so the estimate is exact; the total is one scalar."""
    # Counted once: the total and the filter both read it.
    counts = materialize(comment_word_count(spark, base))
    total = counts.agg(F.sum("count").alias("t")).first()["t"] or 0
    return counts.where(F.col("count") >= F.lit(support * total)).select(
        "word", F.col("count").cast("double").alias("count_estimate")
    )


def near_duplicate_comments(spark: SparkSession, base: str, threshold: float = 0.8, min_words: int = 3) -> DataFrame:
    """Pairs of comments whose latest texts' word sets have Jaccard >= threshold."""
    latest = fd.latest_values(comments(spark, base), ["comment_text"]).select(
        "comment_id", F.array_distinct(letter_words("comment_text")).alias("words")
    ).where(F.size("words") >= min_words)
    return similar_pairs(latest, "comment_id", "words", threshold)
