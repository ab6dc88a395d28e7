"""Validation profile of the landed text files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabtext.functions.parse import without_trailing_cr
from tabtext.sources.tables import read_table

LINE_TABLES = ["comment_lines", "car_lines", "staff_lines", "ad_lines", "movie_lines"]

LANDED_FILE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS source_table, file_name, count(*) AS lines,
  count(*) FILTER (WHERE suffix(line, chr(13))) AS crlf_lines,
  count(*) FILTER (WHERE regexp_replace(line, '\\r$', '') = '') AS empty_lines,
  count(*) - count(DISTINCT line) AS repeated_lines, max(length(line))::INT AS max_chars
FROM {t} GROUP BY file_name"""
    for t in LINE_TABLES
)


def profile_lines(lines: DataFrame) -> DataFrame:
    """Per file: lines, CR-terminated, empty and repeated lines, longest line."""
    return lines.groupBy("source_table", "file_name").agg(
        F.count("*").alias("lines"),
        F.count(F.when(F.col("line").endswith("\r"), 1)).alias("crlf_lines"),
        F.count(F.when(without_trailing_cr("line") == "", 1)).alias("empty_lines"),
        (F.count("*") - F.countDistinct("line")).alias("repeated_lines"),
        F.max(F.char_length("line")).cast("int").alias("max_chars"),
    )


def landed_file_profile(spark: SparkSession, base: str) -> DataFrame:
    """Profile of every landed file across the five line tables."""
    parts = [read_table(spark, base, t).select(F.lit(t).alias("source_table"), "file_name", "line") for t in LINE_TABLES]
    return profile_lines(reduce(DataFrame.unionByName, parts))
