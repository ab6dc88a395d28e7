"""Ad-response jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabtext.operators.relational import normalised_key
from tabtext.sources import ads as src
from tabtext.sources.tables import read_table

AD_RESPONSE_FIELDS_SQL = """
SELECT file_name, line_no, string_split(line, ',')[1] AS user_id,
  CASE WHEN len(string_split(line, ',')) >= 5 THEN string_split(line, ',')[5] END AS purchased
FROM ad_lines
"""

_INT = "^[+-]?[0-9]+$"
AD_RESPONSES_TYPED_SQL = f"""
WITH f AS (
  SELECT file_name, line_no, string_split(line, ',') AS f FROM ad_lines
  WHERE line <> 'User ID,Gender,Age,EstimatedSalary,Purchased'
)
SELECT file_name, line_no,
  CASE WHEN regexp_matches(f[1], '{_INT}') THEN try_cast(f[1] AS BIGINT) END AS user_id, f[2] AS gender,
  CASE WHEN regexp_matches(f[3], '{_INT}') THEN try_cast(f[3] AS INT) END AS age,
  CASE WHEN regexp_matches(f[4], '{_INT}') THEN try_cast(f[4] AS INT) END AS estimated_salary,
  CASE WHEN regexp_matches(f[5], '{_INT}') THEN try_cast(f[5] AS INT) END AS purchased
FROM f WHERE len(f) = 5
"""

AD_PURCHASE_RATE_BY_GENDER_SQL = f"""
WITH r AS ({AD_RESPONSES_TYPED_SQL})
SELECT lower(trim(gender)) AS gender_key, count(*) AS responses,
  count(*) FILTER (WHERE purchased = 1) AS purchases,
  CASE WHEN count(purchased) > 0 THEN (count(*) FILTER (WHERE purchased = 1)) / count(purchased) END AS rate
FROM r GROUP BY 1
"""


def _lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "ad_lines")


def ad_response_fields(spark: SparkSession, base: str) -> DataFrame:
    """User id and purchase fields by position, from every line."""
    return src.ad_response_fields(_lines(spark, base))


def ad_responses_typed(spark: SparkSession, base: str) -> DataFrame:
    """Typed ad responses."""
    return src.ad_responses_typed(_lines(spark, base))


def ad_purchase_rate_by_gender(spark: SparkSession, base: str) -> DataFrame:
    """Responses, purchases and purchase rate per normalised gender."""
    return ad_responses_typed(spark, base).groupBy(normalised_key("gender").alias("gender_key")).agg(
        F.count("*").alias("responses"),
        F.count(F.when(F.col("purchased") == 1, 1)).alias("purchases"),
        F.try_divide(F.count(F.when(F.col("purchased") == 1, 1)), F.count("purchased")).cast("double").alias("rate"),
    )
