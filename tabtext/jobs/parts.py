"""Jobs over the part catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabtext.operators.series import exact_folds
from tabtext.sources.tables import read_table

PART_SIZE_SUMS_SQL = """
SELECT coalesce(sum(s), 0)::BIGINT AS total, coalesce(sum(s * s), 0)::DECIMAL(38,0) AS total_squares,
  coalesce(sum(s * s * s), 0)::DECIMAL(38,0) AS total_cubes, count(*) FILTER (WHERE s * s % 2 = 0) AS even_squares,
  coalesce(sum(s * s) FILTER (WHERE s * s % 2 = 0), 0)::DECIMAL(38,0) AS total_even_squares
FROM (SELECT p_size::HUGEINT AS s FROM part WHERE p_size IS NOT NULL)
"""


def part_size_sums(spark: SparkSession, base: str) -> DataFrame:
    """Sums of the part sizes, of their squares and cubes, and of the even squares."""
    return exact_folds(read_table(spark, base, "part").select("p_size"), "p_size")
