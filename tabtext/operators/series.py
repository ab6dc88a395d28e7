"""Arithmetic over a numeric column: mapped values, filters and folds.

Each fold is one aggregate expression, so any number of them over the same
column costs one scan, with partial sums combined before the exchange.
Integer powers are products, so they stay integers (``pow`` would return a
double).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def power(c: Column | str, k: int) -> Column:
    """``c`` to the integer power ``k`` >= 1, as a product."""
    c = F.col(c) if isinstance(c, str) else c
    out = c
    for _ in range(k - 1):
        out = out * c
    return out


def map_powers(df: DataFrame, column: str, powers: tuple[int, ...] = (2,)) -> DataFrame:
    """Add ``{column}_pow{k}`` for each power."""
    return df.select("*", *[power(column, k).alias(f"{column}_pow{k}") for k in powers])


def even_values(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is even."""
    return df.where(F.col(column) % 2 == 0)


def power_sums(df: DataFrame, column: str, powers: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """One row: ``sum_pow{k}`` for each power, 0 over no rows."""
    return df.agg(*[
        F.coalesce(F.sum(power(column, k)), F.lit(0)).alias(f"sum_pow{k}") for k in powers
    ])


def exact_folds(df: DataFrame, column: str) -> DataFrame:
    """One row of sums over an integer column: ``total``, ``total_squares`` and
    ``total_cubes``, and for the even squares ``even_squares`` (how many) and
    ``total_even_squares``.

    Powers and their sums are decimals of 38 digits, so they don't overflow where
    64-bit integers would. Nulls don't count; without numbers every column is 0."""
    c = F.col(column).cast("decimal(19,0)")
    square = power(c, 2).cast("decimal(38,0)")
    even = F.col(column) % 2 == 0  # a square is even if its root is

    def total(values: Column) -> Column:
        return F.coalesce(F.sum(values), F.lit(0)).cast("decimal(38,0)")

    return df.agg(
        total(c).cast("bigint").alias("total"), total(square).alias("total_squares"), total(square * c).alias("total_cubes"),
        F.count_if(even).alias("even_squares"), total(F.when(even, square)).alias("total_even_squares"))


def number_range(spark, start: int, end: int) -> DataFrame:
    """Distributed integers ``start`` <= id < ``end``."""
    return spark.range(start, end)
