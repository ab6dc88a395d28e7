"""Relational steps: filters, lookups, grouped profiles and SQL over views."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def normalised_key(c: Column | str) -> Column:
    """Trimmed, lower-cased text, so 'Female', ' female' and 'female' group together."""
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(F.regexp_replace(c, r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+\z", ""))


def join_lookup(facts: DataFrame, lookup: DataFrame, fact_key: str, lookup_key: str, how: str = "inner") -> DataFrame:
    """Equi-join facts to a lookup table on differently named keys, keeping both
    keys. The planner broadcasts the lookup when its measured size is under
    the broadcast threshold and otherwise shuffles both sides."""
    return facts.join(lookup, facts[fact_key] == lookup[lookup_key], how)


def merge_last_rows(sources: dict[str, DataFrame], key: str, order: list[str]) -> DataFrame:
    """One row per ``key`` found in any source, with a struct column per source:
    its last row of that key in ``order``, taken whole, or NULL where it has none.

    Works like a full outer join of the sources' last rows, but in one aggregate, so
    rows are reduced before the only shuffle. Rows with a null key are left out."""
    parts = [
        df.where(F.col(key).isNotNull()).select(key, F.struct(*order, *[c for c in df.columns if c not in (key, *order)]).alias(name))
        for name, df in sources.items()
    ]
    every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return every.groupBy(key).agg(*[F.max(name).alias(name) for name in sources])


def register_view(df: DataFrame, name: str, replace: bool = False) -> None:
    """Name a DataFrame for SQL; an existing name is an error unless ``replace``."""
    if replace:
        df.createOrReplaceTempView(name)
    else:
        df.createTempView(name)


def sql_query(spark: SparkSession, text: str, **args) -> DataFrame:
    """Run SQL text, with named parameters bound safely."""
    return spark.sql(text, args=args or None)


def add_row_ids(df: DataFrame, order: list[str], name: str = "row_id") -> DataFrame:
    """Unique non-negative ids increasing in ``order``: a distributed range sort,
    then each partition numbers its rows. Materialise the result (checkpoint or
    a written table) before using the ids twice, since a recomputed sort may
    place partition boundaries differently."""
    return df.orderBy(*order).withColumn(name, F.monotonically_increasing_id())
