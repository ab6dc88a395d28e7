"""Column profiles and correlations computed in one aggregate pass.

Every statistic of every column is one expression of a single ``agg``, so a
table is scanned once whatever the number of columns, and Spark combines
partial aggregates before the (single-row) exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def numeric_columns(df: DataFrame) -> list[str]:
    """Names of the numeric columns, in schema order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]


def _unpivot(row: DataFrame, names: list[str], stats: list[str], key: str) -> DataFrame:
    structs = [F.struct(F.lit(n).alias(key), *[F.col(f"{n}__{s}").alias(s) for s in stats]) for n in names]
    return row.select(F.inline(F.array(*structs)))


def describe_columns(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """count, mean, sample stddev, min and max per column, typed, one row per column."""
    names = columns or numeric_columns(df)
    aggs: list[Column] = []
    for n in names:
        c = F.col(n).cast("double")
        aggs += [
            F.count(c).alias(f"{n}__count"),
            F.avg(c).alias(f"{n}__mean"),
            F.stddev_samp(c).alias(f"{n}__stddev"),
            F.min(c).alias(f"{n}__min"),
            F.max(c).alias(f"{n}__max"),
        ]
    out = _unpivot(df.agg(*aggs), names, ["count", "mean", "stddev", "min", "max"], "column")
    return out.select("column", "count", "mean", F.when(F.col("count") >= 2, F.col("stddev")).alias("stddev"), "min", "max")


def pearson(x: Column, y: Column, same: bool = False) -> list[Column]:
    """Aggregates for a guarded Pearson correlation over non-null pairs."""
    both = x.isNotNull() & y.isNotNull()
    xs = F.when(both, x.cast("double"))
    ys = F.when(both, y.cast("double"))
    return [F.count(xs), F.covar_samp(xs, ys), F.var_samp(xs), F.var_samp(ys)]


def _corr_expr(n: Column, cov: Column, vx: Column, vy: Column, same: bool) -> Column:
    ok = (n >= 2) & (vx > 0) & (vy > 0)
    value = F.lit(1.0) if same else F.try_divide(cov, F.sqrt(vx * vy))
    return F.when(ok, value)


def target_correlations(df: DataFrame, target: str, columns: list[str] | None = None, key: str = "column") -> DataFrame:
    """Pearson correlation of every numeric column with ``target``; NULL when
    either side is constant or fewer than two pairs exist."""
    names = columns or numeric_columns(df)
    aggs: list[Column] = []
    for n in names:
        cnt, cov, vx, vy = pearson(F.col(n), F.col(target))
        aggs += [cnt.alias(f"{n}__n"), cov.alias(f"{n}__cov"), vx.alias(f"{n}__vx"), vy.alias(f"{n}__vy")]
    row = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(n).alias(key),
            _corr_expr(F.col(f"{n}__n"), F.col(f"{n}__cov"), F.col(f"{n}__vx"), F.col(f"{n}__vy"), n == target).alias("corr"),
        )
        for n in names
    ]
    return row.select(F.inline(F.array(*structs)))
