"""Global positions in a sort order without a single-task window.

A window with no partitioning sends every row to one task. Instead the rows
are range-partitioned and sorted in parallel; each partition then numbers its
own rows, and a tiny table of per-partition counts (one row per partition)
gives every partition its starting offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabtext.session import materialize

_ROW_BITS = 33


def dense_positions(df: DataFrame, order: str | list[str], name: str = "position",
                    partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1-based position of each row in ascending ``order``.
    Rows equal in ``order`` get distinct positions in arbitrary order."""
    cols = [order] if isinstance(order, str) else list(order)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranked = (
        df.repartitionByRange(n, *cols)
        .sortWithinPartitions(*cols)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_mid", _ROW_BITS))
        .withColumn("_idx", F.col("_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1)))
    )
    # The sampled range bounds must not change between the two uses below.
    ranked = materialize(ranked)
    counts = ranked.groupBy("_part").agg(F.count("*").alias("_n"))
    offsets = counts.select(
        "_part", (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off")
    ).fillna(0, ["_off"])
    # One row per partition: bounded by the partition count, so broadcast.
    return ranked.join(F.broadcast(offsets), "_part").withColumn(
        name, (F.col("_off") + F.col("_idx") + 1).cast("bigint")
    ).drop("_mid", "_part", "_idx", "_off")


def exact_medians(df: DataFrame, key: str, value: str, name: str = "median") -> DataFrame:
    """``key`` and the exact median of ``value`` for every key, a null key included.

    All rows are put in order of key and value in parallel, so the middle rows of a
    key are known by position and no task holds all values of a key. Null values
    don't count. Of an even number of values, the median is the mean of the middle two."""
    ranked = dense_positions(df.where(F.col(value).isNotNull()).select(key, value), [key, value], "_at")
    spans = ranked.groupBy(F.col(key).alias("_key")).agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    low, high = (F.col("_first") + F.floor((F.col("_n") - k) / 2) for k in (1, 0))
    middle = ranked.join(spans, F.col(key).eqNullSafe(F.col("_key"))).where((F.col("_at") == low) | (F.col("_at") == high))
    return middle.groupBy(key).agg(F.avg(value).alias(name))
