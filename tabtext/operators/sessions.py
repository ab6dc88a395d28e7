"""Bursts of activity per key, split wherever events pause for longer than a gap.

A busy key isn't sorted by one task. Its events are cut into slices of time and
grouped within each slice; only the first and the last group of a slice can go on in
its neighbours, so only these are compared over the whole of a key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _starts(new: Column, time: str, order: Window) -> Column:
    """Time of the latest row so far that starts a group."""
    return F.last(F.when(new, F.col(time)), ignorenulls=True).over(order)


def _pauses(start: str, end: Column, gap: int, order: Window) -> Column:
    """Whether more than ``gap`` microseconds lie between a row and the end of those before it."""
    before = F.unix_micros(F.max(end).over(order.rowsBetween(Window.unboundedPreceding, -1)))
    return before.isNull() | (F.unix_micros(start) - before > gap)


def burst_starts(events: DataFrame, key: str, time: str, gap_seconds: float, slice_seconds: int = 86_400) -> DataFrame:
    """Add ``burst_start``, the time of the first event of the burst that an event
    is in. Events exactly ``gap_seconds`` apart are in one burst. Events without a
    time get a null start; events with a null key count as one key."""
    gap = round(gap_seconds * 1_000_000)
    sliced = events.withColumn("_slice", F.floor(F.unix_micros(time) / (slice_seconds * 1_000_000)))
    inside = Window.partitionBy(key, "_slice").orderBy(time)
    local = sliced.withColumn("_new", _pauses(time, F.col(time), gap, inside)).withColumn("_local", _starts(F.col("_new"), time, inside)).drop("_new")
    groups = local.where(F.col(time).isNotNull()).groupBy(key, "_slice", "_local").agg(F.max(time).alias("_end"))
    whole = Window.partitionBy(key, "_slice")
    outer = groups.withColumn("_first", F.min("_local").over(whole)).withColumn("_last", F.max("_local").over(whole)).where(
        (F.col("_local") == F.col("_first")) | (F.col("_local") == F.col("_last")))
    over = Window.partitionBy(key).orderBy("_local")
    joined = outer.withColumn("_new", _pauses("_local", F.col("_end"), gap, over)).withColumn("burst_start", _starts(F.col("_new"), "_local", over))
    moved = joined.where("burst_start < _local").select(F.col(key).alias("_key"), F.col("_local").alias("_from"), "burst_start")
    return local.join(moved, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_local") == F.col("_from")), "left").select(
        *events.columns, F.coalesce("burst_start", "_local").alias("burst_start"))
