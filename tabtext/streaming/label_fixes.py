"""Streaming merge of moderator label fixes into the current labels.

Each micro-batch of fixes is reduced to the latest well-formed fix per
``(comment_id, label)``, with its ``(fixed_at, fix_id)`` stamp, and stored in a
folder of its own, ``fixes/epoch=<id>``. The current labels are the feed's own
labels with the fix of the newest stamp over all batches put in their place. So
batch boundaries, order of arrival, repeats and replays don't matter, no stored
fix is ever rewritten, and comments or revisions that arrive after their fixes
get them too.

Rejected fixes go to a side table, ``rejects/epoch=<id>``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabtext.operators import feed as fd
from tabtext.session import materialize, path_exists
from tabtext.streaming.feed import StreamSource, _run

_FIXES = "fixes"
_REJECTS = "rejects"


def merge_fix_stream(spark: SparkSession, comments: DataFrame, source: StreamSource, folder: str,
                     checkpoint: str) -> DataFrame:
    """Run the fix stream to the end of its input; return the current labels."""
    # Known comment ids, computed once rather than from the feed per batch.
    ids = materialize(comments.select("comment_id").distinct())

    def merge_batch(batch: DataFrame, epoch: int) -> None:
        classified = fd.classify_fixes(batch, ids).persist()
        rejects = classified.where(F.col("reason").isNotNull()).select("fix_id", "comment_id", "label", "value", "reason")
        rejects.write.mode("overwrite").parquet(f"{folder}/{_REJECTS}/epoch={epoch}")
        # A fix may come before its comment, so unknown comments keep theirs.
        usable = classified.where(F.col("reason").isNull() | (F.col("reason") == "unknown_comment"))
        fd.winning_fixes(usable).write.mode("overwrite").parquet(f"{folder}/{_FIXES}/epoch={epoch}")
        classified.unpersist()

    _run(source.read(spark).writeStream.foreachBatch(merge_batch), checkpoint)
    state = fd.base_label_state(comments)
    if path_exists(spark, f"{folder}/{_FIXES}"):
        state = fd.merge_label_state(state, stored_fixes(spark, folder))
    return fd.current_labels(state)


def stored_fixes(spark: SparkSession, folder: str) -> DataFrame:
    """Per comment and label, the fix with the newest stamp of all batches."""
    return spark.read.parquet(f"{folder}/{_FIXES}").groupBy("comment_id").agg(
        *[F.max_by(F.col(lab), F.col(f"{lab}.stamp")).alias(lab) for lab in fd.FEED_LABELS])


def stream_rejects(spark: SparkSession, folder: str, comments: DataFrame) -> DataFrame:
    """Rejected fixes from every batch, once per fix_id, without those whose
    comment has arrived since."""
    rejects = spark.read.parquet(f"{folder}/{_REJECTS}").drop("epoch").dropDuplicates(["fix_id"])
    arrived = comments.select(F.col("comment_id").alias("_known")).distinct()
    return rejects.join(
        arrived, (F.col("reason") == "unknown_comment") & (F.col("comment_id") == F.col("_known")), "left_anti")
