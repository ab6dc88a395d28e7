"""The moderated comment feed: current revisions and corrected labels.

The feed delivers comment revisions, sometimes more than once; rows with the
same ``(comment_id, revision)`` are identical. Moderators send label fixes
that may repeat and arrive out of order. Everything here is keyed by
``comment_id`` and computed with aggregates, whose partial
(map-side) step collapses re-deliveries before any shuffle.

Current labels are kept in a *label state* frame: per comment, each label's
value plus the ``(fixed_at, fix_id)`` stamp of the fix that set it (NULL for
values from the feed). Merging a batch of fixes into that state keeps, per
label, the value with the greatest stamp, so the result does not depend on
batch boundaries, arrival order or replays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEED_LABELS = ["toxic", "severe_toxic", "obscene", "threat", "insult", "identity_hate"]
FEED_COLUMNS = [
    "comment_id", "revision", "page_id", "author", "posted_at", "received_at", "comment_text", *FEED_LABELS,
]


def distinct_revisions(comments: DataFrame) -> DataFrame:
    """One row per ``(comment_id, revision)``; re-deliveries are identical rows."""
    return comments.dropDuplicates(["comment_id", "revision"])


def latest_revisions(comments: DataFrame) -> DataFrame:
    """The highest revision of every comment, all columns unchanged."""
    cols = [c for c in FEED_COLUMNS if c != "comment_id"]
    return (
        comments.groupBy("comment_id")
        .agg(F.max_by(F.struct(*cols), F.col("revision")).alias("_r"))
        .select("comment_id", *[F.col(f"_r.{c}").alias(c) for c in cols])
    )


def latest_values(comments: DataFrame, columns: list[str]) -> DataFrame:
    """``comment_id`` and the given columns of each comment's highest
    revision; only those columns cross the shuffle."""
    return (
        comments.groupBy("comment_id")
        .agg(F.max_by(F.struct(*columns), F.col("revision")).alias("_r"))
        .select("comment_id", *[F.col(f"_r.{c}").alias(c) for c in columns])
    )


def _stamp(ts: Column, fix_id: Column) -> Column:
    return F.struct(ts.alias("fixed_at"), fix_id.alias("fix_id"))


_STAMP_TYPE = "struct<fixed_at:timestamp,fix_id:bigint>"


def _base_label_aggs() -> list[Column]:
    return [F.max_by(F.col(lab), F.when(F.col(lab).isNotNull(), F.col("revision"))).alias(lab) for lab in FEED_LABELS]


def _as_state(lab: str) -> Column:
    return F.struct(F.col(lab).alias("value"), F.lit(None).cast(_STAMP_TYPE).alias("stamp")).alias(lab)


def base_label_state(comments: DataFrame) -> DataFrame:
    """Label state from the feed alone: per label, the value of the highest
    revision where it is non-null; no fix stamps."""
    state = comments.groupBy("comment_id").agg(*_base_label_aggs())
    return state.select("comment_id", *[_as_state(lab) for lab in FEED_LABELS])


def normalised_fixes(fixes: DataFrame) -> DataFrame:
    """Fixes once per ``fix_id`` with ``label_key`` = trimmed, lower-cased label."""
    key = F.lower(F.regexp_replace("label", r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+\z", ""))
    return fixes.dropDuplicates(["fix_id"]).withColumn("label_key", key)


def classify_fixes(fixes: DataFrame, comment_ids: DataFrame) -> DataFrame:
    """Add ``reason``: NULL for a valid fix, else the first of 'unknown_label',
    'bad_value', 'unknown_comment'. ``comment_ids`` holds distinct ids."""
    known = comment_ids.select(F.col("comment_id").alias("_known")).distinct()
    f = normalised_fixes(fixes).join(known, F.col("comment_id") == F.col("_known"), "left")
    reason = (
        F.when(~F.col("label_key").isin(*FEED_LABELS), "unknown_label")
        .when(F.col("value").isNull() | ~F.col("value").isin(0, 1), "bad_value")
        .when(F.col("_known").isNull(), "unknown_comment")
    )
    return f.withColumn("reason", reason).drop("_known")


def winning_fixes(valid: DataFrame) -> DataFrame:
    """Per comment: for each label the latest fix (by fixed_at, then fix_id) as
    ``struct(value, stamp)``, NULL where the label has no fix."""
    per_label = valid.groupBy("comment_id", "label_key").agg(
        F.max_by(F.col("value"), _stamp(F.col("fixed_at"), F.col("fix_id"))).alias("value"),
        F.max(_stamp(F.col("fixed_at"), F.col("fix_id"))).alias("stamp"),
    )
    return per_label.groupBy("comment_id").agg(*[
        F.max(F.when(F.col("label_key") == lab, F.struct(F.col("value").cast("int").alias("value"), "stamp"))).alias(lab)
        for lab in FEED_LABELS
    ])


def merge_label_state(state: DataFrame, fixes: DataFrame) -> DataFrame:
    """Merge winning fixes into a label state: a fix replaces a value only if
    its stamp is newer than the stamp already held. Comments absent from the
    state are not added."""
    joined = state.alias("s").join(fixes.alias("f"), "comment_id", "left")
    cols = []
    for lab in FEED_LABELS:
        s, f = F.col(f"s.{lab}"), F.col(f"f.{lab}")
        newer = f.isNotNull() & (s["stamp"].isNull() | (f["stamp"] > s["stamp"]))
        cols.append(F.when(newer, f).otherwise(s).alias(lab))
    return joined.select("comment_id", *cols)


def current_labels(state: DataFrame) -> DataFrame:
    """Flatten a label state: six labels and ``fixes_applied``."""
    applied = sum((F.col(f"{lab}.stamp").isNotNull().cast("int") for lab in FEED_LABELS), F.lit(0))
    return state.select(
        "comment_id", *[F.col(f"{lab}.value").cast("int").alias(lab) for lab in FEED_LABELS],
        applied.cast("int").alias("fixes_applied"),
    )


def apply_fixes(comments: DataFrame, fixes: DataFrame) -> DataFrame:
    """Current labels of every comment after the latest valid fix per label.
    The known comment ids come from the per-comment state, so the feed is
    aggregated once."""
    state = base_label_state(comments)
    valid = classify_fixes(fixes, state.select("comment_id")).where(F.col("reason").isNull())
    return current_labels(merge_label_state(state, winning_fixes(valid)))


def fix_rejects(comments: DataFrame, fixes: DataFrame) -> DataFrame:
    """Fixes that cannot be applied, with the reason."""
    return classify_fixes(fixes, comments.select("comment_id")).where(F.col("reason").isNotNull()).select(
        "fix_id", "comment_id", "label", "value", "reason"
    )


def current_comments(comments: DataFrame, fixes: DataFrame) -> DataFrame:
    """Per comment: latest revision's page, author and text, and current labels.

    One aggregate by comment_id yields both the latest revision's fields and
    the feed's labels, so the feed is shuffled once; the (much smaller) fixes
    are then merged in."""
    per_comment = comments.groupBy("comment_id").agg(
        F.max_by(F.struct("page_id", "author", "comment_text"), F.col("revision")).alias("_latest"),
        *_base_label_aggs(),
    )
    state = per_comment.select("comment_id", *[_as_state(lab) for lab in FEED_LABELS])
    ids = per_comment.select("comment_id")
    valid = classify_fixes(fixes, ids).where(F.col("reason").isNull())
    labels = current_labels(merge_label_state(state, winning_fixes(valid)))
    latest = per_comment.select("comment_id", "_latest.page_id", "_latest.author", "_latest.comment_text")
    return latest.join(labels, "comment_id")
