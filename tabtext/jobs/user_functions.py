"""Callers' own functions over the comment feed.

Two example functions a moderator might bring: ``shouting_share`` (share of
letters in upper case) kept where it exceeds a constant shipped with the
task, and ``sentence_records`` turning a comment into one record per
'!'-terminated exclamation.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabtext.operators import feed as fd
from tabtext.operators.udf import flat_map_records, keep_where, map_values
from tabtext.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def shouting_share(text: str | None) -> float | None:
    """Share of the text's letters that are upper case; None without letters."""
    if text is None:
        return None
    letters = [ch for ch in text if ch.isalpha()]
    if not letters:
        return None
    return sum(ch.isupper() for ch in letters) / len(letters)


def exclamations(record: dict):
    """One record per exclamation ('!'-terminated piece) of a comment."""
    text = record.get("comment_text") or ""
    n = 0
    for piece in text.split("!")[:-1]:
        piece = piece.strip()
        if piece:
            n += 1
            yield (record["comment_id"], int(record["revision"]), n, piece)


def user_function_map(spark: SparkSession, base: str, min_share: float = 0.1) -> DataFrame:
    """Distinct revisions with their shouting share, kept where the share
    exceeds ``min_share`` (a constant shipped with the function)."""
    revs = fd.distinct_revisions(read_table(spark, base, "comments").select("comment_id", "revision", "comment_text"))
    scored = revs.withColumn("shouting_share", map_values(shouting_share, "double", "comment_text"))
    limit = float(min_share)
    return keep_where(scored, lambda s: s is not None and s > limit, "shouting_share").select(
        "comment_id", "revision", "shouting_share"
    )


def user_function_flat_map(spark: SparkSession, base: str) -> DataFrame:
    """One row per exclamation of each distinct revision."""
    revs = fd.distinct_revisions(read_table(spark, base, "comments").select("comment_id", "revision", "comment_text"))
    return flat_map_records(
        revs, exclamations, "comment_id bigint, revision int, exclamation_no int, exclamation string"
    ).withColumn("exclamation_no", F.col("exclamation_no").cast("int"))
