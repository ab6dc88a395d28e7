"""Labelled comments from landed CSV files.

Each line is ``comment, row_ref, identity_hate, insult, obscene, lang,
severe_toxic, threat, toxic`` split on bare commas. A comment that holds a
comma shifts every later field, so such lines fail the field count and are
quarantined instead of being read with the wrong labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabtext.functions.parse import field, split_fields, without_trailing_cr

LABELS = ["identity_hate", "insult", "obscene", "severe_toxic", "threat", "toxic"]
# Position of each label among the nine fields of a line.
LABEL_POSITIONS = {"identity_hate": 2, "insult": 3, "obscene": 4, "severe_toxic": 6, "threat": 7, "toxic": 8}
LANGUAGE_POSITION = 5
HEADER_PREFIX = "comment_text,"


def _candidates(lines: DataFrame) -> DataFrame:
    clean = without_trailing_cr("line")
    rows = (
        lines.withColumn("_clean", clean)
        .where((F.col("_clean") != "") & ~F.col("_clean").startswith(HEADER_PREFIX))
        .withColumn("_f", split_fields("_clean", ","))
        .withColumn("_n", F.size("_f"))
    )
    labels_ok = F.lit(True)
    for pos in LABEL_POSITIONS.values():
        labels_ok = labels_ok & F.coalesce(field(F.col("_f"), pos).isin("0", "1"), F.lit(False))
    return rows.withColumn("_ok", (F.col("_n") == 9) & labels_ok)


def comment_line_records(lines: DataFrame, with_language: bool = False) -> DataFrame:
    """Lines that are valid records: the comment and six 0/1 labels, and with
    ``with_language`` also the ``language`` code as written."""
    rows = _candidates(lines).where("_ok")
    return rows.select(
        "file_name",
        "line_no",
        field(F.col("_f"), 0).alias("comment"),
        *([field(F.col("_f"), LANGUAGE_POSITION).alias("language")] if with_language else []),
        *[field(F.col("_f"), p).cast("int").alias(n) for n, p in LABEL_POSITIONS.items()],
    )


def comment_line_quarantine(lines: DataFrame) -> DataFrame:
    """Non-empty, non-header lines that are not records, with the reason."""
    return (
        _candidates(lines)
        .where(~F.col("_ok"))
        .select(
            "file_name",
            "line_no",
            "line",
            F.when(F.col("_n") != 9, "field_count").otherwise("bad_label").alias("reason"),
        )
    )
