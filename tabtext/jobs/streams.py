"""Streaming jobs, run over the stored tables as landing folders.

Each job keeps its output table and checkpoint in a folder under the shared
checkpoint folder (``spark.checkpoint.dir``), named after the job and the
input folder, so running it again on the same input resumes from its
checkpoint and changes nothing.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tabtext.functions.blocklist import BLOCKED_WORDS
from tabtext.session import work_dir
from tabtext.sources.tables import read_table
from tabtext.streaming import feed as sf
from tabtext.streaming import label_fixes as lf


# Reference results of the streams once their input is drained.
COMMENT_STREAM_INGEST_SQL = "SELECT DISTINCT * FROM comments"

PAGE_HOURLY_STREAM_COUNTS_SQL = """
SELECT page_id, time_bucket(INTERVAL 1 HOUR, posted_at) AS window_start,
  time_bucket(INTERVAL 1 HOUR, posted_at) + INTERVAL 1 HOUR AS window_end, count(*) AS comments
FROM (SELECT DISTINCT comment_id, revision, page_id, posted_at FROM comments WHERE revision = 1)
GROUP BY 1, 2
"""

TOXIC_ALERT_STREAM_SQL = f"""
SELECT comment_id, revision, page_id, received_at, hits::INT AS hits FROM (
  SELECT comment_id, revision, page_id, received_at,
    len(list_filter(regexp_extract_all(lower(comment_text), '\\p{{L}}+'),
                    lambda w: list_contains([{", ".join(f"'{w}'" for w in BLOCKED_WORDS)}], w))) AS hits
  FROM (SELECT DISTINCT comment_id, revision, page_id, received_at, comment_text FROM comments)
  WHERE comment_text IS NOT NULL
) WHERE hits > 0
"""


# Part of every job folder's name: a change of output or state layout gets
# fresh folders instead of reading ones written in an older layout.
LAYOUT_VERSION = 4


def _dirs(spark: SparkSession, job: str, base: str) -> tuple[str, str]:
    tag = hashlib.md5(base.rstrip("/").encode("utf-8")).hexdigest()[:12]
    root = work_dir(spark, f"{job}/v{LAYOUT_VERSION}-{tag}")
    return f"{root}/table", f"{root}/checkpoint"


def table_source(base: str, name: str, schema: StructType, max_files: int = 64) -> sf.StreamSource:
    """Table ``name`` as a stream. A pattern path takes both forms a table has: one
    file, or a folder of part files."""
    return sf.StreamSource(f"{base.rstrip('/')}/{name}.parque[t]", schema, max_files=max_files)


def _comment_source(base: str) -> sf.StreamSource:
    return table_source(base, "comments", sf.COMMENT_SCHEMA)


def comment_stream_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Distinct comment revisions ingested from the feed stream."""
    table, ckpt = _dirs(spark, "comment_stream_ingest", base)
    return sf.ingest_comments(spark, _comment_source(base), table, ckpt)


def page_hourly_stream_counts(spark: SparkSession, base: str) -> DataFrame:
    """New comments per page and posting hour, from the feed stream."""
    table, ckpt = _dirs(spark, "page_hourly_stream_counts", base)
    return sf.hourly_page_counts(spark, _comment_source(base), table, ckpt)


def word_count_stream(spark: SparkSession, base: str) -> DataFrame:
    """Running word counts of the feed stream, as of the end of its input."""
    table, ckpt = _dirs(spark, "word_count_stream", base)
    return sf.running_word_counts(spark, _comment_source(base), table, ckpt)


def toxic_alert_stream(spark: SparkSession, base: str, block_list: list[str] | None = None) -> DataFrame:
    """Alerts for comment revisions that use a blocked word."""
    table, ckpt = _dirs(spark, "toxic_alert_stream", base)
    return sf.blocked_word_alerts(spark, _comment_source(base), table, ckpt, block_list or BLOCKED_WORDS)


def label_fix_stream_merge(spark: SparkSession, base: str) -> DataFrame:
    """Current labels after merging the streamed fixes batch by batch."""
    folder, ckpt = _dirs(spark, "label_fix_stream_merge", base)
    source = table_source(base, "label_fixes", sf.FIX_SCHEMA)
    return lf.merge_fix_stream(spark, read_table(spark, base, "comments"), source, folder, ckpt)
