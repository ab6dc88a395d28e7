"""Streaming jobs over landed Parquet files of the comment feed.

Sources are file streams: every new Parquet file in the landing folder is
picked up once, in arrival order, at most ``max_files`` per micro-batch.
Every query keeps its progress and operator state in a checkpoint folder, so
a stopped job restarted on the same checkpoint resumes where it stopped
without losing or repeating rows.

Re-deliveries are identical rows and may come at any time after the first, so
each ``(comment_id, revision)`` stays in the state of the deduplication and no
late row is lost. That state grows with the feed; the RocksDB state store, one
of the recommended settings, keeps it on disk.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabtext.functions.text import letter_words, whitespace_tokens
from tabtext.operators import feed as fd

COMMENT_SCHEMA = T.StructType([
    T.StructField("comment_id", T.LongType()),
    T.StructField("revision", T.IntegerType()),
    T.StructField("page_id", T.LongType()),
    T.StructField("author", T.StringType()),
    T.StructField("posted_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("comment_text", T.StringType()),
    *[T.StructField(lab, T.IntegerType()) for lab in fd.FEED_LABELS],
])

FIX_SCHEMA = T.StructType([
    T.StructField("fix_id", T.LongType()),
    T.StructField("comment_id", T.LongType()),
    T.StructField("label", T.StringType()),
    T.StructField("value", T.IntegerType()),
    T.StructField("fixed_at", T.TimestampType()),
    T.StructField("moderator", T.StringType()),
])


@dataclass
class StreamSource:
    """A landing folder of Parquet files, or a pattern for one or for single
    files; ``glob`` limits which file names count."""

    folder: str
    schema: T.StructType
    glob: str | None = None
    # Files per micro-batch: results do not depend on it, only batch sizes do.
    max_files: int = 64

    def read(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.schema(self.schema).option("maxFilesPerTrigger", self.max_files)
        if self.glob:
            reader = reader.option("pathGlobFilter", self.glob)
        return reader.parquet(self.folder)


def _run(writer, checkpoint: str) -> dict | None:
    """Process everything available, then stop; returns the last progress."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    progress = query.lastProgress
    if query.exception() is not None:
        raise query.exception()
    return progress


def unique_revisions(stream: DataFrame) -> DataFrame:
    """Each ``(comment_id, revision)`` once across micro-batches and restarts."""
    return stream.dropDuplicates(["comment_id", "revision"])


def ingest_comments(spark: SparkSession, source: StreamSource, table_dir: str, checkpoint: str) -> DataFrame:
    """Append each distinct comment revision once to a Parquet table."""
    stream = unique_revisions(source.read(spark))
    _run(stream.writeStream.format("parquet").option("path", table_dir).outputMode("append"), checkpoint)
    return spark.read.schema(COMMENT_SCHEMA).parquet(table_dir)


def hourly_page_counts(spark: SparkSession, source: StreamSource, table_dir: str, checkpoint: str,
                       lateness: str = "14 days") -> DataFrame:
    """New comments per page and UTC hour of posting, emitted once per window
    when the posting-time watermark (``lateness`` behind the latest posting
    seen) passes its end. When a bounded run has drained its input, windows
    still open are counted from the rows at or after the last watermark and
    returned with the emitted ones."""
    stream = source.read(spark).where(F.col("revision") == 1)
    new = stream.withWatermark("posted_at", lateness).dropDuplicates(["comment_id", "revision", "posted_at"])
    counts = new.groupBy("page_id", F.window("posted_at", "1 hour").alias("w")).agg(F.count("*").alias("comments"))
    out = counts.select("page_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "comments")
    progress = _run(out.writeStream.format("parquet").option("path", table_dir).outputMode("append"), checkpoint)
    emitted = spark.read.schema(
        "page_id bigint, window_start timestamp, window_end timestamp, comments bigint"
    ).parquet(table_dir)
    return emitted.unionByName(_open_windows(spark, source, emitted, progress))


def final_watermark(progress: dict | None) -> str:
    """The event-time watermark reached by a query, as an ISO instant."""
    mark = ((progress or {}).get("eventTime") or {}).get("watermark")
    return mark or "1970-01-01T00:00:00.000Z"


def _open_windows(spark: SparkSession, source: StreamSource, emitted: DataFrame, progress: dict | None) -> DataFrame:
    mark = F.to_timestamp(F.lit(final_watermark(progress)))
    rows = spark.read.schema(source.schema)
    if source.glob:
        rows = rows.option("pathGlobFilter", source.glob)
    # Only windows ending after the watermark are still open; their rows were
    # posted no earlier than one window length before it.
    rows = (
        rows.parquet(source.folder)
        .where((F.col("revision") == 1) & (F.col("posted_at") >= mark - F.expr("INTERVAL 1 HOUR")))
        .dropDuplicates(["comment_id", "revision"])
    )
    w = F.window("posted_at", "1 hour")
    counts = rows.groupBy("page_id", w.alias("w")).agg(F.count("*").alias("comments")).select(
        "page_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "comments"
    ).where(F.col("window_end") > mark)
    return counts.join(emitted.select("page_id", "window_start"), ["page_id", "window_start"], "left_anti")


def running_word_counts(spark: SparkSession, source: StreamSource, table_dir: str, checkpoint: str) -> DataFrame:
    """Word counts kept as streaming state; each micro-batch rewrites the
    table with the complete counts, so a replayed batch writes the same table."""
    words = unique_revisions(source.read(spark)).select(F.explode(whitespace_tokens("comment_text")).alias("word"))
    counts = words.groupBy("word").agg(F.count("*").alias("count"))

    def write(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(table_dir)

    _run(counts.writeStream.outputMode("complete").foreachBatch(write), checkpoint)
    return spark.read.schema("word string, count bigint").parquet(table_dir)


def blocked_word_alerts(spark: SparkSession, source: StreamSource, sink_dir: str, checkpoint: str,
                        block_list: list[str]) -> DataFrame:
    """One alert per distinct comment revision whose text uses a blocked word;
    the file sink's commit log writes each alert exactly once."""
    blocked = F.array(*[F.lit(w.lower()) for w in block_list])
    hits = F.size(F.filter(letter_words("comment_text"), lambda w: F.array_contains(blocked, w)))
    alerts = (
        source.read(spark)
        .where(F.col("comment_text").isNotNull())
        .select("comment_id", "revision", "page_id", "received_at", hits.cast("int").alias("hits"))
        .where(F.col("hits") > 0)
    )
    alerts = unique_revisions(alerts)  # after the filter, so that only alerts are kept as state
    _run(alerts.writeStream.format("parquet").option("path", sink_dir).outputMode("append"), checkpoint)
    return spark.read.schema("comment_id bigint, revision int, page_id bigint, received_at timestamp, hits int").parquet(
        sink_dir
    )
