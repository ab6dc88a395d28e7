"""Row ids and time handling that must not depend on the session."""

from __future__ import annotations

from tabtext.jobs import comment_files, feed
from tests.oracle import duckdb_rows, spark_rows


def test_row_ids_unique_increasing_and_stable(spark, data_dir):
    base = f"{data_dir.rstrip('/')}/sf0.01"
    ids = comment_files.comment_row_ids(spark, base)
    rows = sorted((r.file_name, r.line_no, r.row_id) for r in ids.collect())
    values = [r[2] for r in rows]
    assert all(v >= 0 for v in values)
    assert values == sorted(values) and len(set(values)) == len(values)
    assert len(rows) == comment_files.comment_line_records(spark, base).count()
    again = sorted((r.file_name, r.line_no, r.row_id) for r in ids.collect())
    assert again == rows


def test_utc_days_and_delays_ignore_session_time_zone(spark, data_dir):
    base = f"{data_dir.rstrip('/')}/sf0.01"
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        daily = spark_rows(feed.page_daily_activity(spark, base))
        late = spark_rows(feed.late_comment_report(spark, base))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert daily == duckdb_rows(base, feed.PAGE_DAILY_ACTIVITY_SQL)
    assert late == duckdb_rows(base, feed.LATE_COMMENT_REPORT_SQL)
