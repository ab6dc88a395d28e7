"""Stream jobs over a landing folder the test fills file by file.

The comments are made up for the test. Rows arrive in received_at order;
some are re-delivered in later files. Each job is run, more files land, and
the job is restarted from its checkpoint; the final tables must equal the
batch results over all files.
"""

from __future__ import annotations

import datetime as dt
import os
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tabtext.operators import feed as fd
from tabtext.operators.text import word_counts
from tabtext.streaming import feed as sf
from tabtext.streaming import label_fixes as lf

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 1, 10, 0, tzinfo=UTC)
LABEL_NAMES = fd.FEED_LABELS


def _comment_rows():
    rows = []
    texts = ["You grubnik!", "fine words here", None, "Grub-nik skrunk skrunk", "", "  spaced\xa0out  "]
    for i in range(24):
        posted = T0 + dt.timedelta(minutes=37 * i)
        received = posted + dt.timedelta(hours=30 if i % 7 == 3 else 0, seconds=5)
        labels = [None] * 6 if i % 5 == 0 else [i % 2, 0, 0, 0, i % 3 == 0, 0]
        rows.append({
            "comment_id": 1000 + i // 2, "revision": 1 + i % 2, "page_id": 7 if i % 3 else 8,
            "author": None if i % 4 == 0 else f"user{i % 5}", "posted_at": posted, "received_at": received,
            "comment_text": texts[i % len(texts)], **dict(zip(LABEL_NAMES, [None if v is None else int(v) for v in labels])),
        })
    rows.sort(key=lambda r: r["received_at"])
    return rows


def _write(folder, name, rows, schema):
    os.makedirs(folder, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema=schema), os.path.join(folder, name))


COMMENT_ARROW = pa.schema([
    ("comment_id", pa.int64()), ("revision", pa.int32()), ("page_id", pa.int64()), ("author", pa.string()),
    ("posted_at", pa.timestamp("us", tz="UTC")), ("received_at", pa.timestamp("us", tz="UTC")),
    ("comment_text", pa.string()), *[(lab, pa.int32()) for lab in LABEL_NAMES],
])


def _land_comments(folder, rows, parts):
    """Write ``rows`` as files; the first row of each file is re-delivered
    at the start of the next one."""
    size = len(rows) // parts
    for p in range(parts):
        chunk = rows[p * size:(p + 1) * size if p < parts - 1 else len(rows)]
        if p:
            chunk = [rows[p * size - 1]] + chunk
        _write(folder, f"part-{p:03d}.parquet", chunk, COMMENT_ARROW)


def _set(df):
    return sorted(tuple(r) for r in df.collect())


def test_comment_streams_resume_and_match_batch(spark, scratch_dir):
    rows = _comment_rows()
    land = f"{scratch_dir}/landing"
    _land_comments(land, rows[:12], 2)
    source = sf.StreamSource(land, sf.COMMENT_SCHEMA, max_files=1)
    out = {name: (f"{scratch_dir}/{name}/table", f"{scratch_dir}/{name}/ckpt") for name in ["ingest", "hourly", "words", "alerts"]}

    def run_all():
        return (
            sf.ingest_comments(spark, source, *out["ingest"]),
            sf.hourly_page_counts(spark, source, *out["hourly"]),
            sf.running_word_counts(spark, source, *out["words"]),
            sf.blocked_word_alerts(spark, source, *out["alerts"], ["grubnik", "skrunk"]),
        )

    run_all()
    # More files land, re-delivering the last row already seen; then restart.
    _write(land, "part-002.parquet", [rows[11]] + rows[12:18], COMMENT_ARROW)
    _write(land, "part-003.parquet", rows[18:] + [rows[17]], COMMENT_ARROW)
    ingest, hourly, words, alerts = run_all()
    ingest, hourly, words, alerts = run_all()  # no new files: nothing changes

    batch = spark.read.schema(sf.COMMENT_SCHEMA).parquet(land)
    distinct = fd.distinct_revisions(batch)
    assert _set(ingest) == _set(distinct)
    assert ingest.count() == 24
    firsts = distinct.where("revision = 1")
    exp_hourly = firsts.groupBy("page_id", F.window("posted_at", "1 hour").alias("w")).agg(
        F.count("*").alias("comments")).select("page_id", "w.start", "w.end", "comments")
    assert _set(hourly) == _set(exp_hourly)
    assert _set(words) == _set(word_counts(distinct, "comment_text"))
    got_alerts = {(r.comment_id, r.revision): r.hits for r in alerts.collect()}
    exp_alerts = {}
    for r in {(x["comment_id"], x["revision"]): x for x in rows}.values():
        words_ = re.findall(r"[^\W\d_]+", (r["comment_text"] or "").lower())
        hits = sum(w in ("grubnik", "skrunk") for w in words_)
        if r["comment_text"] is not None and hits:
            exp_alerts[(r["comment_id"], r["revision"])] = hits
    assert got_alerts == exp_alerts


FIX_ARROW = pa.schema([
    ("fix_id", pa.int64()), ("comment_id", pa.int64()), ("label", pa.string()), ("value", pa.int32()),
    ("fixed_at", pa.timestamp("us", tz="UTC")), ("moderator", pa.string()),
])


def test_label_fix_stream_resumes_and_matches_batch(spark, scratch_dir):
    rows = _comment_rows()
    comments = spark.createDataFrame(
        [tuple(r.values()) for r in rows],
        "comment_id bigint, revision int, page_id bigint, author string, posted_at timestamp, "
        "received_at timestamp, comment_text string, " + ", ".join(f"{lab} int" for lab in LABEL_NAMES),
    )
    t = dt.datetime(2026, 4, 1, tzinfo=UTC)
    fixes = [
        {"fix_id": 1, "comment_id": 1000, "label": "toxic", "value": 1, "fixed_at": t, "moderator": "m"},
        {"fix_id": 2, "comment_id": 1000, "label": "Toxic ", "value": 0, "fixed_at": t - dt.timedelta(hours=1),
         "moderator": None},
        {"fix_id": 3, "comment_id": 1001, "label": "insult", "value": 1, "fixed_at": t, "moderator": "m"},
        {"fix_id": 4, "comment_id": 1001, "label": "spam", "value": 1, "fixed_at": t, "moderator": "m"},
        {"fix_id": 5, "comment_id": 1002, "label": "threat", "value": 2, "fixed_at": t, "moderator": "m"},
        {"fix_id": 6, "comment_id": 4242, "label": "toxic", "value": 1, "fixed_at": t, "moderator": "m"},
        {"fix_id": 7, "comment_id": 1001, "label": "insult", "value": 0, "fixed_at": t, "moderator": "m"},
    ]
    land = f"{scratch_dir}/fixes"
    # The newest fix for comment 1000 lands first, an older one later.
    _write(land, "a.parquet", [fixes[0], fixes[2]], FIX_ARROW)
    source = sf.StreamSource(land, sf.FIX_SCHEMA, max_files=1)
    folder, ckpt = f"{scratch_dir}/merge", f"{scratch_dir}/merge-ckpt"
    lf.merge_fix_stream(spark, comments, source, folder, ckpt)
    _write(land, "b.parquet", [fixes[1], fixes[3], fixes[0]], FIX_ARROW)
    _write(land, "c.parquet", [fixes[4], fixes[5], fixes[6]], FIX_ARROW)
    got = lf.merge_fix_stream(spark, comments, source, folder, ckpt)
    fix_cols = "fix_id bigint, comment_id bigint, label string, value int, fixed_at timestamp, moderator string"
    batch = fd.apply_fixes(comments, spark.createDataFrame([tuple(f.values()) for f in fixes], fix_cols))
    assert _set(got) == _set(batch)
    rejects = {r.fix_id: r.reason for r in lf.stream_rejects(spark, folder, comments).collect()}
    assert rejects == {4: "unknown_label", 5: "bad_value", 6: "unknown_comment"}
    # The comment of fix 6 arrives after its fix, and comment 1001 is edited.
    late = [dict(rows[-1], comment_id=4242, revision=1), dict(rows[-1], comment_id=1001, revision=9, toxic=1, insult=1)]
    comments = comments.unionByName(spark.createDataFrame([tuple(r.values()) for r in late], comments.schema))
    got = lf.merge_fix_stream(spark, comments, source, folder, ckpt)
    batch = fd.apply_fixes(comments, spark.createDataFrame([tuple(f.values()) for f in fixes], fix_cols))
    assert _set(got) == _set(batch)
    assert {r.comment_id: r.fixes_applied for r in got.collect()}[4242] == 1
    assert {r.fix_id for r in lf.stream_rejects(spark, folder, comments).collect()} == {4, 5}


def test_table_folder_with_files_in_any_order(spark, scratch_dir):
    """A table stored as part files, the latest rows first, one file per batch."""
    from tabtext.jobs.streams import table_source

    rows = _comment_rows()
    parts = [rows[i::4] + rows[:2] for i in range(4)]
    parts[0], parts[1] = rows[-6:], rows[:6]  # later batches hold rows that arrived long before
    for i, part in enumerate(parts):
        _write(f"{scratch_dir}/comments.parquet", f"part-{i}.parquet", part, COMMENT_ARROW)
    source = table_source(scratch_dir, "comments", sf.COMMENT_SCHEMA, max_files=1)
    table = sf.ingest_comments(spark, source, f"{scratch_dir}/table", f"{scratch_dir}/checkpoint")
    wanted = {(r["comment_id"], r["revision"]) for part in parts for r in part}
    assert sorted((r.comment_id, r.revision) for r in table.collect()) == sorted(wanted)
