"""Callers' functions run per record through Arrow batches."""

from __future__ import annotations

from tabtext.jobs.user_functions import exclamations, shouting_share
from tabtext.operators.udf import flat_map_records, keep_where, map_values

# Made-up comments for the test.
TEXTS = [(1, 1, "STOP THAT! now"), (2, 1, "fine"), (3, 2, None), (4, 1, "1234 !!"), (5, 1, "Hey! You! ok")]
COLS = "comment_id bigint, revision int, comment_text string"


def test_map_and_keep(spark):
    df = spark.createDataFrame(TEXTS, COLS)
    scored = df.withColumn("s", map_values(shouting_share, "double", "comment_text"))
    got = {r.comment_id: r.s for r in scored.collect()}
    assert got == {cid: shouting_share(text) for cid, _, text in TEXTS}
    limit = 0.5
    kept = keep_where(scored, lambda s: s is not None and s > limit, "s")
    assert sorted(r.comment_id for r in kept.collect()) == [1]


def test_flat_map(spark):
    df = spark.createDataFrame(TEXTS, COLS).repartition(3)
    out = flat_map_records(df, exclamations, "comment_id bigint, revision int, exclamation_no int, exclamation string")
    got = sorted(tuple(r) for r in out.collect())
    expected = sorted(
        row for cid, rev, text in TEXTS
        for row in exclamations({"comment_id": cid, "revision": rev, "comment_text": text})
    )
    assert got == expected
    assert ("Hey" in [g[3] for g in got]) and len([g for g in got if g[0] == 2]) == 0
