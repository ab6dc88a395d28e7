"""Label fixes merge to the same current labels whatever their order."""

from __future__ import annotations

import datetime as dt
import random

from tabtext.operators import feed as fd

T0 = dt.datetime(2026, 1, 1)
COMMENT_COLS = ("comment_id bigint, revision int, page_id bigint, author string, posted_at timestamp, "
                "received_at timestamp, comment_text string, toxic int, severe_toxic int, obscene int, threat int, "
                "insult int, identity_hate int")
FIX_COLS = "fix_id bigint, comment_id bigint, label string, value int, fixed_at timestamp, moderator string"


def _comments(spark):
    # Made-up comment revisions for the test.
    rows = [
        (1, 1, 10, "ann", T0, T0, "hello", 0, 0, 0, 0, 0, 0),
        (1, 2, 11, "ann", T0, T0, "hello again", None, 1, None, None, None, None),
        (1, 2, 11, "ann", T0, T0, "hello again", None, 1, None, None, None, None),
        (2, 1, 10, None, T0, T0, None, None, None, None, None, None, None),
    ]
    return spark.createDataFrame(rows, COMMENT_COLS)


def _fixes():
    # Made-up moderator corrections for the test, invalid ones included.
    t = dt.datetime(2026, 2, 1)
    return [
        (100, 1, " Toxic ", 1, t, "m"),
        (101, 1, "toxic", 0, t, "m"),          # same time, larger id wins
        (102, 1, "toxic", 1, t - dt.timedelta(days=1), "m"),
        (103, 2, "insult", 1, t, None),
        (104, 2, "spam", 1, t, "m"),
        (105, 2, "threat", 2, t, "m"),
        (106, 9, "toxic", 1, t, "m"),
        (103, 2, "insult", 1, t, None),        # exact repeat
    ]


def _labels(df):
    return {r.comment_id: tuple(r)[1:] for r in df.collect()}


def test_latest_revision_and_fixes(spark):
    comments = _comments(spark)
    latest = {r.comment_id: (r.revision, r.page_id) for r in fd.latest_revisions(comments).collect()}
    assert latest == {1: (2, 11), 2: (1, 10)}
    fixes = spark.createDataFrame(_fixes(), FIX_COLS)
    got = _labels(fd.apply_fixes(comments, fixes))
    # toxic from fix 101, severe_toxic from revision 2, others from revision 1.
    assert got[1] == (0, 1, 0, 0, 0, 0, 1)
    assert got[2] == (None, None, None, None, 1, None, 1)
    rejects = {r.fix_id: r.reason for r in fd.fix_rejects(comments, fixes).collect()}
    assert rejects == {104: "unknown_label", 105: "bad_value", 106: "unknown_comment"}


def test_batched_merge_is_order_independent(spark):
    comments = _comments(spark)
    whole = _labels(fd.apply_fixes(comments, spark.createDataFrame(_fixes(), FIX_COLS)))
    ids = comments.select("comment_id")
    for seed in range(3):
        fixes = _fixes()
        random.Random(seed).shuffle(fixes)
        state = fd.base_label_state(comments)
        for start in range(0, len(fixes), 3):
            batch = spark.createDataFrame(fixes[start:start + 3], FIX_COLS)
            valid = fd.classify_fixes(batch, ids).where("reason IS NULL")
            state = fd.merge_label_state(state, fd.winning_fixes(valid)).cache()
        assert _labels(fd.current_labels(state)) == whole
