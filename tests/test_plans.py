"""Physical plans: filters reach the scan, columns are pruned, and Python
runs only where a job is meant to run it."""

from __future__ import annotations

import pytest

from tabtext.jobs import feed, staff, vehicles

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_revision_filter_and_columns_reach_the_scan(spark, data_dir):
    plan = _plan(feed.late_comment_report(spark, f"{data_dir.rstrip('/')}/sf0.01"))
    assert "EqualTo(revision,1)" in plan
    assert "comment_text" not in plan.split("ReadSchema:")[1].split("\n")[0]


@pytest.mark.parametrize("job", [
    feed.apply_label_fixes, feed.page_daily_activity, feed.comment_word_count, feed.top_toxic_terms,
    staff.staff_over_30_by_dept, vehicles.mpg_describe, vehicles.car_power_sql,
], ids=lambda f: f.__name__)
def test_no_python_evaluation(spark, data_dir, job):
    plan = _plan(job(spark, f"{data_dir.rstrip('/')}/sf0.01"))
    assert not any(node in plan for node in PYTHON_NODES)
