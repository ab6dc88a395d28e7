"""Bursts, medians, merged rows and similar sets against brute force on random rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
import statistics

import pytest
from pyspark.sql import functions as F

from tabtext.operators.ranking import exact_medians
from tabtext.operators.relational import merge_last_rows
from tabtext.operators.sessions import burst_starts

START = dt.datetime(2026, 3, 1, 23, 50)


def plain_bursts(times, gap):
    out, last, first = {}, None, None
    for t in sorted(times):
        if last is None or t - last > gap:
            first = t
        out[t], last = first, t
    return out


@pytest.mark.parametrize("slice_seconds", [60, 3600, 86_400, 10**8])
def test_bursts_equal_a_scan_in_order(spark, slice_seconds):
    rng = random.Random(slice_seconds)
    rows = []
    for key in ("a", "b", None):
        at = 0
        for _ in range(300):
            at += rng.choice([0, 1, 60, 1799, 1800, 1800, 1801, 7200, 200_000])
            rows.append((key, START + dt.timedelta(seconds=at, microseconds=rng.choice([0, 0, 1]))))
    rows += [("a", None), ("c", START), ("d", START), ("d", START + dt.timedelta(minutes=30)), ("e", START), ("e", START + dt.timedelta(minutes=30, microseconds=1))]
    wanted = {}
    for key in {k for k, _ in rows}:
        wanted[key] = plain_bursts([t for k, t in rows if k == key and t], dt.timedelta(minutes=30)) | {None: None}
    found = burst_starts(spark.createDataFrame(rows, "key string, time timestamp"), "key", "time", 1800, slice_seconds).collect()
    assert len(found) == len(rows)
    assert all(r.burst_start == wanted[r.key][r.time] for r in found)
    assert wanted["d"][rows[-3][1]] == START and wanted["e"][rows[-1][1]] == rows[-1][1]


def test_medians_equal_a_sort(spark):
    rng = random.Random(2)
    values = {key: [rng.randint(-50, 50) for _ in range(n)] for key, n in ((None, 4), ("a", 1), ("b", 2), ("c", 301), ("d", 300), ("e", 5000))}
    rows = [(k, v) for k, vs in values.items() for v in vs] + [("a", None), ("only null", None)]
    rng.shuffle(rows)
    found = exact_medians(spark.createDataFrame(rows, "key string, v long").repartition(5), "key", "v").collect()
    assert {r.key: r.median for r in found} == {k: statistics.median(vs) for k, vs in values.items()}


def test_last_rows_are_taken_whole(spark):
    rng = random.Random(3)
    rows = {name: [(rng.choice(["k1", "k2", "K1", "k3", None]), at, rng.choice([None, "x", "y"])) for at in range(n)] for name, n in (("one", 9), ("two", 3), ("three", 0))}
    frames = {name: spark.createDataFrame(rng.sample(r, len(r)), "k string, at int, value string") for name, r in rows.items()}
    merged = merge_last_rows(frames, "k", ["at"]).collect()
    assert len({r.k for r in merged}) == len(merged)
    for r in merged:
        for name, given in rows.items():
            last = max((x for x in given if x[0] == r.k), key=lambda x: x[1], default=None)
            assert (r[name] and (r[name].at, r[name].value)) == (last and last[1:])
    assert {r.k for r in merged} == {k for given in rows.values() for k, *_ in given if k}
