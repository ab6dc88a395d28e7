"""Raw files round trip: written lines come back with their file and number."""

from __future__ import annotations

import os

import pytest

from tabtext.sources import staff
from tabtext.sources.raw_files import read_lines


def test_read_lines_numbers_each_file(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "landing", "staff")
    os.makedirs(folder)
    # Made-up employee lines for the test, with a CR ending, a blank line and
    # a truncated object.
    files = {
        "staff_000.json": ['{"name": "Ann", "age": "41"}\r', "", '{"name": "Bo", "age": 40', '{"name": "Cy"}'],
        "staff_001.json": [f'{{"name": "P{i}", "age": "{20 + i % 40}"}}' for i in range(5000)],
    }
    for name, lines in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(lines) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        got = read_lines(spark, folder, root=os.path.join(scratch_dir, "landing"))
        rows = {(r.file_name, r.line_no): r.line for r in got.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    expected = {(f"staff/{name}", i + 1): line for name, lines in files.items() for i, line in enumerate(lines)}
    assert rows == expected
    recs = staff.staff_records(got)
    assert recs.count() == 2 + 5000
    assert {r.line_no for r in staff.staff_quarantine(got).collect()} == {3}


@pytest.mark.parametrize("split_bytes", ["23", "100", "134217728"])
def test_lines_are_numbered_over_any_splits(spark, scratch_dir, split_bytes):
    # Made-up files for the test; some names hold signs that paths escape.
    files = {"a/b/x 1+2%20.csv": ["", "", "é" * 40, "\r", " x ", '"q"', ""], "a/b/empty.csv": [], "a/one.txt": ["last"], "landing/a/one.txt": [str(i) for i in range(60)]}
    root = os.path.join(scratch_dir, "landing")
    for name, lines in files.items():
        os.makedirs(os.path.dirname(os.path.join(root, name)), exist_ok=True)
        with open(os.path.join(root, name), "w", encoding="utf-8", newline="") as out:
            out.write("".join(line + "\n" for line in lines) if name != "a/one.txt" else "last")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        found = sorted(tuple(r) for r in read_lines(spark, root, root=root).collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert found == sorted((name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines))
