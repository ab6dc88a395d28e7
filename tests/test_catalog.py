"""Movie loads: header checks, typed parsing, idempotent reloads, upserts."""

from __future__ import annotations

import os

import pytest

from tabtext.jobs.movies import current_ratings
from tabtext.sources import catalog
from tabtext.sources import movies as mv
from tabtext.sources.catalog import load_files, merge_loads, table_location

H = mv.RATINGS.header


def _lines(spark, files):
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_ratings_load_reload_and_upsert(spark):
    # Made-up landed movie files for the test, with bad numbers and a misfiled crew file.
    files = {
        "title.ratings/r_000.tsv": [H, "tt1\t7.5\t100", "tt2\t6,5\t\\N", "", "tt3\t8.0\t12x"],
        "title.ratings/r_000_reload.tsv": [H, "tt1\t7.6\t150", "tt1\t7.7\t160"],
        "title.ratings/r_misfiled.tsv": ["tconst\tdirectors\twriters", "tt1\tnm1\tnm2"],
        "title.crew/c_000.tsv": [mv.CREW.header, "tt1\tnm1,nm2\t\\N\textra"],
    }
    lines = _lines(spark, files)
    db = "movies_test"
    cols = ["tconst", "averageRating", "numVotes"]
    first = sorted(tuple(r) for r in load_files(spark, lines, mv.RATINGS, "landing/a", db).select(cols).collect())
    again = sorted(tuple(r) for r in load_files(spark, lines, mv.RATINGS, "landing/a", db).select(cols).collect())
    assert first == again
    assert len(first) == 5
    assert ("tt2", None, None) in first and ("tt3", 8.0, None) in first
    current = {r.tconst: (r.averageRating, r.numVotes, r.source_file)
               for r in current_ratings(spark.table(f"{db}.ratings")).collect()}
    assert current["tt1"][1:] == (160, "title.ratings/r_000_reload.tsv")
    crew = [tuple(r) for r in load_files(spark, lines, mv.CREW, "landing/a", db).select("tconst", "directors", "writers").collect()]
    assert crew == [("tt1", "nm1,nm2", None)]
    audit = {r.file_name: (r.target, r.accepted, r.data_lines, r.bad_numbers) for r in mv.load_audit(lines).collect()}
    assert audit["title.ratings/r_000.tsv"] == ("ratings", True, 3, 2)
    assert audit["title.ratings/r_misfiled.tsv"] == ("ratings", False, 1, None)


def _names(df):
    return sorted(r.tconst for r in df.collect())


def _stored(spark, database):
    root = table_location(spark, database, "").removeprefix("file:")
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, files in os.walk(root) for f in files}


def test_new_files_are_appended_and_others_stay(spark):
    # Made-up ratings files for the test.
    def load(folder, files):
        return load_files(spark, _lines(spark, files), mv.RATINGS, folder, "movies_folders")

    files = {"title.ratings/a.tsv": [H, "tt1\t7.5\t100", "tt1\t7.5\t100"], "title.ratings/b.tsv": [H], "title.ratings/c.tsv": ["tconst", "tt3\t7.5\t100"]}
    assert _names(load("landing/o'ne", files)) == ["tt1", "tt1"]
    assert _names(load("landing/two/", {"title.ratings/a.tsv": [H, "tt9\t1.0\t5"]})) == ["tt9"]
    before = _stored(spark, "movies_folders")
    assert _names(load("landing/o'ne", files)) == ["tt1", "tt1"]
    assert _stored(spark, "movies_folders") == before
    # A file that comes later, and one that was rejected and now has its header.
    more = files | {"title.ratings/d.tsv": [H, "tt4\t7.5\t100"], "title.ratings/c.tsv": [H, "tt3\t7.5\t100"]}
    assert _names(load("landing/o'ne", more)) == ["tt1", "tt1", "tt3", "tt4"]
    after = _stored(spark, "movies_folders")
    assert before.items() <= after.items() and len(after) > len(before)
    assert _names(spark.table("movies_folders.ratings")) == ["tt1", "tt1", "tt3", "tt4", "tt9"]


@pytest.mark.parametrize("stop", ["record", "write", "commit", "attach"])
def test_a_load_that_stops_anywhere_can_run_again(spark, monkeypatch, stop):
    database = f"movies_stop_{stop}"
    # Made-up ratings files for the test.
    files = {"title.ratings/a.tsv": [H, "tt1\t7.5\t100"]}
    more = files | {"title.ratings/b.tsv": [H, "tt2\t7.5\t100"]}
    load_files(spark, _lines(spark, files), mv.RATINGS, "landing", database)

    def stopped(*_, **__):
        raise InterruptedError("stopped for the test")

    target = {"record": (catalog.LoadLog, "record"), "write": (catalog, "table_rows"), "commit": (catalog.LoadLog, "commit"),
              "attach": (catalog, "attach_loads")}[stop]
    with monkeypatch.context() as patch:
        patch.setattr(*target, stopped)
        with pytest.raises(InterruptedError):
            load_files(spark, _lines(spark, more), mv.RATINGS, "landing", database)
    assert _names(spark.table(f"{database}.ratings")) == ["tt1"]
    assert _names(load_files(spark, _lines(spark, more), mv.RATINGS, "landing", database)) == ["tt1", "tt2"]
    # A session that doesn't know the table finds all complete loads in storage.
    spark.sql(f"DROP TABLE {database}.ratings")
    assert _names(load_files(spark, _lines(spark, more), mv.RATINGS, "landing", database)) == ["tt1", "tt2"]


def test_later_loads_replace_rows_of_a_keyed_table(spark):
    # Made-up ratings files for the test.
    files = {"title.ratings/b.tsv": [H, "tt1\t7.5\t100", "tt2\t6.0\t10", "tt1\t7.0\t\\N"]}
    more = files | {"title.ratings/a.tsv": [H, "tt1\t1.0\t1", "tt3\t3.0\t3"], "title.ratings/c.tsv": [H, "tt2\t\\N\t11"]}

    def merged(landed):
        load_files(spark, _lines(spark, landed), mv.RATINGS, "landing", "movies_keyed")
        rows = merge_loads(spark, mv.RATINGS, "landing", "movies_keyed").collect()
        return sorted((r.tconst, r.averageRating, r.numVotes, r.source_file[-5:], r.source_line) for r in rows)

    assert merged(files) == [("tt1", 7.0, None, "b.tsv", 4), ("tt2", 6.0, 10, "b.tsv", 3)]
    wanted = [("tt1", 7.0, None, "b.tsv", 4), ("tt2", None, 11, "c.tsv", 2), ("tt3", 3.0, 3, "a.tsv", 3)]
    assert merged(more) == wanted
    before = _stored(spark, "movies_keyed")
    assert merged(more) == wanted and _stored(spark, "movies_keyed") == before


def test_movie_reports_write_nothing(spark, tmp_path):
    from tabtext.jobs import movies

    # Made-up movie files for the test.
    _lines(spark, {
        "title.basics/b.tsv": [mv.TITLES.header, "tt1\tmovie\tOne\tOne\t0\t1999\t\\N\t90\tDrama,Crime"],
        "title.crew/c.tsv": [mv.CREW.header, "tt1\tnm1\t\\N"],
        "title.ratings/r.tsv": [H, "tt1\t7.5\t2000"],
    }).write.parquet(f"{tmp_path}/movie_lines.parquet")

    def stored():
        root = table_location(spark, movies.DATABASE, "").removeprefix("file:")
        return sorted(os.path.join(d, f) for d, _, files in os.walk(root) for f in files)

    before = stored()
    for report in (movies.movie_genre_ratings, movies.top_titles_per_genre, movies.director_stats,
                   movies.titles_by_type_year, movies.preview_titles):
        assert report(spark, str(tmp_path)).count()
    assert stored() == before
