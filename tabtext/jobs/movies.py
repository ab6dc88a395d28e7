"""Movie jobs: load the landed TSV files into database ``movies`` and query it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabtext.operators.relational import merge_last_rows
from tabtext.sources import movies as mv
from tabtext.sources.catalog import load_files, merge_loads
from tabtext.sources.tables import read_table

DATABASE = "movies"
# Candidate rows per genre are first ranked within this many hash slices of
# the genre, so a popular genre is not sorted by a single task.
GENRE_SLICES = 64


_INT = "^[+-]?[0-9]+$"
_DEC = "^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$"


def _rows_sql(table: mv.MovieTable) -> str:
    cols = []
    for i, (c, t) in enumerate(table.columns, start=1):
        raw = f"f[{i}]"
        if t == "string":
            cols.append(f"CASE WHEN {raw} <> '\\N' THEN {raw} END AS {c}")
        elif t == "float":
            cols.append(f"CASE WHEN {raw} <> '\\N' AND regexp_matches({raw}, '{_DEC}') THEN try_cast({raw} AS FLOAT) END AS {c}")
        else:
            cols.append(f"CASE WHEN {raw} <> '\\N' AND regexp_matches({raw}, '{_INT}') THEN try_cast({raw} AS INT) END AS {c}")
    return f"""
SELECT {", ".join(cols)}, file_name AS load_file, line_no AS load_line FROM (
  SELECT file_name, line_no, string_split(line, chr(9)) AS f FROM movie_lines
  WHERE starts_with(file_name, '{table.folder}/') AND line_no <> 1 AND line <> ''
    AND file_name IN (SELECT file_name FROM movie_lines WHERE line_no = 1
                      AND starts_with(file_name, '{table.folder}/') AND line = '{table.header.replace(chr(9), "' || chr(9) || '")}')
)"""


LOAD_TITLES_SQL = f"SELECT * EXCLUDE (load_file, load_line) FROM ({_rows_sql(mv.TITLES)})"
LOAD_CREW_SQL = f"SELECT * EXCLUDE (load_file, load_line) FROM ({_rows_sql(mv.CREW)})"
LOAD_RATINGS_SQL = f"SELECT * EXCLUDE (load_file, load_line) FROM ({_rows_sql(mv.RATINGS)})"

RATINGS_UPSERT_SQL = f"""
SELECT tconst, arg_max(averageRating, (load_file, load_line)) AS averageRating,
  arg_max(numVotes, (load_file, load_line)) AS numVotes, max(load_file) AS source_file
FROM ({_rows_sql(mv.RATINGS)}) GROUP BY tconst
"""

MOVIE_CATALOG_SQL = "SELECT coalesce(t.tconst, c.tconst, r.tconst) AS tconst, * EXCLUDE (tconst, load_file, load_line, n), \
t.n IS NOT NULL AS has_title, c.n IS NOT NULL AS has_crew, r.n IS NOT NULL AS has_rating FROM " + " FULL JOIN ".join(
    f"""(SELECT *, 1 AS n FROM ({_rows_sql(table)}) WHERE tconst IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY tconst ORDER BY load_file COLLATE "C" DESC, load_line DESC) = 1) {name}{on}"""
    for name, table, on in (("t", mv.TITLES, ""), ("c", mv.CREW, " ON t.tconst = c.tconst"),
                            ("r", mv.RATINGS, " ON r.tconst = coalesce(t.tconst, c.tconst)"))
)

_GENRES_SQL = f"""
SELECT t.tconst, t.primaryTitle, unnest(string_split(t.genres, ',')) AS genre FROM ({LOAD_TITLES_SQL}) t
WHERE t.genres IS NOT NULL
"""

MOVIE_GENRE_RATINGS_SQL = f"""
WITH g AS ({_GENRES_SQL}), r AS ({RATINGS_UPSERT_SQL})
SELECT genre, count(*) AS titles, count(r.averageRating) AS rated, avg(r.averageRating::DOUBLE) AS avg_rating,
  coalesce(sum(r.numVotes) FILTER (WHERE r.averageRating IS NOT NULL), 0)::BIGINT AS votes,
  CASE WHEN sum(r.numVotes) FILTER (WHERE r.averageRating IS NOT NULL AND r.numVotes IS NOT NULL) > 0
    THEN sum(r.averageRating::DOUBLE * r.numVotes) FILTER (WHERE r.averageRating IS NOT NULL AND r.numVotes IS NOT NULL)
       / sum(r.numVotes) FILTER (WHERE r.averageRating IS NOT NULL AND r.numVotes IS NOT NULL) END AS weighted_rating
FROM g LEFT JOIN r USING (tconst) GROUP BY genre
"""

TOP_TITLES_PER_GENRE_SQL = f"""
WITH g AS ({_GENRES_SQL}), r AS ({RATINGS_UPSERT_SQL}),
c AS (SELECT g.genre, g.tconst, g.primaryTitle, r.averageRating, r.numVotes,
        row_number() OVER (PARTITION BY g.genre ORDER BY r.averageRating DESC, r.numVotes DESC,
                           g.tconst COLLATE "C", g.primaryTitle COLLATE "C") AS rank
      FROM g JOIN r USING (tconst) WHERE r.averageRating IS NOT NULL AND r.numVotes >= 1000)
SELECT genre, rank::INT AS rank, tconst, primaryTitle, averageRating, numVotes FROM c WHERE rank <= 10
"""

DIRECTOR_STATS_SQL = f"""
WITH p AS (SELECT DISTINCT unnest(string_split(directors, ',')) AS director, tconst FROM ({LOAD_CREW_SQL})
           WHERE directors IS NOT NULL),
r AS ({RATINGS_UPSERT_SQL})
SELECT director, count(*) AS titles, count(r.averageRating) AS rated, avg(r.averageRating::DOUBLE) AS avg_rating,
  coalesce(sum(r.numVotes) FILTER (WHERE r.averageRating IS NOT NULL), 0)::BIGINT AS total_votes
FROM p LEFT JOIN r USING (tconst) GROUP BY director
"""

TITLES_BY_TYPE_YEAR_SQL = f"""
SELECT titleType, startYear, count(*) AS titles, avg(runtimeMinutes) AS avg_runtime
FROM ({LOAD_TITLES_SQL}) GROUP BY titleType, startYear
"""

PREVIEW_TITLES_SQL = f"""
SELECT row_number() OVER (ORDER BY tconst COLLATE "C", primaryTitle COLLATE "C")::INT AS row_no,
  tconst, titleType, primaryTitle, startYear
FROM ({LOAD_TITLES_SQL}) ORDER BY tconst COLLATE "C", primaryTitle COLLATE "C" LIMIT 20
"""

MOVIE_LOAD_AUDIT_SQL = f"""
WITH s AS (
  SELECT file_name,
    CASE WHEN starts_with(file_name, 'title.basics/') THEN 'titles' WHEN starts_with(file_name, 'title.crew/') THEN 'crew'
         WHEN starts_with(file_name, 'title.ratings/') THEN 'ratings' END AS target,
    max(CASE WHEN line_no = 1 THEN line END) AS header
  FROM movie_lines GROUP BY file_name
), a AS (
  SELECT file_name, target, coalesce(
    (target = 'titles' AND header = '{mv.TITLES.header.replace(chr(9), "' || chr(9) || '")}') OR
    (target = 'crew' AND header = '{mv.CREW.header.replace(chr(9), "' || chr(9) || '")}') OR
    (target = 'ratings' AND header = '{mv.RATINGS.header.replace(chr(9), "' || chr(9) || '")}'), false) AS accepted
  FROM s
), d AS (
  SELECT file_name, string_split(line, chr(9)) AS f FROM movie_lines WHERE line_no <> 1 AND line <> ''
), b AS (
  SELECT a.file_name, count(d.f) AS data_lines,
    sum(CASE WHEN a.target = 'titles' THEN
          (f[5] IS NOT NULL AND f[5] <> '\\N' AND try_cast(CASE WHEN regexp_matches(f[5], '{_INT}') THEN f[5] END AS INT) IS NULL)::INT
        + (f[6] IS NOT NULL AND f[6] <> '\\N' AND try_cast(CASE WHEN regexp_matches(f[6], '{_INT}') THEN f[6] END AS INT) IS NULL)::INT
        + (f[8] IS NOT NULL AND f[8] <> '\\N' AND try_cast(CASE WHEN regexp_matches(f[8], '{_INT}') THEN f[8] END AS INT) IS NULL)::INT
        WHEN a.target = 'ratings' THEN
          (f[2] IS NOT NULL AND f[2] <> '\\N' AND try_cast(CASE WHEN regexp_matches(f[2], '{_DEC}') THEN f[2] END AS FLOAT) IS NULL)::INT
        + (f[3] IS NOT NULL AND f[3] <> '\\N' AND try_cast(CASE WHEN regexp_matches(f[3], '{_INT}') THEN f[3] END AS INT) IS NULL)::INT
        ELSE 0 END) AS bad
  FROM a LEFT JOIN d USING (file_name) GROUP BY a.file_name
)
SELECT a.file_name, a.target, a.accepted, b.data_lines::BIGINT AS data_lines,
  CASE WHEN a.accepted THEN coalesce(b.bad, 0)::BIGINT END AS bad_numbers
FROM a JOIN b USING (file_name)
"""


def _lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "movie_lines")


def _load(spark: SparkSession, base: str, table: mv.MovieTable) -> DataFrame:
    return load_files(spark, _lines(spark, base), table, base, DATABASE)


def load_titles(spark: SparkSession, base: str) -> DataFrame:
    """Load title-basics files into ``movies.titles``; its rows for this input."""
    return _load(spark, base, mv.TITLES).select(*[c for c, _ in mv.TITLES.columns])


def load_crew(spark: SparkSession, base: str) -> DataFrame:
    """Load title-crew files into ``movies.crew``; its rows for this input."""
    return _load(spark, base, mv.CREW).select(*[c for c, _ in mv.CREW.columns])


def load_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Load title-ratings files, reloads included, into ``movies.ratings``."""
    return _load(spark, base, mv.RATINGS).select(*[c for c, _ in mv.RATINGS.columns])


def movie_load_audit(spark: SparkSession, base: str) -> DataFrame:
    """Per landed file: target table, header check, data lines, bad numbers."""
    return mv.load_audit(_lines(spark, base))


def current_ratings(ratings: DataFrame) -> DataFrame:
    """Latest values per title: rows applied in (file, line) order, the last
    one winning, nulls included."""
    order = F.struct("load_file", "load_line")
    return ratings.groupBy("tconst").agg(
        F.max_by(F.struct("averageRating", "numVotes", F.col("load_file").alias("source_file")), order).alias("_w")
    ).select("tconst", "_w.averageRating", "_w.numVotes", "_w.source_file")


def ratings_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Load the ratings files and merge new ones into the table keyed by tconst."""
    _load(spark, base, mv.RATINGS)
    return merge_loads(spark, mv.RATINGS, base, DATABASE).select("tconst", "averageRating", "numVotes", "source_file")


def _rows(spark: SparkSession, base: str, table: mv.MovieTable) -> DataFrame:
    """Rows that loading would store, straight from the landed lines: reports write nothing."""
    return mv.table_rows(_lines(spark, base), table)


def _current_ratings(spark: SparkSession, base: str) -> DataFrame:
    return current_ratings(_rows(spark, base, mv.RATINGS))


def movie_catalog(spark: SparkSession, base: str) -> DataFrame:
    """Titles, crew and ratings side by side, a row per title found in any of them."""
    sources = {f"has_{name}": _rows(spark, base, table) for name, table in (("title", mv.TITLES), ("crew", mv.CREW), ("rating", mv.RATINGS))}
    merged = merge_last_rows(sources, "tconst", ["load_file", "load_line"])
    values = [F.col(f"{name}.{c}") for name, df in sources.items() for c in df.columns if c not in ("tconst", "load_file", "load_line")]
    return merged.select("tconst", *values, *[F.col(name).isNotNull().alias(name) for name in sources])


def _titles_with_genres(spark: SparkSession, base: str) -> DataFrame:
    genre = F.explode(F.split(F.col("genres"), ",", -1))
    return _rows(spark, base, mv.TITLES).select("tconst", "primaryTitle", genre.alias("genre"))


def movie_genre_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Per genre: titles, rated titles, mean rating, votes, vote-weighted rating."""
    rated = _titles_with_genres(spark, base).join(_current_ratings(spark, base), "tconst", "left")
    has_rating = F.col("averageRating").isNotNull()
    both = has_rating & F.col("numVotes").isNotNull()
    wsum = F.sum(F.when(both, F.col("averageRating").cast("double") * F.col("numVotes")))
    wvotes = F.sum(F.when(both, F.col("numVotes").cast("bigint")))
    return rated.groupBy("genre").agg(
        F.count("*").alias("titles"),
        F.count(F.when(has_rating, 1)).alias("rated"),
        F.avg(F.col("averageRating").cast("double")).alias("avg_rating"),
        F.coalesce(F.sum(F.when(has_rating, F.col("numVotes").cast("bigint"))), F.lit(0)).cast("bigint").alias("votes"),
        F.when(wvotes > 0, wsum / wvotes).alias("weighted_rating"),
    )


def top_titles_per_genre(spark: SparkSession, base: str, min_votes: int = 1000, k: int = 10) -> DataFrame:
    """Best-rated titles per genre among those with at least ``min_votes``;
    the top ``k`` per genre is the report."""
    cand = (
        _titles_with_genres(spark, base)
        .join(_current_ratings(spark, base), "tconst")
        .where(F.col("averageRating").isNotNull() & (F.col("numVotes") >= min_votes))
    )
    order = [F.col("averageRating").desc(), F.col("numVotes").desc(), F.col("tconst").asc(), F.col("primaryTitle").asc()]
    sliced = cand.withColumn("_slice", F.pmod(F.xxhash64("tconst", "primaryTitle"), F.lit(GENRE_SLICES)))
    local = sliced.withColumn("_r", F.row_number().over(Window.partitionBy("genre", "_slice").orderBy(*order)))
    best = local.where(F.col("_r") <= k).withColumn("rank", F.row_number().over(Window.partitionBy("genre").orderBy(*order)))
    return best.where(F.col("rank") <= k).select(
        "genre", F.col("rank").cast("int"), "tconst", "primaryTitle", "averageRating", "numVotes"
    )


def director_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per director: distinct titles, rated titles, mean rating, total votes."""
    crew = _rows(spark, base, mv.CREW)
    pairs = crew.select(F.explode(F.split("directors", ",", -1)).alias("director"), "tconst").distinct()
    rated = pairs.join(_current_ratings(spark, base), "tconst", "left")
    has_rating = F.col("averageRating").isNotNull()
    # (director, tconst) pairs are distinct and ratings hold one row per
    # title, so plain counts are distinct counts.
    return rated.groupBy("director").agg(
        F.count("*").alias("titles"),
        F.count(F.when(has_rating, 1)).alias("rated"),
        F.avg(F.col("averageRating").cast("double")).alias("avg_rating"),
        F.coalesce(F.sum(F.when(has_rating, F.col("numVotes").cast("bigint"))), F.lit(0)).cast("bigint").alias("total_votes"),
    )


def titles_by_type_year(spark: SparkSession, base: str) -> DataFrame:
    """Titles and mean runtime per (titleType, startYear)."""
    return _rows(spark, base, mv.TITLES).groupBy("titleType", "startYear").agg(
        F.count("*").alias("titles"), F.avg("runtimeMinutes").alias("avg_runtime")
    )


def preview_titles(spark: SparkSession, base: str, n: int = 20) -> DataFrame:
    """The first ``n`` titles by (tconst, primaryTitle); the limit is the preview."""
    order = [F.col("tconst").asc(), F.col("primaryTitle").asc()]
    first = _rows(spark, base, mv.TITLES).orderBy(*order).limit(n)
    return first.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("row_no"),
        "tconst", "titleType", "primaryTitle", "startYear",
    )
