"""Movie tables from landed tab-separated files.

Each landed file starts with a header line. A file is loaded into its table
only if that header is exactly the table's header; line 1 is never data.
Fields are split on tabs with no quoting, ``\\N`` is NULL, missing fields are
NULL and extra fields are dropped; numbers that do not parse are NULL.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabtext.functions.parse import field, is_decimal_text, is_integer_text, split_fields

NULL_MARK = "\\N"


@dataclass(frozen=True)
class MovieTable:
    name: str
    folder: str
    columns: tuple[tuple[str, str], ...]

    @property
    def header(self) -> str:
        return "\t".join(c for c, _ in self.columns)

    @property
    def numeric(self) -> list[int]:
        return [i for i, (_, t) in enumerate(self.columns) if t != "string"]


TITLES = MovieTable("titles", "title.basics", (
    ("tconst", "string"), ("titleType", "string"), ("primaryTitle", "string"), ("originalTitle", "string"),
    ("isAdult", "int"), ("startYear", "int"), ("endYear", "string"), ("runtimeMinutes", "int"), ("genres", "string"),
))
CREW = MovieTable("crew", "title.crew", (("tconst", "string"), ("directors", "string"), ("writers", "string")))
RATINGS = MovieTable("ratings", "title.ratings", (
    ("tconst", "string"), ("averageRating", "float"), ("numVotes", "int"),
))
MOVIE_TABLES = {t.name: t for t in (TITLES, CREW, RATINGS)}


def _value(raw: Column, type_name: str) -> Column:
    present = raw.isNotNull() & (raw != NULL_MARK)
    if type_name == "string":
        return F.when(present, raw)
    if type_name == "float":
        return F.when(present & is_decimal_text(raw), raw.try_cast("float"))
    return F.when(present & is_integer_text(raw), raw.try_cast(type_name))


def _bad(raw: Column, type_name: str) -> Column:
    present = raw.isNotNull() & (raw != NULL_MARK)
    return present & _value(raw, type_name).isNull()


def _target_and_header() -> tuple[Column, Column]:
    target = F.lit(None).cast("string")
    header = F.lit(None).cast("string")
    for t in MOVIE_TABLES.values():
        target = F.when(F.col("file_name").startswith(t.folder + "/"), t.name).otherwise(target)
        header = F.when(F.col("file_name").startswith(t.folder + "/"), t.header).otherwise(header)
    return target, header


def file_status(lines: DataFrame) -> DataFrame:
    """Per landed file with a line 1: ``target`` table by folder (NULL for
    others) and ``accepted`` = line 1 equals that table's header. Only line 1
    of each file is read; the filter reaches the Parquet scan."""
    target, header = _target_and_header()
    return lines.where(F.col("line_no") == 1).select(
        "file_name", target.alias("target"), F.coalesce(F.col("line") == header, F.lit(False)).alias("accepted")
    )


def data_lines(lines: DataFrame) -> DataFrame:
    """Non-empty lines other than line 1."""
    return lines.where((F.col("line_no") != 1) & (F.col("line") != ""))


def accepted_files(lines: DataFrame, table: MovieTable) -> DataFrame:
    """``file_name`` of the files in the table's folder that have its header."""
    in_folder = lines.where(F.col("file_name").startswith(table.folder + "/"))
    return file_status(in_folder).where("accepted").select("file_name")


def table_rows(lines: DataFrame, table: MovieTable, lineage: bool = True, files: DataFrame | None = None) -> DataFrame:
    """Typed rows of ``files`` (default: all accepted files of ``table``); with
    ``lineage`` also ``load_file`` and ``load_line`` (the landed file and line)."""
    in_folder = lines.where(F.col("file_name").startswith(table.folder + "/"))
    accepted = accepted_files(lines, table) if files is None else files
    rows = data_lines(in_folder).join(accepted, "file_name", "left_semi").withColumn("_f", split_fields("line", "\t"))
    cols = [_value(field(F.col("_f"), i), t).alias(c) for i, (c, t) in enumerate(table.columns)]
    extra = [F.col("file_name").alias("load_file"), F.col("line_no").alias("load_line")] if lineage else []
    return rows.select(*cols, *extra)


def load_audit(lines: DataFrame) -> DataFrame:
    """Per landed file: target, accepted, data lines, unparseable numbers, in
    one aggregate over the file's lines."""
    f = split_fields("line", "\t")
    bad = F.lit(0)
    for t in MOVIE_TABLES.values():
        in_t = F.col("file_name").startswith(t.folder + "/")
        n = sum((_bad(field(f, i), t.columns[i][1]).cast("int") for i in t.numeric), F.lit(0))
        bad = F.when(in_t, n).otherwise(bad)
    is_data = (F.col("line_no") != 1) & (F.col("line") != "")
    per_file = lines.groupBy("file_name").agg(
        F.max(F.when(F.col("line_no") == 1, F.col("line"))).alias("line"),
        F.count(F.when(is_data, 1)).alias("data_lines"),
        F.sum(F.when(is_data, bad)).alias("bad"),
    )
    target, header = _target_and_header()
    accepted = F.coalesce(F.col("line") == header, F.lit(False))
    return per_file.select(
        "file_name", target.alias("target"), accepted.alias("accepted"),
        F.col("data_lines").cast("bigint").alias("data_lines"),
        F.when(accepted, F.coalesce("bad", F.lit(0))).cast("bigint").alias("bad_numbers"),
    )
