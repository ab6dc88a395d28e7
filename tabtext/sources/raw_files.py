"""Raw landed text files read into ``(file_name, line_no, line)`` rows.

Lines are split on '\\n' only, so a trailing '\\r' stays on its line, as the
parsers expect. Files are read in parallel splits, which are written once to shared
storage with each line's place in its split. The number of lines in the earlier
splits of the same file is added when they are read back; it comes from a table with
one row per split. So no file is gathered into one task, and numbers stay the same
when a task is repeated.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabtext.session import work_dir

_SCHEME = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"


def _plain_path(address: Column) -> Column:
    """Path of a file's address, without scheme and host and with escapes undone."""
    return F.url_decode(F.replace(F.regexp_replace(address, _SCHEME, ""), F.lit("+"), F.lit("%2B")))


def read_lines(spark: SparkSession, path: str | list[str], root: str | None = None) -> DataFrame:
    """Every line of the files under ``path``, folders inside it included, with its
    file and 1-based number.

    ``file_name`` is the file's path relative to ``root`` (default: the full path).
    Empty files give no rows. Files whose names start with '.' or '_' are not read."""
    raw = (
        spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)
        .select(
            F.col("value").alias("line"),
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("place"),
        )
    )
    folder = work_dir(spark, f"lines-{uuid.uuid4().hex}")
    raw.write.parquet(folder)
    stored = spark.read.schema(raw.schema).parquet(folder)
    splits = stored.groupBy("path", "block").agg(F.count("*").alias("n"), F.min("place").alias("first"))
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("path", "block", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first") + 1).alias("offset"))
    name = _plain_path(F.col("path"))
    if root is not None:
        prefix = re.sub(_SCHEME, "", root).rstrip("/") + "/"
        name = F.when(name.startswith(prefix), F.substr(name, F.lit(len(prefix) + 1))).otherwise(name)
    return stored.join(offsets, ["path", "block"]).select(
        name.alias("file_name"), (F.col("place") + F.col("offset")).alias("line_no"), "line")
