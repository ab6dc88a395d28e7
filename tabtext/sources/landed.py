"""Landed text files held line by line.

A landed file is stored as rows ``(file_name, line_no, line)``: the folder and
name of the file, the 1-based line position and the line without its
newline. These helpers select files by folder and prepare lines for parsing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabtext.functions.parse import without_trailing_cr


def in_folder(lines: DataFrame, folder: str) -> DataFrame:
    """Lines of files directly or indirectly under ``folder``."""
    return lines.where(F.col("file_name").startswith(folder.rstrip("/") + "/"))


def with_clean_line(lines: DataFrame, name: str = "clean") -> DataFrame:
    """Add the line with one trailing carriage return removed."""
    return lines.withColumn(name, without_trailing_cr("line"))


def file_headers(lines: DataFrame) -> DataFrame:
    """Line 1 of every file, as ``(file_name, header)``."""
    return lines.where(F.col("line_no") == 1).select("file_name", without_trailing_cr("line").alias("header"))
