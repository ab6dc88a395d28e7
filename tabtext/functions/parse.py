"""Strict parsing of text fields into typed values.

Spark's own casts trim white space and accept forms such as ``'1e3'``; the
landed files need stricter rules, so every conversion first checks the text
against a pattern and only then casts, with ``try_cast`` guarding overflow.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_integer_text(c: Column | str) -> Column:
    """True when the text is an optionally signed run of ASCII digits."""
    return _col(c).rlike(INTEGER_PATTERN)


def is_decimal_text(c: Column | str) -> Column:
    """True when the text is a plain decimal number written with '.'."""
    return _col(c).rlike(DECIMAL_PATTERN)


def parse_int(c: Column | str, type_name: str = "int") -> Column:
    """Integer value of strict integer text, else NULL (also on overflow)."""
    c = _col(c)
    return F.when(is_integer_text(c), c.try_cast(type_name))


def parse_decimal(c: Column | str, type_name: str = "double") -> Column:
    """Numeric value of strict decimal text, else NULL."""
    c = _col(c)
    return F.when(is_decimal_text(c), c.try_cast(type_name))


def without_trailing_cr(c: Column | str) -> Column:
    """Remove one carriage return at the very end of a line."""
    return F.regexp_replace(_col(c), r"\r\z", "")


def split_fields(c: Column | str, delimiter: str) -> Column:
    """Split on a literal delimiter, no quoting, empty fields kept."""
    return F.split(_col(c), r"\Q" + delimiter + r"\E", -1)


def field(fields: Column, index: int) -> Column:
    """Zero-based field of a split line; NULL beyond the end."""
    return F.get(fields, index)
