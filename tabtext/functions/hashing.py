"""Repeatable positions of keys in [0, 1), for train/test splits that do not
depend on partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_position(seed: int, *parts: Column | str) -> Column:
    """First 8 hex digits of md5(seed ':' part ':' ...) over 2^32, in [0, 1)."""
    pieces: list[Column] = [F.lit(str(seed))]
    for p in parts:
        pieces += [F.lit(":"), (F.col(p) if isinstance(p, str) else p).cast("string")]
    digest = F.md5(F.concat(*pieces))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)
