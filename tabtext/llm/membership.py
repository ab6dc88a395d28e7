"""A map of bits that tells tasks which hashes can't occur in a table.

Its size is fixed, so it is sent to every task whatever the size of the table.
Hashes that pass still need an exact join.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The map has 2 ** MAP_BITS bits: 2 MB.
MAP_BITS = 24


def bit_map(table: DataFrame, column: str) -> np.ndarray:
    """Map of a column of 64-bit hashes, by their highest bits."""
    top = F.shiftrightunsigned(column, 64 - MAP_BITS)
    bit = F.expr(f"bit_or(shiftleft(1L, cast(shiftrightunsigned({column}, {64 - MAP_BITS}) & 63 as int)))")
    out = np.zeros(1 << (MAP_BITS - 6), np.int64)
    for at, bits in table.groupBy(F.shiftright(top, 6).alias("at")).agg(bit.alias("bits")).collect():
        out[at] = bits  # at most 2 ** (MAP_BITS - 6) rows
    return out.view(np.uint64)


def may_hold(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """False where a hash (unsigned) isn't in the table."""
    top = hashes >> np.uint64(64 - MAP_BITS)
    return (bits[top >> np.uint64(6)] >> (top & np.uint64(63)) & np.uint64(1)).astype(bool)
