"""Words of many texts at once, as numpy codes into a small list of distinct words.

Per-word work (hashing, classifying, counting pieces) then runs once per
distinct word of a slice of texts instead of once per occurrence.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes worked on at a time inside a task; one longer text forms a slice of its own.
SLICE_BYTES = 8 << 20

#: Distinct words a task remembers before it starts afresh, which bounds its memory.
MEMO_WORDS = 400_000


class Words(NamedTuple):
    """``codes`` index ``distinct``; text ``i`` owns ``codes[starts[i]:starts[i + 1]]``."""

    codes: np.ndarray
    starts: np.ndarray
    distinct: pa.Array


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int | None = None) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each part holds about ``limit`` bytes of ``column``, by default ``SLICE_BYTES``."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        part = np.maximum(size - 1, 0) // (limit or SLICE_BYTES)
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


def from_lists(lists: pa.ListArray) -> Words:
    """Dictionary-encode the words of every list, dropping empty ones."""
    flat = lists.flatten()
    starts = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))]).astype(np.int64)
    full = pc.binary_length(flat).to_numpy(zero_copy_only=False) > 0
    if not full.all():
        starts = np.concatenate([[0], np.cumsum(full)])[starts]
        flat = flat.filter(pa.array(full))
    coded = flat.dictionary_encode()
    return Words(coded.indices.to_numpy(zero_copy_only=False), starts, coded.dictionary)


def split_words(texts: pa.Array) -> Words:
    """Runs of characters other than space and the ASCII controls 9 to 13. Null counts as empty."""
    return from_lists(pc.ascii_split_whitespace(pc.fill_null(texts, "")))


def per_word(words: Words, memo: dict, value: Callable[[str], object]) -> list:
    """``value`` of each distinct word, remembered in ``memo`` between slices."""
    if len(memo) > MEMO_WORDS:
        memo.clear()
    out = []
    for word in words.distinct.to_pylist():
        known = memo.get(word)
        if known is None:
            known = memo[word] = value(word)
        out.append(known)
    return out


def rolling_hash(hashes: np.ndarray, width: int) -> np.ndarray:
    """64-bit hash of every run of ``width`` neighbouring values."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(width):
        out *= np.uint64(0x9E3779B97F4A7C15)
        out += hashes[i : i + n]
    return mix(out)


def mix(x: np.ndarray) -> np.ndarray:
    """Finaliser that spreads every input bit over the 64 output bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def count_words(texts: pa.Array) -> np.ndarray:
    """Number of words of each text, as :func:`split_words` cuts them."""
    texts = pc.fill_null(texts, "")
    ends = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, texts.offset * 4).astype(np.int64)
    if ends[-1] == ends[0]:
        return np.zeros(len(texts), np.int64)
    space = _SPACE[np.frombuffer(texts.buffers()[2], np.uint8)[ends[0] : ends[-1]]]
    begins = ~space
    begins[1:] &= space[:-1]
    starts = ends[:-1] - ends[0]
    inner = starts[(starts < len(space)) & (np.diff(ends) > 0)]
    begins[inner] = ~space[inner]  # a text may follow the last word of another without a space
    total = np.concatenate([[0], np.cumsum(begins)])
    return np.diff(total[ends - ends[0]])
