"""Near-duplicate passages by compact windows.

A text's word shingles are hashed with several functions. For one function, all
subsequences of at least ``LEAST`` shingles that share their smallest hash form
a compact window: everything that starts in ``[first, at]`` and ends in ``[at,
last]``, where ``at`` holds the smallest hash. The windows are the nodes of a
Cartesian tree over the hashes, cut where a node gets too short; a text has
about two per ``LEAST`` shingles and function.

Windows with equal hashes hold passages that may be alike. Each is paired with
the first window of its hash, so a passage in many texts costs one row per text
and not one per pair. This happens within each slice of texts before anything is
shuffled, so that a passage in every text sends one window per slice to the task of
its hash. The first window may share no more than the smallest shingle, or that and the
text on one side of it. A passage around that shingle covers at least one of a few stretches, each
nearly as long as the shortest passage. Windows are therefore grouped again by every
stretch in which they differ from the first, and paired within those groups too.

Where windows of enough functions overlap between the same two texts, the
passages in them are cut out and verified by the Jaccard similarity of their shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabtext.llm.membership import bit_map, may_hold
from tabtext.llm.storage import run_folder, saved
from tabtext.llm.words import mix, per_word, rolling_hash, slices, split_words
from tabtext.sources.tables import read_table

SHINGLE = 5

#: Words of the shortest passage that is looked for.
PASSAGE_WORDS = 50

#: Shingles of such a passage.
LEAST = PASSAGE_WORDS - SHINGLE + 1

FUNCTIONS = 6

#: Functions whose windows must overlap before two passages are verified. Passages
#: with similarity 0.8 share the smallest hash of at least two in 998 of 1000 cases, equal ones always.
AGREEING = 2

SIMILARITY = 0.8

#: Stretches around the smallest shingle of a window, by how many shingles they reach before and after
#: it. Every passage of ``LEAST`` shingles with that shingle covers at least one of them.
BEFORE, AFTER = np.array([0, 11, 23, 34]), np.array([34, 23, 11, 0])


def cartesian_windows(hashes: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Compact windows ``(first, at, last)`` of width ``least`` or more; of equal hashes the first is the smallest."""
    out, open_ranges = [], [(0, len(hashes))] if len(hashes) >= least else []
    while open_ranges:
        a, b = open_ranges.pop()
        at = a + int(hashes[a:b].argmin())
        out.append((a, at, b - 1))
        if at - a >= least:
            open_ranges.append((a, at))
        if b - at > least:
            open_ranges.append((at + 1, b))
    return out


def _shingles(part: pa.RecordBatch, memo: dict) -> Iterator[tuple[int, np.ndarray]]:
    """Shingle hashes of each text that is long enough."""
    words = split_words(part.column("text"))
    known = np.array(per_word(words, memo, xxhash.xxh64_intdigest), np.uint64)
    hashes = known[words.codes] if len(known) else np.zeros(0, np.uint64)
    for i in np.flatnonzero(np.diff(words.starts) >= PASSAGE_WORDS):
        yield int(i), rolling_hash(hashes[words.starts[i] : words.starts[i + 1]], SHINGLE)


def _around(shingles: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """16 bits for each stretch around the smallest shingle, from the shingles at its ends; 0 if it leaves the window."""
    first, at, last = windows.T[:, :, None]
    inside = (at - BEFORE >= first) & (at + AFTER <= last)
    ends = shingles[np.where(inside, at - BEFORE, 0)] * np.uint64(0x9E3779B97F4A7C15) + shingles[np.where(inside, at + AFTER, 0)]
    return np.where(inside, np.maximum(ends >> np.uint64(48), 1), 0).astype(np.uint16).view(np.int64)[:, 0]


#: Windows and pairs of them. In pairs, ``at`` holds how far the places of the two texts lie apart. Pairs and
#: windows handed on need no task of their own, so a new key spreads them; ``of_id`` holds the key of the latter.
_WINDOW_ROW = "doc_id long, key long, first int, at int, last int, around long, state int, of_id long"

#: States of a row: a window to compare with the first of its key; one that also stands for windows of its
#: slice that were handed on; a window handed on, to meet others by the stretches left in ``around``; a pair.
WINDOW, LEADER, HANDED_ON, PAIR = range(4)


class Heads(NamedTuple):
    """The first window of its key for each of some windows, and how the two compare."""

    of: np.ndarray
    shift: np.ndarray
    low: np.ndarray
    high: np.ndarray
    #: The row is paired with the first window of its key.
    paired: np.ndarray
    #: The stretches in which the row differs from the first of its key; 0 for the first.
    apart: np.ndarray


def _heads(doc: np.ndarray, key: np.ndarray, first: np.ndarray, at: np.ndarray, last: np.ndarray, around: np.ndarray) -> Heads:
    """Compare windows, sorted by key, with the first of their key."""
    starts = np.concatenate([[True], key[1:] != key[:-1]])
    of = np.maximum.accumulate(np.where(starts, np.arange(len(key)), 0))
    shift = at - at[of]
    # What both windows hold, in places of the one.
    low, high = np.maximum(first, first[of] + shift), np.minimum(last, last[of] + shift)
    paired = ~starts & ((doc != doc[of]) | (shift != 0)) & (high - low + 1 >= LEAST // 2)
    stretches = np.ascontiguousarray(around).view(np.uint16).reshape(-1, len(BEFORE))
    apart = np.where(stretches == stretches[of], 0, stretches).astype(np.uint16).view(np.int64)[:, 0]
    return Heads(of, shift, low, high, paired, apart)


def _rows(*parts: tuple) -> pa.RecordBatch:
    """One batch of window rows from several groups of columns; a state may be one number for all."""
    columns = [np.concatenate([np.broadcast_to(part[i], len(part[0])) for part in parts]) for i in range(8)]
    types = [pa.int64(), pa.int64(), *[pa.int32()] * 3, pa.int64(), pa.int32(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array(c.astype(t.to_pandas_dtype(), copy=False)) for c, t in zip(columns, types)], names=_names(_WINDOW_ROW))


def _compared(heads: Heads, doc: np.ndarray, key: np.ndarray, first: np.ndarray, at: np.ndarray, last: np.ndarray) -> tuple[tuple, tuple]:
    """Rows of the windows paired with the first of their key, and of those handed on."""
    two, on = heads.paired, heads.apart != 0
    spread = mix(doc.astype(np.int64).view(np.uint64)).view(np.int64) & ~7 | key & 7
    pairs = (doc[two], spread[two], heads.low[two], heads.shift[two], heads.high[two], 0, PAIR, doc[heads.of[two]])
    return pairs, (doc[on], spread[on], first[on], at[on], last[on], heads.apart[on], HANDED_ON, key[on])


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows of all texts; those with the hash of an earlier window in the same slice of texts are compared with it here."""
    memo: dict = {}
    for part in slices(batches):
        rows, keys, places, stretches = [], [], [], []
        for i, shingles in _shingles(part, memo):
            for f in range(FUNCTIONS):
                hashes = mix(shingles ^ np.uint64(0x9E3779B97F4A7C15 * (f + 1) & 0xFFFFFFFFFFFFFFFF))
                found = np.array(cartesian_windows(hashes, LEAST), np.int32)
                rows.append(np.full(len(found), i))
                # The function is part of the key.
                keys.append((hashes[found[:, 1]] & ~np.uint64(7)) | np.uint64(f))
                places.append(found)
            stretches.append(_around(shingles, np.concatenate(places[-FUNCTIONS:])))
        if not rows:
            continue
        doc = part.column("doc_id").to_numpy(zero_copy_only=False)[np.concatenate(rows)]
        key, (first, at, last), around = np.concatenate(keys).view(np.int64), np.concatenate(places).T, np.concatenate(stretches)
        order = np.lexsort((at, doc, key))
        doc, key, first, at, last, around = (x[order] for x in (doc, key, first, at, last, around))
        heads = _heads(doc, key, first, at, last, around)
        state = np.full(len(key), WINDOW)
        state[heads.of[heads.apart != 0]] = LEADER
        one = heads.of == np.arange(len(key))
        yield _rows((doc[one], key[one], first[one], at[one], last[one], around[one], state[one], 0), *_compared(heads, doc, key, first, at, last))


def _names(row: str) -> list[str]:
    return [c.split()[0] for c in row.split(", ")]


def _met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each window with the first of its key. Rows come sorted by key, and only one first row is kept."""
    head: np.ndarray | None = None
    for batch in batches:
        ready = pc.greater_equal(batch.column("state"), HANDED_ON)
        yield pa.RecordBatch.from_arrays(batch.filter(ready).columns, names=_names(_WINDOW_ROW))
        batch = batch.filter(pc.invert(ready))
        if not batch.num_rows:
            continue
        rows = np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns[:-1]])
        if head is not None:
            rows = np.concatenate([head[:, None], rows], axis=1)
        *window, around, state = rows
        heads = _heads(*window, around)
        # Windows handed on by a slice haven't met the first of their key, so it follows them.
        led = np.unique(heads.of[state == LEADER])
        yield _rows(*_compared(heads, *window), (*(x[led] for x in window), around[led], HANDED_ON, window[1][led]))
        head = rows[:, heads.of[-1]].copy()
        head[-1] = WINDOW


def _paired(windows: DataFrame) -> DataFrame:
    return windows.repartition("key").sortWithinPartitions("key", "doc_id", "at").mapInArrow(_met, _WINDOW_ROW)


def _sequences(wanted: np.ndarray):
    """Shingle hashes, in 32 bits each, of the documents that may be in ``wanted``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo: dict = {}
        for part in slices(batches):
            part = part.filter(pa.array(may_hold(wanted, part.column("id_hash").to_numpy(zero_copy_only=False).view(np.uint64))))
            found = [(i, (x >> np.uint64(32)).astype(np.uint32).view(np.int32)) for i, x in _shingles(part, memo)] if part.num_rows else []
            if found:
                cuts = np.concatenate([[0], np.cumsum([len(x) for _, x in found])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array([i for i, _ in found])),
                     pa.ListArray.from_arrays(pa.array(cuts), pa.array(np.concatenate([x for _, x in found])))], names=["doc_id", "shingles"])

    return run


def dense_ranges(member: np.ndarray, least: int, cost: int) -> list[tuple[int, int]]:
    """Ranges ``[a, b)`` of ``least`` or more places with the greatest number of
    true places less ``cost`` times the false ones, best first on either side."""
    out, left = [], [(0, len(member))]
    while left:
        a, b = left.pop()
        if b - a < least:
            continue
        total = np.concatenate([[0], np.cumsum(np.where(member[a:b], 1, -cost))])
        end = int((total - np.minimum.accumulate(total)).argmax())
        start = int(total[: end + 1].argmin())
        if end - start >= least:
            out.append((a + start, a + end))
        if end > start:
            left += ((a, a + start), (a + end, b))
    return out


def alike(one: np.ndarray, other: np.ndarray) -> list[tuple[int, int, int, int, float]]:
    """Similar passages of two shingle sequences: range in the one, range in the
    other, similarity. Where passages with gaps aren't similar enough, runs
    without gaps are taken."""
    least = int(LEAST * SIMILARITY)
    for cost in (8, len(one) + len(other)):  # at similarity 0.8, eight of nine shingles are shared
        out = []
        for a, b in dense_ranges(np.isin(one, other), least, cost):
            for c, d in dense_ranges(np.isin(other, one[a:b]), least, cost):
                # Passages that lie close together in the one may lie apart in the other.
                for e, f in dense_ranges(np.isin(one[a:b], other[c:d]), least, cost):
                    x, y = np.unique(one[a + e : a + f]), np.unique(other[c:d])
                    both = len(np.intersect1d(x, y, assume_unique=True))
                    similarity = both / (len(x) + len(y) - both)
                    if similarity >= SIMILARITY and max(f - e, d - c) >= LEAST:
                        out.append((a + e, a + f, c, d, similarity))
        if out:
            break
    return out


_RESULT = ["doc_id", "first_word", "last_word", "of_doc_id", "of_first_word", "of_last_word", "similarity"]


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        one, other = batch.column("shingles"), batch.column("of_shingles")
        for i, (doc, of, first, of_first) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("doc_id", "of_id", "first", "of_first")))):
            for a, b, c, d, similarity in alike(one[i].values.to_numpy(), other[i].values.to_numpy()):
                rows.append((doc, first + a, first + b + SHINGLE - 2, of, of_first + c, of_first + d + SHINGLE - 2, similarity))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=_RESULT)


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Passages of ``PASSAGE_WORDS`` words or more that recur, nearly alike, elsewhere.

    Returns ``doc_id``, ``first_word``, ``last_word`` (from 0, both included),
    the passage that it repeats as ``of_doc_id``, ``of_first_word`` and
    ``of_last_word``, and their ``similarity``. A passage in many documents
    gives a row for each but the first, which refers to an earlier document with it; a copy of a
    document is one long passage. Null and shorter texts have no passages, and
    rows without a doc_id take no part. Rows that repeat a doc_id count as one
    document if their texts are equal.
    """
    folder = run_folder(docs.sparkSession, "passages")
    texts = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    windows = texts.mapInArrow(_windows, _WINDOW_ROW)
    met = saved(_paired(windows), folder, "met")
    # Windows that differ from the first of their hash meet again by the stretches around it.
    stretches = F.array(*[F.shiftright("around", 16 * i).bitwiseAND(0xFFFF) for i in range(len(BEFORE))])
    again = met.where(F.col("state") == HANDED_ON).select("*", F.posexplode(stretches).alias("place", "stretch")).where("stretch != 0")
    again = again.withColumn("key", F.shiftleft(F.shiftright(F.xxhash64("of_id", "place", "stretch"), 3), 3).bitwiseOR(F.col("key").bitwiseAND(7)))
    again = _paired(again.withColumn("around", F.lit(0).cast("long")).withColumn("state", F.lit(WINDOW)).select(*met.columns))
    met = met.where(F.col("state") == PAIR).unionByName(again).select(
        "doc_id", "of_id", F.col("key").bitwiseAND(7).alias("function"), "first", "last",
        (F.col("first") - F.col("at")).alias("of_first"), (F.col("last") - F.col("at")).alias("of_last"))
    order = Window.partitionBy("doc_id", "of_id").orderBy("first", "last")
    reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = met.withColumn("opens", F.coalesce((F.col("first") > reached).cast("int"), F.lit(1)))
    pairs = apart.withColumn("run", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0))).groupBy("doc_id", "of_id", "run").agg(
        F.count_distinct("function").alias("functions"), F.min("first").alias("first"), F.max("last").alias("last"),
        F.min("of_first").alias("of_first"), F.max("of_last").alias("of_last"))
    pairs = saved(pairs.where(F.col("functions") >= AGREEING).drop("functions", "run"), folder, "pairs")
    ids = pairs.select(F.xxhash64("doc_id").alias("id_hash")).unionByName(pairs.select(F.xxhash64("of_id").alias("id_hash")))
    hashed = texts.select("doc_id", "text", F.xxhash64("doc_id").alias("id_hash"))
    sequences = saved(hashed.mapInArrow(_sequences(bit_map(ids, "id_hash")), "doc_id long, shingles array<int>"), folder, "sequences")

    def span(first: str, last: str):
        return F.slice("shingles", (F.col(first) + 1).cast("int"), (F.col(last) - F.col(first) + 1).cast("int"))

    other = sequences.withColumnRenamed("doc_id", "of_id")
    pairs = pairs.join(other, "of_id").withColumn("of_shingles", span("of_first", "of_last")).drop("shingles")
    pairs = pairs.join(sequences, "doc_id").withColumn("shingles", span("first", "last"))
    return pairs.mapInArrow(
        _verified, "doc_id long, first_word long, last_word long, of_doc_id long, of_first_word long, of_last_word long, similarity double").distinct()


def document_passages(spark: SparkSession, base: str) -> DataFrame:
    """Passages that recur over all documents."""
    return repeated_passages(read_table(spark, base, "documents"))
