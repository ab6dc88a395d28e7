"""Compress vectors to short codes with a codebook for each of their parts.

Vectors are cut into equal parts, and each part is replaced by the index of the
nearest entry of its codebook. Codebooks are improved by Lloyd's algorithm on
integers, so results are exact and the same in every run. After the first round
a part is compared with all entries only if its own entry has moved. Otherwise
its distance is still known, and only entries that moved can have come nearer.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from tabtext.llm.storage import run_folder, saved
from tabtext.sources.tables import read_table

PARTS = 16
ENTRIES = 64
ROUNDS = 2

#: A component counts in steps of one over this.
STEPS = 256

#: Components from here on would take squared distances past 64 bits.
LARGEST = 1 << 26

#: Vectors worked on at a time inside a task.
SLICE_ROWS = 16_384


def _distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances between all points and all entries, in exact integers."""
    return (points**2).sum(axis=1)[:, None] - 2 * (points @ entries.T) + (entries**2).sum(axis=1)


def nearest_entries(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each point's nearest entry, the lowest of equals, and its squared distance."""
    apart = _distances(points, entries)
    held = apart.argmin(axis=1)
    return held, apart[np.arange(len(points)), held]


def renewed_entries(points: np.ndarray, entries: np.ndarray, moved: np.ndarray, held: np.ndarray,
                    distance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What :func:`nearest_entries` gives after the entries flagged in ``moved``
    have changed, from the indexes and distances that held before."""
    held, distance = held.copy(), distance.copy()
    again = moved[held]
    held[again], distance[again] = nearest_entries(points[again], entries)
    stayed, active = np.flatnonzero(~again), np.flatnonzero(moved)
    if len(stayed) and len(active):
        near, apart = nearest_entries(points[stayed], entries[active])
        near = active[near]
        closer = (apart < distance[stayed]) | ((apart == distance[stayed]) & (near < held[stayed]))
        held[stayed[closer]], distance[stayed[closer]] = near[closer], apart[closer]
    return held, distance


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _lists(rows: np.ndarray) -> pa.Array:
    cuts = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(cuts), pa.array(np.ascontiguousarray(rows, np.int64).ravel()))


def _assigned(books: np.ndarray, moved: np.ndarray | None):
    """Nearest entries of all parts. ``books`` has the axes part, entry and component;
    ``moved`` flags the entries changed since the last assignment, if there was one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, SLICE_ROWS):
                batch = whole.slice(at, SLICE_ROWS)
                vectors = _matrix(batch.column("vector"))
                if moved is None:
                    vectors = np.floor(vectors.astype(np.float64) * STEPS)
                    if np.abs(vectors).max() >= LARGEST:
                        raise ValueError(f"a vector has a component of {LARGEST // STEPS} or more")
                    vectors = vectors.astype(np.int64)
                points = vectors.reshape(len(vectors), len(books), -1)
                if moved is None:
                    found = [nearest_entries(points[:, p], book) for p, book in enumerate(books)]
                else:
                    held, distance = _matrix(batch.column("held")), _matrix(batch.column("distance"))
                    found = [renewed_entries(points[:, p], book, moved[p], held[:, p], distance[:, p]) for p, book in enumerate(books)]
                held, distance = (np.stack(x, axis=1) for x in zip(*found))
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), _lists(vectors), _lists(held), _lists(distance)],
                                                 names=["vec_id", "label", "vector", "held", "distance"])

    return run


def _sums(entries: int):
    """For each entry, the number and the sum of the parts it was assigned to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            held = _matrix(batch.column("held"))
            points = _matrix(batch.column("vector")).reshape(len(held), held.shape[1], -1)
            for p in range(held.shape[1]):
                count = np.bincount(held[:, p], minlength=entries)
                total = np.stack([np.bincount(held[:, p], x, entries) for x in points[:, p].T], axis=1)
                used = np.flatnonzero(count)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(used), p)), pa.array(used), pa.array(count[used]), _lists(total[used])], names=["part", "entry", "n", "total"])

    return run


def _improved(state: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks with every used entry replaced by the mean of its parts, rounded down."""
    sums = state.select("vector", "held").mapInArrow(_sums(books.shape[1]), "part long, entry long, n long, total array<long>")
    wide = [F.sum(F.col("total")[i].cast("decimal(38,0)")) for i in range(books.shape[2])]
    out = books.copy()
    for row in sums.groupBy("part", "entry").agg(F.sum("n").alias("n"), F.array(*wide).alias("total")).collect():  # a row per entry at most
        out[row.part, row.entry] = [int(x) // row.n for x in row.total]
    return out


def _usable(vectors: DataFrame, parts: int, entries: int) -> tuple[DataFrame, list]:
    """Vectors that take part, and those of the smallest vec_ids."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    kept = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", F.col("embedding").alias("vector")).where(
        F.col("embedding").isNotNull() & (F.size("embedding") > 0) & (F.size("embedding") % parts == 0) & ~bad)
    order = [F.col("vec_id").asc_nulls_last(), "vector"]
    first = kept.orderBy(*order).limit(entries).select("vector").collect()
    if first:
        length = len(first[0].vector)
        kept = kept.where(F.size("vector") == length)
        if any(len(r.vector) != length for r in first):
            first = kept.orderBy(*order).limit(entries).select("vector").collect()
    return kept, [r.vector for r in first]


def compress_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks they refer to.

    ``vectors`` needs ``vec_id``, ``embedding`` and ``label``; other columns are
    ignored. Components are rounded down to steps of ``1 / STEPS``. Codebooks start
    as the parts of the vectors with the smallest vec_ids (null last, equal ids in
    order of their vectors) and are improved ``rounds`` times; an entry without
    parts stays as it is.

    Returns ``vec_id``, ``label``, ``held`` (an entry per part) and ``distance``
    (squared, per part, in steps), a row per vector, repeated rows included; and an
    integer array with the axes part, entry and component. Vectors that are null,
    hold null or non-finite components, can't be cut into ``parts``, or differ in
    length from that of the smallest vec_id are left out. A component of
    ``LARGEST / STEPS`` or more raises an error.
    """
    kept, first = _usable(vectors, parts, entries)
    schema = StructType([StructField("vec_id", LongType()), kept.schema["label"], *(StructField(c, ArrayType(LongType())) for c in ("vector", "held", "distance"))])
    if not first:
        return vectors.sparkSession.createDataFrame([], schema).drop("vector"), np.zeros((parts, 0, 0), np.int64)
    start = np.floor(np.array(first, np.float64) * STEPS)
    books = np.clip(start, -LARGEST, LARGEST).astype(np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2)
    folder = run_folder(vectors.sparkSession, "vector-codes")
    state = saved(kept.mapInArrow(_assigned(books, None), schema), folder, "round-0")
    for k in range(rounds):
        better = _improved(state, books)
        moved = (better != books).any(axis=2)
        books = better
        state = saved(state.mapInArrow(_assigned(books, moved), schema), folder, f"round-{k + 1}")
    return state.drop("vector"), books


def compressed_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Codes of all embeddings as hex digits, with their errors, the errors summed
    over each label, and a checksum of the codebooks."""
    codes, books = compress_vectors(read_table(spark, base, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    rows = codes.select(
        "vec_id", "label", F.array_join(F.transform("held", lambda x: F.lpad(F.lower(F.hex(x)), 2, "0")), "").alias("code"),
        F.aggregate("distance", F.lit(0).cast("long"), lambda a, b: a + b).alias("error"))
    labels = rows.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    # Read from storage, so its size is known when the join is planned.
    labels = saved(labels, run_folder(spark, "vector-codes"), "labels")
    return rows.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
