"""Near-duplicate detection by banded MinHash LSH.

A signature holds, for each of several hash functions, the minimum over the
document's distinct words. Words are hashed once, and the functions are derived
from that hash. Signatures are cut
into ``bands`` bands of ``rows`` values; documents sharing any band hash become
candidate pairs, and every candidate's exact Jaccard similarity is checked.

Documents with identical word sets are collapsed to one representative
first, so copies do not flood the band buckets; their pairs (similarity 1)
are produced directly from the groups of copies.

With r rows per band and b bands, a pair of similarity s is a candidate with
probability 1 - (1 - s^r)^b. The defaults (r = 6, b = 20) miss a pair at 0.9
with probability below 1e-6 and a pair at 0.8 with probability below 0.3%,
while a pair at 0.5 becomes a candidate 27% of the time and a pair at 0.3
1.4% of the time. Among millions of documents those are far more pairs than
documents, so they are dropped inside the join, before anything is written:
each document carries its number of words and a few bits that change with every
word, and two documents can't be similar if too many bits differ. The remaining
candidates are checked exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabtext.llm.words import mix
from tabtext.session import materialize

#: Words hashed at a time inside a task; a document with more forms a slice of its own.
SLICE_WORDS = 50_000


def _banded(bands: int, rows: int):
    seeds = mix(np.arange(1, bands * rows + 1, dtype=np.uint64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = np.cumsum(batch.column("words").value_lengths().to_numpy(zero_copy_only=False))
            cuts = [0, *(np.flatnonzero(np.diff(ends // SLICE_WORDS)) + 1).tolist(), batch.num_rows]
            for part in (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a):
                words = part.column("words").flatten().to_numpy().view(np.uint64)
                n = part.column("words").value_lengths().to_numpy(zero_copy_only=False)
                starts = np.cumsum(n) - n
                distinct, codes = np.unique(words, return_inverse=True)
                hashes = (mix(distinct[:, None] ^ seeds) >> np.uint64(32)).astype(np.uint32)
                least = np.minimum.reduceat(hashes[codes], starts, axis=0).reshape(-1, bands, rows)
                keys = np.broadcast_to(np.arange(bands, dtype=np.uint64), least.shape[:2])
                for row in range(rows):
                    keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + least[:, :, row])
                flips, side = np.uint64(1) << (words >> np.uint64(58)), words & np.uint64(1)
                bits = [np.bitwise_xor.reduceat(np.where(side == i, flips, np.uint64(0)), starts) for i in (0, 1)]
                of = np.repeat(np.arange(len(n)), bands)
                yield pa.RecordBatch.from_arrays(
                    [part.column("rep").take(pa.array(of)), pa.array(n[of].astype(np.int32)), *(pa.array(x[of].view(np.int64)) for x in bits),
                     pa.array(keys.ravel().view(np.int64))], names=["rep", "n", "bits0", "bits1", "h"])

    return run


def band_keys(reps: DataFrame, bands: int, rows: int) -> DataFrame:
    """A row for each band ``h`` of each set ``ws``, which must not be empty, with its ``rep``,
    its size ``n``, and 128 bits of which every word flips one."""
    hashed = reps.select("rep", F.transform("ws", lambda w: F.xxhash64(w)).alias("words"))
    return hashed.mapInArrow(_banded(bands, rows), f"rep {reps.schema['rep'].dataType.simpleString()}, n int, bits0 long, bits1 long, h long")


def may_be_similar(a: str, b: str, threshold: float) -> Column:
    """False only where the sets of aliases ``a`` and ``b``, both from :func:`band_keys`,
    can't reach ``threshold``."""
    # Two sets differ in at least as many words as bits.
    differ = F.bit_count(F.col(f"{a}.bits0").bitwiseXOR(F.col(f"{b}.bits0"))) + F.bit_count(F.col(f"{a}.bits1").bitwiseXOR(F.col(f"{b}.bits1")))
    sizes = F.col(f"{a}.n"), F.col(f"{b}.n")
    return (F.least(*sizes) >= F.greatest(*sizes) * threshold - 1e-9) & (differ <= (sizes[0] + sizes[1]) * ((1 - threshold) / (1 + threshold)) + 1e-9)


def jaccard(a: str, b: str):
    return F.size(F.array_intersect(F.col(a), F.col(b))) / F.size(F.array_union(F.col(a), F.col(b)))


def similar_pairs(docs: DataFrame, id_col: str, words: str, threshold: float = 0.8, bands: int = 20,
                  rows: int = 6) -> DataFrame:
    """Pairs ``(id_a < id_b, jaccard)`` of documents whose word sets (column
    ``words``, arrays of distinct words) have exact Jaccard >= ``threshold``.

    Documents with identical word sets share a representative (the smallest
    id). Only representatives are hashed and compared; pairs are then
    expanded to the members of both sides by joins on the representative,
    so a very common word set is spread over tasks by the skew-join handling
    of adaptive execution instead of being gathered into one row."""
    sets = docs.select(F.col(id_col).alias("id"), F.array_sort(F.array_distinct(words)).alias("ws"))
    reps = sets.groupBy("ws").agg(F.min("id").alias("rep"))
    # Read by every step below, so computed once.
    members = materialize(sets.join(reps, "ws").select("id", "rep", "ws"))
    reps = members.where(F.col("id") == F.col("rep")).select("rep", "ws")

    # Copies of one word set: every pair of members has similarity 1.
    a, b = members.alias("a"), members.alias("b")
    same = a.join(b, F.col("a.rep") == F.col("b.rep")).where(F.col("a.id") < F.col("b.id")).select(
        F.col("a.id").alias("x"), F.col("b.id").alias("y"), F.lit(1.0).alias("jaccard")
    )

    keyed = band_keys(reps.where(F.size("ws") > 0), bands, rows)
    p, q = keyed.alias("p"), keyed.alias("q")
    cands = (
        p.join(q, (F.col("p.h") == F.col("q.h")) & (F.col("p.rep") < F.col("q.rep")) & may_be_similar("p", "q", threshold))
        .select(F.col("p.rep").alias("ra"), F.col("q.rep").alias("rb"))
        .distinct()
    )
    scored = (
        cands.join(reps.select(F.col("rep").alias("ra"), F.col("ws").alias("wa")), "ra")
        .join(reps.select(F.col("rep").alias("rb"), F.col("ws").alias("wb")), "rb")
        .withColumn("jaccard", jaccard("wa", "wb"))
        .where(F.col("jaccard") >= threshold)
        .select("ra", "rb", "jaccard")
    )
    across = (
        scored.join(members.select(F.col("rep").alias("ra"), F.col("id").alias("x")), "ra")
        .join(members.select(F.col("rep").alias("rb"), F.col("id").alias("y")), "rb")
        .select(F.least("x", "y").alias("x"), F.greatest("x", "y").alias("y"), "jaccard")
    )
    return same.unionByName(across).select(
        F.col("x").alias(f"{id_col}_a"), F.col("y").alias(f"{id_col}_b"), F.col("jaccard").cast("double")
    )
