"""Near-duplicate documents by SimHash and the generalised pigeonhole principle.

A document's fingerprint takes, for each of 64 bits, the majority over the
hashes of its word shingles. Two documents are linked when their fingerprints
differ in at most ``max_bits`` bits.

Links are found without comparing all pairs. The 64 bits are cut into
partitions of correlated bits and each partition gets its own distance
threshold, so that fingerprints within ``max_bits`` must agree in at least one
partition up to its threshold. Dynamic programming picks the thresholds with
the fewest expected probes and candidates. Candidates that meet under a probed
key are compared in full. Keys that gather too many fingerprints to compare in
one task go another exact way: fingerprints within ``2r`` bits of each other
share a point within ``r`` bits of both, so grouping by such points links them
without forming pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabtext.llm.components import connected_components
from tabtext.llm.storage import run_folder, saved, unused_name
from tabtext.llm.words import slices, split_words
from tabtext.sources.tables import read_table

BITS = 64
SEED = 42

#: Fingerprints under one key that a task compares pair by pair.
CROWD = 1024

# For each byte value, its eight bits as the eight bytes of one integer: sums of up to 255 don't overflow.
_SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").reshape(-1).view(np.uint64)


def fingerprints(texts: pa.Array, shingle: int) -> np.ndarray:
    """SimHash of each text as a signed 64-bit integer; texts without words get 0."""
    words = split_words(pc.ascii_lower(pc.fill_null(texts, "")))
    counts = np.diff(words.starts)
    pieces = np.where(counts >= shingle, counts - shingle + 1, np.minimum(counts, 1))
    out = np.zeros(len(counts), np.uint64)
    if not pieces.sum():
        return out.view(np.int64)
    spaced = pc.binary_join_element_wise(words.distinct.take(pa.array(words.codes)), "", " ")
    ends = np.frombuffer(spaced.buffers()[1], np.int32, len(spaced) + 1, spaced.offset * 4)
    owner = np.repeat(np.arange(len(counts)), pieces)
    piece_starts = np.concatenate([[0], np.cumsum(pieces)])
    first = words.starts[owner] + np.arange(len(owner)) - piece_starts[owner]
    last = first + np.minimum(shingle, counts[owner])
    text, digest = memoryview(spaced.buffers()[2]), xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(text[a:b], SEED) for a, b in zip(ends[first].tolist(), (ends[last] - 1).tolist())), np.uint64, len(owner))
    # Sum the bits over runs of at most 255 shingles of one text, then over the runs of each text.
    place = np.arange(len(owner)) - piece_starts[owner]
    runs = np.flatnonzero(place % 255 == 0)
    used = np.flatnonzero(pieces)
    run_starts = np.flatnonzero(place[runs] == 0)
    octets = hashes.view(np.uint8).reshape(-1, 8)
    for k in range(8):
        sums = np.add.reduceat(_SPREAD[octets[:, k]], runs).view(np.uint8).reshape(-1, 8)
        ones = np.add.reduceat(sums.astype(np.int64), run_starts, axis=0)
        major = (2 * ones > pieces[used, None]).astype(np.uint64)
        for j in range(8):
            out[used] |= major[:, j] << np.uint64(8 * k + j)
    return out.view(np.int64)


def _bit_counts(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    both = np.zeros((BITS, BITS), np.int64)
    for batch in rows:
        prints = batch.column("fingerprint").to_numpy(zero_copy_only=False)
        bits = np.unpackbits(prints.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
        both += (bits.T @ bits).astype(np.int64)
    i, j = np.indices(both.shape)
    yield pa.RecordBatch.from_arrays([pa.array(x.ravel()) for x in (i, j, both)], names=["i", "j", "n"])


def correlated_partitions(both: np.ndarray, total: int, parts: int) -> list[list[int]]:
    """Cut the bits into ``parts`` groups of nearly equal size, each grown from
    its first free bit by the bits that correlate most with the group."""
    share = np.diag(both) / max(total, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-12))
    tie = np.abs(both / max(total, 1) - np.outer(share, share)) / np.outer(spread, spread)
    free, out = list(range(BITS)), []
    for k in range(parts):
        group = [free.pop(0)]
        while len(group) < len(range(k, BITS, parts)):
            best = max(free, key=lambda b: (tie[b, group].sum(), -b))
            free.remove(best)
            group.append(best)
        out.append(sorted(group))
    return out


def _costs(group: list[int], agree: np.ndarray, total: int, most: int) -> list[float]:
    """Expected probes and candidates of a partition at thresholds -1, 0, ..., ``most``."""
    apart = np.zeros(most + 2)
    apart[0] = 1.0
    for b in group:  # distribution of the number of differing bits between two fingerprints
        apart[1:] = apart[1:] * agree[b] + apart[:-1] * (1 - agree[b])
        apart[0] *= agree[b]
    costs, probes = [0.0], 0
    for t in range(most + 1):
        probes += comb(len(group), t)
        costs.append(total * probes + total * total / 2 * apart[: t + 1].sum())
    return costs


def allocate_thresholds(both: np.ndarray, total: int, max_bits: int) -> list[tuple[list[int], int]]:
    """Partitions with the thresholds that need the least expected work.

    By the pigeonhole principle the thresholds plus one must sum to
    ``max_bits + 1``; a partition at -1 is not probed.
    """
    share = np.diag(both) / max(total, 1)
    agree = share**2 + (1 - share) ** 2
    best: tuple[float, list[tuple[list[int], int]]] = (np.inf, [])
    for parts in range(1, max_bits + 3):
        groups = correlated_partitions(both, total, parts)
        plans: dict[int, tuple[float, list]] = {0: (0.0, [])}
        for group in groups:
            costs = _costs(group, agree, total, max_bits)
            step: dict[int, tuple[float, list]] = {}
            for spent, (cost, chosen) in plans.items():
                for more in range(max_bits + 2 - spent):
                    new = (cost + costs[more], [*chosen, (group, more - 1)])
                    if spent + more not in step or new[0] < step[spent + more][0]:
                        step[spent + more] = new
            plans = step
        best = min(best, plans[max_bits + 1], key=lambda x: x[0])
    return [(group, t) for group, t in best[1] if t >= 0]


def _masks(choices: Iterable[Iterable[int]]) -> list[int]:
    """Signed integers with the chosen bits set."""
    masks = (sum(1 << b for b in chosen) for chosen in choices)
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def _flips(bits: Iterable[int], most: int) -> list[int]:
    """All masks with at most ``most`` of ``bits`` set."""
    return _masks(chosen for k in range(most + 1) for chosen in combinations(bits, k))


def _probes(partitions: list[tuple[list[int], int]]) -> Column:
    """Every key that a fingerprint is filed under."""
    keys = []
    for k, (group, most) in enumerate(partitions):
        kept = F.col("fingerprint").bitwiseAND(F.lit(_masks([group])[0]))
        keys += [F.struct(F.lit(k).alias("part"), kept.bitwiseXOR(F.lit(m)).alias("bits")) for m in _flips(group, most)]
    return F.explode(F.array(*keys))


def _verified(max_bits: int):
    """Links between fingerprints filed under one key; rows come sorted by key.
    Each fingerprint is linked to the first of those it is connected with."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: pa.Table | None = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if kept is None else pa.concat_tables([kept, table])
            key = [table.column(c).to_numpy() for c in ("part", "bits")]
            new = np.flatnonzero((key[0][1:] != key[0][:-1]) | (key[1][1:] != key[1][:-1])) + 1
            last = int(new[-1]) if len(new) else 0
            kept = table.slice(last).combine_chunks()
            if last:
                yield links(table.column("fingerprint").to_numpy()[:last], np.concatenate([[0], new]))
        if kept is not None:
            yield links(kept.column("fingerprint").to_numpy(), np.array([0, kept.num_rows]))

    def links(prints: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
        group_end = np.repeat(starts[1:], np.diff(starts))
        at, left, right = np.arange(len(prints)), [], []
        step = 1
        while len(at := at[at + step < group_end[at]]):
            near = at[np.bitwise_count((prints[at] ^ prints[at + step]).view(np.uint64)) <= max_bits]
            left.append(near)
            right.append(near + step)
            step += 1
        a, b = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (left, right))
        label, before = np.arange(len(prints)), None
        while before is None or (label != before).any():
            before = label.copy()
            np.minimum.at(label, b, label[a])
            np.minimum.at(label, a, label[b])
            label = label[label]
        moved = np.flatnonzero(label != np.arange(len(prints)))
        return pa.RecordBatch.from_arrays([pa.array(prints[moved]), pa.array(prints[label[moved]])], names=["a", "b"])

    return run


def similar_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` whose components are those of all pairs of distinct
    ``fingerprint`` values at most ``max_bits`` bits apart."""
    if max_bits % 2:
        raise ValueError("max_bits must be even")
    counts = prints.mapInArrow(_bit_counts, "i long, j long, n long").groupBy("i", "j").agg(F.sum("n").alias("n"))
    both = np.zeros((BITS, BITS))
    for i, j, n in counts.collect():  # 64 x 64 sums, whatever the input
        both[i, j] = n
    partitions = allocate_thresholds(both, max(prints.count(), 1), max_bits)
    probes = prints.select("fingerprint", _probes(partitions).alias("key")).select("fingerprint", "key.*")
    crowded = probes.groupBy("part", "bits").count().where(F.col("count") > CROWD).select("part", "bits")
    rest = probes.join(crowded, ["part", "bits"], "left_anti")
    close = rest.repartition("part", "bits").sortWithinPartitions("part", "bits").mapInArrow(_verified(max_bits), "a long, b long")
    reach = F.array(*[F.lit(m) for m in _flips(range(BITS), max_bits // 2)])
    hot = probes.join(crowded, ["part", "bits"], "left_semi").select("fingerprint").distinct()
    points = hot.select("fingerprint", F.explode(reach).alias("flip")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("point"))
    centres = points.groupBy("point").agg(F.min("fingerprint").alias("b"), F.count("*").alias("n")).where("n > 1")
    return close.unionByName(points.join(centres, "point").select(F.col("fingerprint").alias("a"), "b").where("a != b"))


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Fingerprint and component of every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    one row per input row: ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest doc_id among all documents reachable over
    links. Null texts count as empty, and all texts without words share
    fingerprint zero. Rows with a null doc_id take part; a component whose ids
    are all null has a null ``component_id``. An empty table gives no rows.
    ``max_bits`` must be even.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(fingerprints(part.column("text"), shingle))], names=["doc_id", "fingerprint"])

    spark = docs.sparkSession
    folder = run_folder(spark, "simhash")
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    keyed = saved(keyed.mapInArrow(run, "doc_id long, fingerprint long"), folder, "fingerprints")
    prints = saved(keyed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), folder, "distinct")
    joined = connected_components(similar_fingerprints(prints.select("fingerprint"), max_bits))
    grouped = prints.join(joined, prints.fingerprint == joined.node, "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    first = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    ids = grouped.join(first, "component").select("fingerprint", "component_id")
    return keyed.join(ids, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def simhash_components(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate components of all documents: three-word shingles, two bits."""
    return near_duplicates(read_table(spark, base, "documents"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of every component, all columns unchanged. Rows are told apart
    by doc_id and text, so rows without a doc_id take part like any other."""
    key = unused_name(docs, "row_key")
    keyed = docs.withColumn(key, F.xxhash64("doc_id", "text"))
    found = near_duplicates(keyed.select(F.col(key).alias("doc_id"), "text"))
    kept = found.where("doc_id = component_id").select(F.col("doc_id").alias(key)).distinct()
    return keyed.join(kept, key).dropDuplicates([key]).select(*[F.col(f"`{c}`") for c in docs.columns])
