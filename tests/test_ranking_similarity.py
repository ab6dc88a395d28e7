"""Global positions without a single-task window, and the LSH similarity join."""

from __future__ import annotations

import random
from itertools import combinations

from pyspark.sql import functions as F

from tabtext.operators.ranking import dense_positions
from tabtext.operators.similarity import band_keys, may_be_similar, similar_pairs


def test_dense_positions_follow_sort_order(spark):
    words = [f"w{random.Random(1).random():.6f}{i}" for i in range(300)] + ["Zed", "apple", "é"]
    df = spark.createDataFrame([(w,) for w in words], "word string")
    got = {r.word: r.position for r in dense_positions(df, "word", "position", partitions=5).collect()}
    assert got == {w: i + 1 for i, w in enumerate(sorted(words))}


def test_similar_pairs_match_brute_force(spark):
    rng = random.Random(7)
    vocab = [f"w{i}" for i in range(60)]
    docs = {}
    for i in range(40):
        docs[i] = set(rng.sample(vocab, 12))
    for i in range(40, 60):
        base = set(docs[i - 40])
        drop = rng.choice(sorted(base))
        docs[i] = (base - {drop}) | ({rng.choice(vocab)} if i % 2 else set())
    docs[60] = set(docs[0])
    docs[61] = set(docs[0])
    df = spark.createDataFrame([(k, sorted(v)) for k, v in docs.items()], "id bigint, words array<string>")
    got = {(r.id_a, r.id_b): r.jaccard for r in similar_pairs(df, "id", "words", 0.8).collect()}
    exact = {}
    for a, b in combinations(sorted(docs), 2):
        j = len(docs[a] & docs[b]) / len(docs[a] | docs[b])
        if j >= 0.8:
            exact[(a, b)] = j
    assert all(k in got for k, j in exact.items() if j >= 0.9)
    assert all(k in exact and abs(got[k] - exact[k]) < 1e-12 for k in got)
    assert (0, 60) in got and (60, 61) in got
    assert df.select(F.size("words")).first()[0] == 12


def test_unlike_sets_are_dropped_before_they_are_compared(spark):
    """Similar sets always pass; of sets that share half their words, hardly any does."""
    rng = random.Random(8)
    sets = {}
    for i in range(0, 120, 2):
        base = rng.sample(range(10**6), rng.randint(5, 80))
        sets[i] = base
        sets[i + 1] = base[: -(len(base) // 10) or None] if i % 4 else base[::2] + rng.sample(range(10**6), len(base) // 2)
    df = spark.createDataFrame([(k, [f"w{w}" for w in v]) for k, v in sets.items()], "rep long, ws array<string>")
    keyed = band_keys(df, 1, 1)
    passed = {tuple(r) for r in keyed.alias("a").join(keyed.alias("b"), (F.col("a.rep") < F.col("b.rep")) & may_be_similar("a", "b", 0.8)).select("a.rep", "b.rep").collect()}
    similar = {(a, b) for a, b in combinations(sets, 2) if len({*sets[a]} & {*sets[b]}) >= 0.8 * len({*sets[a]} | {*sets[b]})}
    assert len(similar) >= 30 and similar <= passed and len(passed) <= len(similar) + 3
