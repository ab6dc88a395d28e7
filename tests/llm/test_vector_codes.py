"""Vector codes against plain Lloyd iterations. All vectors are made up for the tests."""

from __future__ import annotations

import math

import numpy as np

from tabtext.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, held string"


def plain_codes(vectors: list[list[float]], parts: int, entries: int, rounds: int):
    """Assign every part by comparing it with every entry, in Python integers."""
    cut = [[[math.floor(256 * x) for x in v[p * len(v) // parts : (p + 1) * len(v) // parts]] for p in range(parts)] for v in vectors]
    books = [[v[p] for v in cut[:entries]] for p in range(parts)]

    def apart(a, b):
        return sum((x - y) ** 2 for x, y in zip(a, b))

    def assign():
        return [[min((apart(v[p], e), k) for k, e in enumerate(books[p])) for p in range(parts)] for v in cut]

    for _ in range(rounds):
        found = assign()
        for p in range(parts):
            for k in range(len(books[p])):
                own = [v[p] for v, f in zip(cut, found) if f[p][1] == k]
                if own:
                    books[p][k] = [sum(x) // len(own) for x in zip(*own)]
    return [([k for _, k in f], [d for d, _ in f]) for f in assign()], books


def test_codes_equal_plain_lloyd(spark):
    rng = np.random.default_rng(3)
    data = np.round(rng.normal(size=(300, 8)) * 0.02, 3).astype(np.float32)  # coarse values make many ties
    data[40:90] = data[7]
    rows = [(i * 3, v.tolist(), i % 4 or None, "kept") for i, v in enumerate(data)]
    odd = [(-1, None, 1, ""), (-2, [float("nan")] * 8, 1, ""), (-3, [None] * 8, 1, ""), (-4, [float("inf")] * 8, 1, ""), (-5, [], 1, ""), (-6, [1.0], 1, "")]
    vectors = spark.createDataFrame([*odd, *rows], SCHEMA).repartition(5)
    for rounds in (0, 1, 4):
        codes, books = vector_codes.compress_vectors(vectors, 4, 16, rounds)
        wanted, wanted_books = plain_codes(data.tolist(), 4, 16, rounds)
        assert books.tolist() == wanted_books
        assert {r.vec_id: (r.held, r.distance) for r in codes.collect()} == {3 * i: x for i, x in enumerate(wanted)}


def test_few_null_and_repeated_rows(spark):
    rows = [(None, [0.5] * 4, None, ""), (2, [0.25] * 4, 1, ""), (2, [0.25] * 4, 1, ""), (2, [-0.1] * 4, 1, "")]
    codes, books = vector_codes.compress_vectors(spark.createDataFrame(rows, SCHEMA), 2)
    assert books[0].tolist() == [[-26, -26], [64, 64], [64, 64], [128, 128]]
    assert sorted(r.held for r in codes.collect()) == [[0, 0], [1, 1], [1, 1], [3, 3]]
    empty, _ = vector_codes.compress_vectors(spark.createDataFrame(rows, SCHEMA).limit(0), 2)
    assert empty.count() == 0


def test_errors_are_summed_by_label(spark, scratch_dir):
    rng = np.random.default_rng(4)
    rows = [(i, rng.normal(size=32).tolist(), i % 3 or None, "") for i in range(200)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch_dir}/embeddings.parquet")
    found = vector_codes.compressed_embeddings(spark, scratch_dir).collect()
    assert len(found) == 200 and {len(r.code) for r in found} == {32} and len({r.codebooks_sha256 for r in found}) == 1
    total = {k: sum(r.error for r in found if r.vec_id % 3 == k) for k in range(3)}
    assert all(r.label_error == total[r.vec_id % 3] for r in found)
