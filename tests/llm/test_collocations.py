"""Collocations against a plain count of all phrases. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from tabtext.llm import collocations


def plain_phrases(rows, longest, least, top):
    counts, totals = {}, Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for n in range(1, longest + 1):
                counts.setdefault(lang, Counter()).update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        kept = []
        for p, a in candidates.items():
            if any(len(q) > len(p) and b >= a and any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1)) for q, b in candidates.items()):
                continue
            score, k = min((1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            kept.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, totals[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(kept)[:top])]
    return sorted(out)


@pytest.mark.parametrize("period", [1, 3, 1000])
def test_phrases_equal_a_plain_count(spark, monkeypatch, period):
    monkeypatch.setattr(collocations, "PERIOD", period)
    monkeypatch.setattr(collocations, "SLICE_CHUNKS", 200)
    rng = random.Random(1)
    words = ["a", "B", "c", "Été", "new york", "new  york\tcity", "of the", "e f", "x\x00y", "g"]
    rows = [(rng.choice(["en", "de", None, ""]), "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", ", ", ".", "\r\n"]) for _ in range(rng.randint(0, 60))))
            for _ in range(150)]
    rows += [("en", None), ("en", ""), ("en", " \t\n"), ("en", "a " * 3000), ("en", ",".join("ab" * 40)), *[("de", "one two three four five six seven eight")] * 12]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "lang string, text string, phrase string, n int").repartition(3)
    found = sorted(map(tuple, collocations.mine_phrases(docs, 5, 10, 40).collect()))
    assert found == plain_phrases(rows, 5, 10, 40)


def test_no_texts_and_no_frequent_phrases(spark):
    docs = spark.createDataFrame([("en", "a b c"), ("en", None)], "lang string, text string")
    assert collocations.mine_phrases(docs).count() == 0
    assert collocations.mine_phrases(docs.limit(0)).count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    a, left, right, total = 3 * 10**12 + 7, 10**13 + 9, 10**13 + 33, 10**15 - 11
    phrases = spark.createDataFrame([("en", "x y", 2, a), ("en", "x", 1, left), ("en", "y", 1, right)], "lang string, phrase string, words int, n long")
    row = collocations._weakest_cuts(phrases, spark.createDataFrame([("en", total)], "lang string, total long")).first()
    assert row.score == 1000 * a * total // (left * right)


def test_every_phrase_starts_in_one_chunk():
    words = collocations.split_pieces(pa.array(["a b c d e f g h a, b c d e f g h", None, "", "b c, d e f g h", "x"]))
    assert [words.distinct[k].as_py() for k in words.codes[words.starts[3] :]] == ["b", "c", "\n", "d", "e", "f", "g", "h", "x"]
    hashes = (words.codes.astype("uint64") + 1) * 0x9E3779B97F4A7C15
    first, end, starts = collocations.chunk_bounds(hashes, words.starts, 2, 3)
    assert len(first) > 4
    for i in range(len(words.codes)):
        assert sum(a <= i < a + n for a, n in zip(first, starts)) == 1
        if any(a <= i and i + 3 <= b for a, b in zip(words.starts, words.starts[1:])):
            assert sum(a <= i < a + n and i + 3 <= e for a, e, n in zip(first, end, starts)) == 1


def test_long_chunks_are_counted_a_few_at_a_time():
    """Memory depends on the text in a slice, not only on its number of chunks."""
    batch = pa.record_batch({"chunk": ["word " * 200_000] * 9, "n": list(range(9))})
    parts = list(collocations._gathered(iter([batch, batch])))
    assert [n for p in parts for n in p.column("n").to_pylist()] == [*range(9)] * 2
    assert max(p.num_rows for p in parts) <= 3
