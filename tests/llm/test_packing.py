"""Packed token sequences, compared with the library's own ids. All texts are made up for the tests."""

from __future__ import annotations

import os
import random

import numpy as np
from tokenizers import Tokenizer

from tabtext.llm import packing

PATH = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"


def test_sequences_hold_all_documents(spark):
    rng = random.Random(8)
    texts = [None, "", " ", "a <|endoftext|> b", *(" ".join(rng.choices(["ab", "the", "Zürich,", "1234"], k=rng.choice([1, 9, 60, 300]))) for _ in range(300))]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, "no id", "x"), (7, texts[7], "x"), (7, texts[7], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    packed = packing.pack_documents(docs, PATH, size=64, open_sequences=20).collect()
    assert len({r.sequence_id for r in packed}) == len(packed)
    library, found = Tokenizer.from_file(PATH), []
    for r in packed:
        ids, at = np.frombuffer(r.ids, "<u2").tolist(), 0
        for p in r.pieces:
            assert p.offset == at and p.length > 0
            at += p.length
            found.append((-1 if p.doc_id is None else p.doc_id, p.start, p.piece, ids[p.offset : at]))
        assert at == len(ids) <= 64
    wanted = []
    for i, t, _ in rows:
        ids = [*library.encode(t or "", add_special_tokens=False).ids, 0]
        first = len(ids) % 64 or min(len(ids), 64)
        wanted += [(-1 if i is None else i, a, k, ids[a : a + n]) for k, (a, n) in enumerate([(0, first), *((a, 64) for a in range(first, len(ids), 64))])]
    assert sorted(found) == sorted(wanted)
    assert packing.pack_documents(docs.limit(0), PATH).count() == 0


def test_bins_equal_a_search_through_all_of_them():
    rng = random.Random(9)
    bins, plain, closed, lengths = packing.OpenBins(50, 8), [], [], [rng.randint(1, 50) for _ in range(5000)]
    for item in enumerate(lengths):
        closed.append(bins.add(item[1], item) or [])
        room = [free for free in plain if free >= item[1]]
        if room:
            plain.remove(min(room))
        elif len(plain) == 8 and item[1] < 50:
            plain.remove(min(plain))
        plain += [free for free in [(min(room) if room else 50) - item[1]] if free]
        assert sorted(plain) == [free for free, held in enumerate(bins.bins) for _ in held]
    closed += bins.rest()
    assert sorted(x for b in closed for x in b) == list(enumerate(lengths))
    assert all(sum(n for _, n in b) <= 50 for b in closed)


def test_few_places_stay_free(spark):
    rng = random.Random(10)
    bins, count, total = packing.OpenBins(2048, packing.OPEN_SEQUENCES), 0, 0
    for _ in range(20):
        for n in sorted((min(int(rng.lognormvariate(6, 1)) + 1, 2048) for _ in range(packing.RUN_PIECES)), reverse=True):
            count += bins.add(n, n) is not None
            total += n
    count += len(list(bins.rest()))
    assert count <= 1.005 * total / 2048 + 1
