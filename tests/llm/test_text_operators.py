"""Corpus operators on small tables with odd rows. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from tokenizers import Tokenizer

from tabtext.llm import decontamination, mixing, passages, simhash, token_archive, token_counts, toxicity, words

DOCS = "doc_id long, text string, source string, size string"
VOCABULARY = [f"w{i}" for i in range(3000)]


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(VOCABULARY, k=n))


def documents(spark, texts):
    """Rows with a source and a column named like one that operators add."""
    return spark.createDataFrame([(i, t, f"s{(i or 0) % 3}" if i != 5 else None, "kept") for i, t in texts], DOCS)


ODD = [(0, None), (1, ""), (2, "one"), (3, "  \t\n "), (None, "no id here"), (4, "x " * 30_000), (5, "again"), (5, "again")]


def test_words_match_the_pattern():
    texts = [None, "", " a  b c ", "x", "\x0b\x0c", "end\n", "z " * 500, "\x1cq r"]
    wanted = [len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for t in texts]
    for array in (pa.array(texts), pa.array(["skip", *texts])[1:]):
        assert words.count_words(array).tolist() == wanted
        assert np.diff(words.split_words(array).starts).tolist() == wanted


def test_simhash_components_equal_brute_force(spark):
    copies = [(100 + i, prose(1, 200) + f" tail{i}") for i in range(12)]
    docs = documents(spark, [*ODD, *copies, (200, prose(2, 90)), (201, prose(2, 90))])
    rows = simhash.near_duplicates(docs).collect()
    assert len(rows) == docs.count()
    prints = {int(r.fingerprint, 16) for r in rows}
    group = {p: p for p in prints}
    for _ in prints:
        for p in prints:
            group[p] = min(group[q] for q in prints if (p ^ q).bit_count() <= 2)
    for r in rows:
        ids = [x.doc_id for x in rows if group[int(x.fingerprint, 16)] == group[int(r.fingerprint, 16)] and x.doc_id is not None]
        assert r.component_id == min(ids, default=None)


def test_crowded_keys_are_linked_without_pairs(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CROWD", 3)
    prints = [0b1011 << 5, *(0b1011 << 5 ^ 1 << k for k in range(40)), 2**62 + 12345]
    found = simhash.similar_fingerprints(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), 2)
    linked = {x for r in found.collect() for x in (r.a, r.b)}
    assert linked == set(prints[:-1])


def test_thresholds_satisfy_the_pigeonhole_principle():
    both = np.full((64, 64), 250.0) + np.diag(np.full(64, 250.0))
    for total in (1000, 10**9):
        chosen = simhash.allocate_thresholds(both, total, 2)
        assert sum(t + 1 for _, t in chosen) == 3
        assert len({b for group, _ in chosen for b in group}) == sum(len(group) for group, _ in chosen)


def test_decontamination_finds_changed_numbers_and_names(spark):
    item = "On monday Anna bought 12 red apples for 3 dollars and gave 12 of them to her brother Karl before noon."
    changed = item.replace("12", "47").replace("Anna", "Ruth").replace("3", "8")
    torn = changed.replace("47", "13", 1)  # the two equal numbers now differ
    docs = documents(spark, [*ODD, (10, prose(3, 80) + " " + item + " " + prose(4, 80)), (11, "Intro. " + changed), (12, torn), (13, prose(5, 200))])
    benchmark = spark.createDataFrame([(1, item), (2, None), (None, item), (3, "short one"), (4, "")], "item_id long, text string")
    kept = {r.doc_id for r in docs.join(decontamination.contaminated_texts(docs, benchmark).withColumnRenamed("key", "k"),
                                        decontamination.F.xxhash64("text") == decontamination.F.col("k"), "left_anti").collect()}
    assert {10, 11}.isdisjoint(kept) and {12, 13, 0, 1, 2, 4, 5, None} <= kept
    assert decontamination.contaminated_texts(docs, benchmark.limit(0)).count() == 0


def contaminated(spark, items: list[str], text: str) -> bool:
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    return decontamination.contaminated_texts(documents(spark, [(1, text)]), benchmark).count() == 1


def test_items_of_one_template_with_other_equal_slots_are_kept_apart(spark):
    item = "a farmer sold {} brown eggs in the morning and then packed {} more of them for the market"
    assert contaminated(spark, [item.format(5, 5), item.format(5, 7)], item.format(5, 7))


def test_different_slots_of_an_item_may_get_equal_values(spark):
    item = "at the market my sister bought {} apples for {} dollars and then she ate all of them on the way"
    assert contaminated(spark, [item.format(12, 3)], item.format(5, 5))
    assert not contaminated(spark, [item.format(5, 5)], item.format(12, 3))


def test_names_that_open_sentences_may_change(spark):
    item = ("{0} has 14 red marbles in a bag. {1} takes 3 marbles out of it. {0} then puts 5 blue marbles back in. "
            "How many marbles are in the bag now?")
    for before in ("", "Read this first. ", "and so "):
        assert contaminated(spark, [item.format("Anna", "Karl")], before + item.format("Ruth", "Omar"))
    assert contaminated(spark, [item.format("Anna", "Karl")], item.format("Anna", "Karl").lower().replace("anna", "Anna"))
    assert not contaminated(spark, [item.format("Anna", "Karl")], item.format("Ruth", "Omar").replace("Ruth", "Ines", 1))
    assert not contaminated(spark, ["What is the capital of France?"], "Paris is the capital of Italy.")


def highest_quotients(votes: list[float], seats: int) -> list[int]:
    held = [0] * len(votes)
    for _ in range(seats):
        best = max(range(len(votes)), key=lambda k: votes[k] / (2 * held[k] + 1))
        held[best] += 1
    return held


def test_quotas_go_to_the_highest_quotients(spark):
    rng = random.Random(5)
    for _ in range(5):
        votes = [rng.uniform(0.1, 40) for _ in range(7)]
        rows = spark.createDataFrame([(v, k / 6) for k in range(1, 7) for v in votes], "votes double, share double")
        held = [r[0] for r in rows.select(mixing.quota_until(mixing.F.col("votes"), mixing.F.col("share"))).collect()]
        for k in range(6):
            part = held[7 * k : 7 * k + 7]
            assert part == highest_quotients(votes, sum(part))


def test_every_shard_has_its_quotas(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_WORDS", 4000)
    texts = [(i, prose(i, 32), f"s{min(i % 7, 3)}", "") for i in range(2000)]  # a document per block
    mix = mixing.mix_sources(spark.createDataFrame(texts, DOCS), with_text=True, shard_column="at").collect()
    sources = ["s0", "s1", "s2", "s3"]
    held = [[sum(len(r.text.split()) for r in mix if r.source == s and r["at"] <= k) / 32 for s in sources] for k in range(16)]
    votes = held[-1]
    for part in held:
        assert max(abs(a - b) for a, b in zip(part, highest_quotients(votes, round(sum(part))))) <= 1
    assert sum(held[-1]) == pytest.approx(2000, abs=2)


def test_mix_meets_targets_and_keeps_whole_texts(spark):
    docs = documents(spark, [*ODD, *((100 + i, prose(i, 40 + i)) for i in range(60))])
    rows = mixing.mix_sources(docs).collect()
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix_sources(docs).collect()))
    assert len(rows) == docs.count() and all(r.taken <= 3 * r.size for r in rows)
    for target in {r.target for r in rows}:
        assert abs(sum(r.taken for r in rows if r.target == target) - target) <= 2 * mixing.BLOCK_WORDS
    docs = docs.withColumn("_size", mixing.F.lit("mine")).withColumn("_rest", mixing.F.lit(1)).withColumn("a.b", mixing.F.lit(2))
    mix = mixing.mix_sources(docs, with_text=True)
    assert mix.columns == docs.columns and mix.select("_size", "_rest", "`a.b`").distinct().collect() == [("mine", 1, 2)]
    assert sum(len(r.text.split()) for r in mix.collect()) == sum(r.taken for r in rows)
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_short_texts_of_a_small_source_reach_their_target(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_WORDS", 500)
    texts = [(i, prose(i, 100), "large", "") for i in range(100)] + [(1000 + i, prose(i, 5), "small", "") for i in range(30)]
    rows = mixing.mix_sources(spark.createDataFrame(texts, DOCS)).collect()
    for size, target in {(r.source_size, r.target) for r in rows}:
        assert abs(sum(r.taken for r in rows if r.source_size == size) - target) <= mixing.BLOCK_WORDS


def test_passages_shared_by_documents(spark):
    shared = prose(9, 60)
    texts = [(100 + i, " ".join([prose(20 + i, 30 * i), *([shared] if i % 2 else []), prose(60 + i, 70)])) for i in range(12)]
    found = passages.repeated_passages(documents(spark, [*ODD[:5], *texts])).collect()
    assert {x for r in found for x in (r.doc_id, r.of_doc_id)} == {100 + i for i in range(12) if i % 2}
    text = dict(texts)
    for r in found:
        assert shared in " ".join(text[r.doc_id].split()[r.first_word : r.last_word + 1])


def test_strangers_do_not_hide_a_passage(spark):
    """Earlier documents hold each shingle of the passage, in words of their own."""
    words = prose(9, 60).split()
    pieces = [" ".join(words[at : at + passages.SHINGLE]) for at in range(60 - passages.SHINGLE + 1)]
    strangers = [(k, f"{prose(5000 + k, 48)} {pieces[k % len(pieces)]} {prose(15_000 + k, 48)}") for k in range(60 * len(pieces))]
    holders = [(10_000 + i, " ".join([prose(300 + i, 40), *words, prose(400 + i, 40)])) for i in range(6)]
    found = passages.repeated_passages(documents(spark, [*strangers, *holders]).repartition(7)).collect()
    assert {x for r in found for x in (r.doc_id, r.of_doc_id)} == {i for i, _ in holders}


def test_parts_of_a_passage_do_not_hide_it(spark):
    """For each passage, two earlier documents hold too few of its words, and two later ones hold all."""
    texts = []
    for i in range(100):
        words = prose(700 + i, 60).split()
        for k, part in enumerate([words[:38], words[22:], words, words]):
            texts.append((1000 * k + i, " ".join([prose(10_000 * k + 2000 + i, 50), *part, prose(10_000 * k + 7000 + i, 50)])))
    found = {(r.doc_id, r.of_doc_id) for r in passages.repeated_passages(documents(spark, texts)).collect()}
    assert found <= {(3000 + i, 2000 + i) for i in range(100)}
    assert len(found) >= 98


def test_nearly_all_changed_copies_are_found(spark):
    texts = []
    for i in range(3000):
        one = prose(10_000 + i, 91)
        other = one.split()
        other[45] = "changed"
        texts += [(2 * i, one), (2 * i + 1, " ".join(other))]
    found = {r.doc_id // 2 for r in passages.repeated_passages(documents(spark, texts)).collect()}
    assert len(found) >= 2998


def test_windows_hold_their_smallest_hash():
    hashes = np.random.default_rng(1).integers(0, 50, 300).astype(np.uint64)
    found = passages.cartesian_windows(hashes, 10)
    for a in range(291):  # every range of ten has its smallest hash in exactly one window
        at = a + int(hashes[a : a + 10].argmin())
        assert sum(first <= a and m == at and last >= a + 9 for first, m, last in found) == 1


def test_toxic_documents_are_told_apart(spark):
    def text(i):
        return prose(i, 60) + (f" you splorg{i % 7} and glibnar" if i % 4 == 0 else "")

    docs = documents(spark, [(i, text(i)) for i in range(400)])
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(300)] + [(7, None, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    model = toxicity.fit_severity(docs, labels)
    assert (np.diff(model.thresholds) > 0).all()
    rated = toxicity.rate_severity(docs, model).where("doc_id >= 300").collect()
    assert all((r.toxic_chance >= 0.5) == (r.doc_id % 4 == 0) for r in rated)
    assert toxicity.rate_severity(documents(spark, ODD), model).count() == len(ODD)
    nothing = toxicity.fit_severity(docs, labels.limit(0))
    assert {r.expected_severity for r in toxicity.rate_severity(docs, nothing).collect()} == {0.0}


def test_token_archive_round_trip(spark, scratch_dir):
    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    odd = ["a  b \n c", " lead", "trail ", "<|endoftext|> x", "it's  o'clock...", "café ½² \U0001f642!"]
    docs = documents(spark, [*ODD, *((20 + i, t) for i, t in enumerate(odd))])
    rows = token_archive.read_archive(*token_archive.write_archive(docs, path, scratch_dir)).orderBy("start").collect()
    library, start = Tokenizer.from_file(path), 0
    wanted = []
    for r in docs.collect():
        ids = np.array([*library.encode(r.text or "", add_special_tokens=False).ids, token_archive.END_ID], "<u4")
        wanted.append((-1 if r.doc_id is None else r.doc_id, len(ids), zlib.crc32(ids.tobytes())))
    assert sorted(wanted) == sorted((-1 if r.doc_id is None else r.doc_id, r.n_tokens, r.ids_crc32) for r in rows)
    for r in rows:
        assert r.start == start
        start += r.n_tokens


def test_ids_equal_the_library_on_random_texts():
    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    coder, library, rng = token_archive.Tokenizer(path), Tokenizer.from_file(path), random.Random(6)
    bits = ["<|endoftext|>", "<|endof", "text|>", " ", " ", "\n", "it's", "'", "Word", "ümlaut", "12", "...", "x", "\u3000", "\U0001f642", "'re", "_"]
    texts = ["".join(rng.choices(bits, k=rng.randint(0, 12))) for _ in range(5000)]
    wanted = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert [x.tolist() for x in coder.encode(pa.array(texts))] == wanted


def test_texts_of_one_id_are_archived_by_several_tasks(spark, scratch_dir):
    docs = documents(spark, [(None, prose(i, 20)) for i in range(200)])
    manifest, _ = token_archive.write_archive(docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json", scratch_dir)
    assert len({r.place >> 33 for r in manifest.collect()}) > 1


def test_blocks_decode_from_any_checkpoint():
    ids = np.random.default_rng(3).zipf(1.3, 1_300_000).clip(0, 50_000).astype(np.uint16)
    table = token_archive.frequency_table(np.bincount(ids, minlength=1 << 16))
    data = token_archive.encode_block(ids, table)
    step = token_archive.LANES * token_archive.STRIDE
    assert (token_archive.decode_block(data, table) == ids).all()
    assert (token_archive.decode_block(data, table, 1) == ids[step : 2 * step]).all()
    broken = bytearray(data)
    broken[-9] ^= 1
    with pytest.raises(ValueError):
        token_archive.decode_block(bytes(broken), table)


def test_piece_counts_equal_the_tokenizer():
    from tokenizers import models, pre_tokenizers

    rng = random.Random(4)
    pieces = {"".join(rng.choices("abc▁", k=rng.randint(1, 4))).replace("▁", "") or "a" for _ in range(40)}
    scored = [("<unk>", 0.0), ("▁", -3.0), *((p, -float(rng.randint(1, 4))) for p in sorted(pieces)), ("▁a", -2.0)]
    library = Tokenizer(models.Unigram(scored, 0, False))
    library.pre_tokenizer = pre_tokenizers.Metaspace()
    texts = ["", " ", "a  b", "xyz a", " abcab", *("".join(rng.choices("aabbccx é", k=rng.randint(1, 30))) for _ in range(400))]
    counter = token_counts.PieceCounter(scored[1:], False)
    assert token_counts.count_pieces(pa.array(texts), counter).tolist() == [len(e.ids) for e in library.encode_batch(texts)]
    assert token_counts.count_pieces(pa.array([None], pa.string()), counter).tolist() == [0]


def test_hash_of_shingles():
    text = "One two THREE four"
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in ("one two three", "two three four")]
    wanted = hashes[0] & hashes[1]  # more than half of two is both
    assert simhash.fingerprints(pa.array([text, None]), 3).view(np.uint64).tolist() == [wanted, 0]
