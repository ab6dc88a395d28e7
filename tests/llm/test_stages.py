"""Pipeline stages, empty tables and clashing column names; decontamination against plain comparisons. All texts are made up for the tests."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from tabtext.llm import collocations, decontamination, mixing, neighbours, packing, passages, simhash, token_archive, toxicity, url_trust, vector_codes, warc

NAMES = ["row_key", "toxic_chance", "expected_severity", "text_key", "_size", "_shard", "key"]
WORDS = [f"w{i}" for i in range(500)]
ITEM = "please count how many red marbles are left after 12 of them roll under the old kitchen table at night"


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture()
def corpus(spark, scratch_dir):
    texts = [None, "", "x " * 20_000, *(prose(i, 60) + (f" splorg{i % 5} glibnar splorg" if i % 4 == 0 else "") for i in range(3, 300))]
    texts += [prose(7, 60), prose(7, 60) + " ", prose(1000, 50) + " " + ITEM.replace("12", "seven") + " " + prose(1001, 50)]
    docs = spark.createDataFrame([(i, t, "en", f"s{i % 3}", *range(len(NAMES))) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, " + ", ".join(f"`{n}` int" for n in NAMES))
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(300)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (1, prose(2000, 30)), (None, None)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    return scratch_dir


def test_stages_keep_columns_and_drop_what_they_should(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    copies, item = {7, 300, 301}, 302
    clean = corpus_pipeline.drop_toxic(spark, docs, corpus)
    ids = {r.doc_id for r in clean.collect()}
    assert not {i for i in ids if 3 <= i < 300 and i % 4 == 0} and len(ids) >= 220
    single = corpus_pipeline.drop_near_duplicates(spark, docs, corpus)
    assert len({r.doc_id for r in single.collect()} & copies) == 1
    safe = corpus_pipeline.drop_benchmark(spark, docs, corpus)
    assert {r.doc_id for r in docs.collect()} - {r.doc_id for r in safe.collect()} == {item}
    mixed = corpus_pipeline.mix(spark, docs, corpus)
    for out in (clean, single, safe, mixed):
        assert out.schema.simpleString() == docs.schema.simpleString()
        assert {tuple(r)[4:] for r in out.collect()} == {tuple(range(len(NAMES)))}
    assert corpus_pipeline.run(spark, corpus).columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), corpus).count() == 0


def test_empty_tables_give_no_rows(spark, scratch_dir):
    def empty(schema):
        return spark.createDataFrame([], schema)

    docs, pages = empty("doc_id long, text string, source string, lang string"), empty("page_id long, url string, html string")
    vectors = empty("vec_id long, embedding array<float>, label int")
    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    model = toxicity.fit_severity(docs, empty("doc_id long, toxic int"))
    for out in (decontamination.contaminated_texts(docs, empty("item_id long, text string")), toxicity.rate_severity(docs, model), url_trust.judge_urls(pages),
                token_archive.archive_round_trip(docs, path), passages.repeated_passages(docs), mixing.mix_sources(docs), neighbours.nearest(vectors, vectors),
                warc.read_warc(warc.write_warc(pages, scratch_dir)), simhash.near_duplicates(docs), vector_codes.compress_vectors(vectors)[0],
                collocations.mine_phrases(docs), packing.pack_documents(docs, path)):
        assert out.count() == 0


def plain_templates(text: str) -> list[tuple[str, str]]:
    """Placeholders with their values, for texts without sentence ends and capitals at their start."""
    out = []
    for word in text.split():
        kind = "number" if word.isdigit() or word in ("three", "seven") else "name" if word[0].isupper() else word
        before = out[-1] if out else ("", "")
        if kind == before[0] == "name" or kind == before[0] == "number" and word.isalpha() and not before[1][0].isdigit():
            out[-1] = (kind, f"{before[1]} {word}")
        else:
            out.append((kind, "" if kind == word else word))
    return out


def plain_overlap(text: str, item: str) -> float:
    a, b = plain_templates(text), plain_templates(item)
    windows = {}
    for i in range(len(b) - 4):
        words = tuple(k for k, _ in b[i : i + 5])
        if any(k not in ("number", "name") for k in words):
            windows.setdefault(words, i)
    found = set()
    for shift in range(-len(b), len(a)):
        hits = [i for words, i in windows.items() if 0 <= i + shift <= len(a) - 5 and tuple(k for k, _ in a[i + shift : i + shift + 5]) == words]
        pairs = {(b[j][1], a[j + shift][1]) for i in hits for j in range(i, i + 5)}
        if len({x for x, _ in pairs}) == len(pairs):
            found.update(hits)
    return len(found) / len(windows) if windows else 0.0


def test_contaminated_texts_equal_plain_comparisons(spark):
    rng = random.Random(12)
    names, words = ["Anna", "Karl", "Mary Ann", "Jo"], ["apples", "buys", "for", "gives", "has", "her", "then", "to"]

    def sentence(n: int) -> str:
        return "so " + " ".join(rng.choice(rng.choice([names, ["3", "12", "seven", "three"], words, words, words])) for _ in range(n))

    def changed(text: str) -> str:
        swap = dict(zip(["Anna", "Karl", "3", "12", "seven"], rng.sample(["Ruth", "Omar", "Mary Ann", "Karl"], 2) + rng.sample(["5", "three", "88", "9"], 3)))
        return " ".join(swap.get(w, w) if rng.random() < 0.97 else "then" for w in text.split())

    items = [sentence(rng.randint(3, 18)) for _ in range(25)]
    texts = [f"{sentence(8)} {changed(rng.choice(items))} {sentence(8)}" for _ in range(150)]
    benchmark = [(rng.choice([None, 1, 1, 2]), t) for t in items] + [(None, items[0]), (1, None)]
    found = decontamination.contaminated_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                                               spark.createDataFrame(benchmark, "item_id long, text string"))
    hits = {r.key: r.overlap for r in found.collect()}
    keys = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(decontamination.F.xxhash64("t")).collect()]
    wanted = {k: max(plain_overlap(t, item) for item in items) for k, t in zip(keys, texts)}
    assert hits == {k: pytest.approx(v) for k, v in wanted.items() if v >= 0.8}
    assert 20 < len(hits) < 140
