"""Web archives, url verdicts and neighbour search on rows made up for the tests."""

from __future__ import annotations

import hashlib
import io

import numpy as np
import pytest

from tabtext.llm import neighbours, url_trust, warc
from tabtext.llm.storage import saved


def test_archived_pages_round_trip(spark, scratch_dir):
    long, short = "<p>é" + "x" * 600_000, "tiny"
    pages = [(3, "http://a/\r\nX: y", long), (1, None, long), (1, None, long), (2, "http://b", short), (4, "http://c", short), (5, "u", None), (None, "v", long)]
    manifest = warc.write_warc(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch_dir}/archive")
    rows = warc.read_warc(saved(manifest, scratch_dir, "manifest")).collect()
    digest = hashlib.sha256(long.encode()).hexdigest()
    assert sorted((r.record_type, r.refers_to) for r in rows if r.payload_digest == digest) == [("response", None)] + [("revisit", 1)] * 3
    assert {r.payload_bytes for r in rows if r.payload_digest == digest} == {len(long.encode())}
    assert all(r.record_type == "response" for r in rows if r.payload_bytes < 100) and len(rows) == len(pages)


def test_reader_rejects_broken_records():
    good = warc.format_record("http://a", "urn:page:1", "2026-01-01T00:00:00Z", b"hello", hashlib.sha256(b"hello").hexdigest(), None)
    assert [r.stored for r in warc.read_records(io.BytesIO(good + good))] == [5, 5]
    bad = warc.format_record("http://a", "urn:page:1", "2026-01-01T00:00:00Z", b"hello", hashlib.sha256(b"other").hexdigest(), None)
    for data in (bad, good[:-12]):
        with pytest.raises(ValueError):
            list(warc.read_records(io.BytesIO(data)))


def test_rules_and_link_graph(spark):
    link = '<a href="https://{}/x">'
    pages = [(1, "http://WWW.Example.com/en/a?q", ""), (2, "http://m.example.com/en/a", ""), (3, "ftp://x.com/a#b", link.format("friend.org")),
             (4, "http://bad.net/es/", ""), (5, "http://friend.org/p", ""), (6, "http://pal.org/p", link.format("bad.net")), (7, None, None),
             (8, "no scheme", ""), (9, "http://notcom/a", ""), (10, "http://a.com", "")]
    rows = {r.page_id: r for r in url_trust.judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert {k: (r.rule, r.verdict) for k, r in rows.items()} == {
        1: ("www.example.com/en/", "allow"), 2: ("example.com/en/", "block"), 3: ("com/", "allow"), 4: ("net/es/", "block"),
        5: (None, "allow"), 6: (None, "block"), 7: (None, "allow"), 8: (None, "allow"), 9: (None, "allow"), 10: (None, "allow")}
    assert (rows[1].host, rows[1].path, rows[7].host, rows[10].path) == ("www.example.com", "/en/a", "", "")


def test_trust_settles_at_the_solved_scores(spark):
    rng = np.random.default_rng(4)
    pairs = {(i, i + 1) for i in range(29)} | {(int(a), int(b)) for a, b in rng.integers(0, 30, (40, 2)) if a != b}  # a long chain with short cuts
    links = np.zeros((30, 30))
    for a, b in pairs:
        links[a, b] = rng.integers(1, 5)
    rows = [(f"h{a}", f"h{b}", int(links[a, b])) for a, b in pairs]
    seeds = [("h0", "trust", 3.0), ("h7", "trust", 1.0), ("h29", "distrust", 5.0)]
    scores = url_trust.spread(spark.createDataFrame(rows, "host string, to string, n long"), spark.createDataFrame(seeds, "host string, kind string, weight double"))
    found = {(r.kind, r.host): r.weight for r in scores.collect()}
    for kind, ways in (("trust", links), ("distrust", links.T)):
        start = np.zeros(30)
        for host, of, weight in seeds:
            start[int(host[1:])] += weight * (of == kind)
        share = ways / np.maximum(ways.sum(axis=1, keepdims=True), 1)
        wanted = np.linalg.solve(np.eye(30) - url_trust.DAMPING * share.T, (1 - url_trust.DAMPING) * start / start.sum())
        assert np.abs(wanted - [found.get((kind, f"h{i}"), 0.0) for i in range(30)]).sum() < 2 * url_trust.SETTLED
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert url_trust.judge_urls(pages).count() == 0


def test_neighbours_reach_nine_tenths_recall(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(30, 16))
    data = (centres[rng.integers(0, 30, 2500)] + 0.4 * rng.normal(size=(2500, 16))).astype(np.float32)
    data[1000:1400] = data[0]  # a vector that many rows share
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [None] * 16), (5004, [1.0])]
    vectors = spark.createDataFrame([*((i, v.tolist()) for i, v in enumerate(data)), *odd], "vec_id long, embedding array<float>")
    rows = neighbours.nearest(vectors, vectors.where("vec_id % 50 = 0")).collect()
    found: dict[int, list[int]] = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r["rank"])):
        found.setdefault(r.query_id, []).append(r.vec_id)
    unit = data.astype(float) / np.linalg.norm(data.astype(float), axis=1, keepdims=True)
    hits = 0
    for q in range(0, 2500, 50):
        near = np.round(unit @ unit[q], 12)
        near[q] = -2
        hits += len({*np.lexsort((np.arange(2500), -near))[:5].tolist()} & {*found[q]})
    assert set(found) == set(range(0, 2500, 50)) and hits >= 0.9 * 250
    assert found[0] == [1000, 1001, 1002, 1003, 1004]
    assert neighbours.nearest(vectors.limit(0), vectors.limit(0)).count() == 0


def test_revisits_equal_a_plain_search(spark, scratch_dir):
    rng = np.random.default_rng(6)
    payloads = [None, "", "short", *("x" * n for n in (99, 100, 101)), "é" * 50, "é" * 49]
    pages = [(int(i), f"http://h/{i}", payloads[k]) for i, k in zip(rng.permutation(60), rng.integers(0, len(payloads), 60))]
    rows = warc.read_warc(saved(warc.write_warc(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch_dir}/w"), scratch_dir, "m")).collect()
    wanted = []
    for page, _, html in pages:
        data = (html or "").encode()
        first = min(i for i, _, h in pages if (h or "") == (html or ""))
        again = len(data) >= 100 and first != page
        wanted.append((page, len(data), hashlib.sha256(data).hexdigest(), "revisit" if again else "response", first if again else None))
    assert sorted(map(tuple, rows)) == sorted(wanted)
