"""Toxicity severity by cumulative-link ordinal regression on sparse word features.

Features are the stems of a text: its words and their first four to six
letters, so that inflected forms of an insult share evidence, each in steps by
how many words share it. The model has one weight per
feature and one threshold per step between grades: the chance of a grade above
``k`` is ``sigmoid(weights . features - threshold[k])``. The expected severity
is the sum of these chances.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabtext.llm.storage import unused_name
from tabtext.llm.words import Words, per_word, slices, split_words
from tabtext.sources.tables import read_table

#: Labelled documents the model is fitted on, at most (in expectation; drawn by a hash of doc_id).
SAMPLE_DOCS = 12_000

#: Features kept, those that differ most between toxic and other documents.
MAX_FEATURES = 4_000

#: A feature must occur in this many sampled documents, and differ by this many standard deviations.
LEAST_DOCS, LEAST_DEVIATIONS = 4, 4.5

#: A stem weighs more when this many words of a text share it.
LEVELS = np.array([1, 2, 4])

_LETTERS = re.compile(r"[^\W\d_]+")


class SeverityModel(NamedTuple):
    """``stems`` numbers the known stems; ``weights`` has a row per stem and a column
    per entry of ``LEVELS``; ``thresholds`` ascend, one per grade above 0."""

    stems: dict[int, int]
    weights: np.ndarray
    thresholds: np.ndarray


def word_stems(word: str) -> tuple[int, ...]:
    """Hashes of the letter runs in a word and of their beginnings."""
    found = set()
    for run in _LETTERS.findall(word.lower()):
        found.add(xxhash.xxh64_intdigest(run, 0) >> 1)
        found.update(xxhash.xxh64_intdigest(run[:k], k) >> 1 for k in (4, 5, 6) if len(run) >= k)
    return tuple(found)


def _stem_levels(words: Words, known: list[tuple[int, ...]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each text and each stem in it: text, stem, and the highest of ``LEVELS``
    reached by the number of words with that stem. ``known`` has the stems of each distinct word."""
    sizes = np.fromiter(map(len, known), np.int64, len(known))
    stems, flat = np.unique(np.fromiter(chain.from_iterable(known), np.int64, sizes.sum()), return_inverse=True)
    owner = np.repeat(np.arange(len(words.starts) - 1), np.diff(words.starts))
    used = sizes[words.codes] > 0
    owner, codes = owner[used], words.codes[used]
    n, first = sizes[codes], np.concatenate([[0], np.cumsum(sizes)])
    at = np.repeat(first[codes] - np.concatenate([[0], np.cumsum(n)])[:-1], n) + np.arange(n.sum())
    pairs, counts = np.unique(np.repeat(owner, n) * max(len(stems), 1) + flat[at], return_counts=True)
    return pairs // max(len(stems), 1), stems[pairs % max(len(stems), 1)], np.searchsorted(LEVELS, counts, "right") - 1


def _stem_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts, and toxic texts, in which a stem reaches a level."""
    memo: dict = {}
    for part in slices(batches):
        words = split_words(part.column("text"))
        owner, stem, level = _stem_levels(words, per_word(words, memo, word_stems))
        toxic = part.column("toxic").to_numpy(zero_copy_only=False)[owner]
        for k in range(len(LEVELS)):
            distinct, where = np.unique(stem[level >= k], return_inverse=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(distinct), pa.array(np.full(len(distinct), k)), pa.array(np.bincount(where, minlength=len(distinct))),
                 pa.array(np.bincount(where, toxic[level >= k], len(distinct)).astype(np.int64))],
                names=["stem", "level", "docs", "toxic"])


def _known_stems(texts: pa.Array, stems: dict[int, int], memo: dict) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    words = split_words(texts)
    known = per_word(words, memo, lambda word: tuple(stems[x] for x in word_stems(word) if x in stems))
    return words, *_stem_levels(words, known)


def _hits(stems: dict[int, int]):
    """Rows of (toxic, number of words, stems, their levels) per text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo: dict = {}
        for part in slices(batches):
            words, owner, stem, level = _known_stems(part.column("text"), stems, memo)
            cuts = pa.array(np.searchsorted(owner, np.arange(part.num_rows + 1)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [part.column("toxic"), pa.array(np.diff(words.starts)), *[pa.ListArray.from_arrays(cuts, pa.array(x)) for x in (stem, level)]],
                names=["toxic", "words", "stems", "levels"])

    return run


def fit_cumulative_link(rows: np.ndarray, cols: np.ndarray, n_features: int, grades: np.ndarray,
                        penalty: float = 1e-4, steps: int = 400) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ascending thresholds by penalised maximum likelihood (Adam).
    ``rows`` and ``cols`` list the features that each example has."""
    top = int(grades.max())
    above = grades[:, None] > np.arange(top)
    share = np.clip(above.mean(axis=0), 1e-4, 1 - 1e-4)
    start = -np.log(share / (1 - share))
    # Thresholds are a first value and positive gaps, which keeps them in order.
    params = np.concatenate([np.zeros(n_features), start[:1], np.log(np.maximum(np.diff(start), 1e-2))])
    mean, square = np.zeros_like(params), np.zeros_like(params)
    for t in range(1, steps + 1):
        weights, gaps = params[:n_features], np.exp(params[n_features + 1 :])
        thresholds = params[n_features] + np.concatenate([[0], np.cumsum(gaps)])
        score = np.bincount(rows, weights[cols], len(grades))
        tail = np.concatenate([np.ones((len(grades), 1)), 1 / (1 + np.exp(-(score[:, None] - thresholds))),
                               np.zeros((len(grades), 1))], axis=1)  # chance of a grade of at least k
        at = np.arange(len(grades))
        upper, lower = tail[at, grades], tail[at, grades + 1]
        chance = np.maximum(upper - lower, 1e-9)
        rise, fall = upper * (1 - upper) / chance, lower * (1 - lower) / chance
        to_score = -(rise - fall) / len(grades)
        to_threshold = np.zeros(top + 2)
        np.add.at(to_threshold, grades, rise / len(grades))
        np.add.at(to_threshold, grades + 1, -fall / len(grades))
        to_threshold = to_threshold[1 : top + 1]
        slope = np.concatenate([np.bincount(cols, to_score[rows], n_features) + penalty * weights,
                                [to_threshold.sum()], np.cumsum(to_threshold[::-1])[::-1][1:] * gaps])
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        params = params - 0.05 * mean / (1 - 0.9**t) / (np.sqrt(square / (1 - 0.999**t)) + 1e-8)
    return params[:n_features], params[n_features] + np.concatenate([[0], np.cumsum(np.exp(params[n_features + 1 :]))])


def fit_severity(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> SeverityModel:
    """Fit the model on labelled documents.

    ``labels`` holds a yes/no label ``toxic`` per ``doc_id``; a document with
    several labels, or a text with several documents, counts as toxic if one says so. Toxic documents are graded 1
    or 2: 2 where telling words are denser than in the median toxic document.
    The fit uses a bounded sample drawn by a hash of doc_id, each text once.
    Without labels of both kinds the model has no features and rates all texts 0.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    share = min(1.0, sample_docs / max(known.count(), 1))
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    # Bounded by sample_docs, so it is broadcast and the texts stay where they are.
    sample = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").where("text is not null")
    sample = sample.groupBy("text").agg(F.max("toxic").alias("toxic")).persist()
    try:
        totals = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
        none = SeverityModel({}, np.zeros((0, len(LEVELS))), np.array([np.inf]))
        if len(totals) < 2:
            return none
        rate = totals[1] / sum(totals.values())
        found = sample.mapInArrow(_stem_counts, "stem long, level long, docs long, toxic long").groupBy("stem", "level").agg(
            F.sum("docs").alias("docs"), F.sum("toxic").alias("toxic"))
        off = F.abs(F.col("toxic") - F.col("docs") * rate) / F.sqrt(F.col("docs") * rate * (1 - rate))
        found = found.where(F.col("docs") >= LEAST_DOCS).withColumn("off", off).where(F.col("off") >= LEAST_DEVIATIONS)
        top = found.orderBy(F.desc("off"), "stem", "level").limit(MAX_FEATURES).collect()
        if not top:
            return none
        stems = {stem: k for k, stem in enumerate(sorted({r.stem for r in top}))}
        rows = sample.mapInArrow(_hits(stems), "toxic int, words long, stems array<long>, levels array<long>").collect()  # at most sample_docs
    finally:
        sample.unpersist()
    size = len(LEVELS)
    kept, telling = np.zeros(len(stems) * size, bool), np.zeros(len(stems) * size)
    for r in top:
        kept[stems[r.stem] * size + r.level] = True
        telling[stems[r.stem] * size + r.level] = r.toxic > r.docs * rate
    cols = np.concatenate([np.array(r.stems, np.int64) * size for r in rows])
    levels = np.concatenate([np.array(r.levels, np.int64) for r in rows])
    at = np.repeat(np.arange(len(rows)), [len(r.stems) for r in rows])
    at, cols = (np.concatenate(x) for x in zip(*[(at[levels >= k], cols[levels >= k] + k) for k in range(size)]))
    at, cols = at[kept[cols]], cols[kept[cols]]
    toxic = np.array([r.toxic for r in rows])
    dense = np.bincount(at, telling[cols], len(rows)) / np.maximum([r.words for r in rows], 1)
    grades = np.where(toxic == 1, 1 + (dense > np.median(dense[toxic == 1])), 0).astype(np.int64)
    weights, thresholds = fit_cumulative_link(at, cols, len(stems) * size, grades)
    return SeverityModel(stems, weights.reshape(-1, size).cumsum(axis=1), thresholds)


def rate_severity(docs: DataFrame, model: SeverityModel, names: tuple[str, str] = ("toxic_chance", "expected_severity")) -> DataFrame:
    """Add the chance of any grade above 0 and the expected severity, under ``names``.

    All columns of ``docs`` are kept; columns of these two names are replaced.
    Null and empty texts have no features and get the model's base rate.
    """
    docs = docs.drop(*names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo: dict = {}
        for part in slices(batches):
            _, owner, stem, level = _known_stems(part.column("text"), model.stems, memo)
            score = np.bincount(owner, model.weights[stem, level], part.num_rows)
            with np.errstate(over="ignore"):
                chance = 1 / (1 + np.exp(model.thresholds - score[:, None]))
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(chance[:, 0]), pa.array(chance.sum(axis=1))],
                                             names=[*part.schema.names, *names])

    schema = StructType(list(docs.schema.fields)).add(names[0], "double").add(names[1], "double")
    return docs.mapInArrow(run, schema)


def toxicity_severity(spark: SparkSession, base: str) -> DataFrame:
    """Rate every document: ``doc_id``, ``toxic_chance``, ``expected_severity`` and
    ``rejected``, true where toxic is the likelier reading."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    rated = rate_severity(docs, fit_severity(docs, read_table(spark, base, "labels")))
    return rated.select("doc_id", "toxic_chance", "expected_severity", (F.col("toxic_chance") >= 0.5).alias("rejected"))


def without_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The documents that aren't rejected as toxic, all columns unchanged."""
    chance, severity = unused_name(docs, "toxic_chance"), unused_name(docs, "expected_severity")
    rated = rate_severity(docs, fit_severity(docs, read_table(spark, base, "labels")), (chance, severity))
    return rated.where(F.col(chance) < 0.5).select(*[F.col(f"`{c}`") for c in docs.columns])
