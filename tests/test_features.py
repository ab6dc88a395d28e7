"""Hashed term counts, IDF, TF-IDF, label feature sets and the keyed split."""

from __future__ import annotations

import hashlib
import math
from collections import Counter

from pyspark.ml.feature import HashingTF

from tabtext.operators import features as feat
from tabtext.operators import models as ml

KEYS = ["k"]


def test_buckets_of_known_terms(spark):
    terms = spark.createDataFrame([(0, "word"), (1, "pyspark"), (1, "pyspark"), (2, None)], "k bigint, cleaned string")
    got = sorted((r.k, r.bucket, r.tf) for r in feat.term_buckets(terms, KEYS, 1000).collect())
    assert got == [(0, 519, 1.0), (1, 401, 2.0)]


def _cleaned(spark):
    rows = [(0, "cat cat dog"), (1, ""), (2, "dog emu"), (3, "cat")]
    return spark.createDataFrame(rows, "k bigint, cleaned string")


def test_term_buckets_idf_and_tfidf(spark):
    cleaned = _cleaned(spark)
    b = feat.term_buckets(cleaned, KEYS, 20)
    got = {(r.k, r.bucket): r.tf for r in b.collect()}
    exp, bucket_of = Counter(), HashingTF(numFeatures=20).indexOf
    for k, text in [(0, "cat cat dog"), (2, "dog emu"), (3, "cat")]:
        for t in text.split(" "):
            exp[(k, bucket_of(t))] += 1.0
    assert got == dict(exp)
    idf = {r.bucket: (r.doc_freq, r.idf) for r in feat.idf_weights(spark, b, 4, 20).collect()}
    assert len(idf) == 20
    df = Counter(bk for (_, bk) in exp)
    for bucket, (doc_freq, weight) in idf.items():
        assert doc_freq == df.get(bucket, 0)
        assert math.isclose(weight, math.log(5 / (doc_freq + 1)))
    w = {(r.k, r.bucket): r.weight for r in feat.tf_idf(b, feat.idf_weights(spark, b, 4, 20), KEYS).collect()}
    assert all(math.isclose(w[key], tf * idf[key[1]][1]) for key, tf in exp.items())


def test_long_form_equals_spark_ml_vectors(spark):
    cleaned = _cleaned(spark)
    b = feat.term_buckets(cleaned, KEYS, 20)
    weights = {(r.k, r.bucket): r.weight for r in feat.tf_idf(b, feat.idf_weights(spark, b, 4, 20), KEYS).collect()}
    for r in ml.tfidf_vectors(cleaned, ml.fit_bucket_weights(cleaned, 20)).collect():
        vec = r.text_features
        assert {(r.k, int(i)): v for i, v in zip(vec.indices, vec.values)} == {
            key: v for key, v in weights.items() if key[0] == r.k
        }


def test_label_feature_sets_slots(spark):
    records = spark.createDataFrame([(0, 1, 0, 1), (1, 0, 0, 0)], "k bigint, a int, b int, c int")
    weights = spark.createDataFrame([(0, 3, 2.5), (0, 1, 0.0)], "k bigint, bucket int, weight double")
    rows = {(r.target, r.k): r for r in feat.label_feature_sets(records, weights, KEYS, ["a", "b", "c"], 10).collect()}
    assert len(rows) == 6
    r = rows[("b", 0)]
    assert (r.label, r.size, list(r.indices), list(r.values)) == (0.0, 12, [3, 10, 11], [2.5, 1.0, 1.0])
    r = rows[("a", 1)]
    assert (list(r.indices), list(r.values)) == ([], [])


def test_keyed_split_is_repeatable_and_independent_of_partitioning(spark):
    df = spark.createDataFrame([(f"f{i % 3}", i) for i in range(200)], "file_name string, line_no bigint")
    a = {(r.file_name, r.line_no): r.split for r in feat.keyed_split(df, ["file_name", "line_no"]).collect()}
    b = {(r.file_name, r.line_no): r.split
         for r in feat.keyed_split(df.repartition(7), ["file_name", "line_no"]).collect()}
    assert a == b
    for (f, n), split in a.items():
        p = int(hashlib.md5(f"42:{f}:{n}".encode()).hexdigest()[:8], 16) / 2**32
        assert split == ("train" if p < 0.75 else "test")
