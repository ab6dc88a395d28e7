"""Models learn planted signals; hard metrics agree with Spark's evaluators."""

from __future__ import annotations

import random

import numpy as np
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from tabtext.plans import comment_models as cm
from tabtext.operators import models as ml
from tabtext.operators.features import keyed_split
from tabtext.plans.mpg_regression import fit_quality

LABELS = cm.LABELS


def _records(spark, n=400, seed=3):
    # Made-up comments: a marker word per label plus filler words.
    rng = random.Random(seed)
    filler = ["alpha", "beta", "gamma", "delta", "omega", "sigma", "kappa"]
    markers = {"identity_hate": "zorg", "insult": "clown", "obscene": "blork", "severe_toxic": "vile",
               "threat": "smash", "toxic": "idiot"}
    rows = []
    for i in range(n):
        labels = {lab: int(rng.random() < 0.25) for lab in LABELS}
        words = rng.sample(filler, 4) + [markers[lab] for lab, v in labels.items() if v]
        rng.shuffle(words)
        rows.append((f"f{i % 4}.csv", i, " ".join(words), *[labels[lab] for lab in LABELS]))
    cols = "file_name string, line_no bigint, comment string, " + ", ".join(f"{lab} int" for lab in LABELS)
    return spark.createDataFrame(rows, cols)


def test_classify_learns_planted_markers(spark):
    out = {(r.label_name, r.model): r for r in cm.classify_labels(_records(spark)).collect()}
    assert len(out) == 12
    for (label, model), r in out.items():
        assert r.n_train + r.n_test == 400
        for metric in (r.auc_hard, r.auc_score, r.accuracy):
            assert metric is not None and 0.0 <= metric <= 1.0
    assert out[("toxic", "logistic")].auc_score >= 0.95
    assert out[("toxic", "tree")].accuracy >= 0.95
    # Trees are ranked by leaf probability, so a learned marker ranks well too.
    assert out[("toxic", "tree")].auc_score >= 0.9


def test_tree_summary_bounds(spark):
    for r in cm.tree_summary(_records(spark, 200)).collect():
        assert 0 <= r.depth <= 2 and r.num_nodes % 2 == 1 and r.num_nodes <= 2 ** (r.depth + 1) - 1
        assert 0.0 <= r.test_accuracy <= 1.0


def test_hard_metrics_match_evaluators(spark):
    rng = random.Random(5)
    rows = [(float(rng.random() < 0.3), float(rng.random() < 0.4)) for _ in range(300)]
    df = spark.createDataFrame(rows, "label double, prediction double")
    m = ml.hard_metrics(df, "label", "prediction").first()
    acc = MulticlassClassificationEvaluator(metricName="accuracy").evaluate(df)
    assert abs(m.accuracy - acc) < 1e-12
    tp = sum(1 for y, p in rows if y == 1 and p == 1)
    fn = sum(1 for y, p in rows if y == 1 and p == 0)
    tn = sum(1 for y, p in rows if y == 0 and p == 0)
    fp = sum(1 for y, p in rows if y == 0 and p == 1)
    assert (m.tp, m.fn, m.tn, m.fp) == (tp, fn, tn, fp)
    assert abs(m.auc_hard - (tp / (tp + fn) + tn / (tn + fp)) / 2) < 1e-12
    one_class = ml.hard_metrics(df.where("label = 1"), "label", "prediction").first()
    assert one_class.auc_hard is None


def test_linear_fit_matches_numpy(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(120, 3))
    y = 2.0 + x @ np.array([1.5, -0.5, 0.25]) + rng.normal(scale=0.1, size=120)
    df = spark.createDataFrame([(float(a), float(b), float(c), float(t)) for (a, b, c), t in zip(x, y)],
                               "a double, b double, c double, y double")
    model = ml.fit_linear(ml.assemble(df, ["a", "b", "c"]), "y")
    beta = np.linalg.lstsq(np.column_stack([np.ones(120), x]), y, rcond=None)[0]
    assert np.allclose([model.intercept, *model.coefficients], beta, rtol=1e-8, atol=1e-8)
    scored = model.transform(ml.assemble(df, ["a", "b", "c"])).withColumn("split", F.lit("train")).withColumnRenamed(
        "y", "mpg")
    q = fit_quality(scored).first()
    resid = y - np.column_stack([np.ones(120), x]) @ beta
    assert abs(q.r2 - (1 - resid @ resid / ((y - y.mean()) @ (y - y.mean())))) < 1e-9


def _noisy_records(spark, n=600, seed=11):
    # Made-up comments of three words in all, with labels that no rule predicts.
    rng = random.Random(seed)
    rows = [(f"f{i % 3}.csv", i, " ".join(w for w in ("alpha", "beta", "gamma") if rng.random() < 0.5), *[int(rng.random() < 0.4) for _ in LABELS])
            for i in range(n)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, comment string, " + ", ".join(f"{lab} int" for lab in LABELS))


def _newton(x, y, steps=30):
    x = np.column_stack([np.ones(len(x)), x])
    beta = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-x @ beta))
        beta += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x, x.T @ (y - p))
    return lambda new: 1 / (1 + np.exp(-(beta[0] + new @ beta[1:])))


def test_logistic_scores_equal_newton_steps(spark):
    records = _noisy_records(spark)
    rows = keyed_split(records, ["file_name", "line_no"]).collect()
    others = [lab for lab in LABELS if lab != "toxic"]
    words = [w for w in ("alpha", "beta", "gamma")]
    x = np.array([[*(w in r.comment.split() for w in words), *(r[lab] for lab in others)] for r in rows], float)
    y, train = np.array([r.toxic for r in rows], float), np.array([r.split == "train" for r in rows])
    wanted = _newton(x[train], y[train])(x)
    found = {r.line_no: r for r in cm.toxic_logistic(records).collect()}
    assert set(found) == {r.line_no for r, t in zip(rows, train) if not t}
    for r, p in zip(rows, wanted):
        if r.split == "test":
            assert abs(found[r.line_no].probability - p) < 1e-3
            assert found[r.line_no].prediction == (found[r.line_no].probability > 0.5)
    for r in cm.overfit_report(records).collect():
        part = train == (r.split == "train")
        hit, positive = (wanted[part] > 0.5) == y[part], y[part] == 1
        assert r.rows == part.sum() and abs(r.accuracy - hit.mean()) < 0.01
        assert abs(r.auc_hard - (hit[positive].mean() + hit[~positive].mean()) / 2) < 0.02


def test_penalty_search(spark):
    rows = cm.penalty_search(_records(spark, 300), penalties=(0.0, 0.1)).collect()
    assert sorted((r.penalty, r.fold) for r in rows) == [(p, k) for p in (0.0, 0.1) for k in range(3)]
    assert all(r.n_train + r.n_valid == 300 and r.auc_valid > 0.9 and r.auc_train >= 0.95 for r in rows)
    assert len({r.penalty for r in rows if r.chosen}) == 1
    one_class = cm.penalty_search(_records(spark, 60).withColumn("toxic", F.lit(0)), penalties=(0.1, 0.01)).collect()
    assert {(r.auc_train, r.auc_valid, r.chosen == (r.penalty == 0.01)) for r in one_class} == {(None, None, True)}


def test_best_penalty():
    assert cm.best_penalty([(0.1, 0.75), (0.1, 1.0), (0.01, 0.875), (0.01, 0.875), (0.0, 0.2), (0.0, None)]) == 0.01
    assert cm.best_penalty([(0.1, 0.6), (0.1, None), (0.0, None)]) == 0.1
    assert cm.best_penalty([(0.1, None), (0.01, None)]) == 0.01


def test_labels_of_new_texts_are_predicted(spark):
    records = _records(spark).withColumn("threat", F.lit(1))
    known = records.select(F.col("line_no").alias("id"), F.upper("comment").alias("text"), "toxic")
    # Lemmas follow the lexicon of the records: "idiots" counts as "idiot", which they hold.
    texts = known.select("id", "text").unionByName(spark.createDataFrame(
        [(1000, "the idiots, alpha!"), (1001, "the idiots, alpha!"), (1002, None), (1003, ""), (1004, "idiot alpha")], "id bigint, text string"))
    found = cm.predict_labels(records, texts, "id", "text").collect()
    assert len(found) == 405 * 6 and all(r.prediction == (r.probability > 0.5) for r in found)
    score = {(r.id, r.label_name): r.probability for r in found}
    toxic = {r.id: r.toxic for r in known.collect()}
    assert np.mean([(score[i, "toxic"] > 0.5) == t for i, t in toxic.items()]) > 0.98
    assert score[1000, "toxic"] == score[1001, "toxic"] == score[1004, "toxic"] > 0.5 and score[1002, "insult"] == score[1003, "insult"]
    assert {p for (_, label), p in score.items() if label == "threat"} == {1.0}


def test_models_without_records(spark):
    none = _records(spark, 1).limit(0)
    assert cm.toxic_logistic(none).count() == cm.overfit_report(none).count() == cm.tree_summary(none).count() == 0
    assert {(r.n_train, r.auc_score) for r in cm.classify_labels(none).collect()} == {(0, None)}
    assert {(r.n_valid, r.auc_valid) for r in cm.penalty_search(none).collect()} == {(0, None)}
    assert [r.probability for r in cm.predict_labels(none, spark.createDataFrame([(1, "x")], "id int, text string"), "id", "text").collect()] == [None] * 6
    assert not spark.sparkContext._jsc.getPersistentRDDs()
