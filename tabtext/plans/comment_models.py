"""Toxicity models over the labelled-comment files.

The examples are built once: records are cleaned, turned into TF-IDF vectors
(weights fitted on all records), joined with the other five labels as extra
features, assigned to train or test by key, and persisted. Every model then
reads the same cached examples.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import IDFModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabtext.functions.hashing import split_position
from tabtext.operators import features as feat
from tabtext.operators import models as ml
from tabtext.operators import text as tx
from tabtext.session import materialize
from tabtext.sources import comment_files as src

KEYS = ["file_name", "line_no"]
LABELS = src.LABELS
# The positive-class score each model kind is ranked by: a logistic model's
# margin (its probability saturates to exactly 0 or 1 when unpenalised, which
# ties rows the margin still orders), and a tree leaf's class probability (a
# tree's raw prediction is the leaf's class counts, not a score).
SCORE_COLUMN = {"logistic": "rawPrediction", "tree": "probability"}

# Cached examples a task works on in each pass.
EXAMPLES_PER_TASK = 50_000


@contextmanager
def cached_examples(records: DataFrame, num_buckets: int = 1000, seed: int = 42,
                    train_share: float = 0.75) -> Iterator[tuple[DataFrame, IDFModel] | None]:
    """Records with ``split`` and a TF-IDF vector ``text_features``, and the bucket
    weights; None without records. The examples stay cached while the block runs.

    Landed files are read by few tasks, so records are spread by key before the
    text work. Every optimiser iteration is one pass over the cached examples, which
    have a partition per ``EXAMPLES_PER_TASK`` rows."""
    spread = records.repartition(*KEYS)
    # Cleaned once: the IDF fit and the cached examples both read it.
    cleaned = tx.clean_text(spread, KEYS).join(spread, KEYS).persist(StorageLevel.MEMORY_AND_DISK)
    out = None
    try:
        rows = cleaned.count()
        if not rows:
            yield None
            return
        weights = ml.fit_bucket_weights(cleaned, num_buckets)
        vectors = feat.keyed_split(ml.tfidf_vectors(cleaned, weights), KEYS, seed, train_share)
        out = vectors.repartition(-(-rows // EXAMPLES_PER_TASK)).persist(StorageLevel.MEMORY_AND_DISK)
        out.count()
        cleaned.unpersist()
        yield out, weights
    finally:
        cleaned.unpersist()
        if out is not None:
            out.unpersist()


def class_counts(ex: DataFrame) -> dict[tuple[str, str], tuple[int, int]]:
    """``(split, label) -> (rows, positives)`` for every label, in one pass."""
    aggs = [F.count("*").alias("rows")] + [F.sum(F.col(lab).cast("long")).alias(lab) for lab in LABELS]
    out = {}
    for r in ex.groupBy("split").agg(*aggs).collect():
        for lab in LABELS:
            out[(r["split"], lab)] = (int(r["rows"]), int(r[lab] or 0))
    return out


def with_target(ex: DataFrame, target: str, include_other_labels: bool = True) -> DataFrame:
    """``label`` = target as DOUBLE; ``features`` = text vector plus the other labels."""
    others = [lab for lab in LABELS if lab != target] if include_other_labels else []
    df = ex.withColumn("label", F.col(target).cast("double"))
    for o in others:
        df = df.withColumn(f"_x_{o}", F.col(o).cast("double"))
    return ml.assemble(df, ["text_features", *[f"_x_{o}" for o in others]])


def toxic_logistic(records: DataFrame, target: str = "toxic") -> DataFrame:
    """Held-out rows scored by an unpenalised logistic model of ``target``; no rows without records."""
    with cached_examples(records) as cached:
        if cached is None:
            return records.sparkSession.createDataFrame(
                [], "file_name string, line_no bigint, label double, probability double, prediction double")
        ex = with_target(cached[0], target)
        model = ml.fit_logistic(ex.where(F.col("split") == "train"))
        scored = model.transform(ex.where(F.col("split") == "test")).select(
            *KEYS, "label", ml.positive_probability().alias("probability"), "prediction"
        )
        # Written once, as the examples are released before the result is read.
        return materialize(scored)


def overfit_report(records: DataFrame, target: str = "toxic") -> DataFrame:
    """Hard AUC and accuracy of the logistic model on train and on test rows; no rows without records."""
    rows = []
    with cached_examples(records) as cached:
        if cached is not None:
            ex = with_target(cached[0], target)
            model = ml.fit_logistic(ex.where(F.col("split") == "train"))
            report = ml.hard_metrics(model.transform(ex), "label", "prediction", ["split"])
            rows = [tuple(r) for r in report.select("split", "rows", "auc_hard", "accuracy").collect()]
    return records.sparkSession.createDataFrame(rows, "split string, rows bigint, auc_hard double, accuracy double")


def _for_each_label(fn, labels: list[str], parallelism: int):
    """Run ``fn(label)`` for every label, ``parallelism`` at a time. Each fit
    is a chain of small Spark jobs; submitting several from threads lets the
    scheduler fill idle executors, as Spark's own tuning estimators do."""
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        return list(pool.map(fn, labels))


def tree_summary(records: DataFrame, parallelism: int = len(LABELS)) -> DataFrame:
    """Depth, node count and held-out accuracy of a depth-2 tree per label; no rows without records."""
    def fit_one(target: str):
        data = with_target(cached[0], target)
        model = ml.fit_tree(data.where(F.col("split") == "train"))
        m = ml.hard_metrics(model.transform(data.where(F.col("split") == "test")), "label", "prediction").first()
        return (target, int(model.depth), int(model.numNodes), m["accuracy"], int(m["rows"]))

    with cached_examples(records) as cached:
        rows = _for_each_label(fit_one, LABELS, parallelism) if cached else []
    return records.sparkSession.createDataFrame(
        rows, "label_name string, depth int, num_nodes int, test_accuracy double, n_test bigint"
    )


def classify_labels(records: DataFrame, parallelism: int = len(LABELS)) -> DataFrame:
    """Fit a logistic model and a depth-2 tree for each label on one shared split
    and report held-out metrics for all 12 models; without records all metrics are NULL."""
    models = [(target, name) for target in LABELS for name in ("logistic", "tree")]
    fits = {"logistic": ml.fit_logistic, "tree": ml.fit_tree}

    def fit_one(job: tuple[str, str]):
        target, name = job
        (n_train, pos_tr), (n_test, pos_te) = (counts.get((split, target), (0, 0)) for split in ("train", "test"))
        if not n_train or pos_te in (0, n_test):
            # No model, or one class in the test rows: no metric.
            return (target, name, n_train, n_test, None, None, None)
        if pos_tr in (0, n_train):
            # One class in the training rows: it is predicted for every row, which ranks none above another.
            right = pos_te if pos_tr else n_test - pos_te
            return (target, name, n_train, n_test, 0.5, 0.5, right / n_test)
        data = with_target(cached[0], target)
        scored = fits[name](data.where(F.col("split") == "train")).transform(data.where(F.col("split") == "test"))
        hard = ml.hard_metrics(scored, "label", "prediction").first()
        auc = ml.score_auc(scored, "label", SCORE_COLUMN[name])
        return (target, name, n_train, n_test, hard["auc_hard"], auc, hard["accuracy"])

    with cached_examples(records) as cached:
        counts = class_counts(cached[0]) if cached else {}
        rows = _for_each_label(fit_one, models, parallelism)
    return records.sparkSession.createDataFrame(
        rows,
        "label_name string, model string, n_train bigint, n_test bigint, auc_hard double, auc_score double, accuracy double",
    )


def penalty_search(records: DataFrame, target: str = "toxic", penalties: tuple[float, ...] = (0.0, 0.001, 0.01, 0.1),
                   folds: int = 3, seed: int = 42, parallelism: int = 6) -> DataFrame:
    """Cross-validate a logistic text model of ``target`` for every penalty on squared coefficients.

    A record's fold depends on its key alone. Returns a row per penalty and fold with
    the area under the ROC curve on the other folds (``auc_train``) and on the fold
    itself (``auc_valid``), NULL where these hold one class. ``chosen`` marks the
    penalty with the best mean ``auc_valid``, the smallest of equals or if there is none."""
    fold_of = F.floor(split_position(seed, *KEYS) * folds).cast("int")

    def fit_one(job: tuple[float, int]):
        penalty, fold = job
        rows, positives = (sum(n[k] for f, n in counts.items() if f != fold) for k in (0, 1))
        n_valid, valid_positives = counts.get(fold, (0, 0))
        mixed = 0 < positives < rows
        auc_valid = 0.5 if 0 < valid_positives < n_valid else None  # what a model of one class reaches
        if not mixed:
            return penalty, fold, rows, n_valid, None, auc_valid
        model = ml.fit_logistic(ex.where(F.col("fold") != fold), features="text_features", reg_param=penalty)
        auc_train = ml.score_auc(model.transform(ex.where(F.col("fold") != fold)))
        if auc_valid is not None:
            auc_valid = ml.score_auc(model.transform(ex.where(F.col("fold") == fold)))
        return penalty, fold, rows, n_valid, auc_train, auc_valid

    with cached_examples(records) as cached:
        counts = {}
        if cached:
            ex = cached[0].select("text_features", F.col(target).cast("double").alias("label"), fold_of.alias("fold"))
            counts = {r.fold: (r.n, int(r.positives)) for r in ex.groupBy("fold").agg(F.count("*").alias("n"), F.sum("label").alias("positives")).collect()}
        rows = _for_each_label(fit_one, [(p, k) for p in penalties for k in range(folds)], parallelism)
    chosen = best_penalty([(r[0], r[5]) for r in rows])
    return records.sparkSession.createDataFrame(
        [(*r, r[0] == chosen) for r in rows],
        "penalty double, fold int, n_train bigint, n_valid bigint, auc_train double, auc_valid double, chosen boolean")


def best_penalty(scores: list[tuple[float, float | None]]) -> float:
    """The penalty with the highest mean score, the smallest of equals; scores may be missing."""
    known: dict[float, list[float]] = {}
    for penalty, score in scores:
        known.setdefault(penalty, []).extend([] if score is None else [score])
    return min(known, key=lambda p: (-sum(known[p]) / len(known[p]) if known[p] else 1.0, p))


def predict_labels(records: DataFrame, texts: DataFrame, key: str, text: str) -> DataFrame:
    """Probability of every label for new texts: ``key``, ``label_name``, ``probability``, ``prediction``.

    One unpenalised logistic model per label is fitted on all ``records``, with text
    features only. New texts are cleaned with the lexicon of the records and weighted
    with their bucket weights, so they get the features that a record with that text has.
    A null text counts as empty. A label with one class among the records always gets
    that class; without records probability and prediction are NULL."""

    def fit_one(label: str) -> LogisticRegressionModel | float:
        if positives[label] in (0, positives["rows"]):
            return float(positives[label] > 0)
        return ml.fit_logistic(cached[0].withColumn("label", F.col(label).cast("double")), features="text_features")

    with cached_examples(records) as cached:
        if cached is not None:
            positives = cached[0].agg(F.count("*").alias("rows"), *[F.sum(label).alias(label) for label in LABELS]).first().asDict()
            models = _for_each_label(fit_one, LABELS, len(LABELS))
    if cached is None:
        scored = texts.select(key, *[F.lit(None).cast("double").alias(label) for label in LABELS])
    else:
        tokens = tx.with_token_stages(records).select(F.explode("stripped").alias("word")).distinct()
        filled = texts.select(key, F.coalesce(text, F.lit("")).alias(text))
        scored = ml.tfidf_vectors(tx.clean_text(filled, [key], text, lexicon=tokens), cached[1])
        for label, model in zip(LABELS, models):
            if isinstance(model, float):
                scored = scored.withColumn(label, F.lit(model))
            else:
                model.setProbabilityCol("_probability").setRawPredictionCol("").setPredictionCol("")
                scored = model.transform(scored).withColumn(label, ml.positive_probability("_probability")).drop("_probability")
    each = F.array(*[F.struct(F.lit(label).alias("label_name"), F.col(label).alias("probability")) for label in LABELS])
    return scored.select(key, F.inline(each)).withColumn("prediction", (F.col("probability") > 0.5).cast("int"))
