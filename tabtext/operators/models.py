"""Model fitting with Spark ML and evaluation as distributed aggregates.

Fits run in MLlib (iterations aggregate gradients or split statistics across
executors); only coefficients and scalar metrics reach the driver.
"""

from __future__ import annotations

from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import IDF, HashingTF, IDFModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabtext.operators.features import terms_of


def _term_counts(cleaned: DataFrame, num_buckets: int) -> DataFrame:
    terms = cleaned.withColumn("_terms", terms_of())
    return HashingTF(inputCol="_terms", outputCol="_tf", numFeatures=num_buckets).transform(terms).drop("_terms")


def fit_bucket_weights(cleaned: DataFrame, num_buckets: int = 1000) -> IDFModel:
    """Weight of every hash bucket, from all given rows; there must be one."""
    return IDF(inputCol="_tf", minDocFreq=0).fit(_term_counts(cleaned, num_buckets))


def tfidf_vectors(cleaned: DataFrame, weights: IDFModel, output: str = "text_features") -> DataFrame:
    """Add a sparse TF-IDF vector of the cleaned text: HashingTF (MurmurHash3,
    same buckets as the long form) times the given bucket weights."""
    return weights.setOutputCol(output).transform(_term_counts(cleaned, len(weights.idf))).drop("_tf")


def assemble(df: DataFrame, inputs: list[str], output: str = "features") -> DataFrame:
    """Concatenate vector and numeric columns into one feature vector."""
    return VectorAssembler(inputCols=inputs, outputCol=output, handleInvalid="keep").transform(df)


def fit_logistic(train: DataFrame, label: str = "label", features: str = "features", max_iter: int = 100,
                 tol: float = 1e-6, reg_param: float = 0.0):
    """Logistic regression with intercept; ``reg_param`` weighs a penalty on squared coefficients."""
    return LogisticRegression(featuresCol=features, labelCol=label, maxIter=max_iter, tol=tol,
                              regParam=reg_param, threshold=0.5).fit(train)


def fit_tree(train: DataFrame, label: str = "label", features: str = "features", max_depth: int = 2,
             max_bins: int = 32, seed: int = 42):
    """Classification tree, Gini impurity."""
    return DecisionTreeClassifier(featuresCol=features, labelCol=label, maxDepth=max_depth, maxBins=max_bins,
                                  impurity="gini", seed=seed).fit(train)


def fit_linear(train: DataFrame, label: str, features: str = "features", max_iter: int = 100):
    """Ordinary least squares with intercept, no penalty (normal equations)."""
    return LinearRegression(featuresCol=features, labelCol=label, maxIter=max_iter, regParam=0.0,
                            elasticNetParam=0.0, solver="normal", fitIntercept=True).fit(train)


def positive_probability(col: str = "probability") -> Column:
    """Probability of class 1 from an ML probability vector."""
    return vector_to_array(F.col(col))[1]


def hard_metrics(scored: DataFrame, label: str, prediction: str, groups: list[str] | None = None) -> DataFrame:
    """rows, auc_hard = (TPR + TNR) / 2 and accuracy per group, in one aggregate.
    auc_hard is NULL when the group holds a single class."""
    y = F.col(label).cast("double")
    p = F.col(prediction).cast("double")
    agg = (scored.groupBy(*groups) if groups else scored.groupBy()).agg(
        F.count("*").alias("rows"),
        F.count(F.when((y == 1) & (p == 1), 1)).alias("tp"),
        F.count(F.when((y == 1) & (p != 1), 1)).alias("fn"),
        F.count(F.when((y != 1) & (p != 1), 1)).alias("tn"),
        F.count(F.when((y != 1) & (p == 1), 1)).alias("fp"),
        F.count(F.when(y == p, 1)).alias("right"),
    )
    pos = F.col("tp") + F.col("fn")
    neg = F.col("tn") + F.col("fp")
    auc = F.when((pos > 0) & (neg > 0), (F.col("tp") / pos + F.col("tn") / neg) / 2)
    return agg.select(*(groups or []), "rows", auc.alias("auc_hard"),
                      F.when(F.col("rows") > 0, F.col("right") / F.col("rows")).alias("accuracy"),
                      "tp", "fn", "tn", "fp")


def score_auc(scored: DataFrame, label: str = "label", raw: str = "rawPrediction") -> float:
    """Area under the ROC curve of the positive-class score (element 1 of the
    vector column ``raw``), exact (no binning); both classes must be present."""
    ev = BinaryClassificationEvaluator(labelCol=label, rawPredictionCol=raw, metricName="areaUnderROC", numBins=0)
    return float(ev.evaluate(scored))
