"""Fuel-economy regression: parse, impute, profile, split by key, fit, score.

The label is mpg and the features are acceleration, displacement and weight.
Rows are assigned to train or test by the md5 position of their landed
``(file_name, line_no)`` key, so the split is repeatable and independent of
partitioning. The least-squares fit runs in MLlib (normal equations: one
distributed pass builds the Gram matrix, solved on the driver).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabtext.operators import models as ml
from tabtext.operators.features import keyed_split
from tabtext.operators.stats import describe_columns, target_correlations

FEATURES = ["acceleration", "displacement", "weight"]
LABEL = "mpg"
KEYS = ["file_name", "line_no"]


@dataclass
class RegressionResult:
    profile: DataFrame
    correlations: DataFrame
    scored: DataFrame
    intercept: float
    coefficients: list[float]


def fit_and_score(records: DataFrame, seed: int = 42, train_share: float = 0.9) -> RegressionResult:
    """Split, fit on train, score every row (``split``, ``prediction``)."""
    numeric = records.drop("line_no")
    split = keyed_split(records, KEYS, seed, train_share)
    assembled = ml.assemble(split, FEATURES)
    model = ml.fit_linear(assembled.where(F.col("split") == "train"), LABEL)
    scored = model.transform(assembled).select(*KEYS, "split", LABEL, "prediction")
    return RegressionResult(
        profile=describe_columns(numeric),
        correlations=target_correlations(numeric, LABEL),
        scored=scored,
        intercept=float(model.intercept),
        coefficients=[float(c) for c in model.coefficients],
    )


def fit_quality(scored: DataFrame) -> DataFrame:
    """Per split: rows, r2 (SST around the split's own mean) and rmse, in one
    aggregate of sums."""
    y = F.col(LABEL)
    err = y - F.col("prediction")
    agg = scored.groupBy("split").agg(
        F.count("*").alias("rows"),
        F.sum(err * err).alias("sse"),
        F.var_pop(y).alias("var"),
    )
    sst = F.col("var") * F.col("rows")
    return agg.select(
        "split", "rows",
        F.when(sst > 0, 1 - F.col("sse") / sst).alias("r2"),
        F.sqrt(F.col("sse") / F.col("rows")).alias("rmse"),
    )
