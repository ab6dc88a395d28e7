"""Hashed term counts, IDF weights and TF-IDF in long form, plus keyed splits.

Long form ``(key..., bucket, value)`` keeps features sparse and exportable.
Term buckets are summed per record in the same partition that holds the
record, so the shuffle carries one row per (record, bucket), not per token.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabtext.functions.hashing import split_position

DEFAULT_BUCKETS = 1000


def terms_of(cleaned: str = "cleaned"):
    """Tokens of cleaned text: split on single spaces; '' gives none."""
    c = F.col(cleaned)
    return F.when((c == "") | c.isNull(), F.array().cast("array<string>")).otherwise(F.split(c, " ", -1))


def term_buckets(cleaned: DataFrame, keys: list[str], num_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """``keys, bucket, tf``: number of the tokens under a key hashed to each bucket."""
    terms = cleaned.select(*keys, terms_of().alias("_terms"))
    counted = HashingTF(inputCol="_terms", outputCol="_tf", numFeatures=num_buckets).transform(terms)
    slots = F.unwrap_udt("_tf")
    return (
        counted.select(*keys, F.explode(F.map_from_arrays(slots["indices"], slots["values"])).alias("bucket", "tf"))
        .groupBy(*keys, "bucket")
        .agg(F.sum("tf").alias("tf"))
    )


def idf_weights(spark, buckets: DataFrame, num_records: int, num_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """``bucket, doc_freq, idf`` for all buckets: idf = ln((N + 1) / (df + 1)),
    N = ``num_records``, records without tokens included."""
    df = buckets.groupBy("bucket").agg(F.count("*").alias("doc_freq"))
    all_buckets = spark.range(num_buckets).select(F.col("id").cast("int").alias("bucket"))
    doc_freq = F.coalesce("doc_freq", F.lit(0)).cast("bigint")
    return all_buckets.join(df, "bucket", "left").select(
        "bucket",
        doc_freq.alias("doc_freq"),
        F.log(F.lit(float(num_records + 1)) / (doc_freq + 1).cast("double")).alias("idf"),
    )


def tf_idf(buckets: DataFrame, idf: DataFrame, keys: list[str]) -> DataFrame:
    """``keys, bucket, weight`` = tf * idf. ``idf`` holds one row per bucket, a
    count fixed by the bucket parameter, so it is broadcast."""
    return buckets.join(F.broadcast(idf.select("bucket", "idf")), "bucket").select(
        *keys, "bucket", (F.col("tf") * F.col("idf")).alias("weight")
    )


def label_feature_sets(records: DataFrame, weights: DataFrame, keys: list[str], labels: list[str],
                       num_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """For each target label and record: the label as DOUBLE and a sparse
    vector (size, indices, values) of the text weights followed by the other
    labels in ``labels`` order."""
    text = (
        weights.where(F.col("weight") != 0)
        .groupBy(*keys)
        .agg(F.array_sort(F.collect_list(F.struct("bucket", "weight"))).alias("_w"))
    )
    base = records.select(*keys, *labels).join(text, keys, "left").withColumn(
        "_w", F.coalesce("_w", F.array().cast("array<struct<bucket:int,weight:double>>"))
    )
    per_target = []
    for target in labels:
        others = [lab for lab in labels if lab != target]
        extra = F.array(*[
            F.struct(F.lit(num_buckets + i).cast("int").alias("bucket"), F.col(lab).cast("double").alias("weight"))
            for i, lab in enumerate(others)
        ])
        slots = F.concat(F.col("_w"), F.filter(extra, lambda s: s["weight"] != 0))
        per_target.append(F.struct(
            F.lit(target).alias("target"), F.col(target).cast("double").alias("label"), slots.alias("slots")
        ))
    return base.select(*keys, F.explode(F.array(*per_target)).alias("_t")).select(
        F.col("_t.target").alias("target"),
        *keys,
        F.col("_t.label").alias("label"),
        F.lit(num_buckets + len(labels) - 1).cast("int").alias("size"),
        F.transform("_t.slots", lambda s: s["bucket"]).alias("indices"),
        F.transform("_t.slots", lambda s: s["weight"]).alias("values"),
    )


def keyed_split(df: DataFrame, keys: list[str], seed: int = 42, train_share: float = 0.75,
                name: str = "split") -> DataFrame:
    """Add 'train' / 'test' from the md5 position of ``seed:key...``; the
    assignment depends only on the key, never on partitioning or order."""
    p = split_position(seed, *keys)
    return df.withColumn(name, F.when(p < F.lit(train_share), "train").otherwise("test"))


