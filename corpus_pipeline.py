"""Corpus preparation from raw documents to token files.

Toxic documents go, one document of each group of near duplicates stays,
documents that hold benchmark items go, sources are mixed to their target
weights, and the mix is written as entropy-coded token ids and read back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tabtext.llm.decontamination import without_benchmark
from tabtext.llm.mixing import mix_sources
from tabtext.llm.simhash import without_near_duplicates
from tabtext.llm.storage import run_folder, saved
from tabtext.llm.token_archive import archive_round_trip
from tabtext.llm.toxicity import without_toxic
from tabtext.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the severity model doesn't reject."""
    return without_toxic(spark, docs, sf_dir)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each SimHash component."""
    return without_near_duplicates(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without_benchmark(spark, docs, sf_dir)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix of sources: a row per copy of a document or part of one."""
    return mix_sources(docs, with_text=True)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place, length and checksum of each row's token ids, as read back from the archive."""
    return archive_round_trip(docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark),
    ("source mix", mix),
    ("token archive", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each reads what the one before it wrote."""
    folder = run_folder(spark, "pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        docs = saved(stage(spark, docs, sf_dir), folder, f"stage-{k}")
    return docs
