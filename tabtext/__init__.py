"""tabtext: tables and text on Spark.

Loads landed text files (CSV, TSV, JSON Lines) into typed DataFrames and
catalog tables, cleans and profiles them, turns comments into tokens and
TF-IDF features, trains and scores Spark ML models, and keeps a moderated
comment feed current, in batch and as Structured Streaming jobs.

Every public function is a plain DataFrame-in, DataFrame-out step; the
``tabtext.jobs`` modules bind them to tables by path.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "jobs"]
