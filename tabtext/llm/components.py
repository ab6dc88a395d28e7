"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabtext.session import materialize


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Point neighbours of every node at the smallest node around it: the
    larger neighbours, or the smaller ones together with the node itself."""
    if larger:
        around = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = links
    least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    near = around.join(least, "a")
    if larger:
        pairs = near.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        pairs = near.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b")))
    return pairs.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Members of every component with its smallest node.

    ``links`` has two columns ``a`` and ``b`` of one orderable type. Returns
    ``node`` and ``component`` for every linked node that isn't the smallest of
    its component. Alternates large and small stars, so the number of passes
    grows with the logarithm of the longest chain; each pass is checkpointed.
    Self-links, repeated links and links with nulls are ignored.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = materialize(links)
    before = None
    while True:
        mark = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before or not mark[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = mark
        links = materialize(_star(_star(links, larger=True), larger=False))
