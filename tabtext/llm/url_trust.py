"""Judge urls by rules, and by their host's place in the link graph where no rule fits.

Trust spreads from hosts whose pages are mostly allowed along links, as
personalised PageRank. Distrust spreads from hosts whose pages are mostly
blocked against the links: who links to a bad host is suspect. A host is blocked when its distrust exceeds its
trust by a factor.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabtext.session import materialize
from tabtext.sources.tables import read_table

DAMPING = 0.85

#: Rounds between two looks at how far the scores have moved.
ROUNDS = 4

#: Scores are final once ``ROUNDS`` rounds move less than this in all, of a total of one for
#: trust and one for distrust. Each round moves at most ``DAMPING`` times what the one before moved.
SETTLED = 1e-4

#: A host is blocked when distrust is more than this many times its trust.
TOLERANCE = 1.0

_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_LINK = r"""(?i)(?:href|src)\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """Fits a host and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


RULES = [Rule("allow", "com", "/"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/"),
         Rule("block", "net", "/es/"), Rule("block", "net", "/fr/")]


def with_rule(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add ``host``, ``path``, and ``rule`` and ``ruled`` (its verdict) of the longest rule that fits, else null."""
    url = F.coalesce("url", F.lit(""))
    pages = pages.withColumn("host", F.translate(F.regexp_extract(url, _URL, 1), _UPPER, _LOWER)).withColumn(
        "path", F.regexp_extract(url, _URL, 2))

    def longest(value) -> Column:
        fits = [F.when(F.concat(F.lit("."), "host").endswith(f".{r.host}") & F.col("path").startswith(r.path), F.lit(value(r)))
                for r in sorted(rules, key=lambda r: -len(r.host + r.path))]
        return F.coalesce(*fits, F.lit(None).cast("string"))

    return pages.withColumn("rule", longest(lambda r: r.host + r.path)).withColumn("ruled", longest(lambda r: r.verdict))


def host_links(pages: DataFrame) -> DataFrame:
    """Links between hosts with their number: absolute links in the html, and one
    both ways between a host and its parent domain where both have pages."""
    found = pages.where("host != ''").select("host", F.explode(F.regexp_extract_all("html", F.lit(_LINK), 1)).alias("to"))
    linked = found.select("host", F.translate("to", _UPPER, _LOWER).alias("to"))
    hosts = pages.where("host != ''").select("host").distinct()
    parents = hosts.select("host", F.regexp_extract("host", r"^[^.]+\.(.+)$", 1).alias("to")).join(
        hosts.withColumnRenamed("host", "to"), "to", "left_semi").select("host", "to")
    both = parents.unionByName(parents.select(F.col("to").alias("host"), F.col("host").alias("to")))
    return linked.where("host != to").unionByName(both).groupBy("host", "to").agg(F.count("*").alias("n"))


def spread(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """Trust and distrust of hosts, spread along links until they settle.

    ``seeds`` has ``host``, ``kind`` (trust or distrust) and ``weight``; the
    weights of a kind are scaled to add up to one. Returns the same columns.
    """
    ways = links.select(F.lit("trust").alias("kind"), F.col("host").alias("source"), "to", "n").unionByName(
        links.select(F.lit("distrust").alias("kind"), F.col("to").alias("source"), F.col("host").alias("to"), "n"))
    out = ways.groupBy("kind", "source").agg(F.sum("n").alias("all"))
    ways = materialize(ways.join(out, ["kind", "source"]).select("kind", F.col("source").alias("host"), "to", (F.col("n") / F.col("all")).alias("share")))
    total = seeds.groupBy("kind").agg(F.sum("weight").alias("total"))
    seeds = materialize(seeds.join(total, "kind").select("kind", "host", (F.col("weight") / F.col("total")).alias("weight")))
    now = seeds
    while True:
        before = now
        for _ in range(ROUNDS):
            moved = now.join(ways, ["kind", "host"]).select("kind", F.col("to").alias("host"), (F.col("weight") * F.col("share") * DAMPING).alias("weight"))
            now = moved.unionByName(seeds.withColumn("weight", F.col("weight") * (1 - DAMPING))).groupBy("kind", "host").agg(F.sum("weight").alias("weight"))
        now = materialize(now)
        change = now.unionByName(before.withColumn("weight", -F.col("weight"))).groupBy("kind", "host").agg(F.abs(F.sum("weight")).alias("by"))
        if (change.agg(F.sum("by")).first()[0] or 0.0) < SETTLED:
            return now


def judge_urls(pages: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict``, and the host's
    ``trust`` and ``distrust`` (null where neither reached it).

    A null url, or one without ``://``, has an empty host and path; an empty
    host has no links and is allowed unless a rule fits. Repeated rows are judged
    alike, each in a row of its own, and count as pages of their own for their host. A host with equal
    trust and distrust is allowed. An empty table gives no rows.
    """
    ruled = with_rule(pages.select("page_id", "url", "html"), rules)
    hosts = ruled.groupBy("host").agg(F.count("*").alias("all"), *[F.count_if(F.col("ruled") == v).alias(v) for v in ("allow", "block")])
    seeds = hosts.where("greatest(allow, block) > all / 2").select(
        "host", F.when(F.col("allow") > F.col("block"), "trust").otherwise("distrust").alias("kind"),
        F.greatest("allow", "block").cast("double").alias("weight"))
    scores = spread(host_links(ruled), seeds).groupBy("host").agg(
        F.sum(F.when(F.col("kind") == "trust", F.col("weight")).otherwise(0.0)).alias("trust"),
        F.sum(F.when(F.col("kind") == "distrust", F.col("weight")).otherwise(0.0)).alias("distrust"))
    graph = F.when(F.col("distrust") > F.col("trust") * TOLERANCE, "block").otherwise("allow")
    return ruled.drop("html", "url").join(scores, "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("ruled", graph).alias("verdict"), "trust", "distrust")


def judged_pages(spark: SparkSession, base: str) -> DataFrame:
    """Verdicts on all page urls by the standing rules and the link graph."""
    return judge_urls(read_table(spark, base, "pages"))
