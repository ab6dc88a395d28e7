"""Approximate nearest neighbours with learned partitions.

On a bounded sample, a graph of nearest neighbours is cut into partitions of
equal size that keep neighbours together. A small softmax classifier learns
which partition a vector belongs to. It files every vector under its likeliest
partition and sends each query to its most probable ones, as many as are needed
to reach a given share of the probability. Vectors found there are ranked by
exact cosine.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabtext.llm.storage import run_folder, saved
from tabtext.sources.tables import read_table

#: Vectors that the partitions are learned from, at most (in expectation).
SAMPLE_VECTORS = 4_000

PARTITIONS = 16
GRAPH_NEIGHBOURS = 10

#: A query visits its likeliest partitions until they hold this share of the probability.
COVERAGE = 0.995

#: Vectors, and queries, that one task compares at a time.
BLOCK_ROWS = 8_192


class Router(NamedTuple):
    """Softmax weights over unit vectors, a bias last."""

    weights: np.ndarray

    def chances(self, vectors: np.ndarray) -> np.ndarray:
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        score = unit @ self.weights[:-1] + self.weights[-1]
        score = np.exp(score - score.max(axis=1, keepdims=True))
        return score / score.sum(axis=1, keepdims=True)


def neighbour_graph(unit: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` nearest other vectors of each vector."""
    near = unit @ unit.T
    np.fill_diagonal(near, -np.inf)
    return np.argpartition(-near, k - 1, axis=1)[:, :k]


def balanced_parts(graph: np.ndarray, parts: int, rounds: int = 12) -> np.ndarray:
    """Cut a graph into parts of equal size. Parts grow over links from one free
    node each; then nodes move to where most neighbours are while there is room."""
    n = len(graph)
    room = -(-n * 21 // (parts * 20))  # five percent above equal shares
    links: list[list[int]] = [[] for _ in range(n)]
    for a, row in enumerate(graph.tolist()):
        for b in row:
            links[a].append(b)
            links[b].append(a)
    part, size, queue, free = np.full(n, -1), np.zeros(parts, np.int64), [], iter(range(n))
    for p in range(parts):
        while size[p] < -(-n // parts):
            node = queue.pop(0) if queue else next(free, None)
            if node is None:
                break
            if part[node] < 0:
                part[node] = p
                size[p] += 1
                queue.extend(links[node])
        queue.clear()
    for _ in range(rounds):
        moved = 0
        for a in range(n):
            votes = np.bincount(part[links[a]], minlength=parts)
            votes[(size >= room) & (np.arange(parts) != part[a])] = -1
            best = int(votes.argmax())
            if votes[best] > votes[part[a]]:
                size[part[a]] -= 1
                size[best] += 1
                part[a] = best
                moved += 1
        if not moved:
            break
    return part


def fit_router(vectors: np.ndarray, parts: int = PARTITIONS, steps: int = 300) -> Router:
    """Learn partitions from a sample; with few vectors there is only one."""
    n, width = vectors.shape
    parts = min(parts, max(1, n // 400))
    if parts == 1:
        return Router(np.zeros((width + 1, 1)))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    target = np.eye(parts)[balanced_parts(neighbour_graph(unit, GRAPH_NEIGHBOURS), parts)]
    data = np.concatenate([unit, np.ones((n, 1))], axis=1)
    weights, speed = np.zeros((width + 1, parts)), np.zeros((width + 1, parts))
    for _ in range(steps):
        chances = Router(weights).chances(unit)
        speed = 0.9 * speed - 2.0 * (data.T @ (chances - target) / n + 1e-4 * weights)
        weights = weights + speed
    return Router(weights)


def _routed(router: Router, coverage: float | None):
    """Add ``part``: the likeliest one, or one row for each part that a query visits."""

    def run(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = batch.column("embedding").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1).astype(np.float64)
            chances = router.chances(vectors)
            order = np.argsort(-chances, axis=1, kind="stable")
            before = np.cumsum(np.take_along_axis(chances, order, axis=1), axis=1)
            visits = np.zeros(order.shape, bool)
            visits[:, 0] = True
            if coverage is not None:
                visits[:, 1:] = before[:, :-1] < coverage
            row, rank = np.nonzero(visits)
            yield pa.RecordBatch.from_arrays(
                [*batch.take(pa.array(row)).columns, pa.array(order[row, rank])], names=[*batch.schema.names, "part"])

    return run


def _ranked(k: int):
    """The ``k`` best candidates of each query among one block of vectors."""

    def run(queries: pa.Table, rows: pa.Table) -> pa.Table:
        out: list[tuple] = []
        if queries.num_rows and rows.num_rows:
            q, x = (t.column("embedding").combine_chunks().flatten().to_numpy().reshape(t.num_rows, -1).astype(np.float64) for t in (queries, rows))
            q_id, x_id = (t.column("vec_id").to_numpy() for t in (queries, rows))
            q_norm, x_norm = (np.sqrt((v * v).sum(axis=1)) for v in (q, x))
            for a in range(0, len(q), 256):
                near = q[a : a + 256] @ x.T / x_norm
                near[q_id[a : a + 256, None] == x_id] = -np.inf
                least = -np.partition(-near, min(k, len(x)) - 1, axis=1)[:, min(k, len(x)) - 1] if len(x) else None
                for i, row in enumerate(near):
                    at = np.flatnonzero((row >= least[i] - 1e-9 * q_norm[a + i]) & (row > -np.inf))
                    score = (x[at] * q[a + i]).sum(axis=1) / (x_norm[at] * q_norm[a + i])  # equal vectors get equal scores
                    best = np.lexsort((x_id[at], -score))[:k]
                    out += zip([int(q_id[a + i])] * len(best), x_id[at[best]].tolist(), score[best].tolist())
        columns = list(zip(*out)) or [[], [], []]
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], names=["query_id", "vec_id", "score"])

    return run


def _in_blocks(rows: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """Deal the rows of each part into blocks of about BLOCK_ROWS; also returns the blocks."""
    counts = rows.groupBy("part").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    dealt = rows.join(F.broadcast(counts), "part").withColumn(name, F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
    return dealt.drop("blocks"), counts.select("part", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias(name))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, coverage: float = COVERAGE) -> DataFrame:
    """The ``k`` nearest vectors found for each query, by cosine: ``query_id``,
    ``rank`` (from 1), ``vec_id``, ``score``; equal scores go to the smaller id.

    Both inputs have ``vec_id`` and ``embedding``; a vector is no neighbour of
    the query with its own id. Vectors that are null, zero, of another length
    than most, or hold null or non-finite numbers take no part, nor do rows
    without an id; repeated rows count once.
    """
    spark = vectors.sparkSession
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf"))) & F.exists("embedding", lambda v: v != 0)
    usual = vectors.where("embedding is not null").groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    width = usual.n if usual else 0

    def usable(rows: DataFrame) -> DataFrame:
        return rows.where("vec_id is not null").where((F.size("embedding") == width) & finite).select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")

    folder = run_folder(spark, "neighbours")
    # Of equal vectors only the first k + 1 can ever be found.
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    rows = saved(usable(vectors).distinct().withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1), folder, "vectors")
    distinct = rows.where("copy = 1")
    share = min(1.0, SAMPLE_VECTORS / max(distinct.count(), 1))
    drawn = distinct.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < int(share * 1_000_000)).orderBy("vec_id").select("embedding").collect()
    sample = np.array([r.embedding for r in drawn], np.float64).reshape(len(drawn), width)
    router = fit_router(sample if len(drawn) else np.ones((1, max(width, 1))))
    schema = "vec_id long, embedding array<float>, part long"
    filed, row_blocks = _in_blocks(rows.select("vec_id", F.col("embedding").cast("array<float>")).mapInArrow(_routed(router, None), schema), "row_block")
    asked = usable(queries).distinct().select("vec_id", F.col("embedding").cast("array<float>")).mapInArrow(_routed(router, coverage), schema)
    asked, query_blocks = _in_blocks(asked, "query_block")
    keys = ["part", "row_block", "query_block"]
    found = asked.join(row_blocks, "part").groupBy(*keys).cogroup(filed.join(query_blocks, "part").groupBy(*keys)).applyInArrow(
        _ranked(k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """Five nearest neighbours of every fiftieth embedding."""
    vectors = read_table(spark, base, "embeddings").select("vec_id", "embedding")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"))
