"""Mix sources to target weights in blocks of equal size.

Blocks go to sources one by one, always to the highest quotient ``votes / (2 * held
+ 1)``, where a source's votes are the blocks that its target amounts to
(Sainte-Laguë). The mix is cut into shards, and each takes the blocks whose quotients
follow on those of the shard before it. So a source's quotas are whole numbers, add up
to its share of the corpus, and every shard has sources in nearly the target weights.

A source's documents are laid end to end in seeded order. Its quota takes them whole
as often as it can, and then once more a run of blocks at a seeded place. So documents
stay whole but for the two ends of that run.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabtext.llm.storage import run_folder, saved
from tabtext.llm.words import count_words, slices
from tabtext.operators.ranking import dense_positions
from tabtext.sources.tables import read_table

#: Weights of the sources in code point order, repeating; the source null comes last.
WEIGHTS = (5.0, 2.0, 1.0)

#: A source is repeated this many times at most.
MAX_REPEATS = 3

BLOCK_WORDS = 32

#: Words of a shard of the mix, and of a stretch of documents that one task takes words from.
SHARD_WORDS = 200_000

_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def quota_until(votes: Column, share: Column) -> Column:
    """Blocks that a source holds when the given share of all blocks has been handed out.

    By then all quotients ``votes / (2 * held + 1)`` from ``1 / (2 * share)`` up have got
    their block, so a source's number depends on its own votes alone."""
    return F.floor(votes * share + 0.5)


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """Words to take from each source: ``source``, ``source_size``, ``target``.

    All sizes are shared out by weight; a target stops at ``MAX_REPEATS`` times
    its source's size and the excess is shared by weight among the rest.
    """
    spark = sizes.sparkSession
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    named = dense_positions(totals.where("source is not null"), "source", partitions=8)
    last = totals.where("source is null").crossJoin(named.agg((F.count("*") + 1).alias("position")))  # one row each
    rank = F.pmod(F.col("position") - 1, F.lit(len(weights)))
    ranked = named.unionByName(last).select(
        "source", "source_size", F.element_at(F.array(*map(F.lit, weights)), (rank + 1).cast("int")).alias("weight"))
    ranked = saved(ranked, run_folder(spark, "mixing"), "sources").withColumn("cap", F.col("source_size") * float(MAX_REPEATS))
    level, free = 0.0, None
    while True:
        capped = F.col("weight") * level > F.col("cap")
        row = ranked.agg(F.sum("source_size"), F.sum(F.when(capped, F.col("cap")).otherwise(0.0)),
                         F.sum(F.when(capped, 0.0).otherwise(F.col("weight"))), F.count_if(~capped)).first()
        if not row[0] or not row[3] or row[3] == free:
            break
        level, free = (row[0] - row[1]) / row[2], row[3]
    return ranked.select("source", "source_size", F.least("cap", F.col("weight") * level).alias("target"))


def _with_sizes(batches):
    for part in slices(batches):
        yield pa.RecordBatch.from_arrays([*part.columns, pa.array(count_words(part.column("text")))], names=[*part.schema.names, "_size"])


def _with_runs(targets: DataFrame, seed: int) -> DataFrame:
    """Add each source's votes, how often its quota takes it whole, and the run of its words taken once more."""
    size, blocks = F.col("_source_size"), F.ceil(F.col("_source_size") / BLOCK_WORDS)
    some = targets.where("_source_size > 0").withColumn("_blocks", blocks).withColumn("_votes", F.col("_blocks") * F.col("_target") / size)
    quota = F.least(quota_until(F.col("_votes"), F.lit(1.0)), F.col("_blocks") * MAX_REPEATS)
    some = some.withColumn("_copies", F.floor(quota / F.col("_blocks"))).withColumn("_run", quota - F.col("_copies") * F.col("_blocks"))
    begin = F.pmod(F.xxhash64(F.lit(seed), "_source"), F.col("_blocks") - F.col("_run") + 1) * BLOCK_WORDS
    return some.withColumn("_begin", begin).withColumn("_end", F.least(F.col("_begin") + F.col("_run") * BLOCK_WORDS, size)).drop("_run")


def _take(with_text: bool, shards: int):
    """Take the words of one stretch of documents; its rows fit one task, being SHARD_WORDS words or one long text."""

    def cut(text: str, first: int, last: int) -> str:
        spans = [m.span() for m in _WORD.finditer(text)]
        return text[spans[first][0] : spans[last - 1][1]]

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by([("source", "ascending"), ("_order", "ascending"), ("doc_id", "ascending")])
        size = table.column("_size").to_numpy()
        source = pc.fill_null(table.column("source").combine_chunks().dictionary_encode().indices, -1).to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(np.concatenate([[True], source[1:] != source[:-1]]))
        before, begin, end, copies, blocks, votes = (table.column(c).to_numpy() for c in ("_before", "_begin", "_end", "_copies", "_blocks", "_votes"))
        total = np.cumsum(size) - size
        at = before + total - np.repeat(total[starts], np.diff(np.append(starts, len(size))))
        first, last = np.clip(begin - at, 0, size), np.clip(end - at, 0, size)
        if not with_text:
            table = table.select(["doc_id", "_size", "_source_size", "_target"])
            return table.append_column("_taken", pa.array(copies * size + last - first))

        def shard(row: np.ndarray, place: np.ndarray) -> pa.Array:
            """Shard of the source's block number ``place``, counted over all copies."""
            number = np.ceil((place + 0.5) * shards / votes[row]).astype(np.int64) - 1
            return pa.array(np.clip(number, 0, shards - 1))

        kept = table.select([c for c in table.column_names if c in ("doc_id", "source", "text", "_rest")])
        row = np.repeat(np.arange(len(size)), copies)
        copy = np.arange(len(row)) - np.repeat(np.cumsum(copies) - copies, copies)
        whole = kept.take(pa.array(row)).append_column("_shard", shard(row, copy * blocks[row] + at[row] // BLOCK_WORDS))
        part = np.flatnonzero(last > first)
        texts = kept.column("text").take(pa.array(part)).to_pylist()
        some = kept.take(pa.array(part)).set_column(
            kept.schema.get_field_index("text"), kept.schema.field("text"),
            pa.array([cut(t, a, b) for t, a, b in zip(texts, first[part], last[part])], kept.schema.field("text").type))
        place = copies[part] * blocks[part] + (at[part] + first[part] - begin[part]) // BLOCK_WORDS
        return pa.concat_tables([whole, some.append_column("_shard", shard(part, place))])

    return run


def mix_sources(docs: DataFrame, seed: int = 7, with_text: bool = False, shard_column: str | None = None) -> DataFrame:
    """Decide how many words the mix takes from every document.

    ``docs`` needs ``doc_id``, ``source`` and ``text``. Size is the number of words; a
    null text has none. Returns ``doc_id``, ``size``, ``source_size``, ``target`` and
    ``taken`` (repeats counted) per row, or with ``with_text`` the mix itself: the
    columns of ``docs``, one row per copy, where the ends of a run hold part of a text,
    and if ``shard_column`` is given, the number of the shard a row belongs to.
    Documents without words take no part and are never in the mix; repeated rows count
    as documents of their own. Equal seeds give equal results.
    """
    folder = run_folder(docs.sparkSession, "mixing")
    needed = [F.col("doc_id"), F.col("source"), F.col("text")]
    others = [c for c in docs.columns if c not in ("doc_id", "source", "text")]
    # Other columns travel inside one, so that their names don't meet those used here.
    rows = docs.select(*needed, *([F.struct(*[F.col(f"`{c}`") for c in others]).alias("_rest")] if others and with_text else []))
    order = F.xxhash64(F.lit(seed), "doc_id", "text")

    def sized(part: DataFrame) -> DataFrame:
        ordered = part.withColumn("_order", order)
        return ordered.mapInArrow(_with_sizes, StructType(list(ordered.schema.fields)).add("_size", "long"))

    sizes = saved(sized(docs.select(*needed)).select("source", "_size", "_order"), folder, "sizes")
    targets = saved(source_targets(sizes.select("source", F.col("_size").alias("size"))), folder, "targets").toDF("_source", "_source_size", "_target")
    shards = -(-(targets.agg(F.sum("_source_size")).first()[0] or 0) // SHARD_WORDS) or 1
    stretch = F.pmod(F.xxhash64(F.lit(seed + 1), "_order"), F.lit(shards))
    parts = sizes.where("_size > 0").groupBy(F.col("source").alias("_of"), stretch.alias("_in")).agg(F.sum("_size").alias("_words"))
    earlier = F.sum("_words").over(Window.partitionBy("_of").orderBy("_in")) - F.col("_words")
    places = parts.select("_of", "_in", earlier.alias("_before"))
    every = sized(rows) if with_text else sized(rows).drop("text")
    dealt = every.where("_size > 0").join(_with_runs(targets, seed), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    dealt = dealt.withColumn("_stretch", stretch).join(
        places, F.col("source").eqNullSafe(F.col("_of")) & (F.col("_stretch") == F.col("_in"))).drop("_of", "_in")
    if with_text:
        mixed = dealt.groupBy("_stretch").applyInArrow(_take(True, shards), StructType(list(rows.schema.fields)).add("_shard", "long"))
        columns = [F.col("_rest")[c].alias(c) if c in others else F.col(c) for c in docs.columns]
        return mixed.select(*columns, *([F.col("_shard").alias(shard_column)] if shard_column else []))
    schema = StructType([docs.schema["doc_id"]]).add("_size", "long").add("_source_size", "long").add("_target", "double").add("_taken", "long")
    mixed = dealt.groupBy("_stretch").applyInArrow(_take(False, shards), schema)
    empty = every.where("_size = 0").join(targets, F.col("source").eqNullSafe(F.col("_source"))).withColumn("_taken", F.lit(0).cast("long"))
    return mixed.unionByName(empty.select(*schema.names)).select(
        "doc_id", *[F.col(f"_{c}").alias(c) for c in ("size", "source_size", "target", "taken")])


def mixed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Words that the mix takes from each document."""
    return mix_sources(read_table(spark, base, "documents"))
