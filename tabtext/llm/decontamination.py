"""Find documents that hold benchmark items, also with other numbers and names.

Texts are reduced to templates: numbers, units of measure and names become
typed placeholders, all else stays a lower-cased word. Names of several words and
numbers written in several words count as one. A capitalised word that
opens a sentence may be a name or not, so it is read both ways. Windows of five
template words are matched by hash. Matches of one item along one alignment count only
if their placeholders can be filled consistently: equal values of the item must
stand opposite equal values of the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabtext.llm.membership import bit_map, may_hold
from tabtext.llm.storage import run_folder, saved, unused_name
from tabtext.llm.words import per_word, rolling_hash, slices, split_words
from tabtext.sources.tables import read_table

WINDOW = 5

#: Units of measure and currency that stand for a placeholder.
UNITS = frozenset("""mm cm m km inch inches foot feet yard yards mile miles mg g kg lb lbs pound pounds ounce ounces
    ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours day days week weeks month months
    year years dollar dollars cent cents euro euros usd eur degree degrees percent mph kmh""".split())

#: Words that numbers are written with.
NUMBER_WORDS = frozenset("""zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion""".split())

#: Words that open sentences and are never names.
OPENERS = frozenset("""a about above according across after again all along also although always among an and another any anyone
    are as at because before behind below besides between both but by can could did do does during each either even every everyone
    few finally find first for from give given had has have he hence her here hers his how however i if in instead into is it its
    just last later let many maybe meanwhile might more most much must my near neither never next no nobody none nor not nothing
    now of often on once one only or other our over perhaps please several shall she should since so some someone sometimes soon
    still such than that the their then there therefore these they this those though through thus to today together tomorrow
    under unless until upon us was we were what whatever when whenever where whether which while who whoever whom whose why
    with within without would yes yesterday yet you your""".split())

_NUMBER = re.compile(r"[+-]?[\d.,:/]*\d[\d.,:/]*%?")
_EDGES = re.compile(r"^[\W_]+|[\W_]+$")
_LITERAL, _NUM, _UNIT, _NAME, _NOTHING = range(5)
_ENDS, _OPENS, _CLOSES, _SPELLED = 8, 16, 32, 64
_PLACEHOLDERS = np.array([0, 0x51ED270B7F4A7C15, 0x2545F4914F6CDD1D, 0x6A09E667F3BCC909, 0], np.uint64)
_ROW = "key long, position long, window long, slots array<long>"


def _template(words: np.ndarray, slots: np.ndarray) -> int:
    """Hash of an item's template words and of which of its slots hold equal values."""
    _, first, which = np.unique(slots, return_index=True, return_inverse=True)
    return xxhash.xxh64_intdigest(np.stack([words, first[which].astype(np.uint64)]).tobytes())


def _classify(word: str) -> tuple[int, int]:
    """Hash of the word's core, and its kind with flags: whether it ends a sentence, may be a name
    where it opens one, has a sign after it that parts it from the next word, or spells a number."""
    core = _EDGES.sub("", word)
    ends = word.rstrip("\"')]»”’").endswith((".", "!", "?", ":"))
    low = core.lower()
    spelled = bool(core) and NUMBER_WORDS.issuperset(low.split("-"))
    if not core:
        kind = _NOTHING
    elif spelled or _NUMBER.fullmatch(core):
        kind = _NUM
    elif low in UNITS:
        kind = _UNIT
    else:
        kind = _NAME if core[0].isupper() else _LITERAL
    flags = ends * _ENDS | (kind == _NAME and low not in OPENERS) * _OPENS | (not word[-1].isalnum()) * _CLOSES | spelled * _SPELLED
    return xxhash.xxh64_intdigest(low) | 1, kind | flags


def _joined(value: np.ndarray, kind: np.ndarray, either: np.ndarray, spelled: np.ndarray, apart: np.ndarray) -> tuple[np.ndarray, ...]:
    """Make one word of every name and of every spelled number; ``apart`` flags words that
    don't belong to the one before. Returns the places of first words, and value, kind and ``either`` there."""
    named = kind == _NAME
    more = np.zeros(len(kind), bool)
    more[1:] = (named[1:] & (named[:-1] | either[:-1]) | spelled[1:] & spelled[:-1]) & ~apart[1:]
    first, later = np.flatnonzero(~more), np.flatnonzero(more)
    whole, of = value[first], np.searchsorted(first, later) - 1
    np.add.at(whole, of, value[later] * (2 * (later - first[of]) + 1).astype(np.uint64))
    opened = either[first] & np.append(more[1:], False)[first]  # a name follows, so the opening word is part of it
    return first, whole, np.where(opened, _NAME, kind[first]), either[first] & ~opened


def _readings(template: np.ndarray, either: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, list[int]]]:
    """Places and hashes of all windows, and the places in them that are read as
    names: first none, then every choice of words that may be ``either``."""
    hashes = rolling_hash(template, WINDOW)
    yield np.arange(len(hashes)), hashes, []
    openers = np.flatnonzero(either)
    for choice in range(1, 1 << WINDOW):
        named = [i for i in range(WINDOW) if choice >> i & 1]
        at = openers - named[0]
        at = at[(at >= 0) & (at < len(hashes))]
        for i in named[1:]:
            at = at[either[at + i]]
        if len(at):
            rows = template[at[:, None] + np.arange(WINDOW)]
            rows[:, named] = _PLACEHOLDERS[_NAME]
            yield at, rolling_hash(rows.ravel(), WINDOW)[::WINDOW], named


def _windows(lookup: np.ndarray | None):
    """Template windows of each text; with ``lookup``, only those that may be in it,
    and without it also the template of the whole text and what equal windows have in common."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo: dict = {}
        for part in slices(batches):
            words = split_words(part.column("text"))
            known = per_word(words, memo, _classify)
            value = np.array([x[0] for x in known], np.uint64)[words.codes]
            flags = np.array([x[1] for x in known], np.int8)[words.codes]
            kind, ends = flags & 7, flags & _ENDS > 0
            owner = np.repeat(np.arange(part.num_rows), np.diff(words.starts))
            opens = np.ones(len(kind), bool)  # the first word of a text or sentence has a capital anyway
            opens[1:] = ends[:-1] | (owner[1:] != owner[:-1])
            either = (flags & _OPENS > 0) & opens
            kind[(kind == _NAME) & opens] = _LITERAL
            apart = np.ones(len(kind), bool)
            apart[1:] = (flags[:-1] & _CLOSES > 0) | (owner[1:] != owner[:-1])
            full = kind != _NOTHING
            if full.sum() < WINDOW:
                continue
            first, value, kind, either = _joined(value[full], kind[full], either[full], flags[full] & _SPELLED > 0, apart[full])
            owner = owner[full][first]
            if len(kind) < WINDOW:
                continue
            template = np.where(kind == _LITERAL, value, _PLACEHOLDERS[kind])
            held = np.where(kind == _LITERAL, np.uint64(0), value)
            literal = np.concatenate([[0], np.cumsum(kind == _LITERAL)])
            found = []
            for at, hashes, named in _readings(template, either):
                keep = (owner[at] == owner[at + WINDOW - 1]) & (literal[at + WINDOW] - literal[at] > len(named))
                if lookup is not None:
                    keep &= may_hold(lookup, hashes)
                at = at[keep]
                slots = held[at[:, None] + np.arange(WINDOW)]
                slots[:, named] = value[at[:, None] + np.array(named, int)]
                found.append((at, hashes[keep], slots))
            at, hashes, slots = (np.concatenate(x) for x in zip(*found))
            cuts = pa.array(np.arange(len(at) + 1, dtype=np.int32) * WINDOW)
            first = np.searchsorted(owner, np.arange(part.num_rows + 1))
            columns = {"key": part.column("key").take(pa.array(owner[at])), "position": pa.array(at - first[owner[at]]),
                       "window": pa.array(hashes.view(np.int64)), "slots": pa.ListArray.from_arrays(cuts, pa.array(slots.ravel().view(np.int64)))}
            if lookup is None:
                filled = np.where(either, value, held)
                whole = np.array([_template(template[a:b], filled[a:b]) if b > a else 0 for a, b in zip(first, first[1:])], np.uint64)
                columns["template"] = pa.array(whole[owner[at]].view(np.int64))
                plain = np.concatenate([[0], np.cumsum((kind == _LITERAL) & ~either)])
                names = rolling_hash(np.where(either, _PLACEHOLDERS[_NAME], template), WINDOW)
                common = np.where(plain[WINDOW:] > plain[:-WINDOW], names, rolling_hash(template, WINDOW))
                columns["common"] = pa.array(common[at].view(np.int64))
            yield pa.RecordBatch.from_pydict(columns)

    return run


def _items(benchmark: DataFrame) -> DataFrame:
    """Distinct template windows of each item, in all readings: the first of equal ones. Items with
    equal texts are one. Of items with one template and the same slots equal, the one with the smallest id stands for all."""
    texts = benchmark.where("text is not null").groupBy(F.xxhash64("text").alias("key")).agg(
        F.min(F.col("item_id").cast("long")).alias("item_id"), F.first("text").alias("text"))
    windows = texts.select("key", "text").mapInArrow(_windows(None), _ROW + ", template long, common long")
    first = windows.groupBy("key", "template", "common").agg(F.min("position").alias("position"))
    template = first.groupBy("key", "template").agg(F.count("*").alias("of")).join(texts.select("key", "item_id"), "key")
    least = F.min(F.struct(F.col("item_id").isNull().alias("unnamed"), "item_id", "key", "of"))
    chosen = template.groupBy("template").agg(least.alias("one")).select("one.key", "one.item_id", "one.of")
    return windows.join(first.select("key", "position"), ["key", "position"]).join(chosen, "key").select(
        F.col("key").alias("item"), "item_id", "window", F.col("position").alias("item_position"), F.col("slots").alias("item_slots"), "of")


def contaminated_texts(docs: DataFrame, benchmark: DataFrame, share: float = 0.8) -> DataFrame:
    """Texts that hold at least ``share`` of the template windows of a benchmark item.

    Returns ``key`` (the ``xxhash64`` of the text), ``item_ids`` and ``overlap``,
    the largest share found. Items of one template with the same slots equal are
    reported as the one with the smallest id; ids may be null or shared by different items, and null ones
    aren't listed. Null texts and items without a full window of template words match nothing.
    """
    items = saved(_items(benchmark), run_folder(docs.sparkSession, "decontamination"), "items")
    texts = docs.where("text is not null").select(F.xxhash64("text").alias("key"), "text")
    found = texts.mapInArrow(_windows(bit_map(items, "window")), _ROW).join(items, "window").dropDuplicates(
        ["key", "position", "item", "item_position", "window"])
    pairs = F.array_distinct(F.flatten(F.collect_list(F.arrays_zip("item_slots", "slots"))))
    runs = found.groupBy("key", "item", "item_id", "of", (F.col("position") - F.col("item_position")).alias("shift")).agg(
        F.collect_set("item_position").alias("positions"), pairs.alias("pairs"))
    steady = runs.where(F.size(F.array_distinct(F.col("pairs.item_slots"))) == F.size("pairs"))
    whole = steady.groupBy("key", "item", "item_id", "of").agg(
        (F.size(F.array_distinct(F.flatten(F.collect_list("positions")))) / F.col("of")).alias("overlap"))
    return whole.where(F.col("overlap") >= share).groupBy("key").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"), F.max("overlap").alias("overlap"))


def contaminated_documents(spark: SparkSession, base: str) -> DataFrame:
    """Documents that hold benchmark items: ``doc_id``, ``item_ids``, ``overlap``."""
    docs = read_table(spark, base, "documents")
    found = contaminated_texts(docs, read_table(spark, base, "benchmark"))
    return docs.select("doc_id", F.xxhash64("text").alias("key")).join(found, "key").select("doc_id", "item_ids", "overlap")


def without_benchmark(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The documents that hold no benchmark item, all columns unchanged."""
    key = unused_name(docs, "text_key")
    found = contaminated_texts(docs, read_table(spark, base, "benchmark")).select(F.col("key").alias(key))
    return docs.join(found, F.xxhash64("text") == F.col(key), "left_anti")
