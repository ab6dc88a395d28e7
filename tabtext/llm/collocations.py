"""Find phrases whose words occur together far more often than by chance.

Texts are parsed into a dictionary of distinct chunks with their frequencies.
Chunks end where the next few words have a certain hash, so repeated passages are
cut alike wherever they stand, and are then counted once with a weight. Chunks
overlap by one word less than the longest phrase: every phrase lies whole in a
chunk, and it counts in the one in which it starts before the overlap.

Phrases are counted by 64-bit hashes, pairs of words before longer phrases, which
can only be frequent if all pairs in them are. A frequent phrase is then spelled out
from one chunk that holds it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabtext.llm.membership import bit_map, may_hold
from tabtext.llm.storage import run_folder, saved
from tabtext.llm.words import Words, from_lists, per_word, rolling_hash, slices
from tabtext.sources.tables import read_table

LONGEST = 5
LEAST_COUNT = 100
TOP = 2000

#: A longer phrase replaces one inside it that occurs alone in less than this share of cases, in percent.
INSIDE_PERCENT = 100

#: One in so many places ends a chunk.
PERIOD = 64

#: Chunks counted at a time inside a task, and the bytes of text parsed or counted at a time.
#: Every word starts several phrases, so these bound the memory of a task.
SLICE_CHUNKS = 10_000
SLICE_TEXT = 2 << 20

#: Parts in which a language's phrases are ranked first, so that no task ranks them all.
RANK_PARTS = 64

_BREAKS = b".,;:!?\n\x0b\x0c\r"
_IS_BREAK = np.zeros(256, bool)
_IS_BREAK[list(_BREAKS)] = True
# Lower-case letters A to Z, and a space for everything that ends a word.
_PLAIN = np.frombuffer(bytes(range(256)).lower().translate(bytes.maketrans(_BREAKS + b"\t", b" " * (len(_BREAKS) + 1))), np.uint8)


# Stands between words that a punctuation mark or line end keeps apart.
_BREAK = "\n"


def split_pieces(texts: pa.Array) -> Words:
    """Lower-cased words, with a break between two pieces of a text, which end at
    punctuation marks and line ends. Null counts as empty."""
    texts = pc.fill_null(texts, "")
    ends = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, texts.offset * 4)
    raw = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
    plain, ends = _PLAIN[raw], ends - ends[0]
    words = from_lists(pc.ascii_split_whitespace(pa.StringArray.from_buffers(len(texts), pa.py_buffer(ends), pa.py_buffer(plain))))
    solid = plain != ord(" ")
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    heads = ends[:-1][np.diff(ends) > 0]
    begins[heads] = solid[heads]  # a text may follow the last word of another without a space
    piece = np.cumsum(_IS_BREAK[raw])[begins]
    new = piece[1:] != piece[:-1]
    new[words.starts[1:-1][(words.starts[1:-1] > 0) & (words.starts[1:-1] < len(piece))] - 1] = False  # texts are apart anyway
    at = np.flatnonzero(new) + 1
    codes = np.insert(words.codes, at, len(words.distinct))
    return Words(codes, words.starts + np.searchsorted(at, words.starts), pa.concat_arrays([words.distinct, pa.array([_BREAK])]))


def chunk_bounds(hashes: np.ndarray, starts: np.ndarray, overlap: int, period: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, end, and number of words before the overlap of every chunk.
    ``starts`` are the places where texts start, and the end of the last."""
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    new = np.ones(len(text), bool)
    new[1:] = text[1:] != text[:-1]
    cut = np.zeros(len(text), bool)
    windows = rolling_hash(hashes, overlap)
    if len(windows):
        cut[: len(windows)] = (windows % np.uint64(period) == 0) & (text[: len(windows)] == text[overlap - 1 :])
    first = np.flatnonzero(new | cut)
    after = np.append(first[1:], len(text))
    runs_on = np.append(~new[first[1:]], False)
    return first, after + overlap * runs_on, after - first


def _word_hash(word: str) -> int:
    return xxhash.xxh64_intdigest(word)


def _parsed(overlap: int, period: int):
    """Chunks of all texts as strings."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo: dict = {}
        for part in slices(batches, "text", SLICE_TEXT):
            words = split_pieces(part.column("text"))
            if not len(words.codes):
                continue
            hashes = np.array(per_word(words, memo, _word_hash), np.uint64)[words.codes]
            first, end, starts = chunk_bounds(hashes, words.starts, overlap, period)
            cuts = np.concatenate([[0], np.cumsum(end - first)])
            at = np.repeat(first - cuts[:-1], end - first) + np.arange(cuts[-1])
            lists = pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), words.distinct.take(pa.array(words.codes[at])))
            owner = np.searchsorted(words.starts, first, "right") - 1
            solid = np.add.reduceat(words.codes != len(words.distinct) - 1, first, dtype=np.int64)
            yield pa.RecordBatch.from_arrays([part.column("lang").take(pa.array(owner)), pc.binary_join(lists, " "), pa.array(starts), pa.array(solid)],
                                             names=["lang", "chunk", "starts", "words"])

    return run


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    for part in slices(batches, "chunk", SLICE_TEXT):
        for at in range(0, part.num_rows, SLICE_CHUNKS):
            yield pa.Table.from_batches([part.slice(at, SLICE_CHUNKS)])


class _Places:
    """The words of some chunks, and where phrases start in them."""

    def __init__(self, part: pa.Table, memo: dict):
        self.words = from_lists(pc.split_pattern(part.column("chunk").combine_chunks(), " "))
        self.langs = part.column("lang").combine_chunks().dictionary_encode()
        self.starts, self.weight = part.column("starts").to_numpy(), part.column("n").to_numpy()
        self.hashes = np.array(per_word(self.words, memo, _word_hash), np.uint64)[self.words.codes]
        known = np.array([_word_hash(x) for x in self.langs.dictionary.to_pylist()], np.uint64)
        self.lang = self.langs.indices.to_numpy(zero_copy_only=False)
        self.salt = known[self.lang]
        self.apart = np.concatenate([[0], np.cumsum(self.words.codes == pc.index(self.words.distinct, _BREAK).as_py())])

    def starting(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """First words and chunks of all phrases that count in these chunks."""
        fit = np.minimum(self.starts, np.maximum(np.diff(self.words.starts) - length + 1, 0))
        chunk = np.repeat(np.arange(len(fit)), fit)
        at = np.repeat(self.words.starts[:-1] - np.cumsum(fit) + fit, fit) + np.arange(len(chunk))
        whole = self.apart[at + length] == self.apart[at]
        return at[whole], chunk[whole]

    def paired(self, pairs: np.ndarray, at: np.ndarray, chunk: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Those phrases in which all pairs of neighbouring words may be frequent."""
        two = rolling_hash(self.hashes, 2)
        for k in range(length - 1):
            keep = may_hold(pairs, two[at + k] ^ self.salt[chunk])
            at, chunk = at[keep], chunk[keep]
        return at, chunk

    def phrase_hashes(self, at: np.ndarray, chunk: np.ndarray, length: int) -> np.ndarray:
        return rolling_hash(self.hashes, length)[at] ^ self.salt[chunk] if len(at) else np.zeros(0, np.uint64)


def _hashed(lengths: range, pairs: np.ndarray | None):
    """Hashes of the phrases in each slice of the dictionary, weighted by the frequency
    of their chunks, each with the id of one chunk that holds it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo: dict = {}
        for part in _gathered(batches):
            places, ids = _Places(part, memo), part.column("id").to_numpy()
            for length in lengths:
                at, chunk = places.starting(length)
                if pairs is not None:
                    at, chunk = places.paired(pairs, at, chunk, length)
                if not len(at):
                    continue
                coded = pa.array(places.phrase_hashes(at, chunk, length).view(np.int64)).dictionary_encode()
                group = coded.indices.to_numpy(zero_copy_only=False)
                count = np.bincount(group, places.weight[chunk]).astype(np.int64)
                holder = np.empty(len(count), np.int64)
                holder[group] = ids[chunk]
                yield pa.RecordBatch.from_arrays([coded.dictionary, pa.array(count), pa.array(holder)], names=["hash", "n", "holder"])

    return run


def _spelled(longest: int):
    """Words of the phrases whose hashes are listed with the chunks that hold them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo: dict = {}
        for part in _gathered(batches):
            places = _Places(part, memo)
            lists = part.column("held").combine_chunks()
            flat = lists.flatten()
            wanted, count = (pc.struct_field(flat, c).to_numpy(zero_copy_only=False) for c in ("hash", "n"))
            owner = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
            order = np.argsort(wanted)
            wanted, count, owner = wanted[order], count[order], owner[order]
            for length in range(1, longest + 1):
                at, chunk = places.starting(length)
                hashes = places.phrase_hashes(at, chunk, length).view(np.int64)
                spot = np.minimum(np.searchsorted(wanted, hashes), len(wanted) - 1)
                found = (wanted[spot] == hashes) & (owner[spot] == chunk)
                spot, first = np.unique(spot[found], return_index=True)
                if not len(spot):
                    continue
                at = at[found][first]
                phrase = [places.words.distinct.take(pa.array(places.words.codes[at + k])) for k in range(length)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("lang").combine_chunks().take(pa.array(owner[spot])), pc.binary_join_element_wise(*phrase, " ") if length > 1 else phrase[0],
                     pa.array(np.full(len(at), length, np.int32)), pa.array(count[spot])], names=["lang", "phrase", "words", "n"])

    return run


def frequent_phrases(docs: DataFrame, longest: int = LONGEST, least_count: int = LEAST_COUNT) -> tuple[DataFrame, DataFrame]:
    """Phrases of one to ``longest`` words that occur at least ``least_count`` times in a language.

    Returns ``lang``, ``phrase`` (words joined by spaces), ``words`` and ``n``; and
    the number of all words of each language, ``lang`` and ``total``. ``docs`` needs
    ``lang`` (null: ``und``) and ``text`` (null: empty); other columns are ignored.
    Repeated rows count each.
    """
    folder = run_folder(docs.sparkSession, "collocations")
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    chunks = texts.mapInArrow(_parsed(longest - 1, PERIOD), "lang string, chunk string, starts long, words long")
    dictionary = saved(chunks.groupBy("lang", "chunk", "starts", "words").agg(F.count("*").alias("n")).withColumn("id", F.monotonically_increasing_id()), folder, "dictionary")
    totals = saved(dictionary.groupBy("lang").agg(F.sum(F.col("words") * F.col("n")).alias("total")), folder, "totals")

    def frequent(lengths: range, pairs: np.ndarray | None) -> DataFrame:
        counts = dictionary.mapInArrow(_hashed(lengths, pairs), "hash long, n long, holder long")
        return counts.groupBy("hash").agg(F.sum("n").alias("n"), F.min("holder").alias("holder")).where(F.col("n") >= least_count)

    short = saved(frequent(range(1, 3), None), folder, "short")
    every = short.unionByName(frequent(range(3, longest + 1), bit_map(short, "hash")))
    # Read back from storage, so their size is known when the join is planned.
    held = saved(every.groupBy(F.col("holder").alias("id")).agg(F.collect_list(F.struct("hash", "n")).alias("held")), folder, "held")
    spelled = dictionary.join(held, "id").select("lang", "chunk", "starts", "n", "held").mapInArrow(
        _spelled(longest), "lang string, phrase string, words int, n long")
    return saved(spelled, folder, "phrases"), totals


def _some_words(count: Column) -> Column:
    """The first ``count`` words of a phrase, or the last ones where it is negative."""
    return F.call_function("substring_index", F.col("phrase"), F.lit(" "), count)


def _weakest_cuts(phrases: DataFrame, totals: DataFrame) -> DataFrame:
    """Each phrase of several words with the cut in two that has the lowest score."""
    first, rest = _some_words(F.col("k")), _some_words(F.col("k") - F.col("words"))
    cuts = phrases.where("words > 1").withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.select("lang", "phrase", "words", F.col("n").alias("a"), "k", first.alias("first"), rest.alias("rest"))
    left = phrases.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l"))
    right = phrases.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r"))
    parts = cuts.join(left, ["lang", "first"]).join(right, ["lang", "rest"]).join(totals, "lang")
    score = F.expr("(cast(a as decimal(19)) * 1000 * cast(total as decimal(15))) div (cast(l as decimal(19)) * cast(r as decimal(18)))")
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r"))
    return parts.groupBy("lang", "phrase", "words", "a", F.col("total").alias("n")).agg(weakest.alias("cut")).select(
        "lang", "phrase", "words", "a", "cut.l", "cut.r", "n", "cut.score")


def mine_phrases(docs: DataFrame, longest: int = LONGEST, least_count: int = LEAST_COUNT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language by how much its parts attract each other.

    A phrase cut in two has the score ``1000 * a * n / (l * r)``, rounded down:
    its count ``a`` and the ``n`` words of the language against the counts of the
    two parts. The cut with the lowest score counts, the first of equals. Phrases
    that hardly occur outside a longer one are left out. Returns ``lang``,
    ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``; equal scores are
    ordered by ``a``, then by phrase. See :func:`frequent_phrases` for ``docs``.
    """
    phrases, totals = frequent_phrases(docs, longest, least_count)
    # A phrase inside a longer one also lies in one that is a single word longer and at least as frequent.
    inner = F.array(_some_words(F.col("words") - 1), _some_words(1 - F.col("words")))
    around = phrases.where("words > 2").select("lang", F.explode(inner).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    scored = _weakest_cuts(phrases, totals).join(around, ["lang", "phrase"], "left").where(
        F.coalesce(F.col("longer") * 100 < F.col("a") * INSIDE_PERCENT, F.lit(True)))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANK_PARTS))
    some = scored.withColumn("part", part).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("rank") <= top)
    ranked = some.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, base: str) -> DataFrame:
    """Collocations of up to five words in all documents, per language."""
    return mine_phrases(read_table(spark, base, "documents"))
