"""Token ids of a corpus in entropy-coded files that many tasks can decode.

Ids are coded with a static range asymmetric numeral system (rANS). One table
of id frequencies, counted over the whole corpus, serves all blocks. A block
holds whole documents and is coded on its own: ``LANES`` coder states run side
by side, state ``i`` taking the ids ``i``, ``i + LANES``, and so on. Along the
way a block keeps checkpoints of all states, from which decoding can start, and
a checksum of the ids between two checkpoints.

A file is a run of blocks; a block is ``header | checkpoints | words``. The
manifest lists every block with its place and the documents it holds.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabtext.llm.storage import create_file, open_file, run_folder, saved
from tabtext.llm.words import slices
from tabtext.sources.tables import read_table

LANES = 2048

#: Steps of all lanes between two checkpoints.
STRIDE = 256

#: A block is closed once it holds this many ids.
BLOCK_IDS = 1 << 20

#: Frequencies of a table add up to 2 ** SCALE.
SCALE = 18

#: Distinct words that a worker remembers before it starts afresh.
KNOWN_WORDS = 1_200_000

#: Id appended to every document.
END_ID = 2

# White space as the vocabulary's split pattern has it.
_WHITE = "\t\n\x0b\x0c\r \x85\xa0  -     　"

# A word of letters and the signs that end it; an apostrophe may belong to either.
_LETTERS_SIGNS = re.compile(r"( ?([^\W\d_]+))([^\w\s']*)")

# Byte-level vocabularies spell printable bytes as themselves and the others as the letters from 256 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_LETTERS = {b: 256 + k for k, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}
_SPACE_LETTER = chr(_BYTE_LETTERS[ord(" ")])


class Tokenizer:
    """Encodes texts with a byte-level BPE vocabulary, each distinct word once.

    The vocabulary splits a text before every single space that stands between
    other characters, so the parts can be encoded apart. Texts with longer runs
    of white space around a space, or with a special token written out, are encoded whole.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the tasks of an executor already share its cores
        from tokenizers import Tokenizer as Loaded

        self.library = Loaded.from_file(path)
        added = sorted(self.library.get_added_tokens_decoder().items())
        self.special = [token.content for _, token in added]
        self.mark_id, self.mark = added[0][0], self.special[0]
        self.memo: dict[str, bytes] = {}

    def whole(self, text: str) -> bytes:
        return np.array(self.library.encode(text, add_special_tokens=False).ids, np.uint16).tobytes()

    def _part(self, part: str) -> bytes:
        """Ids of a part that the split pattern leaves whole."""
        known = self.memo.get(part)
        if known is None:
            if part.isascii() and part.isprintable():  # of these, only the space is spelled otherwise
                spelled = part.replace(" ", _SPACE_LETTER)
            else:
                spelled = part.encode("utf-8", "surrogatepass").decode("latin-1").translate(_BYTE_LETTERS)
            known = self.memo[part] = array("H", [x.id for x in self.library.model.tokenize(spelled)]).tobytes()
        return known

    def _learn(self, words: list[str]) -> None:
        """Encode new words: letters and the signs after them apart, others in one
        go with the special token between them."""
        if len(self.memo) > KNOWN_WORDS:
            self.memo.clear()
        new = []
        for w in words:
            if w in self.memo:
                continue
            if w.removeprefix(" ").isalpha():
                self._part(w)
                continue
            plain = _LETTERS_SIGNS.fullmatch(w)
            if plain and plain[2].isalpha():
                ids = self._part(plain[1])
                self.memo[w] = ids + self._part(plain[3]) if plain[3] else ids
            else:
                new.append(w)
        if "" in new:
            self.memo[""] = b""
            new.remove("")
        for k in range(0, len(new), 4096):
            some = new[k : k + 4096]
            ids = np.array(self.library.encode(self.mark.join(some), add_special_tokens=False).ids, np.int64)
            cuts = [-1, *np.flatnonzero(ids == self.mark_id).tolist(), len(ids)]
            coded = ids.astype(np.uint16).tobytes()
            self.memo.update((w, coded[2 * a + 2 : 2 * b]) for w, a, b in zip(some, cuts, cuts[1:]))

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Ids of each text; null counts as empty."""
        texts = pc.fill_null(texts, "")
        odd = pc.match_substring_regex(texts, f" [{_WHITE}]| $")
        for token in self.special:
            odd = pc.or_(odd, pc.match_substring(texts, token))
        odd = odd.to_numpy(zero_copy_only=False)
        # Words after the first keep the space before them.
        lists = pc.split_pattern(pc.if_else(pa.array(odd), "", texts), " ")
        sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
        starts = np.concatenate([[0], np.cumsum(sizes)])
        coded = lists.flatten().dictionary_encode()
        codes = coded.indices.to_numpy(zero_copy_only=False).copy()
        words = coded.dictionary.to_pylist()
        heads, where = np.unique(codes[starts[:-1]], return_inverse=True)
        first = [words[k] for k in heads]
        codes[starts[:-1]] = len(words) + where
        spaced = [" " + w for w in words]
        self._learn(spaced + first)
        parts = pa.array([self.memo[w] for w in spaced + first], pa.binary()).take(pa.array(codes))
        ends = np.frombuffer(parts.buffers()[1], np.int32, len(parts) + 1)
        flat = np.frombuffer(parts.buffers()[2], np.uint16) if ends[-1] else np.zeros(0, np.uint16)
        bounds = ends[starts] // 2
        return [np.frombuffer(self.whole(texts[i].as_py()), np.uint16) if odd[i] else flat[bounds[i] : bounds[i + 1]] for i in range(len(texts))]


@lru_cache(maxsize=1)
def load_tokenizer(path: str) -> Tokenizer:
    """A worker process loads a vocabulary once and keeps the words it has learned for its later tasks."""
    return Tokenizer(path)


class Table(NamedTuple):
    """Frequency and first slot of each id; ``ids`` gives the id of each of the 2 ** SCALE slots."""

    frequency: np.ndarray
    first: np.ndarray
    ids: np.ndarray


def frequency_table(counts: np.ndarray) -> Table:
    """Scale counts to add up to 2 ** SCALE, with at least one slot for every id that occurs."""
    total, slots = max(int(counts.sum()), 1), 1 << SCALE
    share = np.where(counts > 0, np.maximum(np.floor(counts * (slots / total)), 1), 0).astype(np.int64)
    over = int(share.sum()) - slots
    for k in np.argsort(-share, kind="stable"):  # the most frequent ids give or take what rounding left
        if not over or not share[k]:
            break
        change = min(over, share[k] // 2) if over > 0 else over
        share[k] -= change
        over -= change
    first = np.concatenate([[0], np.cumsum(share)])[:-1]
    return Table(share.astype(np.uint64), first.astype(np.uint64), np.repeat(np.arange(len(share)), share).astype(np.uint16))


_LOW = np.uint64(1 << 32)
_32, _SHIFT = np.uint64(32), np.uint64(SCALE)


def encode_block(ids: np.ndarray, table: Table) -> bytes:
    """Code one block. Steps run backwards, so that decoding runs forwards."""
    steps = -(-len(ids) // LANES)
    state, words, marks = np.full(LANES, _LOW), [], []
    written = 0
    for step in range(steps - 1, -1, -1):
        now = ids[step * LANES : (step + 1) * LANES]
        f, x = table.frequency[now], state[: len(now)]
        full = x >> np.uint64(64 - SCALE) >= f
        out = x[full]
        words.append((out & np.uint64(0xFFFFFFFF)).astype(np.uint32))
        written += len(out)
        x[full] = out >> _32
        high = x // f
        state[: len(now)] = (high << _SHIFT) + (x - high * f) + table.first[now]
        if step % STRIDE == 0:
            part = np.ascontiguousarray(ids[step * LANES : (step + STRIDE) * LANES], np.uint32)
            marks.append((written, zlib.crc32(part.tobytes()), state.copy()))
    stream = np.concatenate(words[::-1]) if words else np.zeros(0, np.uint32)
    marks.reverse()
    head = np.array([len(ids), len(marks), len(stream)], np.uint64).tobytes()
    places = np.array([[len(stream) - w, crc] for w, crc, _ in marks], np.uint64).tobytes()
    return head + places + b"".join(x.tobytes() for *_, x in marks) + stream.tobytes()


def decode_block(data: bytes, table: Table, mark: int | None = None) -> np.ndarray:
    """Ids of a block, or only those between checkpoint ``mark`` and the next.
    Raises ValueError where the ids don't match their checksum."""
    n, marks, _ = np.frombuffer(data, np.uint64, 3).astype(np.int64).tolist()
    places = np.frombuffer(data, np.uint64, 2 * marks, 24).reshape(-1, 2)
    states = np.frombuffer(data, np.uint64, LANES * marks, 24 + 16 * marks).reshape(-1, LANES)
    stream = np.frombuffer(data, np.uint32, offset=24 + 16 * marks + 8 * LANES * marks).astype(np.uint64)
    out = []
    for k in range(marks) if mark is None else [mark]:
        at, state = int(places[k, 0]), states[k].copy()
        ids = np.empty(min(n - k * STRIDE * LANES, STRIDE * LANES), np.uint32)
        for a in range(0, len(ids), LANES):
            x = state[: len(ids) - a]
            slot = x & np.uint64((1 << SCALE) - 1)
            now = table.ids[slot]
            ids[a : a + LANES] = now
            x = table.frequency[now] * (x >> _SHIFT) + slot - table.first[now]
            low = np.flatnonzero(x < _LOW)
            x[low] = (x[low] << _32) | stream[at : at + len(low)]
            at += len(low)
            state[: len(x)] = x
        if zlib.crc32(ids.tobytes()) != places[k, 1]:
            raise ValueError(f"wrong checksum after checkpoint {k}")
        out.append(ids)
    return np.concatenate(out) if out else np.zeros(0, np.uint32)


def _encoded(tokenizer: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = load_tokenizer(tokenizer)
        for part in slices(batches):
            ids = coder.encode(part.column("text"))
            end = np.array([END_ID], np.uint16).tobytes()
            yield pa.RecordBatch.from_arrays([part.column("place"), part.column("doc_id"), pa.array([x.tobytes() + end for x in ids], pa.binary())],
                                             names=["place", "doc_id", "ids"])

    return run


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << 16, np.int64)
    for batch in batches:
        flat = b"".join(batch.column("ids").to_pylist())
        counts += np.bincount(np.frombuffer(flat, np.uint16), minlength=1 << 16)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["id", "n"])


_MANIFEST = pa.schema([("place", pa.int64()), ("file", pa.string()), ("at", pa.int64()), ("size", pa.int64()), ("ids", pa.int64()),
                       ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64()))])


def _written(folder: str, table: Table):
    """Write blocks; every unbroken run of documents goes to a file of its own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        attempt = TaskContext.get().taskAttemptId()
        stream, address, at, last = None, "", 0, None
        docs: list = []
        texts: list[bytes] = []

        def block(place: int) -> pa.RecordBatch:
            nonlocal at
            ids = np.frombuffer(b"".join(texts), np.uint16)
            data = encode_block(ids, table)
            stream.write(data)
            row = {"place": place - len(docs) + 1, "file": address, "at": at, "size": len(data), "ids": len(ids),
                   "doc_ids": docs, "lengths": [len(x) // 2 for x in texts]}
            at += len(data)
            out = pa.RecordBatch.from_pylist([row], _MANIFEST)
            docs.clear()
            texts.clear()
            return out

        held = 0
        for batch in batches:
            for place, doc, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if place - 1 != last:
                    if docs:
                        yield block(last)
                    if stream:
                        stream.close()
                    stream, address = create_file(folder, f"ids-{place:019d}-{attempt}.rans")
                    at = held = 0
                docs.append(doc)
                texts.append(ids)
                held, last = held + len(ids) // 2, place
                if held >= BLOCK_IDS:
                    yield block(last)
                    held = 0
        if docs:
            yield block(last)
        if stream:
            stream.close()

    return run


def write_archive(docs: DataFrame, tokenizer: str, folder: str) -> tuple[DataFrame, Table]:
    """Encode every text and write the ids to files in ``folder``.

    Documents stand in ascending order of doc_id (null first, equal ids in any
    order), within a file and over the files by name. ``tokenizer`` is the path
    of a byte-level BPE vocabulary of at most 65,536 ids. Returns the manifest,
    a row per block, and the frequency table that reading needs.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    order = ["doc_id", F.xxhash64("text")]  # texts of one doc_id may go to several tasks
    ordered = rows.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    placed = ordered.select(F.monotonically_increasing_id().alias("place"), "doc_id", "text")
    coded = saved(placed.mapInArrow(_encoded(tokenizer), "place long, doc_id long, ids binary"), folder, "ids")
    counts = np.zeros(1 << 16, np.int64)
    for i, n in coded.select("ids").mapInArrow(_counted, "id long, n long").groupBy("id").agg(F.sum("n")).collect():
        counts[i] = n  # as many rows as the vocabulary has ids
    table = frequency_table(counts)
    schema = "place long, file string, at long, size long, ids long, doc_ids array<long>, lengths array<long>"
    return saved(coded.mapInArrow(_written(f"{folder}/archive", table), schema), folder, "manifest"), table


def read_archive(manifest: DataFrame, table: Table) -> DataFrame:
    """Decode all blocks in parallel: ``doc_id``, ``start`` (ids of all documents
    before it), ``n_tokens`` and ``ids_crc32`` of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with open_file(row["file"]) as source:
                    source.seek(row["at"])
                    ids = decode_block(source.read(row["size"]), table)
                ends = np.cumsum(row["lengths"])
                begins = ends - row["lengths"]
                raw = memoryview(ids.astype("<u4").tobytes())
                crcs = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(begins.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + begins), pa.array(row["lengths"], pa.int64()), pa.array(crcs, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"])

    # Two steps keep the running sum from going through one task: partitions first, then the blocks in each.
    manifest = manifest.withColumn("part", F.shiftright("place", 33))
    parts = manifest.groupBy("part").agg(F.sum("ids").alias("all")).select(
        "part", F.coalesce(F.sum("all").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    earlier = F.sum("ids").over(Window.partitionBy("part").orderBy("place")) - F.col("ids")
    blocks = manifest.withColumn("earlier", earlier).join(parts, "part").withColumn("start", F.col("before") + F.col("earlier"))
    dealt = blocks.select("file", "at", "size", "start", "doc_ids", "lengths").repartition(
        int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions")), "file", "at")
    return dealt.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def archive_round_trip(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Write an archive of ``docs`` to shared storage and read it back."""
    return read_archive(*write_archive(docs, tokenizer, run_folder(docs.sparkSession, "tokens")))


def archived_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Token ids of all documents, written with the vocabulary in TOKENIZER_DIR and read back."""
    return archive_round_trip(read_table(spark, base, "documents"), f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
