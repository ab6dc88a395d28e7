"""Pack documents into token sequences of one length for training.

Every task packs the documents it reads, so nothing is shuffled. Pieces go to the
open sequence they fill best. A task keeps a fixed number of sequences open and
finds the best one in a set of bits, in which bit ``f`` stands for sequences with
``f`` places free. When one more has to be opened, the fullest closes.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tabtext.llm.token_archive import load_tokenizer
from tabtext.llm.words import slices
from tabtext.sources.tables import read_table

SEQUENCE_IDS = 2048

#: Sequences a task keeps open. They hold at most 4 MB.
OPEN_SEQUENCES = 1024

#: Pieces come longest first within runs of this many, so that short ones fill what long ones leave.
RUN_PIECES = 1024

#: Id appended to every document.
END_ID = 0

#: Finished sequences handed on at a time.
BATCH_SEQUENCES = 1024

_PIECES = pa.struct([(c, pa.int64()) for c in ("doc_id", "piece", "start", "length", "offset")])
_SCHEMA = "sequence_id long, ids binary, pieces array<struct<doc_id: long, piece: long, start: long, length: long, offset: long>>"


class OpenBins:
    """A fixed number of open bins of equal size, found by the space they have left."""

    def __init__(self, size: int, most: int):
        self.size, self.most, self.count = size, most, 0
        self.spaces = 0
        self.bins: list[list[list]] = [[] for _ in range(size)]

    def _take(self, least: int) -> tuple[int, list] | None:
        """Remove the fullest bin with at least ``least`` places free."""
        fit = self.spaces >> least
        if not fit:
            return None
        free = least + (fit & -fit).bit_length() - 1
        held = self.bins[free].pop()
        if not self.bins[free]:
            self.spaces ^= 1 << free
        self.count -= 1
        return free, held

    def add(self, length: int, item: object) -> list | None:
        """Put an item into the fullest bin that has room for it; returns the bin that this closes, if any."""
        if length == self.size:
            return [item]
        closed = None
        free, held = self._take(length) or (self.size, [])
        if not held and self.count == self.most:
            closed = self._take(0)[1]
        held.append(item)
        if free == length:
            return held
        self.bins[free - length].append(held)
        self.spaces |= 1 << free - length
        self.count += 1
        return closed

    def rest(self) -> Iterator[list]:
        """Close all bins."""
        while found := self._take(0):
            yield found[1]


def cut_pieces(ids: int, size: int) -> list[tuple[int, int]]:
    """Start and length of a document's pieces: all of ``size`` ids but for a shorter first one."""
    first = ids % size or min(ids, size)
    return [(0, first), *((at, size) for at in range(first, ids, size))]


def _batch(first_id: int, sequences: list[list]) -> pa.RecordBatch:
    rows = []
    for held in sequences:
        offset = 0
        for doc, piece, start, ids in held:
            rows.append((doc, piece, start, len(ids) // 2, offset))
            offset += len(ids) // 2
    cuts = np.concatenate([[0], np.cumsum([len(held) for held in sequences])]).astype(np.int32)
    pieces = pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], fields=list(_PIECES))
    return pa.RecordBatch.from_arrays(
        [pa.array(range(first_id, first_id + len(sequences)), pa.int64()), pa.array([b"".join(x[3] for x in held) for held in sequences], pa.binary()),
         pa.ListArray.from_arrays(pa.array(cuts), pieces)], names=["sequence_id", "ids", "pieces"])


def _packed(tokenizer: str, size: int, most: int, end_id: int):
    end = np.array([end_id], np.uint16).tobytes()

    def pieces(part: pa.RecordBatch, coder) -> Iterator[tuple]:
        for doc, ids in zip(part.column("doc_id").to_pylist(), coder.encode(part.column("text"))):
            raw = ids.tobytes() + end
            for k, (start, length) in enumerate(cut_pieces(len(raw) // 2, size)):
                yield doc, k, start, raw[2 * start : 2 * (start + length)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, bins = load_tokenizer(tokenizer), OpenBins(size, most)
        number, done = TaskContext.get().partitionId() << 33, []
        for part in slices(batches):
            found = list(pieces(part, coder))
            for at in range(0, len(found), RUN_PIECES):
                for item in sorted(found[at : at + RUN_PIECES], key=lambda x: -len(x[3])):
                    closed = bins.add(len(item[3]) // 2, item)
                    if closed:
                        done.append(closed)
                        if len(done) == BATCH_SEQUENCES:
                            yield _batch(number, done)
                            number, done = number + len(done), []
        for closed in chain(bins.rest(), [None]):
            if closed:
                done.append(closed)
            if done and (closed is None or len(done) == BATCH_SEQUENCES):
                yield _batch(number, done)
                number, done = number + len(done), []

    return run


def pack_documents(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_IDS, open_sequences: int = OPEN_SEQUENCES,
                   end_id: int = END_ID) -> DataFrame:
    """Sequences of at most ``size`` token ids that hold all documents.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. ``tokenizer``
    is the path of a byte-level BPE vocabulary of at most 65,536 ids. Each document
    ends with ``end_id``; a null text counts as empty and holds that id alone. Only
    documents longer than a sequence are cut; all their pieces but the first fill one.

    Returns ``sequence_id``, ``ids`` (little-endian unsigned 16-bit integers) and
    ``pieces``: for each piece of a document, in the order in which they stand, its
    ``doc_id``, number, ``start`` (ids of the document before it), ``length`` and
    ``offset`` in the sequence. Repeated rows and null ids are packed like others.
    """
    return docs.select(docs.doc_id.cast("long").alias("doc_id"), "text").mapInArrow(_packed(tokenizer, size, open_sequences, end_id), _SCHEMA)


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    for batch in batches:
        rows = []
        for number, ids, pieces in zip(*(c.to_pylist() for c in batch.columns)):
            raw = memoryview(np.frombuffer(ids, "<u2").astype("<u4").tobytes())
            rows += [(x["doc_id"], x["piece"], x["start"], x["length"], zlib.crc32(raw[4 * x["offset"] : 4 * (x["offset"] + x["length"])]), number, x["offset"])
                     for x in pieces]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int32() if n == "piece" else pa.int64()) for n, c in zip(names, zip(*rows))], names=names)


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Place and checksum of every piece of all documents, packed with the vocabulary in TOKENIZER_DIR."""
    sequences = pack_documents(read_table(spark, base, "documents"), f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    return sequences.mapInArrow(_checksums, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
