"""Count the pieces that a unigram tokenizer makes of each text, without making them.

An Aho-Corasick automaton lists all vocabulary pieces that end at each
character. Dynamic programming keeps the best score of every position and the
number of pieces on the way there. As in the tokenizer, the earliest start wins
among equal scores, characters without a piece cost ten less than the lowest
score, and with byte pieces such characters count once per UTF-8 byte.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from tabtext.llm.words import Words, per_word, slices
from tabtext.sources.tables import read_table

#: Stands for a space; words are encoded apart, each with one in front.
SPACE = "▁"


class PieceCounter:
    """Counts pieces of single words for a vocabulary of (piece, score)."""

    def __init__(self, pieces: list[tuple[str, float]], byte_pieces: bool):
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            if piece and not self.automaton.exists(piece):
                self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min((score for _, score in pieces), default=0.0) - 10.0
        self.byte_pieces = byte_pieces
        self.memo: dict[str, int] = {}

    def __call__(self, word: str) -> int:
        n = len(word)
        ending: list[list[tuple[int, float]]] = [[] for _ in range(n)]
        for end, found in self.automaton.iter(word):
            ending[end].append(found)
        best, count, open_run = [0.0] * (n + 1), [0] * (n + 1), [False] * (n + 1)
        for end in range(n):
            top, start, known = -float("inf"), end, False
            for size, score in sorted(ending[end], reverse=True):  # the longest piece starts first
                known |= size == 1
                total = best[end + 1 - size] + score
                if total > top:
                    top, start, open_run[end + 1] = total, end + 1 - size, False
            if not known and best[end] + self.unknown > top:
                top, start, open_run[end + 1] = best[end] + self.unknown, end, True
            if not open_run[end + 1]:
                more = 1
            elif self.byte_pieces:
                more = len(word[end].encode("utf-8", "surrogatepass"))
            else:
                more = 0 if open_run[end] else 1  # neighbours without a piece make one unknown piece
            best[end + 1], count[end + 1] = top, count[start] + more
        return count[n]


@lru_cache(maxsize=2)
def load_counter(model: str) -> PieceCounter:
    """The counter for a sentencepiece model file, its scores read as unigram scores.
    A worker process loads it once."""
    import sentencepiece

    source = sentencepiece.SentencePieceProcessor(model_file=model)
    ids = range(source.get_piece_size())
    plain = [i for i in ids if not (source.is_control(i) or source.is_unknown(i) or source.is_byte(i) or source.is_unused(i))]
    return PieceCounter([(source.id_to_piece(i), source.get_score(i)) for i in plain], any(map(source.is_byte, ids)))


def count_pieces(texts: pa.Array, counter: PieceCounter) -> np.ndarray:
    """Pieces of each text; null counts as empty."""
    texts = pc.replace_substring(pc.fill_null(texts, ""), SPACE, " ")
    empty = pc.equal(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    # A text that begins with a space needs no other one in front.
    texts = pc.if_else(pc.starts_with(texts, " "), pc.utf8_slice_codeunits(texts, 1), texts) if len(texts) else texts
    lists = pc.split_pattern(texts, " ")
    starts = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))])
    coded = lists.flatten().dictionary_encode()
    words = Words(coded.indices.to_numpy(zero_copy_only=False), starts, coded.dictionary)
    known = np.array(per_word(words, counter.memo, lambda word: counter(SPACE + word)), np.int64)
    total = np.concatenate([[0], np.cumsum(known[words.codes])])
    return np.where(empty, 0, np.diff(total[starts]))


def with_piece_counts(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every row. ``model`` is the path of a
    sentencepiece model that all executors can read."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = load_counter(model)
        for part in slices(batches):
            counts = count_pieces(part.column("text"), counter)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(counts)], names=["doc_id", "n_tokens"])

    rows = docs.selectExpr("cast(doc_id as long) as doc_id", "text")
    return rows.mapInArrow(run, "doc_id long, n_tokens long")


def document_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Pieces of every document with the piece vocabulary in TOKENIZER_DIR."""
    return with_piece_counts(read_table(spark, base, "documents"), f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model")
