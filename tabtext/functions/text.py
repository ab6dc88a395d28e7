"""Text expressions that stay inside the JVM.

Tokens and words are extracted with Java regular expressions on whole texts,
so no Python runs per row and whole-stage code generation is kept around
them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximal runs of characters that are not Unicode White_Space (no-break space
# included), as Python's str.split() does.
WHITESPACE_TOKEN = r"[^\p{IsWhite_Space}]+"
# Maximal runs of Unicode letters.
LETTER_WORD = r"\p{L}+"
# The 32 ASCII punctuation characters !"#$%&'()*+,-./:;<=>?@[\]^_`{|}~ as a
# character class of their four code-point ranges.
ASCII_PUNCTUATION = r"[!-/:-@\[-`{-~]"
# A sentence ends at '.', '!' or '?' directly followed by white space.
SENTENCE_BREAK = r"(?<=[.!?])\p{IsWhite_Space}+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whitespace_tokens(c: Column | str) -> Column:
    """Array of whitespace-separated tokens; no empty tokens; NULL stays NULL."""
    return F.regexp_extract_all(_col(c), F.lit(WHITESPACE_TOKEN), 0)


def letter_words(c: Column | str) -> Column:
    """Array of lower-cased runs of letters; punctuation and digits separate."""
    return F.regexp_extract_all(F.lower(_col(c)), F.lit(LETTER_WORD), 0)


def strip_ascii_punctuation(c: Column | str) -> Column:
    """Delete every ASCII punctuation character; nothing is put in its place."""
    return F.regexp_replace(_col(c), ASCII_PUNCTUATION, "")


def sentences(c: Column | str) -> Column:
    """Cut text after '.', '!' or '?' followed by white space; trim; drop empties."""
    pieces = F.split(_col(c), SENTENCE_BREAK, -1)
    trimmed = F.transform(pieces, lambda s: F.regexp_replace(s, r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+\z", ""))
    return F.filter(trimmed, lambda s: s != F.lit(""))


def drop_words(tokens: Column, words: list[str]) -> Column:
    """Keep tokens not equal (case-sensitively) to any of ``words``; order kept."""
    if not words:
        return tokens
    # A literal IN list is planned as a hash-set lookup (InSet).
    stop = sorted(set(words))
    return F.filter(tokens, lambda t: ~t.isin(*stop))


def strip_tokens(tokens: Column) -> Column:
    """Delete ASCII punctuation inside each token and drop tokens left empty."""
    return F.filter(F.transform(tokens, strip_ascii_punctuation), lambda t: t != F.lit(""))


def code_point_length(c: Column | str) -> Column:
    """Length in Unicode code points."""
    return F.char_length(_col(c))
