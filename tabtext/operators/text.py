"""Comment cleaning: lower case, tokens, stop words, punctuation, lemmas.

Records carry their tokens as arrays and every step up to punctuation is an
array expression evaluated per row in the JVM. Lemmas need the vocabulary of
the whole corpus, so they are computed once per distinct token. Only tokens with a
noun suffix can have a lemma of their own: these are joined with their lemmas, while all
others stay in their record's array; adaptive execution splits hot tokens in that join.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabtext.functions.stopwords import ENGLISH_STOP_WORDS
from tabtext.functions.text import drop_words, sentences, strip_tokens, whitespace_tokens
from tabtext.session import materialize

# Noun suffix rewrites tried when looking a token up in the lexicon, as
# (ending, replacement): s to nothing, ses to s, ves to f, xes to x, zes to z,
# ches to ch, shes to sh, men to man, ies to y.
NOUN_SUFFIX_RULES = [
    ("s", ""), ("ses", "s"), ("ves", "f"), ("xes", "x"), ("zes", "z"),
    ("ches", "ch"), ("shes", "sh"), ("men", "man"), ("ies", "y"),
]

#: Endings that every token a rule applies to has one of: s and men.
INFLECTED_ENDINGS = [e for e, _ in NOUN_SUFFIX_RULES if not any(e != o and e.endswith(o) for o, _ in NOUN_SUFFIX_RULES)]


def explode_positions(df: DataFrame, keys: list[str], array_col: str, value: str, position: str = "position") -> DataFrame:
    """One row per array element with its 1-based position; empty arrays give none."""
    return df.select(*keys, F.posexplode(array_col).alias("_pos", value)).select(
        *keys, (F.col("_pos") + 1).cast("int").alias(position), value
    )


def with_token_stages(records: DataFrame, text: str = "comment", stop_words: list[str] | None = None) -> DataFrame:
    """Add ``tokens`` (lower-case whitespace tokens), ``kept`` (stop words
    removed) and ``stripped`` (ASCII punctuation deleted, empties dropped)."""
    words = ENGLISH_STOP_WORDS if stop_words is None else stop_words
    return (
        records.withColumn("tokens", F.coalesce(whitespace_tokens(F.lower(F.col(text))), F.array().cast("array<string>")))
        .withColumn("kept", drop_words(F.col("tokens"), list(words)))
        .withColumn("stripped", strip_tokens(F.col("kept")))
    )


def sentence_rows(records: DataFrame, keys: list[str], text: str = "comment") -> DataFrame:
    """One row per sentence of the lower-cased text, numbered from 1."""
    with_s = records.select(*keys, F.coalesce(sentences(F.lower(F.col(text))), F.array().cast("array<string>")).alias("_s"))
    return explode_positions(with_s, keys, "_s", "sentence", "sentence_no")


def _inflected(token: Column) -> Column:
    return reduce(or_, [token.endswith(e) for e in INFLECTED_ENDINGS])


def _suffix_candidates(token: Column) -> Column:
    n = F.char_length(token)
    cands = [token]
    for ending, repl in NOUN_SUFFIX_RULES:
        base = token.substr(F.lit(1), n - F.lit(len(ending)))
        cands.append(F.when(token.endswith(ending), F.concat(base, F.lit(repl))))
    return F.filter(F.array(*cands), lambda c: c.isNotNull() & (c != F.lit("")))


def lemma_table(vocabulary: DataFrame, lexicon: DataFrame | None = None) -> DataFrame:
    """``(token, lemma)`` for every distinct token of ``vocabulary`` (column
    ``token``): the shortest candidate found in ``lexicon`` (column ``word``;
    default the vocabulary itself), ties by code point, else the token."""
    vocab = vocabulary.select("token").distinct()
    lex = (lexicon if lexicon is not None else vocab.withColumnRenamed("token", "word")).select("word").distinct()
    cands = vocab.select("token", F.explode(_suffix_candidates(F.col("token"))).alias("word"))
    found = cands.join(lex, "word").groupBy("token").agg(
        F.min(F.struct(F.char_length("word").alias("n"), F.col("word").alias("w"))).alias("best")
    )
    return vocab.join(found, "token", "left").select("token", F.coalesce(F.col("best.w"), F.col("token")).alias("lemma"))


def clean_text(records: DataFrame, keys: list[str], text: str = "comment", stop_words: list[str] | None = None,
               lexicon: DataFrame | None = None) -> DataFrame:
    """``keys`` plus ``cleaned``: lemmas of the stripped tokens joined by single
    spaces; '' when no token remains. Every input record gives one row, also where keys repeat.

    Records are tokenised once and checkpointed, as their tokens feed the
    vocabulary, the lookup of lemmas and the result. Only tokens with a noun
    suffix leave their record, and return to it by a row number."""
    staged = materialize(with_token_stages(records, text, stop_words).select(
        *keys, "stripped", F.monotonically_increasing_id().alias("_row")))
    words = staged.select(F.explode("stripped").alias("token"))
    known = lexicon if lexicon is not None else words.select(F.col("token").alias("word"))
    lemmas = lemma_table(words.where(_inflected(F.col("token"))), known)
    found = (
        staged.select("_row", F.posexplode("stripped").alias("position", "token"))
        .where(_inflected(F.col("token")))
        .join(lemmas, "token")
        .groupBy("_row")
        .agg(F.collect_list(F.struct("position", "lemma")).alias("_found"))
    )
    placed = F.transform("stripped", lambda t, i: F.struct(i.alias("position"), t.alias("lemma")))
    others = F.filter(placed, lambda s: ~_inflected(s["lemma"]))
    every = F.when(F.col("_found").isNull(), others).otherwise(F.array_sort(F.concat(others, "_found")))
    return staged.join(found, "_row", "left").select(
        *keys, F.array_join(F.transform(every, lambda s: s["lemma"]), " ").alias("cleaned"))


def word_counts(texts: DataFrame, text: str) -> DataFrame:
    """``(word, count)``: whitespace tokens, case and punctuation kept.
    Counts are combined per partition before the shuffle on word."""
    return (
        texts.select(F.explode(whitespace_tokens(F.col(text))).alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("count"))
    )
