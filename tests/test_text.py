"""Comment cleaning against plain Python, plus the worked example."""

from __future__ import annotations

import re
import string

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tabtext.functions.stopwords import ENGLISH_STOP_WORDS
from tabtext.operators import text as tx

KEYS = ["k"]
WHITESPACE = "\t\n\x0b\x0c\r \x85\xa0                　"


def _records(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "k bigint, comment string")


def _py_tokens(text):
    return [t for t in re.split("[" + re.escape(WHITESPACE) + "]+", text.lower()) if t]


def _py_strip(tokens):
    kept = [t for t in tokens if t not in set(ENGLISH_STOP_WORDS)]
    stripped = ["".join(ch for ch in t if ch not in string.punctuation) for t in kept]
    return [t for t in stripped if t]


def test_stop_list_has_179_words():
    assert len(ENGLISH_STOP_WORDS) == 179 == len(set(ENGLISH_STOP_WORDS))


def test_worked_example_with_lexicon(spark):
    recs = _records(spark, ["the cats, the, e-mail !!!"])
    lexicon = spark.createDataFrame([("cat",), ("the",), ("email",)], "word string")
    out = tx.clean_text(recs, KEYS, lexicon=lexicon).collect()
    assert out[0].cleaned == "cat the email"


def test_empty_and_stopword_only_records_are_kept(spark):
    recs = _records(spark, ["", "the and of", "!!! ...", None])
    out = {r.k: r.cleaned for r in tx.clean_text(recs, KEYS).collect()}
    assert out == {0: "", 1: "", 2: "", 3: ""}


def test_lemmas_return_to_their_places(spark):
    texts = ["boxes, box women s glasses", "flies glass woman's fly", "", None, "women boxes women"]
    keyed = spark.createDataFrame([(i % 2 or None, t) for i, t in enumerate(texts * 2)], "k int, comment string")
    vocabulary = {w for t in texts if t for w in t.replace(",", "").replace("'", "").split()}

    def lemma(word):
        found = {word[: len(word) - len(e)] + r for e, r in [("", ""), *tx.NOUN_SUFFIX_RULES] if word.endswith(e)} & vocabulary
        return min(found, key=lambda w: (len(w), w))

    wanted = [" ".join(lemma(w) for w in (t or "").replace(",", "").replace("'", "").split()) for t in texts * 2]
    rows = tx.clean_text(keyed, ["k"], stop_words=[]).collect()
    assert sorted((r.k or 0, r.cleaned) for r in rows) == sorted((i % 2, w) for i, w in enumerate(wanted))


def test_lemmas_prefer_shortest_candidate_in_lexicon(spark):
    vocab = spark.createDataFrame([(w,) for w in ["boxes", "box", "wolves", "wolf", "flies", "fly", "men", "man",
                                                  "glass", "glasses", "s"]], "token string")
    got = {r.token: r.lemma for r in tx.lemma_table(vocab).collect()}
    assert got["boxes"] == "box" and got["wolves"] == "wolf" and got["flies"] == "fly"
    assert got["men"] == "man" and got["glasses"] == "glass" and got["glass"] == "glass"
    assert got["s"] == "s"


def test_sentences_keep_punctuation(spark):
    recs = _records(spark, ["Hi there! How are you?\xa0Fine. e.g. ok", "no break", "   "])
    rows = tx.sentence_rows(recs, KEYS).orderBy("k", "sentence_no").collect()
    assert [(r.k, r.sentence_no, r.sentence) for r in rows] == [
        (0, 1, "hi there!"), (0, 2, "how are you?"), (0, 3, "fine."), (0, 4, "e.g."), (0, 5, "ok"),
        (1, 1, "no break"),
    ]


pieces = st.sampled_from(list("abcXYZ ,.!-'") + ["\xa0", "\t", "\n", "é", "the", "The", " the, "])
texts = st.lists(pieces, max_size=20).map("".join)


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(texts, min_size=1, max_size=8))
def test_token_stages_match_python(spark, values):
    staged = tx.with_token_stages(_records(spark, values)).orderBy("k").collect()
    for row, text in zip(staged, values):
        tokens = _py_tokens(text)
        assert list(row.tokens) == tokens
        assert list(row.stripped) == _py_strip(tokens)
