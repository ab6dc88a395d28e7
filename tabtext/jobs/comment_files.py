"""Jobs over the landed labelled-comment CSV files.

Records are keyed by ``(file_name, line_no)``. Cleaning, TF-IDF features,
the keyed split and the models all build on ``comment_line_records``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabtext.functions.blocklist import BLOCKED_WORDS
from tabtext.functions.stopwords import ENGLISH_STOP_WORDS
from tabtext.operators import features as feat
from tabtext.operators import text as tx
from tabtext.operators.feed import FEED_LABELS
from tabtext.operators.relational import add_row_ids
from tabtext.operators.stats import target_correlations
from tabtext.session import materialize, work_dir
from tabtext.sources import comment_files as src
from tabtext.sources.tables import read_table

KEYS = ["file_name", "line_no"]
LABELS = src.LABELS

COMMENT_LINE_RECORDS_SQL = """
WITH l AS (SELECT file_name, line_no, line, regexp_replace(line, '\\r$', '') AS c FROM comment_lines),
f AS (SELECT *, string_split(c, ',') AS f FROM l WHERE c <> '' AND NOT starts_with(c, 'comment_text,'))
SELECT file_name, line_no, f[1] AS comment, f[3]::INT AS identity_hate, f[4]::INT AS insult, f[5]::INT AS obscene,
  f[7]::INT AS severe_toxic, f[8]::INT AS threat, f[9]::INT AS toxic
FROM f WHERE len(f) = 9 AND f[3] IN ('0','1') AND f[4] IN ('0','1') AND f[5] IN ('0','1')
  AND f[7] IN ('0','1') AND f[8] IN ('0','1') AND f[9] IN ('0','1')
"""

COMMENT_LINE_QUARANTINE_SQL = """
WITH l AS (SELECT file_name, line_no, line, regexp_replace(line, '\\r$', '') AS c FROM comment_lines),
f AS (SELECT *, string_split(c, ',') AS f FROM l WHERE c <> '' AND NOT starts_with(c, 'comment_text,'))
SELECT file_name, line_no, line, CASE WHEN len(f) <> 9 THEN 'field_count' ELSE 'bad_label' END AS reason
FROM f WHERE NOT (len(f) = 9 AND f[3] IN ('0','1') AND f[4] IN ('0','1') AND f[5] IN ('0','1')
  AND f[7] IN ('0','1') AND f[8] IN ('0','1') AND f[9] IN ('0','1'))
"""

COMMENT_LANGUAGE_MIX_SQL = f"""
WITH r AS ({COMMENT_LINE_RECORDS_SQL.replace("f[1] AS comment", "f[6] AS language")})
SELECT language, count(*) AS comments, {", ".join(f"avg({x}) AS {x}_share" for x in FEED_LABELS)} FROM r GROUP BY language
"""

KEYED_SPLIT_SQL = f"""
WITH r AS ({COMMENT_LINE_RECORDS_SQL})
SELECT file_name, line_no,
  CASE WHEN ('0x' || substr(md5('42:' || file_name || ':' || line_no::VARCHAR), 1, 8))::UBIGINT / 4294967296.0 < 0.75
       THEN 'train' ELSE 'test' END AS split
FROM r
"""

LABEL_CORRELATIONS_SQL = f"""
WITH r AS ({COMMENT_LINE_RECORDS_SQL}),
u AS (
  SELECT 'identity_hate' AS label_name, identity_hate AS v, toxic FROM r UNION ALL
  SELECT 'insult', insult, toxic FROM r UNION ALL SELECT 'obscene', obscene, toxic FROM r UNION ALL
  SELECT 'severe_toxic', severe_toxic, toxic FROM r UNION ALL SELECT 'threat', threat, toxic FROM r UNION ALL
  SELECT 'toxic', toxic, toxic FROM r
)
SELECT label_name, CASE WHEN count(*) >= 2 AND var_samp(v) > 0 AND var_samp(toxic) > 0
  THEN CASE WHEN label_name = 'toxic' THEN 1.0 ELSE covar_samp(v, toxic) / sqrt(var_samp(v) * var_samp(toxic)) END
  END AS corr
FROM u GROUP BY label_name
"""


_WS = "\\t\\n\\x{0b}\\x{0c}\\r \\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}"
_WS_CHARS = "chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || " + \
    " || ".join(f"chr({c})" for c in [*range(8192, 8203), 8232, 8233, 8239, 8287, 12288])
_STOP_LIST = "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in ENGLISH_STOP_WORDS) + "]"
_PUNCT = "[!-/:-@\\[-`{-~]"

_STAGES_SQL = f"""
WITH r AS ({COMMENT_LINE_RECORDS_SQL}),
s1 AS (SELECT file_name, line_no, regexp_extract_all(lower(comment), '[^{_WS}]+') AS tokens FROM r),
s2 AS (SELECT *, list_filter(tokens, lambda t: NOT list_contains({_STOP_LIST}, t)) AS kept FROM s1),
s3 AS (SELECT *, list_filter(list_transform(kept, lambda t: regexp_replace(t, '{_PUNCT}', '', 'g')),
                             lambda t: t <> '') AS stripped FROM s2)
"""


def _exploded_sql(column: str) -> str:
    return f"""{_STAGES_SQL}
SELECT file_name, line_no, i::INT AS position, {column}[i] AS token
FROM (SELECT file_name, line_no, {column}, unnest(range(1, len({column}) + 1)) AS i FROM s3)
"""


COMMENT_TOKENS_SQL = _exploded_sql("tokens")
REMOVE_STOPWORDS_SQL = _exploded_sql("kept")
STRIP_PUNCTUATION_SQL = _exploded_sql("stripped")

_RULES_SQL = " UNION ALL ".join(
    f"SELECT token, left(token, length(token) - {len(a)}) || '{b}' AS cand FROM v WHERE suffix(token, '{a}')"
    for a, b in [("s", ""), ("ses", "s"), ("ves", "f"), ("xes", "x"), ("zes", "z"), ("ches", "ch"),
                 ("shes", "sh"), ("men", "man"), ("ies", "y")]
)

LEMMATIZE_TOKENS_SQL = f"""
WITH v AS (SELECT DISTINCT token FROM ({STRIP_PUNCTUATION_SQL})),
c AS (SELECT token, token AS cand FROM v UNION ALL {_RULES_SQL})
SELECT v.token, coalesce(arg_min(c.cand, (length(c.cand), c.cand)) FILTER (WHERE c.cand IN (SELECT token FROM v)
  AND c.cand <> ''), v.token) AS lemma
FROM v JOIN c USING (token) GROUP BY v.token
"""

CLEAN_COMMENTS_SQL = f"""
WITH t AS ({STRIP_PUNCTUATION_SQL}), l AS ({LEMMATIZE_TOKENS_SQL}), r AS ({COMMENT_LINE_RECORDS_SQL})
SELECT r.file_name, r.line_no, coalesce((
  SELECT string_agg(l.lemma, ' ' ORDER BY t.position) FROM t JOIN l USING (token)
  WHERE t.file_name = r.file_name AND t.line_no = r.line_no), '') AS cleaned
FROM r
"""

COMMENT_SENTENCES_SQL = f"""
WITH r AS ({COMMENT_LINE_RECORDS_SQL}),
p AS (SELECT file_name, line_no, list_filter(list_transform(
        string_split(regexp_replace(lower(comment), '([.!?])[{_WS}]+', '\\1' || chr(1), 'g'), chr(1)),
        lambda x: trim(x, {_WS_CHARS})), lambda x: x <> '') AS s FROM r)
SELECT file_name, line_no, i::INT AS sentence_no, s[i] AS sentence
FROM (SELECT file_name, line_no, s, unnest(range(1, len(s) + 1)) AS i FROM p)
"""

_RULE_SQL = f"""
WITH c AS ({CLEAN_COMMENTS_SQL}), r AS ({COMMENT_LINE_RECORDS_SQL}),
p AS (SELECT r.*, (len(list_filter(CASE WHEN c.cleaned = '' THEN [] ELSE string_split(c.cleaned, ' ') END,
                    lambda w: list_contains([{", ".join(f"'{w}'" for w in BLOCKED_WORDS)}], w))) > 0)::INT AS prediction
      FROM r JOIN c USING (file_name, line_no)),
u AS (""" + " UNION ALL ".join(f"SELECT '{lab}' AS label_name, {lab} AS label, prediction FROM p" for lab in LABELS) + ")"

RULE_CONFUSION_MATRIX_SQL = _RULE_SQL + """
SELECT label_name, label, prediction, count(*) AS count FROM u GROUP BY ALL
"""

RULE_ACCURACY_SQL = _RULE_SQL + """
SELECT label_name, avg((label = prediction)::INT) AS accuracy FROM u GROUP BY label_name
"""

RULE_ROC_AUC_SQL = _RULE_SQL + """
SELECT label_name, CASE WHEN count(*) FILTER (WHERE label = 1) > 0 AND count(*) FILTER (WHERE label = 0) > 0 THEN
  ((count(*) FILTER (WHERE label = 1 AND prediction = 1)) / (count(*) FILTER (WHERE label = 1))
   + (count(*) FILTER (WHERE label = 0 AND prediction = 0)) / (count(*) FILTER (WHERE label = 0))) / 2 END AS auc
FROM u GROUP BY label_name
"""


def lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "comment_lines")


def comment_line_records(spark: SparkSession, base: str) -> DataFrame:
    """Valid records: comment text and six 0/1 labels."""
    return src.comment_line_records(lines(spark, base))


def comment_line_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Lines that are not records, with the reason."""
    return src.comment_line_quarantine(lines(spark, base))


def comment_sentences(spark: SparkSession, base: str) -> DataFrame:
    """One row per sentence of each lower-cased comment."""
    return tx.sentence_rows(comment_line_records(spark, base), KEYS)


def _staged(spark: SparkSession, base: str, stop_words: list[str] | None = None) -> DataFrame:
    return tx.with_token_stages(comment_line_records(spark, base), "comment", stop_words)


def comment_tokens(spark: SparkSession, base: str) -> DataFrame:
    """One row per lower-case whitespace token, with its position."""
    return tx.explode_positions(_staged(spark, base), KEYS, "tokens", "token")


def remove_stopwords(spark: SparkSession, base: str, stop_words: list[str] | None = None) -> DataFrame:
    """Tokens that are not stop words, renumbered."""
    return tx.explode_positions(_staged(spark, base, stop_words), KEYS, "kept", "token")


def strip_punctuation(spark: SparkSession, base: str) -> DataFrame:
    """Kept tokens with ASCII punctuation deleted; empty ones dropped."""
    return tx.explode_positions(_staged(spark, base), KEYS, "stripped", "token")


def lemmatize_tokens(spark: SparkSession, base: str, lexicon: DataFrame | None = None) -> DataFrame:
    """Noun base form of every distinct cleaned token."""
    vocab = strip_punctuation(spark, base).select("token")
    return tx.lemma_table(vocab, lexicon)


def clean_comments(spark: SparkSession, base: str, lexicon: DataFrame | None = None) -> DataFrame:
    """One cleaned string per record."""
    return tx.clean_text(comment_line_records(spark, base), KEYS, "comment", None, lexicon)


def comment_row_ids(spark: SparkSession, base: str) -> DataFrame:
    """Unique ids increasing in key order, materialised once so every later
    use sees the same ids."""
    ids = add_row_ids(comment_line_records(spark, base).select(*KEYS), KEYS)
    return materialize(ids)


def comment_term_buckets(spark: SparkSession, base: str, num_buckets: int = feat.DEFAULT_BUCKETS) -> DataFrame:
    """Hashed term counts per cleaned record."""
    return feat.term_buckets(clean_comments(spark, base), KEYS, num_buckets)


def idf_weights(spark: SparkSession, base: str, num_buckets: int = feat.DEFAULT_BUCKETS) -> DataFrame:
    """IDF weight of every bucket over all records."""
    records = comment_line_records(spark, base)
    buckets = feat.term_buckets(tx.clean_text(records, KEYS), KEYS, num_buckets)
    return feat.idf_weights(spark, buckets, records.count(), num_buckets)


def _tfidf(spark: SparkSession, base: str, num_buckets: int) -> tuple[DataFrame, DataFrame]:
    records = comment_line_records(spark, base)
    # Read by the IDF fit and by the weights: hashed once.
    buckets = materialize(feat.term_buckets(tx.clean_text(records, KEYS), KEYS, num_buckets))
    idf = feat.idf_weights(spark, buckets, records.count(), num_buckets)
    return records, feat.tf_idf(buckets, idf, KEYS)


def comment_tfidf(spark: SparkSession, base: str, num_buckets: int = feat.DEFAULT_BUCKETS) -> DataFrame:
    """TF-IDF weights per record and bucket, not normalised."""
    return _tfidf(spark, base, num_buckets)[1]


def label_feature_sets(spark: SparkSession, base: str, num_buckets: int = feat.DEFAULT_BUCKETS) -> DataFrame:
    """Per target label and record: label plus text weights and the other labels."""
    records, weights = _tfidf(spark, base, num_buckets)
    return feat.label_feature_sets(records, weights, KEYS, LABELS, num_buckets)


def keyed_split(spark: SparkSession, base: str, seed: int = 42, train_share: float = 0.75) -> DataFrame:
    """Repeatable train/test assignment by record key."""
    return feat.keyed_split(comment_line_records(spark, base).select(*KEYS), KEYS, seed, train_share)


def comment_language_mix(spark: SparkSession, base: str) -> DataFrame:
    """Records and share of each label per language code."""
    records = src.comment_line_records(read_table(spark, base, "comment_lines"), with_language=True)
    return records.groupBy("language").agg(F.count("*").alias("comments"), *[F.avg(x).alias(f"{x}_share") for x in FEED_LABELS])


def label_correlations(spark: SparkSession, base: str) -> DataFrame:
    """Pearson correlation of each label with toxic."""
    return target_correlations(comment_line_records(spark, base), "toxic", LABELS, key="label_name")


def rule_predictions(spark: SparkSession, base: str, block_list: list[str] | None = None) -> DataFrame:
    """Records with ``prediction`` = 1 when a cleaned token is in the block list."""
    words = F.array(*[F.lit(w) for w in (block_list or BLOCKED_WORDS)])
    records = comment_line_records(spark, base)
    cleaned = tx.clean_text(records, KEYS)
    hit = F.exists(feat.terms_of(), lambda t: F.array_contains(words, t))
    return records.join(cleaned, KEYS).withColumn("prediction", hit.cast("int"))


def _per_label(pred: DataFrame) -> DataFrame:
    stacked = F.array(*[F.struct(F.lit(n).alias("label_name"), F.col(n).alias("label")) for n in LABELS])
    return pred.select("prediction", F.explode(stacked).alias("_l")).select("_l.label_name", "_l.label", "prediction")


def rule_confusion_matrix(spark: SparkSession, base: str, block_list: list[str] | None = None) -> DataFrame:
    """Counts per (label_name, label, prediction) of the block-list rule."""
    return _per_label(rule_predictions(spark, base, block_list)).groupBy("label_name", "label", "prediction").agg(
        F.count("*").alias("count")
    )


def _rule_metrics(spark: SparkSession, base: str, block_list: list[str] | None) -> DataFrame:
    from tabtext.operators.models import hard_metrics

    return hard_metrics(_per_label(rule_predictions(spark, base, block_list)), "label", "prediction", ["label_name"])


def rule_roc_auc(spark: SparkSession, base: str, block_list: list[str] | None = None) -> DataFrame:
    """(TPR + TNR) / 2 of the rule per label."""
    return _rule_metrics(spark, base, block_list).select("label_name", F.col("auc_hard").alias("auc"))


def rule_accuracy(spark: SparkSession, base: str, block_list: list[str] | None = None) -> DataFrame:
    """Share of records the rule gets right, per label."""
    return _rule_metrics(spark, base, block_list).select("label_name", "accuracy")


def toxic_logistic(spark: SparkSession, base: str) -> DataFrame:
    """Test records scored by the unpenalised logistic model for toxic."""
    from tabtext.plans import comment_models

    return comment_models.toxic_logistic(comment_line_records(spark, base))


def overfit_report(spark: SparkSession, base: str) -> DataFrame:
    """The toxic model's hard AUC and accuracy on its training and test rows."""
    from tabtext.plans import comment_models

    return comment_models.overfit_report(comment_line_records(spark, base))


def toxic_tree_summary(spark: SparkSession, base: str) -> DataFrame:
    """Size, depth and held-out accuracy of a depth-2 tree per label."""
    from tabtext.plans import comment_models

    return comment_models.tree_summary(comment_line_records(spark, base))


def classify_comment_labels(spark: SparkSession, base: str) -> DataFrame:
    """End to end: parse, clean, TF-IDF, one split, 12 models. The metrics table is
    written to a new folder under the shared checkpoint folder, and returned from there."""
    from tabtext.plans import comment_models

    metrics = comment_models.classify_labels(comment_line_records(spark, base))
    folder = work_dir(spark, f"comment_label_metrics/{uuid.uuid4().hex}")
    metrics.write.parquet(folder)
    return spark.read.schema(metrics.schema).parquet(folder)


def toxic_penalty_search(spark: SparkSession, base: str) -> DataFrame:
    """Cross-validated scores of the toxic text model for several penalties."""
    from tabtext.plans import comment_models

    return comment_models.penalty_search(comment_line_records(spark, base))
