"""Jobs over the comment feed and the moderators' label fixes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabtext.functions.text import letter_words, whitespace_tokens
from tabtext.operators import feed as fd
from tabtext.operators.ranking import exact_medians
from tabtext.operators.sessions import burst_starts
from tabtext.operators.text import word_counts
from tabtext.session import materialize
from tabtext.sources.tables import read_table

LABELS = fd.FEED_LABELS

LATEST_COMMENT_REVISIONS_SQL = """
SELECT DISTINCT c.* FROM comments c
JOIN (SELECT comment_id, max(revision) AS revision FROM comments GROUP BY comment_id) m
  USING (comment_id, revision)
"""

_BASE_LABELS_SQL = """
SELECT comment_id,
""" + ",\n".join(
    f"  arg_max({lab}, CASE WHEN {lab} IS NOT NULL THEN revision END) FILTER (WHERE {lab} IS NOT NULL) AS {lab}"
    for lab in LABELS
) + "\nFROM comments GROUP BY comment_id"

_FIXES_SQL = """
SELECT DISTINCT ON (fix_id) fix_id, comment_id, label, value, fixed_at, lower(trim(label)) AS label_key
FROM label_fixes ORDER BY fix_id
"""

_VALID_FIXES_SQL = f"""
SELECT f.* FROM ({_FIXES_SQL}) f
WHERE label_key IN ({", ".join(f"'{lab}'" for lab in LABELS)}) AND value IN (0, 1)
  AND comment_id IN (SELECT comment_id FROM comments)
"""

APPLY_LABEL_FIXES_SQL = f"""
WITH b AS ({_BASE_LABELS_SQL}),
w AS (
  SELECT comment_id, label_key, arg_max(value, (fixed_at, fix_id)) AS value
  FROM ({_VALID_FIXES_SQL}) GROUP BY comment_id, label_key
)
SELECT b.comment_id,
""" + ",\n".join(
    f"  coalesce((SELECT value FROM w WHERE w.comment_id = b.comment_id AND label_key = '{lab}'), b.{lab}) AS {lab}"
    for lab in LABELS
) + """,
  (SELECT count(*) FROM w WHERE w.comment_id = b.comment_id)::INT AS fixes_applied
FROM b
"""

LABEL_FIX_REJECTS_SQL = f"""
SELECT fix_id, comment_id, label, value,
  CASE WHEN label_key NOT IN ({", ".join(f"'{lab}'" for lab in LABELS)}) THEN 'unknown_label'
       WHEN value IS NULL OR value NOT IN (0, 1) THEN 'bad_value'
       ELSE 'unknown_comment' END AS reason
FROM ({_FIXES_SQL}) f
WHERE label_key NOT IN ({", ".join(f"'{lab}'" for lab in LABELS)}) OR value IS NULL OR value NOT IN (0, 1)
   OR comment_id NOT IN (SELECT comment_id FROM comments)
"""

LATE_COMMENT_REPORT_SQL = """
SELECT DISTINCT comment_id, page_id, posted_at, received_at,
  (epoch_us(received_at) - epoch_us(posted_at)) / 1e6 AS delay_seconds
FROM comments WHERE revision = 1 AND (epoch_us(received_at) - epoch_us(posted_at)) / 1e6 > 3600
"""

PAGE_DAILY_ACTIVITY_SQL = """
WITH d AS (SELECT DISTINCT * FROM comments WHERE revision = 1)
SELECT page_id, CAST(posted_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS comments,
  count(DISTINCT author) AS authors, count(*) FILTER (WHERE toxic = 1) AS toxic, count(toxic) AS labelled
FROM d GROUP BY 1, 2
"""

COMMENT_NULL_PROFILE_SQL = "SELECT column_name, rows, nulls FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS nulls FROM comments"
    for c in fd.FEED_COLUMNS
) + ")"

_CURRENT_SQL = f"""
SELECT l.comment_id, l.page_id, l.author, l.comment_text, a.* EXCLUDE (comment_id)
FROM ({LATEST_COMMENT_REVISIONS_SQL}) l JOIN ({APPLY_LABEL_FIXES_SQL}) a USING (comment_id)
"""

LABEL_PREVALENCE_SQL = f"WITH c AS ({_CURRENT_SQL})\n" + "\nUNION ALL\n".join(
    f"SELECT '{lab}' AS label_name, count({lab}) AS labelled, count(*) FILTER (WHERE {lab} = 1) AS positive, "
    f"CASE WHEN count({lab}) > 0 THEN (count(*) FILTER (WHERE {lab} = 1)) / count({lab}) END AS share FROM c"
    for lab in LABELS
)

LABEL_COOCCURRENCE_SQL = f"WITH c AS ({_CURRENT_SQL})\n" + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS label_a, '{b}' AS label_b, count(*) FILTER (WHERE {a} = 1 AND {b} = 1) AS both FROM c"
    for a in LABELS for b in LABELS if a <= b
)

TOXIC_SHARE_BY_PAGE_SQL = f"""
WITH c AS ({_CURRENT_SQL})
SELECT page_id, count(*) AS comments, count(toxic) AS labelled, count(*) FILTER (WHERE toxic = 1) AS toxic,
  CASE WHEN count(toxic) > 0 THEN (count(*) FILTER (WHERE toxic = 1)) / count(toxic) END AS share
FROM c GROUP BY page_id
"""

AUTHOR_LABEL_PROFILE_SQL = f"""
WITH c AS ({_CURRENT_SQL})
SELECT author, count(*) AS comments, count(toxic) AS labelled,
""" + ",\n".join(f"  count(*) FILTER (WHERE {lab} = 1) AS {lab}" for lab in LABELS) + """
FROM c GROUP BY author
"""

_WS = "\\t\\n\\x{0b}\\x{0c}\\r \\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}"

COMMENT_LENGTH_BY_LABEL_SQL = f"""
WITH c AS ({_CURRENT_SQL})
SELECT toxic, count(*) AS comments,
  count(*) FILTER (WHERE comment_text IS NULL OR regexp_matches(comment_text, '^[{_WS}]*$')) AS blank,
  avg(length(comment_text)) AS avg_chars, max(length(comment_text))::INT AS max_chars,
  avg(CASE WHEN comment_text IS NOT NULL THEN len(regexp_extract_all(comment_text, '[^{_WS}]+')) END) AS avg_tokens
FROM c GROUP BY toxic
"""

COMMENT_WORD_COUNT_SQL = f"""
WITH d AS (SELECT DISTINCT comment_id, revision, comment_text FROM comments)
SELECT word, count(*) AS count FROM (
  SELECT unnest(regexp_extract_all(comment_text, '[^{_WS}]+')) AS word FROM d
) GROUP BY word
"""

SORTED_WORD_COUNTS_SQL = f"""
SELECT row_number() OVER (ORDER BY word COLLATE "C") AS position, word, count
FROM ({COMMENT_WORD_COUNT_SQL})
"""


PAGE_BURST_SESSIONS_SQL = """
WITH d AS (SELECT DISTINCT comment_id, page_id, author, posted_at FROM comments WHERE revision = 1),
n AS (SELECT *, coalesce(posted_at - lag(posted_at) OVER w > INTERVAL 30 MINUTE, true) AS new FROM d WINDOW w AS (PARTITION BY page_id ORDER BY posted_at)),
b AS (SELECT *, sum(new::INT) OVER (PARTITION BY page_id ORDER BY posted_at, comment_id) AS k,
        max(CASE WHEN new THEN posted_at END) OVER (PARTITION BY page_id ORDER BY posted_at) AS burst_start FROM n)
SELECT page_id, burst_start, max(posted_at) AS burst_end, count(*) AS comments, count(DISTINCT author) AS authors
FROM b GROUP BY page_id, burst_start
"""

MODERATOR_FIX_LATENCY_SQL = """
WITH a AS (SELECT comment_id, min(received_at) AS arrived FROM comments GROUP BY comment_id),
f AS (SELECT DISTINCT fix_id, comment_id, fixed_at, moderator FROM label_fixes),
d AS (SELECT moderator, epoch_us(fixed_at) - epoch_us(arrived) AS delay FROM f JOIN a USING (comment_id))
SELECT moderator, count(*) AS fixes, avg(delay) / 1e6 AS avg_delay_seconds, median(delay) / 1e6 AS median_delay_seconds,
  max(delay) / 1e6 AS max_delay_seconds
FROM d GROUP BY moderator
"""


def comments(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "comments")


def label_fixes(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "label_fixes")


def latest_comment_revisions(spark: SparkSession, base: str) -> DataFrame:
    """The highest revision of every comment."""
    return fd.latest_revisions(comments(spark, base))


def apply_label_fixes(spark: SparkSession, base: str) -> DataFrame:
    """Current labels of every comment after moderator corrections."""
    return fd.apply_fixes(comments(spark, base), label_fixes(spark, base))


def label_fix_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Corrections that cannot be applied, with the reason."""
    return fd.fix_rejects(comments(spark, base), label_fixes(spark, base))


def late_comment_report(spark: SparkSession, base: str, threshold_seconds: float = 3600.0) -> DataFrame:
    """New comments received more than ``threshold_seconds`` after posting."""
    delay = (F.unix_micros("received_at") - F.unix_micros("posted_at")) / F.lit(1e6)
    return (
        comments(spark, base)
        .where(F.col("revision") == 1)
        .select("comment_id", "revision", "page_id", "posted_at", "received_at", delay.alias("delay_seconds"))
        .where(F.col("delay_seconds") > threshold_seconds)
        .dropDuplicates(["comment_id", "revision"])
        .drop("revision")
    )


def utc_day(ts: str):
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def page_daily_activity(spark: SparkSession, base: str) -> DataFrame:
    """Per page and UTC day: new comments, distinct authors, toxic and labelled."""
    new = fd.distinct_revisions(comments(spark, base).where(F.col("revision") == 1))
    return new.groupBy("page_id", utc_day("posted_at").alias("day")).agg(
        F.count("*").alias("comments"),
        F.countDistinct("author").alias("authors"),
        F.count(F.when(F.col("toxic") == 1, 1)).alias("toxic"),
        F.count("toxic").alias("labelled"),
    )


def page_burst_sessions(spark: SparkSession, base: str, gap_seconds: float = 1800.0) -> DataFrame:
    """Bursts of new comments per page: a pause of more than ``gap_seconds`` ends one."""
    new = comments(spark, base).where("revision = 1").select("comment_id", "page_id", "author", "posted_at").dropDuplicates(["comment_id"])
    return burst_starts(new, "page_id", "posted_at", gap_seconds).groupBy("page_id", "burst_start").agg(
        F.max("posted_at").alias("burst_end"), F.count("*").alias("comments"), F.count_distinct("author").alias("authors"))


def moderator_fix_latency(spark: SparkSession, base: str) -> DataFrame:
    """Per moderator: corrections, and mean, median and largest delay since the comment arrived."""
    arrived = comments(spark, base).groupBy("comment_id").agg(F.min("received_at").alias("arrived"))
    fixes = label_fixes(spark, base).dropDuplicates(["fix_id"]).select("comment_id", "moderator", "fixed_at")
    delay = F.unix_micros("fixed_at") - F.unix_micros("arrived")
    delays = materialize(fixes.join(arrived, "comment_id").select("moderator", delay.alias("delay")))
    medians = exact_medians(delays, "moderator", "delay").select(F.col("moderator").alias("of"), "median")
    # Whole microseconds are summed as decimals, so the mean doesn't depend on their order.
    mean = F.sum(F.col("delay").cast("decimal(38,0)")).cast("double") / F.count("*")
    totals = delays.groupBy("moderator").agg(F.count("*").alias("fixes"), mean.alias("mean"), F.max("delay").alias("longest"))
    return totals.join(medians, F.col("moderator").eqNullSafe(F.col("of"))).select(
        "moderator", "fixes", (F.col("mean") / 1e6).alias("avg_delay_seconds"), (F.col("median") / 1e6).alias("median_delay_seconds"),
        (F.col("longest") / 1e6).alias("max_delay_seconds"))


def predict_missing_labels(spark: SparkSession, base: str) -> DataFrame:
    """Predictions for every current label of the feed that is missing, from
    models trained on the labelled comment files."""
    from tabtext.plans.comment_models import predict_labels
    from tabtext.sources.comment_files import comment_line_records

    unset = F.array_compact(F.array(*[F.when(F.col(label).isNull(), F.lit(label)) for label in LABELS]))
    missing = _current(spark, base).select("comment_id", "comment_text", unset.alias("missing")).where(F.size("missing") > 0)
    missing = materialize(missing)
    records = comment_line_records(read_table(spark, base, "comment_lines"))
    return predict_labels(records, missing, "comment_id", "comment_text").join(missing.select("comment_id", "missing"), "comment_id").where(
        F.array_contains("missing", F.col("label_name"))).drop("missing")


def _current(spark: SparkSession, base: str) -> DataFrame:
    return fd.current_comments(comments(spark, base), label_fixes(spark, base))


def label_prevalence(spark: SparkSession, base: str) -> DataFrame:
    """Labelled and positive comments per label, after corrections."""
    cur = _current(spark, base)
    aggs = []
    for lab in LABELS:
        aggs += [F.count(lab).alias(f"{lab}__l"), F.count(F.when(F.col(lab) == 1, 1)).alias(f"{lab}__p")]
    row = cur.agg(*aggs)
    structs = [
        F.struct(F.lit(lab).alias("label_name"), F.col(f"{lab}__l").alias("labelled"), F.col(f"{lab}__p").alias("positive"),
                 F.try_divide(F.col(f"{lab}__p"), F.col(f"{lab}__l")).cast("double").alias("share"))
        for lab in LABELS
    ]
    return row.select(F.inline(F.array(*structs)))


def label_cooccurrence(spark: SparkSession, base: str) -> DataFrame:
    """Comments where both labels of a pair are 1, for all 21 pairs."""
    pairs = [(a, b) for a in LABELS for b in LABELS if a <= b]
    cur = _current(spark, base)
    row = cur.agg(*[F.count(F.when((F.col(a) == 1) & (F.col(b) == 1), 1)).alias(f"{a}__{b}") for a, b in pairs])
    structs = [F.struct(F.lit(a).alias("label_a"), F.lit(b).alias("label_b"), F.col(f"{a}__{b}").alias("both"))
               for a, b in pairs]
    return row.select(F.inline(F.array(*structs)))


def toxic_share_by_page(spark: SparkSession, base: str) -> DataFrame:
    """Share of labelled comments that are toxic, per page."""
    return _current(spark, base).groupBy("page_id").agg(
        F.count("*").alias("comments"),
        F.count("toxic").alias("labelled"),
        F.count(F.when(F.col("toxic") == 1, 1)).alias("toxic"),
        F.try_divide(F.count(F.when(F.col("toxic") == 1, 1)), F.count("toxic")).cast("double").alias("share"),
    )


def author_label_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per author: comments, labelled ones and positives per label."""
    return _current(spark, base).groupBy("author").agg(
        F.count("*").alias("comments"),
        F.count("toxic").alias("labelled"),
        *[F.count(F.when(F.col(lab) == 1, 1)).alias(lab) for lab in LABELS],
    )


def comment_length_by_label(spark: SparkSession, base: str) -> DataFrame:
    """Length profile of latest texts by current toxic value (0, 1, NULL)."""
    text = F.col("comment_text")
    blank = text.isNull() | text.rlike(r"^\p{IsWhite_Space}*$")
    return _current(spark, base).groupBy("toxic").agg(
        F.count("*").alias("comments"),
        F.count(F.when(blank, 1)).alias("blank"),
        F.avg(F.char_length(text)).alias("avg_chars"),
        F.max(F.char_length(text)).cast("int").alias("max_chars"),
        F.avg(F.when(text.isNotNull(), F.size(whitespace_tokens(text)))).alias("avg_tokens"),
    )


def comment_null_profile(spark: SparkSession, base: str) -> DataFrame:
    """Null count of every column of the raw feed, duplicates included."""
    df = comments(spark, base)
    row = df.agg(F.count("*").alias("__rows"), *[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in df.columns])
    structs = [F.struct(F.lit(c).alias("column_name"), F.col("__rows").alias("rows"), F.col(c).alias("nulls"))
               for c in df.columns]
    return row.select(F.inline(F.array(*structs)))


def top_toxic_terms(spark: SparkSession, base: str, k: int = 50, min_df_toxic: int = 5) -> DataFrame:
    """Words most typical of toxic comments by smoothed log-odds of document
    frequency; the top ``k`` words is the report, so the limit is the feature."""
    docs = _current(spark, base).where(F.col("toxic").isin(0, 1) & F.col("comment_text").isNotNull())
    # Each document's distinct words, computed once for the class sizes and
    # the word frequencies.
    docs = materialize(docs.select("toxic", F.array_distinct(letter_words("comment_text")).alias("words")))
    sizes = docs.agg(F.count(F.when(F.col("toxic") == 1, 1)).alias("n1"),
                     F.count(F.when(F.col("toxic") == 0, 1)).alias("n0")).first()
    n1, n0 = int(sizes["n1"]), int(sizes["n0"])
    words = docs.select("toxic", F.explode("words").alias("word"))
    df = words.groupBy("word").agg(
        F.count(F.when(F.col("toxic") == 1, 1)).alias("df_toxic"),
        F.count(F.when(F.col("toxic") == 0, 1)).alias("df_clean"),
    ).where(F.col("df_toxic") >= min_df_toxic)
    # ln((df1 + 1) / (n1 + 2)) - ln((df0 + 1) / (n0 + 2)) as one log of an exact
    # integer ratio, so words with equal ratios get exactly equal scores and
    # the tie is broken by the word.
    num = ((F.col("df_toxic") + 1) * F.lit(n0 + 2)).cast("double")
    den = ((F.col("df_clean") + 1) * F.lit(n1 + 2)).cast("double")
    score = F.log(num / den)
    top = df.withColumn("score", score).orderBy(F.col("score").desc(), F.col("word").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("score").desc(), F.col("word").asc()))
    return top.select(rank.cast("int").alias("rank"), "word", "df_toxic", "df_clean", "score")


def comment_word_count(spark: SparkSession, base: str) -> DataFrame:
    """Token frequencies over each distinct comment revision."""
    texts = fd.distinct_revisions(comments(spark, base).select("comment_id", "revision", "comment_text"))
    return word_counts(texts, "comment_text")


def sorted_word_counts(spark: SparkSession, base: str) -> DataFrame:
    """Word counts with their 1-based rank in code-point order of the word."""
    from tabtext.operators.ranking import dense_positions

    return dense_positions(comment_word_count(spark, base), "word", "position").select("position", "word", "count")

_LETTERS_SQL = "regexp_extract_all(lower(comment_text), '\\p{L}+')"

TOP_TOXIC_TERMS_SQL = f"""
WITH c AS ({_CURRENT_SQL}),
d AS (SELECT comment_id, toxic, comment_text FROM c WHERE toxic IN (0, 1) AND comment_text IS NOT NULL),
n AS (SELECT count(*) FILTER (WHERE toxic = 1) AS n1, count(*) FILTER (WHERE toxic = 0) AS n0 FROM d),
w AS (SELECT DISTINCT comment_id, toxic, unnest({_LETTERS_SQL}) AS word FROM d),
f AS (SELECT word, count(*) FILTER (WHERE toxic = 1) AS df_toxic, count(*) FILTER (WHERE toxic = 0) AS df_clean
      FROM w GROUP BY word HAVING count(*) FILTER (WHERE toxic = 1) >= 5),
s AS (SELECT word, df_toxic, df_clean, ln(((df_toxic + 1) * (n0 + 2))::DOUBLE / ((df_clean + 1) * (n1 + 2))::DOUBLE) AS score
      FROM f, n)
SELECT row_number() OVER (ORDER BY score DESC, word COLLATE "C")::INT AS rank, word, df_toxic, df_clean, score
FROM s ORDER BY score DESC, word COLLATE "C" LIMIT 50
"""
