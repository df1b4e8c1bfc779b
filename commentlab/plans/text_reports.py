"""Text jobs over the comment dump: each cleaning step as a table, term-bag
sizes, per-line term occurrences and vocabularies of the whole dump.

Every job reads only id, retrieved_on and body from the Parquet scan and
keeps one output row per input line, repeats included.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from commentlab.functions import text as T
from commentlab.operators import recrawls
from commentlab.operators import terms as terms_ops
from commentlab.plans import duck_sql as D
from commentlab.plans.table_reports import LATEST_COMMENTS_SQL
from commentlab.session import file_state, fresh_path, spread
from commentlab.sources import tables

KEYS = ["id", "retrieved_on"]
#: A task counts the terms of so many bytes of comments, as stored: it holds each distinct one.
COUNTED_BYTES = 32 << 20


def _bodies(spark: SparkSession, root: str) -> DataFrame:
    return spread(tables.comments(spark, root, KEYS + ["body"]))


def _nullable_size(c: str) -> F.Column:
    return F.when(F.col(c).isNull(), F.lit(None)).otherwise(F.size(c)).cast("bigint")


def text_lower(spark: SparkSession, root: str) -> DataFrame:
    """Lower-cased bodies (full Unicode mapping)."""
    return _bodies(spark, root).select(*KEYS, T.lower_text("body").alias("lowered"))


def text_squeeze_whitespace(spark: SparkSession, root: str) -> DataFrame:
    """Lower-cased bodies with every white-space run turned into one space."""
    return _bodies(spark, root).select(*KEYS, T.squeeze_whitespace(T.lower_text("body")).alias("squeezed"))


def text_strip_link_targets(spark: SparkSession, root: str) -> DataFrame:
    """Squeezed text with the target of its Markdown link removed."""
    squeezed = T.squeeze_whitespace(T.lower_text("body"))
    return _bodies(spark, root).select(*KEYS, T.strip_link_targets(squeezed).alias("delinked"))


def text_strip_urls(spark: SparkSession, root: str) -> DataFrame:
    """Delinked text without web addresses: the cleaned text."""
    return _bodies(spark, root).select(*KEYS, T.clean_text("body").alias("stripped"))


def text_split_words(spark: SparkSession, root: str) -> DataFrame:
    """Words of the cleaned text."""
    return _bodies(spark, root).select(*KEYS, T.split_words(T.clean_text("body")).alias("words"))


def text_tokenize(spark: SparkSession, root: str) -> DataFrame:
    """Ordered tokens: words and sentence marks."""
    return T.with_tokens(_bodies(spark, root), "body", "tokens").select(*KEYS, "tokens")


def text_parsed(spark: SparkSession, root: str) -> DataFrame:
    """Tokens joined by single spaces."""
    toks = T.with_tokens(_bodies(spark, root), "body", "tokens")
    return toks.select(*KEYS, T.parsed_text("tokens").alias("parsed"))


def _ngrams(spark: SparkSession, root: str) -> DataFrame:
    toks = T.with_tokens(_bodies(spark, root), "body", "tokens")
    return T.with_ngrams(toks, "tokens")


def text_unigrams(spark: SparkSession, root: str) -> DataFrame:
    """Word tokens without sentence marks."""
    return _ngrams(spark, root).select(*KEYS, "unigrams")


def text_bigrams(spark: SparkSession, root: str) -> DataFrame:
    """Adjacent word pairs that do not cross a sentence mark."""
    return _ngrams(spark, root).select(*KEYS, "bigrams")


def text_trigrams(spark: SparkSession, root: str) -> DataFrame:
    """Adjacent word triples that do not cross a sentence mark."""
    return _ngrams(spark, root).select(*KEYS, "trigrams")


def comment_terms(spark: SparkSession, root: str) -> DataFrame:
    """Every comment line with its term bag (NULL for a NULL body)."""
    return T.with_term_bag(_bodies(spark, root), "body", "terms").select(*KEYS, "terms")


def text_terms(spark: SparkSession, root: str) -> DataFrame:
    """Term bag per line: tokens, unigrams, bigrams, trigrams."""
    return comment_terms(spark, root)


def term_bag_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Sizes of the four parts of each line's term bag and its distinct terms."""
    parts = T.with_term_bag(_bodies(spark, root), "body", "terms", keep_parts=True)
    parts = parts.withColumn("__distinct", F.array_distinct("terms"))
    return parts.select(
        *KEYS,
        _nullable_size("tokens").alias("n_tokens"),
        _nullable_size("unigrams").alias("n_unigrams"),
        _nullable_size("bigrams").alias("n_bigrams"),
        _nullable_size("trigrams").alias("n_trigrams"),
        _nullable_size("terms").alias("n_terms"),
        _nullable_size("__distinct").alias("n_distinct_terms"),
    )


def term_occurrences(spark: SparkSession, root: str) -> DataFrame:
    """One row per (line, distinct term) with the term's count in the line."""
    return terms_ops.term_occurrences(comment_terms(spark, root), "terms", keep=KEYS)


def comment_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Terms in at least 10 lines of the whole dump, ranked by total count."""
    return terms_ops.vocabulary(comment_terms(spark, root), "terms")


def approx_comment_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """The dump vocabulary with estimated counts.  The per-term counts are
    combined map-side and are exact, which is within any allowed error; the
    job differs from comment_vocabulary only in its column names."""
    vocab = comment_vocabulary(spark, root)
    return vocab.select(
        "term",
        "term_index",
        F.col("total_count").alias("total_count_estimate"),
        F.col("doc_count").alias("doc_count_estimate"),
    )


def approx_top_terms(spark: SparkSession, root: str) -> DataFrame:
    """The 1,000 terms found in the most lines, estimated in bounded memory:
    each count is within a thousandth of the number of lines."""
    return terms_ops.top_terms_by_lines(comment_terms(spark, root), "terms", k=1000)


def approx_distinct_terms(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog estimate of the distinct terms of the dump, with the line count."""
    return terms_ops.distinct_terms_estimate(comment_terms(spark, root), "terms")


def word_collocations(spark: SparkSession, root: str, min_comments: int = terms_ops.MIN_DOC_COUNT) -> DataFrame:
    """Pairs of neighbouring words in at least min_comments comments, and how
    much more often they stand together than chance would have it (`lift`).
    Each comment counts once, by its latest crawl; a pair never spans a
    sentence mark.

    A pair is counted as one term, its words joined by the space that no word
    can hold.  The counts are written once and summed by first and by second
    word, sums that combine map-side."""
    latest = recrawls.latest_copy(tables.comments(spark, root, KEYS + ["body"]))
    tokens = T.with_tokens(spread(latest.select("body"), basis=tables.comments(spark, root, KEYS)), "body", "tokens")
    following = F.transform("tokens", lambda t, i: F.concat_ws(" ", t, F.get("tokens", i + 1)))
    pairs = F.filter(following, lambda p: p.contains(" ") & ~p.rlike(r"^[!.,?;:] | [!.,?;:]$"))
    path = fresh_path(spark, "word-pairs")
    terms_ops.term_statistics(tokens.select(pairs.alias("terms"))).write.parquet(path)
    words = F.split("term", " ")
    counted = spark.read.parquet(path).select(
        words[0].alias("first_word"), words[1].alias("second_word"), F.col("total_count").alias("pair_count"), F.col("doc_count").alias("comment_count")
    )
    all_pairs = counted.agg(F.sum("pair_count")).first()[0]
    firsts = counted.groupBy("first_word").agg(F.sum("pair_count").alias("__first"))
    seconds = counted.groupBy("second_word").agg(F.sum("pair_count").alias("__second"))
    kept = counted.where(F.col("comment_count") >= min_comments).join(firsts, "first_word").join(seconds, "second_word")
    lift = F.col("pair_count").cast("double") * F.lit(all_pairs) / (F.col("__first").cast("double") * F.col("__second"))
    return kept.select("first_word", "second_word", "pair_count", "comment_count", lift.alias("lift"))


def vocabulary_drift(spark: SparkSession, root: str, top: int = 100, min_doc_count: int = 10) -> DataFrame:
    """The `top` terms whose share of comment lines changes most between the
    early and the late half of the posting window (split at the midpoint of
    the first and last created_utc), among terms in at least min_doc_count
    lines.  Ties go to the smaller term.

    Lines are counted per (term, half) from the per-line distinct terms, an
    aggregate that combines map-side; the window bounds and line totals are
    two scalars."""
    bodies = _bodies_with(spark, root, ["created_utc"])
    bounds = bodies.agg(F.min("created_utc").alias("lo"), F.max("created_utc").alias("hi")).first()
    if bounds["lo"] is None:
        return spark.createDataFrame([], DRIFT_SCHEMA)
    midpoint = (bounds["lo"] + bounds["hi"]) / 2
    lines = T.with_term_bag(bodies, "body", "terms").select(
        F.when(F.col("created_utc") < F.lit(midpoint), F.lit("early")).otherwise(F.lit("late")).alias("half"), "terms"
    )
    totals = {r["half"]: r["n"] for r in lines.groupBy("half").agg(F.count(F.lit(1)).alias("n")).collect()}
    early_lines, late_lines = totals.get("early", 0), totals.get("late", 0)
    occ = terms_ops.term_occurrences(lines, "terms", keep=["half"])
    per_term = occ.groupBy("term").agg(
        F.sum(F.when(F.col("half") == "early", 1).otherwise(0)).cast("bigint").alias("early_doc_count"),
        F.sum(F.when(F.col("half") == "late", 1).otherwise(0)).cast("bigint").alias("late_doc_count"),
    ).where(F.col("early_doc_count") + F.col("late_doc_count") >= min_doc_count)

    def share(count: str, lines_in_half: int) -> F.Column:
        return F.col(count) / F.lit(lines_in_half) if lines_in_half else F.lit(None).cast("double")

    shaped = per_term.select(
        "term", "early_doc_count", "late_doc_count",
        share("early_doc_count", early_lines).alias("early_share"),
        share("late_doc_count", late_lines).alias("late_share"),
    ).withColumn("change", F.col("late_share") - F.col("early_share"))
    return shaped.orderBy(F.abs("change").desc_nulls_last(), F.col("term").asc()).limit(top)


def community_top_terms(spark: SparkSession, root: str, top: int = 20) -> DataFrame:
    """Per community, the `top` terms found in the most comment lines, with
    their line counts and ranks (ties to the smaller term).

    Counts per (community, term) combine map-side.  The per-community
    ranking is a row_number filter, which Spark turns into a per-task limit
    before the shuffle, so a community holding a large share of the lines
    sends at most `top` rows per task to its ranking task."""
    lines = T.with_term_bag(_bodies_with(spark, root, ["community"]), "body", "terms").select("community", "terms")
    occ = terms_ops.term_occurrences(lines, "terms", keep=["community"])
    docs = occ.groupBy("community", "term").agg(F.count(F.lit(1)).cast("bigint").alias("doc_count"))
    order = Window.partitionBy("community").orderBy(F.col("doc_count").desc(), F.col("term").asc())
    ranked = docs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("community", "term", "doc_count", F.col("rank").cast("int"))


def _bodies_with(spark: SparkSession, root: str, extra: list[str]) -> DataFrame:
    stored = sum(size for _, size, _ in file_state(spark, tables.table_path(root, "forum_comments")))
    tasks = max(spark.sparkContext.defaultParallelism, math.ceil(stored / COUNTED_BYTES))
    return spread(tables.comments(spark, root, [*extra, "body"]), tasks)


DRIFT_SCHEMA = (
    "term string, early_doc_count bigint, late_doc_count bigint, early_share double, late_share double, change double"
)


# DuckDB statements of what the jobs above return.

def _lines(columns: str) -> str:
    return D.per_line(f"SELECT id, retrieved_on, {columns} FROM t9")


LOWERED_BODIES_SQL = _lines("lowered")
SQUEEZED_BODIES_SQL = _lines("squeezed")
DELINKED_BODIES_SQL = _lines("delinked")
STRIPPED_BODIES_SQL = _lines("stripped")
BODY_WORDS_SQL = _lines("words")
BODY_TOKENS_SQL = _lines("tokens")
PARSED_BODIES_SQL = _lines("array_to_string(tokens, ' ') AS parsed")
BODY_UNIGRAMS_SQL = _lines("unigrams")
BODY_BIGRAMS_SQL = _lines("bigrams")
BODY_TRIGRAMS_SQL = _lines("trigrams")
BODY_TERMS_SQL = _lines("terms")
TERM_BAG_SIZES_SQL = _lines(
    "CAST(len(tokens) AS BIGINT) AS n_tokens, CAST(len(unigrams) AS BIGINT) AS n_unigrams, "
    "CAST(len(bigrams) AS BIGINT) AS n_bigrams, CAST(len(trigrams) AS BIGINT) AS n_trigrams, "
    "CAST(len(terms) AS BIGINT) AS n_terms, CAST(len(list_distinct(terms)) AS BIGINT) AS n_distinct_terms"
)
TERM_OCCURRENCES_SQL = D.per_line(
    """, lines AS (SELECT row_number() OVER () AS line, id, retrieved_on, terms FROM t9)
    SELECT id, retrieved_on, term, CAST(count(*) AS BIGINT) AS occurrences
    FROM (SELECT line, id, retrieved_on, unnest(terms) AS term FROM lines)
    GROUP BY line, id, retrieved_on, term"""
)
DUMP_VOCABULARY_SQL = f"WITH {D.text_chain()}, {D.vocabulary_from('SELECT terms FROM t9')} SELECT * FROM vocab"
DUMP_VOCABULARY_ESTIMATES_SQL = (
    f"WITH {D.text_chain()}, {D.vocabulary_from('SELECT terms FROM t9')} "
    "SELECT term, term_index, total_count AS total_count_estimate, doc_count AS doc_count_estimate FROM vocab"
)
WORD_PAIRS_SQL = f"""WITH latest AS ({LATEST_COMMENTS_SQL}), {D.text_chain("latest")},
places AS (SELECT id, tokens, unnest(range(1, len(tokens))) AS i FROM t9),
pairs AS (SELECT id, tokens[i] AS a, tokens[i + 1] AS b FROM places
          WHERE tokens[i] NOT IN {D.MARK_LIST} AND tokens[i + 1] NOT IN {D.MARK_LIST}),
counted AS (SELECT a, b, count(*) AS n, count(DISTINCT id) AS d FROM pairs GROUP BY a, b),
summed AS (SELECT *, sum(n) OVER () AS p, sum(n) OVER (PARTITION BY a) AS l, sum(n) OVER (PARTITION BY b) AS r FROM counted)
SELECT a AS first_word, b AS second_word, CAST(n AS BIGINT) AS pair_count, CAST(d AS BIGINT) AS comment_count,
       CAST(n AS DOUBLE) * CAST(p AS DOUBLE) / (CAST(l AS DOUBLE) * CAST(r AS DOUBLE)) AS lift
FROM summed WHERE d >= 10"""
TERM_DRIFT_SQL = f"""WITH {D.text_chain()},
bounds AS (SELECT (min(created_utc) + max(created_utc)) / 2.0 AS mid FROM forum_comments),
lines AS (SELECT row_number() OVER () AS line, CASE WHEN created_utc < (SELECT mid FROM bounds) THEN 'early' ELSE 'late' END AS half, terms FROM t9),
totals AS (SELECT count(*) FILTER (WHERE half = 'early') AS e, count(*) FILTER (WHERE half = 'late') AS l FROM lines),
docs AS (SELECT DISTINCT line, half, term FROM (SELECT line, half, unnest(terms) AS term FROM lines)),
per_term AS (SELECT term, CAST(count(*) FILTER (WHERE half = 'early') AS BIGINT) AS early_doc_count,
                    CAST(count(*) FILTER (WHERE half = 'late') AS BIGINT) AS late_doc_count
             FROM docs GROUP BY term HAVING count(*) >= 10),
shaped AS (SELECT term, early_doc_count, late_doc_count,
                  CASE WHEN (SELECT e FROM totals) > 0 THEN early_doc_count / (SELECT e FROM totals) END AS early_share,
                  CASE WHEN (SELECT l FROM totals) > 0 THEN late_doc_count / (SELECT l FROM totals) END AS late_share
           FROM per_term)
SELECT term, early_doc_count, late_doc_count, CAST(early_share AS DOUBLE) AS early_share, CAST(late_share AS DOUBLE) AS late_share,
       CAST(late_share - early_share AS DOUBLE) AS change
FROM shaped ORDER BY abs(late_share - early_share) DESC NULLS LAST, term ASC LIMIT 100"""
COMMUNITY_TOP_TERMS_SQL = f"""WITH {D.text_chain()},
lines AS (SELECT row_number() OVER () AS line, community, terms FROM t9),
docs AS (SELECT community, term, count(DISTINCT line) AS d FROM (SELECT line, community, unnest(terms) AS term FROM lines)
         GROUP BY community, term),
ranked AS (SELECT community, term, CAST(d AS BIGINT) AS doc_count,
                  CAST(row_number() OVER (PARTITION BY community ORDER BY d DESC, term ASC) AS INTEGER) AS rank FROM docs)
SELECT * FROM ranked WHERE rank <= 20"""
