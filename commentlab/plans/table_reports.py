"""Jobs over the raw tables: filters, the label join, label parsing and
quality reports, re-crawl merging and the Parquet sink."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentlab.operators import filters, joins, recrawls
from commentlab.plans import duck_sql as D
from commentlab.operators import labels as label_ops
from commentlab.session import fresh_path
from commentlab.sources import staging, tables
from commentlab.schemas import COMMENT_COLUMNS


def filter_sarcasm(spark: SparkSession, root: str) -> DataFrame:
    """Comments without the /s sarcasm marker."""
    return filters.drop_sarcasm(tables.comments(spark, root))


def filter_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Comments that do not open with the escaped quote marker &gt."""
    return filters.drop_quotes(tables.comments(spark, root))


def filter_comments(spark: SparkSession, root: str) -> DataFrame:
    """Comments that are neither sarcastic nor quoting, all columns kept."""
    return filters.drop_sarcasm_and_quotes(tables.comments(spark, root))


def join_labels(spark: SparkSession, root: str) -> DataFrame:
    """Label lines joined to comment lines by id."""
    labels = tables.labels(spark, root, ["input_id", "label_main"])
    comments = tables.comments(spark, root, ["id", "retrieved_on", "body"])
    return joins.join_labels(labels, comments).select("input_id", "label_main", "id", "retrieved_on", "body")


def labels_without_comment(spark: SparkSession, root: str) -> DataFrame:
    """Label lines whose id names no comment."""
    labels = tables.labels(spark, root, ["input_id", "label_main"])
    comments = tables.comments(spark, root, ["id"])
    return joins.labels_without_comment(labels, comments)


def label_positive(spark: SparkSession, root: str) -> DataFrame:
    """Parseable label lines with the positive target."""
    labels = tables.labels(spark, root, ["input_id", "label_main"])
    return label_ops.with_targets(labels).select("input_id", "label_main", "poslabel")


def label_negative(spark: SparkSession, root: str) -> DataFrame:
    """Parseable label lines with the negative target."""
    labels = tables.labels(spark, root, ["input_id", "label_main"])
    return label_ops.with_targets(labels).select("input_id", "label_main", "neglabel")


def label_targets(spark: SparkSession, root: str) -> DataFrame:
    """Parseable label lines with the stance and both targets."""
    labels = tables.labels(spark, root, ["input_id", "label_main"])
    return label_ops.with_targets(labels).select("input_id", "stance", "poslabel", "neglabel")


def quarantine_bad_labels(spark: SparkSession, root: str) -> DataFrame:
    """Label lines whose main label is not an integer, with the reason."""
    labels = tables.labels(spark, root, ["input_id", "label_main"])
    return label_ops.quarantine(labels).select("input_id", "label_main", "reason")


def label_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Ids whose label lines disagree."""
    return label_ops.conflicts(tables.labels(spark, root))


def label_class_balance(spark: SparkSession, root: str) -> DataFrame:
    """Label lines per stance class."""
    return label_ops.class_balance(tables.labels(spark, root, ["label_main"]))


def merge_comment_recrawls(spark: SparkSession, root: str) -> DataFrame:
    """The latest crawled copy of each comment."""
    return recrawls.latest_copy(tables.comments(spark, root))


def merge_submission_recrawls(spark: SparkSession, root: str) -> DataFrame:
    """The latest crawled copy of each submission."""
    return recrawls.latest_copy(tables.submissions(spark, root))


def comment_repeat_report(spark: SparkSession, root: str) -> DataFrame:
    """Repeated comment ids: lines, crawls, exact repeats, changed text."""
    return recrawls.repeat_report(tables.comments(spark, root, ["id", "retrieved_on", "body"]))


def comment_thread_context(spark: SparkSession, root: str) -> DataFrame:
    """The latest crawl of every comment with the latest crawl of its
    thread's submission; comments whose submission is missing are kept.

    Both sides are reduced to their latest copies first (combined map-side),
    then joined on the thread id.  A pinned thread can hold a large share of
    all comments; adaptive execution splits such a skewed join partition
    across tasks, and broadcasts the submission side when it is small."""
    comments = recrawls.latest_copy(
        tables.comments(spark, root, ["id", "link_id", "community", "created_utc", "retrieved_on", "score"])
    )
    submissions = recrawls.latest_copy(
        tables.submissions(spark, root, ["id", "title", "score", "domain", "is_self", "over_18", "retrieved_on"])
    ).select(
        F.concat(F.lit("t3_"), F.col("id")).alias("link_id"),
        F.col("id").alias("submission_id"),
        "title",
        F.col("score").alias("submission_score"),
        "domain",
        "is_self",
        "over_18",
    )
    joined = comments.join(submissions, "link_id", "left")
    return joined.select(
        "id", "link_id", "community", "created_utc", "score", "submission_id", "title",
        "submission_score", "domain", "is_self", "over_18",
        F.col("submission_id").isNotNull().alias("has_submission"),
    )


def sink_parquet(spark: SparkSession, root: str) -> DataFrame:
    """The comment table written to a new Parquet path and read back."""
    path = fresh_path(spark, "sink-comments")
    return staging.sink_parquet(tables.comments(spark, root, COMMENT_COLUMNS), path)


# DuckDB statements of what the jobs above return.

_KEPT_BODY = "body IS NOT NULL AND NOT contains(body, '/s') AND NOT starts_with(body, '&gt')"
NOT_SARCASTIC_SQL = "SELECT * FROM forum_comments WHERE body IS NOT NULL AND NOT contains(body, '/s')"
NOT_QUOTING_SQL = "SELECT * FROM forum_comments WHERE body IS NOT NULL AND NOT starts_with(body, '&gt')"
KEPT_COMMENTS_SQL = f"SELECT * FROM forum_comments WHERE {_KEPT_BODY}"
LABELLED_COMMENTS_SQL = (
    "SELECT l.input_id, l.label_main, c.id, c.retrieved_on, c.body "
    "FROM stance_labels l JOIN forum_comments c ON l.input_id = c.id"
)
ORPHAN_LABELS_SQL = (
    "SELECT input_id, label_main FROM stance_labels l "
    "WHERE NOT EXISTS (SELECT 1 FROM forum_comments c WHERE c.id = l.input_id)"
)
POSITIVE_TARGETS_SQL = (
    f"SELECT input_id, label_main, {D.target('label_main', 1)} AS poslabel "
    f"FROM stance_labels WHERE {D.valid_label('label_main')}"
)
NEGATIVE_TARGETS_SQL = (
    f"SELECT input_id, label_main, {D.target('label_main', -1)} AS neglabel "
    f"FROM stance_labels WHERE {D.valid_label('label_main')}"
)
BOTH_TARGETS_SQL = (
    f"SELECT input_id, {D.stance('label_main')} AS stance, {D.target('label_main', 1)} AS poslabel, "
    f"{D.target('label_main', -1)} AS neglabel FROM stance_labels WHERE {D.valid_label('label_main')}"
)
UNPARSEABLE_LABELS_SQL = (
    "SELECT input_id, label_main, CASE WHEN label_main IS NULL THEN 'null' ELSE 'not_integer' END AS reason "
    f"FROM stance_labels WHERE NOT {D.valid_label('label_main')}"
)
CONFLICTING_LABELS_SQL = """
SELECT input_id, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(DISTINCT label_main) + max(CASE WHEN label_main IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_main
FROM stance_labels GROUP BY input_id
HAVING count(DISTINCT {'a': label_one, 'b': label_two, 'c': label_main}) > 1"""
LINES_PER_CLASS_SQL = f"""
SELECT valid, stance, CAST(count(*) AS BIGINT) AS lines,
       CASE WHEN valid THEN coalesce(CAST(stance = 1 AS INTEGER), 0) END AS positive_target,
       CASE WHEN valid THEN coalesce(CAST(stance = -1 AS INTEGER), 0) END AS negative_target
FROM (SELECT {D.valid_label('label_main')} AS valid, {D.stance('label_main')} AS stance FROM stance_labels)
GROUP BY valid, stance"""
LATEST_COMMENTS_SQL = (
    "SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC) AS rn "
    "FROM forum_comments) WHERE rn = 1"
)
LATEST_SUBMISSIONS_SQL = (
    "SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC) AS rn "
    "FROM forum_submissions) WHERE rn = 1"
)
REPEATED_IDS_SQL = """
SELECT id, CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT retrieved_on) AS BIGINT) AS crawls,
       CAST(count(*) - count(DISTINCT retrieved_on) AS BIGINT) AS exact_repeats,
       count(DISTINCT body) + max(CASE WHEN body IS NULL THEN 1 ELSE 0 END) > 1 AS body_changed
FROM forum_comments GROUP BY id HAVING count(*) >= 2"""
ALL_COMMENTS_SQL = "SELECT * FROM forum_comments"
THREAD_CONTEXT_SQL = f"""
WITH c AS ({LATEST_COMMENTS_SQL}),
s AS ({LATEST_SUBMISSIONS_SQL})
SELECT c.id, c.link_id, c.community, c.created_utc, c.score, s.id AS submission_id, s.title,
       s.score AS submission_score, s.domain, s.is_self, s.over_18, s.id IS NOT NULL AS has_submission
FROM c LEFT JOIN s ON c.link_id = 't3_' || s.id"""
