"""Jobs of (spark, root) on how authors use the forum."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentlab.operators import link_rank, recrawls, sessions
from commentlab.operators.reply_trees import COMMENT_PREFIX
from commentlab.plans.table_reports import LATEST_COMMENTS_SQL
from commentlab.session import work_root
from commentlab.sources import tables


def author_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Per author, the sessions of continuous activity with their comments and
    threads: comments at most an hour apart.  Sessions that never end, or hold
    hundreds of comments, point to automated posting."""
    work_root(spark)  # also sets the context's checkpoint folder
    latest = recrawls.latest_copy(tables.comments(spark, root, ["id", "retrieved_on", "author", "created_utc", "link_id"]))
    found = sessions.sessions(latest, "author", "created_utc", "link_id")
    return found.select("author", "session_start", "session_end", F.col("events").alias("comments"), F.col("items").alias("threads"))


def author_reply_rank(spark: SparkSession, root: str) -> DataFrame:
    """Per author, the replies received from others and a rank in which replies
    from highly ranked authors weigh more; the ranks sum to 1."""
    work_root(spark)
    latest = recrawls.latest_copy(tables.comments(spark, root, ["id", "retrieved_on", "author", "parent_id"])).select("id", "author", "parent_id").checkpoint()
    answered = latest.select(F.concat(F.lit(COMMENT_PREFIX), "id").alias("parent_id"), F.col("author").alias("target"))
    replies = latest.where(F.col("parent_id").startswith(COMMENT_PREFIX)).join(answered, "parent_id").where("author != target")
    links = replies.groupBy(F.col("author").alias("source"), "target").agg(F.count(F.lit(1)).alias("weight")).checkpoint()
    authors = latest.select(F.col("author").alias("node")).distinct()
    received = links.groupBy(F.col("target").alias("node")).agg(F.sum("weight").alias("received"))
    ranked = link_rank.link_rank(authors, links).join(received, "node", "left")
    return ranked.select(F.col("node").alias("author"), F.coalesce("received", F.lit(0)).cast("bigint").alias("replies_received"), "rank")


AUTHOR_SESSIONS_SQL = f"""
WITH latest AS ({LATEST_COMMENTS_SQL}),
paused AS (SELECT author, created_utc, link_id, created_utc - lag(created_utc) OVER (PARTITION BY author ORDER BY created_utc) AS pause FROM latest),
numbered AS (SELECT *, count(*) FILTER (pause IS NULL OR pause > {sessions.GAP_SECONDS})
                       OVER (PARTITION BY author ORDER BY created_utc ROWS UNBOUNDED PRECEDING) AS session FROM paused)
SELECT author, min(created_utc) AS session_start, max(created_utc) AS session_end, count(*) AS comments, count(DISTINCT link_id) AS threads
FROM numbered GROUP BY author, session"""
