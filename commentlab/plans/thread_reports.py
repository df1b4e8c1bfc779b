"""Jobs of (spark, root) on how comments answer each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from commentlab.operators import recrawls
from commentlab.operators import reply_trees as trees
from commentlab.plans.table_reports import LATEST_COMMENTS_SQL
from commentlab.session import work_root
from commentlab.sources import tables


def reply_trees(spark: SparkSession, root: str) -> DataFrame:
    """Per comment: the root of its reply tree, its depth and the number of
    replies below it, from the latest crawl of each comment."""
    work_root(spark)  # also sets the context's checkpoint folder
    latest = recrawls.latest_copy(tables.comments(spark, root, ["id", "retrieved_on", "parent_id"]))
    nodes = trees.with_parents(latest).checkpoint()
    return trees.reply_trees(nodes).join(nodes.select("id", "parent_missing"), "id")


# UNION without ALL ends the walks on circles of parents.
REPLY_TREES_SQL = f"""
WITH RECURSIVE latest AS ({LATEST_COMMENTS_SQL}),
node AS (SELECT c.id, p.id AS parent, coalesce(starts_with(c.parent_id, 't1_'), false) AND p.id IS NULL AS parent_missing
         FROM latest c LEFT JOIN latest p ON c.parent_id = 't1_' || p.id),
down AS (SELECT id, id AS root_id, 0 AS depth FROM node WHERE parent IS NULL
         UNION ALL SELECT n.id, d.root_id, d.depth + 1 FROM node n JOIN down d ON n.parent = d.id),
above AS (SELECT id, parent AS ancestor FROM node WHERE parent IS NOT NULL
          UNION SELECT a.id, n.parent FROM above a JOIN node n ON a.ancestor = n.id WHERE n.parent IS NOT NULL),
below AS (SELECT ancestor AS id, count(*) AS replies FROM above GROUP BY ancestor)
SELECT n.id, d.root_id, CAST(d.depth AS BIGINT) AS depth,
       CASE WHEN d.id IS NOT NULL THEN CAST(coalesce(b.replies, 0) AS BIGINT) END AS replies_below, n.parent_missing
FROM node n LEFT JOIN down d ON n.id = d.id LEFT JOIN below b ON n.id = b.id"""
