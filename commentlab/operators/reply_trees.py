"""Trees of replies: every comment's root, depth and number of replies below.

Parents are followed by pointer jumping.  After s steps a comment knows its
ancestor 2**s levels up and how many replies lie less than 2**s levels below
it, so the number of steps grows with the logarithm of the deepest thread.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMMENT_PREFIX = "t1_"


def with_parents(comments: DataFrame) -> DataFrame:
    """`comments` has one row per `id`, and `parent_id`.  Returns `id`, `parent`
    (NULL unless it is among the comments) and `parent_missing`: the comment
    replies to one that is not."""
    named = comments.select("id", F.when(F.col("parent_id").startswith(COMMENT_PREFIX), F.expr("substring(parent_id, 4)")).alias("named"))
    known = comments.select(F.col("id").alias("parent"))
    linked = named.where("named IS NOT NULL").join(known, F.col("named") == F.col("parent"), "left")
    replies = linked.select("id", "parent", F.col("parent").isNull().alias("parent_missing"))
    return replies.union(named.where("named IS NULL").select("id", F.lit(None).cast("string"), F.lit(False)))


def reply_trees(nodes: DataFrame) -> DataFrame:
    """`nodes` has unique `id` and `parent`, NULL for roots.  Returns `id`,
    `root_id`, `depth` and `replies_below`; the three are NULL for nodes on a
    circle of parents and for all that lead to one.

    Replies to one comment are summed before they are shuffled, and roots take
    no part in the joins on ancestors, so a thread with a large share of all
    comments is no hot spot."""
    state = nodes.select(
        "id", F.col("parent").alias("ancestor"), F.coalesce("parent", "id").alias("root_id"),
        F.col("parent").isNotNull().cast("long").alias("depth"), F.lit(1).cast("long").alias("size"),
    ).checkpoint()
    climbing = state.where("ancestor IS NOT NULL")
    open_before, open_now = None, climbing.count()
    while open_now and open_now != open_before:  # each step ends some path, until only circles are left
        ahead = state.select(F.col("id").alias("ancestor"), F.col("ancestor").alias("next"), F.col("root_id").alias("next_root"), F.col("depth").alias("further"))
        climbed = climbing.join(ahead, "ancestor").select("id", F.col("next").alias("ancestor"), F.col("next_root").alias("root_id"), (F.col("depth") + F.col("further")).alias("depth"), "size")
        gained = climbing.groupBy(F.col("ancestor").alias("id")).agg(F.sum("size").alias("gained"))
        moved = climbed.union(state.where("ancestor IS NULL")).join(gained, "id", "left")
        state = moved.select("id", "ancestor", "root_id", "depth", (F.col("size") + F.coalesce("gained", F.lit(0))).alias("size")).checkpoint()
        climbing = state.where("ancestor IS NOT NULL")
        open_before, open_now = open_now, climbing.count()
    rooted = F.col("ancestor").isNull()
    return state.select("id", F.when(rooted, F.col("root_id")).alias("root_id"), F.when(rooted, F.col("depth")).alias("depth"), F.when(rooted, F.col("size") - 1).alias("replies_below"))
