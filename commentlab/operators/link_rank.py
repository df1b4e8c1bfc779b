"""Rank the nodes of a weighted graph by the links they receive, links from
highly ranked nodes weighing more (PageRank).

A node without links passes its rank to all nodes alike.  That only scales the
result, so the steps leave it out and the ranks are scaled to sum to 1 at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DAMPING = 0.85


def link_rank(nodes: DataFrame, links: DataFrame, damping: float = DAMPING, tolerance: float = 1e-6, steps_per_round: int = 5) -> DataFrame:
    """`nodes` has unique `node`; `links` has `source`, `target` and a positive
    `weight`, one row per pair, between nodes.  Returns `node` and `rank`.

    Steps go on until none changes a rank by more than `tolerance` of itself.
    What is then missing is at most about damping / (1 - damping) times that.
    Each round of steps ends in a checkpoint, from which lost tasks start again."""
    out = links.groupBy("source").agg(F.sum("weight").alias("out"))
    passed = links.join(out, "source").select("source", "target", (F.lit(damping) * F.col("weight") / F.col("out")).alias("share")).checkpoint()
    start = nodes.select("node", F.lit(1.0).alias("rank")).checkpoint()
    ranks = start

    def step(current: DataFrame) -> DataFrame:
        # Ranks meant for one node are summed in each task before the shuffle.
        received = passed.join(current.withColumnRenamed("node", "source"), "source").select(F.col("target").alias("node"), (F.col("share") * F.col("rank")).alias("rank"))
        return start.union(received).groupBy("node").agg(F.sum("rank").alias("rank"))

    change = 1.0
    while change > tolerance:
        for _ in range(steps_per_round - 1):
            ranks = step(ranks)
        ranks = ranks.checkpoint()
        after = step(ranks).checkpoint()
        moved = after.join(ranks.withColumnRenamed("rank", "before"), "node")
        change = moved.agg(F.max((F.col("rank") - F.col("before")) / F.col("rank"))).first()[0] or 0.0
        ranks = after
    total = ranks.agg(F.sum("rank")).first()[0]
    return ranks.select("node", (F.col("rank") / F.lit(total)).alias("rank"))
