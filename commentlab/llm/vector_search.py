"""Exact search for the highest inner products, with two cover trees.

Queries and candidates are both put in trees whose nodes have a centre and a
covering radius.  For a pair of nodes, these bound every inner product; if the
bound is below the worst score that any query of the node still holds, the
whole pair is skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Queries that are shipped to the tasks at once, and candidates in one tree.
QUERY_BLOCK, TREE_POINTS = 8192, 4096
LEAF_POINTS, MOST_CHILDREN = 256, 32


class Node(NamedTuple):
    points: np.ndarray
    centre: np.ndarray
    length: float
    radius: float
    children: list[Node]


def cover_tree(vectors: np.ndarray, points: np.ndarray) -> Node:
    """Children cover half of their parent's radius each; a node that would
    need too many of them is a leaf."""
    centre = vectors[points[0]]
    away = np.linalg.norm(vectors[points] - centre, axis=1)
    radius, left, children = float(away.max()), points, []
    if len(points) > LEAF_POINTS and radius > 0:
        parts = []
        while len(left) and len(parts) < MOST_CHILDREN:
            near = np.linalg.norm(vectors[left] - vectors[left[0]], axis=1) <= radius / 2
            parts.append(left[near])
            left = left[~near]
        children = [cover_tree(vectors, p) for p in parts] if not len(left) else []
    return Node(points, centre, float(np.linalg.norm(centre)), radius, children)


class Best:
    """The k highest scores of each query so far; of equal ones the smallest id."""

    def __init__(self, queries: np.ndarray, ids: np.ndarray, k: int) -> None:
        self.queries, self.ids, self.k = queries, ids, k
        self.scores = np.full((len(ids), k), -np.inf)
        self.found = np.full((len(ids), k), np.iinfo(np.int64).max)
        self.tree = cover_tree(queries, np.arange(len(ids)))

    def visit(self, q: Node, c: Node, vectors: np.ndarray, ids: np.ndarray) -> None:
        bound = q.centre @ c.centre + q.radius * c.length + c.radius * q.length + q.radius * c.radius
        if bound + abs(bound) * 1e-9 + 1e-6 < self.scores[q.points, -1].min():
            return
        if c.children and (c.radius >= q.radius or not q.children):
            for child in sorted(c.children, key=lambda x: -(q.centre @ x.centre)):
                self.visit(q, child, vectors, ids)
        elif q.children:
            for child in q.children:
                self.visit(child, c, vectors, ids)
        else:
            self.compare(q.points, vectors[c.points], ids[c.points])

    def compare(self, rows: np.ndarray, vectors: np.ndarray, ids: np.ndarray) -> None:
        scores = self.queries[rows] @ vectors.T
        scores[self.ids[rows][:, None] == ids] = -np.inf
        open_ = np.flatnonzero(scores.max(axis=1) >= self.scores[rows, -1])
        for k in open_:
            row, worst = rows[k], self.scores[rows[k], -1]
            better = np.flatnonzero((scores[k] >= worst) & (scores[k] > -np.inf))
            all_scores, all_ids = np.r_[self.scores[row], scores[k, better]], np.r_[self.found[row], ids[better]]
            order = np.lexsort((all_ids, -all_scores))
            once = np.sort(np.unique(all_ids[order], return_index=True)[1])  # a repeated id counts once
            order = order[once][: self.k]
            self.scores[row], self.found[row] = -np.inf, np.iinfo(np.int64).max
            self.scores[row, : len(order)], self.found[row, : len(order)] = all_scores[order], all_ids[order]


def _matrix(lists: pa.Array, size: int) -> np.ndarray:
    """One row per list; shorter ones are filled up with zeros, longer ones cut
    to the queries' size, where the rest would meet zeros."""
    lengths = np.diff(np.asarray(lists.offsets))
    out = np.zeros((len(lists), size))
    row, values = np.repeat(np.arange(len(lists)), lengths), np.asarray(lists.flatten())
    column = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out[row[column < size], column[column < size]] = values[column < size]
    return out


def highest_products(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Both have `id` and `vector`.  Returns `query_id`, `rank` (from 1), `id`
    and `score`: the k candidates with the highest inner product, without the
    query's own id; of equal scores the smaller id is first.

    An id that occurs in several rows counts once, with its highest score.
    Rows with a null id or vector, or with a null or non-finite component, take
    no part.  Integer scores are exact up to 2**53.  Queries are read to the
    driver in blocks; each is compared with all candidates.
    """
    usable = "id IS NOT NULL AND vector IS NOT NULL AND forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"
    typed = lambda df: df.select(F.col("id").cast("long").alias("id"), F.col("vector").cast("array<double>").alias("vector")).where(usable)
    queries, candidates = typed(queries).dropDuplicates(["id"]), typed(candidates)
    schema, found = "query_id bigint, id bigint, score double", None
    parts = 1 + queries.count() // QUERY_BLOCK
    for part in range(parts):
        block = queries.where(F.pmod(F.xxhash64("id"), F.lit(parts)) == part).orderBy("id").collect()
        if not block:
            continue
        size = max(len(r.vector) for r in block)
        matrix = _matrix(pa.array([r.vector for r in block], pa.list_(pa.float64())), size)
        shipped = queries.sparkSession.sparkContext.broadcast((matrix, np.array([r.id for r in block])))

        def search(batches: Iterator[pa.RecordBatch], shipped=shipped) -> Iterator[pa.RecordBatch]:
            best = None
            for batch in batches:
                for at in range(0, batch.num_rows, TREE_POINTS):
                    rows = batch.slice(at, TREE_POINTS)
                    best = best or Best(*shipped.value, k)
                    vectors = _matrix(rows.column(1), best.queries.shape[1])
                    best.visit(best.tree, cover_tree(vectors, np.arange(len(vectors))), vectors, np.asarray(rows.column(0)))
            if best:
                filled = np.isfinite(best.scores)
                yield pa.RecordBatch.from_arrays([pa.array(x[filled]) for x in (np.repeat(best.ids, k).reshape(-1, k), best.found, best.scores)], names=["query_id", "id", "score"])

        one = candidates.mapInArrow(search, schema)
        found = one if found is None else found.union(one)
    if found is None:
        found = queries.sparkSession.createDataFrame([], schema)
    found = found.groupBy("query_id", "id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def nearest_embeddings(spark, root: str) -> DataFrame:
    """For every fiftieth embedding: the five others with the highest inner
    product, in steps of 1/256."""
    scaled = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")).cast("double"))
    # Rounding makes a number of NaN, so unusable components are kept as they are.
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = spark.read.parquet(f"{root}/embeddings.parquet").where(finite).select(F.col("vec_id").alias("id"), scaled.alias("vector"))
    found = highest_products(vectors.where("id % 50 = 0"), vectors, 5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("score").cast("long").alias("score"))
