"""Reply trees against walking up parent by parent."""

import random

from commentlab.operators import reply_trees
from commentlab.session import work_root


def walked(parents):
    """Root and depth by following parents one at a time; None on circles."""
    out = {}
    for node in parents:
        path, at = [], node
        while at is not None and at not in out and at not in path:
            path.append(at)
            at = parents[at]
        known = (path[-1], -1) if at is None else out.get(at)
        for back, one in enumerate(reversed(path), 1):
            out[one] = known and (known[0], known[1] + back)
    return out


def check(spark, parents):
    work_root(spark)
    rows = reply_trees.reply_trees(spark.createDataFrame(list(parents.items()), "id string, parent string")).collect()
    wanted = walked(parents)
    below = dict.fromkeys(parents, 0)
    for node in sorted((n for n in parents if wanted[n]), key=lambda n: -wanted[n][1]):
        if parents[node] is not None:
            below[parents[node]] += 1 + below[node]
    assert len(rows) == len(parents)
    for r in rows:
        assert (r.root_id, r.depth, r.replies_below) == ((*wanted[r.id], below[r.id]) if wanted[r.id] else (None, None, None)), r


def test_long_chain_and_circles(spark):
    chain = {str(k): str(k - 1) if k else None for k in range(10_000)}
    circles = {"a": "b", "b": "c", "c": "a", "leads": "a", "leads2": "leads", "self": "self", "alone": None}
    check(spark, chain | circles)


def test_random_trees_with_a_hot_parent(spark):
    rng = random.Random(3)
    parents = {"0": None}
    for k in range(1, 1500):
        parents[str(k)] = rng.choice([None, "0", "0", str(rng.randrange(k)), str(k - 1)])
    check(spark, parents)


def test_missing_parents(spark):
    rows = [("a", "t3_x"), ("b", "t1_a"), ("c", "t1_gone"), ("d", None), ("e", "T1_a"), ("f", "t1_")]
    found = reply_trees.with_parents(spark.createDataFrame(rows, "id string, parent_id string")).collect()
    assert {tuple(r) for r in found} == {("a", None, False), ("b", "a", False), ("c", None, True), ("d", None, False), ("e", None, False), ("f", None, True)}
    assert reply_trees.with_parents(spark.createDataFrame([], "id string, parent_id string")).count() == 0
