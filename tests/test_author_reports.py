"""Sessions and reply ranks of authors against plain Python and a dense solution."""

import os
import random

import numpy as np
import pytest

from commentlab.operators import link_rank, sessions
from commentlab.plans import author_reports
from commentlab.session import work_root


def test_sessions_equal_walking_through_the_events(spark):
    work_root(spark)
    dice = random.Random(5)
    events = [(dice.choice(["a", "A", None]), dice.randrange(-3000, 3000), dice.choice(["x", "y", None])) for _ in range(400)]
    events += [("edge", 0, "x"), ("edge", 10, "x"), ("edge", 21, "x"), ("edge", 21, "x"), ("none", None, "x")]
    wanted = []
    for key in {e[0] for e in events}:
        open_session = None
        for _, time, item in sorted((e for e in events if e[0] == key and e[1] is not None), key=lambda e: e[1]):
            if open_session is None or time - open_session[2] > 10:
                open_session = [key, time, time, 0, set()]
                wanted.append(open_session)
            open_session[2] = time
            open_session[3] += 1
            open_session[4] |= {item} - {None}
    found = sessions.sessions(spark.createDataFrame(events, "who string, at bigint, item string"), "who", "at", "item", gap=10)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(((k, a, b, n, len(i)) for k, a, b, n, i in wanted), key=str)
    assert found.where("who = 'edge'").count() == 2


def solved(nodes, links, damping=0.85):
    place = {n: i for i, n in enumerate(nodes)}
    size = len(nodes)
    step = np.zeros((size, size))
    for source, target, weight in links:
        step[place[target], place[source]] += weight
    out = step.sum(axis=0)
    step = np.where(out > 0, step / np.where(out > 0, out, 1), 1 / size)
    return dict(zip(nodes, np.linalg.solve(np.eye(size) - damping * step, np.full(size, (1 - damping) / size))))


@pytest.mark.parametrize("shape", ["random", "circle", "star", "none"])
def test_ranks_equal_the_dense_solution(spark, shape):
    work_root(spark)
    nodes = [f"n{i}" for i in range(30)]
    dice = random.Random(7)
    links = {
        "random": [(a, b, dice.randrange(1, 9)) for a in nodes[:20] for b in dice.sample(nodes, 4) if a != b],
        "circle": [("n0", "n1", 1), ("n1", "n0", 5), ("n2", "n0", 1)],
        "star": [(n, "n0", 2) for n in nodes[1:]],
        "none": [],
    }[shape]
    found = link_rank.link_rank(spark.createDataFrame([(n,) for n in nodes], "node string"), spark.createDataFrame(links, "source string, target string, weight bigint"))
    ranks = {r.node: r["rank"] for r in found.collect()}
    assert ranks == pytest.approx(solved(nodes, links), rel=2e-5)
    assert sum(ranks.values()) == pytest.approx(1)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_author_ranks_follow_the_replies(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    latest = {}
    for row in spark.read.parquet(f"{root}/forum_comments.parquet").select("id", "retrieved_on", "author", "parent_id").collect():
        if row.id not in latest or row.retrieved_on > latest[row.id].retrieved_on:
            latest[row.id] = row
    authors = sorted({r.author for r in latest.values()})
    links = [(r.author, latest[r.parent_id[3:]].author, 1) for r in latest.values() if (r.parent_id or "").startswith("t1_") and r.parent_id[3:] in latest]
    links = [link for link in links if link[0] != link[1]]
    found = {r.author: r for r in author_reports.author_reply_rank(spark, root).collect()}
    assert {a: r["rank"] for a, r in found.items()} == pytest.approx(solved(authors, links), rel=1e-4)
    assert {a: r.replies_received for a, r in found.items()} == {a: sum(t == a for _, t, _ in links) for a in authors}
