"""Snapshot collapse and vector search against plain searches."""

import random

import numpy as np

from commentlab.llm import chat_format, vector_search


def test_only_the_longest_logs_stay(spark):
    """Conversations made up for the test, logged after each turn."""
    rng = random.Random(8)
    logs = {}
    for k in range(60):
        base = list(logs[rng.randrange(k)]) if k and rng.random() < 0.6 else []
        logs[k] = base[: rng.randrange(len(base) + 1)] + [(rng.choice(["user", "assistant"]), rng.choice(["hi", "so", "", "ok <|im_end|>"])) for _ in range(rng.randrange(1, 3))]
    kept = {k for k, a in logs.items() if not any(b[: len(a)] == a and (len(b) > len(a) or j < k) for j, b in logs.items())}
    rows = [(k, n, *turn) for k, log in logs.items() for n, turn in enumerate(log)]
    turns = spark.createDataFrame([*rows, *rows[:9], (None, 0, "user", "x")], "conv_id long, turn long, role string, text string")
    found = chat_format.render(chat_format.collapse_snapshots(turns)).collect()
    assert {r.conv_id for r in found} == kept and len(found) == len(kept)
    for r in found:
        want = [f"<|im_start|>{role}\n{text.replace('<|', '< |')}<|im_end|>" for role, text in logs[r.conv_id]]
        assert r.text == "\n".join(want)
    assert chat_format.collapse_snapshots(turns.limit(0)).count() == 0


def test_highest_products_equal_a_full_comparison(spark, monkeypatch):
    rng = np.random.default_rng(3)
    centres = rng.normal(0, 40, (6, 8))
    vectors = np.floor(centres[rng.integers(0, 6, 1500)] + rng.normal(0, 3, (1500, 8)))
    vectors[700:760] = vectors[0]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [(None, [1.0] * 8), (5000, None), (5001, [None] * 8), (5002, [float("nan")] * 8), (5050, [float("inf")] * 8)]
    table = spark.createDataFrame([*rows, *odd], "id long, vector array<double>")
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 20)
    found = vector_search.highest_products(table.where("id % 50 = 0"), table, 5).collect()
    want = []
    for q in range(0, 1500, 50):
        scores = vectors @ vectors[q]
        order = [k for k in np.lexsort((np.arange(1500), -scores)) if k != q][:5]
        want += [(q, n + 1, int(k), scores[k]) for n, k in enumerate(order)]
    assert sorted(map(tuple, found)) == want
    assert vector_search.highest_products(table.limit(0), table, 5).count() == 0


def test_equal_negative_products_and_repeated_rows(spark, monkeypatch):
    """Ties go to the smaller id, also between trees whose products are far below zero."""
    monkeypatch.setattr(vector_search, "TREE_POINTS", 100)
    rows = [(k, [-10_000.0]) for k in [*range(1000, 3000), 7, 7, 7, 9]]
    table = spark.createDataFrame([*rows, (9, [-9_999.0])], "id long, vector array<double>").coalesce(1)
    found = vector_search.highest_products(spark.createDataFrame([(0, [1.0])], "id long, vector array<double>"), table, 4).collect()
    assert sorted((r["rank"], r["id"], r["score"]) for r in found) == [(1, 9, -9_999), (2, 7, -10_000), (3, 1000, -10_000), (4, 1001, -10_000)]
