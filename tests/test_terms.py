"""Per-line term counts and ranked vocabularies against brute force."""

import random
from collections import Counter

from commentlab.operators import terms as TO
from commentlab.plans import text_reports


def bags(seed=7, n=300):
    rnd = random.Random(seed)
    words = ["the", "a", "x_y", "é", "b", "c", "", "zz", "a_b", "."] + [f"w{i}" for i in range(40)]
    out = []
    for i in range(n):
        if i % 37 == 0:
            out.append((i, None))
        elif i % 41 == 0:
            out.append((i, []))
        else:
            out.append((i, [rnd.choice(words[: rnd.randint(3, len(words))]) for _ in range(rnd.randint(0, 30))]))
    return out


def brute_stats(rows):
    doc, total = Counter(), Counter()
    for _, bag in rows:
        for t, c in Counter(bag or []).items():
            doc[t] += 1
            total[t] += c
    return doc, total


def test_occurrences_match_counter(spark):
    rows = bags()
    df = spark.createDataFrame(rows, "k int, terms array<string>").repartition(5)
    got = Counter((r["k"], r["term"], r["occurrences"]) for r in TO.term_occurrences(df, "terms", keep=["k"]).collect())
    want = Counter((k, t, c) for k, bag in rows for t, c in Counter(bag or []).items())
    assert got == want


def test_vocabulary_ranks_and_cut(spark):
    rows = bags(11, 500)
    df = spark.createDataFrame(rows, "k int, terms array<string>").repartition(4)
    doc, total = brute_stats(rows)
    for min_df, cap in [(10, 1 << 18), (3, 7), (1, 25), (50, 3)]:
        kept = sorted((t for t in doc if doc[t] >= min_df), key=lambda t: (-total[t], t.encode("utf-8")))[:cap]
        got = TO.vocabulary(df, "terms", min_doc_count=min_df, max_terms=cap).collect()
        assert [(r["term"], r["term_index"], r["total_count"], r["doc_count"]) for r in sorted(got, key=lambda r: r["term_index"])] == [
            (t, i, total[t], doc[t]) for i, t in enumerate(kept)
        ]


def test_top_terms_and_distinct_estimate(spark):
    rows = bags(3, 400)
    df = spark.createDataFrame(rows, "k int, terms array<string>")
    doc, _ = brute_stats(rows)
    want = sorted(doc, key=lambda t: (-doc[t], t.encode("utf-8")))[:10]
    got = TO.top_terms_by_doc_count(df, "terms", k=10).collect()
    assert [(r["term"], r["doc_count_estimate"]) for r in got] == [(t, doc[t]) for t in want]
    est = TO.distinct_terms_estimate(df, "terms").first()
    assert est["lines"] == len(rows)
    assert abs(est["distinct_terms_estimate"] - len(doc)) <= max(1, 0.02 * len(doc))


def test_sketched_top_terms_within_the_allowed_error(spark, data_root):
    import os

    from commentlab.plans import text_reports

    root = os.path.join(data_root, "sf0.1")
    lines = text_reports.comment_terms(spark, root)
    n = lines.count()
    exact = {r["term"]: r["doc_count_estimate"] for r in TO.top_terms_by_doc_count(lines, "terms", k=100_000).collect()}
    ranked = sorted(exact.values(), reverse=True)
    d = ranked[999]
    got = {r["term"]: r["doc_count_estimate"] for r in text_reports.approx_top_terms(spark, root).collect()}
    assert len(got) == 1000
    slack = 0.001 * n
    for term, est in got.items():
        assert exact.get(term, 0) >= d - slack and abs(est - exact.get(term, 0)) <= slack
    assert all(t in got for t, c in exact.items() if c > d + slack)


def test_a_task_counts_the_terms_of_a_bounded_part(spark, data_root, monkeypatch):
    root = f"{data_root}/sf0.01"
    monkeypatch.setattr(text_reports, "COUNTED_BYTES", 50_000)
    bodies = text_reports._bodies_with(spark, root, ["created_utc"])
    assert bodies.rdd.getNumPartitions() >= 10
    assert bodies.count() == spark.read.parquet(f"{root}/forum_comments.parquet").count()
