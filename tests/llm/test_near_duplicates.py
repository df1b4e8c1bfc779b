"""Near-duplicate classes against a comparison of all pairs."""

import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest

from commentlab.llm import near_duplicates
from commentlab.llm.components import components


def bag(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))] if words else []


def exact(a, b):
    """The definition: for each shared item, one over the sum of the larger ratios."""
    x, y = Counter(a), Counter(b)
    keys = x.keys() | y.keys()
    if 3 * len(x.keys() & y.keys()) < len(keys):
        return 0.0  # below 0.5 for all bags compared here
    return sum(1 / sum(max(x.get(j, 0) / x[i], y.get(j, 0) / y[i]) for j in keys) for i in x.keys() & y.keys())


def smallest_linked(links, nodes):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if label[a] != label[b]:
                label[a] = label[b] = min(label[a], label[b])
                changed = True
    return label


def test_classes_equal_those_of_all_pairs(spark):
    rng = random.Random(11)
    rows = []
    for _ in range(25):  # texts made up for the test, with copies that differ in a few words
        base = [f"w{rng.randrange(5000)}" for _ in range(rng.choice([3, 30, 60, 90]))]
        for _ in range(rng.randrange(1, 7)):
            words = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, len(words) // 50])):
                words[rng.randrange(len(words))] = "changed"
            rows.append(" ".join(words))
    rows += [rows[0].upper().replace(" ", ", ")] * 12 + [None, "", "...", "alone", "Alone!", "b " * 3000, "b " * 2500 + "c"]
    ids = rng.sample(range(1000), len(rows))
    table = list(zip(ids, rows, strict=True))
    bags = {k: bag(t) for k, t in table}
    links = [(a, b) for a, b in itertools.combinations(bags, 2) if exact(bags[a], bags[b]) >= 0.8]
    assert 0 < len(links)
    found = near_duplicates.duplicate_classes(spark.createDataFrame([*table, table[0], (None, rows[0])], "doc_id long, text string"))
    assert dict(map(tuple, found.collect())) == smallest_linked(links, bags)
    assert found.count() == len(table)


def test_copies_among_texts_that_share_a_template(spark, monkeypatch):
    """Texts made up for the test: all are alike, but only the pairs are copies."""
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCS", 50)
    rng = random.Random(5)
    template, rows = [f"t{k}" for k in range(200)], []
    for k in range(300):
        own = [f"w{rng.randrange(10**6)}" for _ in range(36)]
        rows.append((k, " ".join(template + own)))
        if k < 100:
            rows.append((1000 + k, " ".join(template + [f"c{k}" if at in (4, 13, 22, 31) else w for at, w in enumerate(own)])))
    bags = {k: bag(t) for k, t in rows}
    assert all(exact(bags[k], bags[1000 + k]) > 0.8 for k in range(100))
    assert max(exact(bags[0], bags[k]) for k in range(1, 300)) < 0.75
    found = dict(map(tuple, near_duplicates.duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()))
    assert found == {k: k % 1000 for k, _ in rows}


def test_no_pair_is_more_similar_than_its_bound():
    rng = np.random.default_rng(3)
    bags = [rng.integers(0, 60, rng.integers(1, 90)).astype(np.uint32) for _ in range(40)] + [np.arange(k, k + 50, dtype=np.uint32) for k in range(9)]
    every = np.arange(len(bags))
    bounds = near_duplicates.highest_similarities(bags, every, every)
    similar = np.array([[near_duplicates.probability_jaccard(a, b) for b in bags] for a in bags])
    assert (similar <= bounds + 1e-5).all()
    assert bounds[40:, 40:] == pytest.approx(similar[40:, 40:], abs=1e-5)


def test_registers_agree_as_often_as_bags_are_similar():
    rng = np.random.default_rng(2)
    a = rng.integers(1, 80, 300).astype(np.uint64)
    b = np.r_[a[:200], rng.integers(60, 140, 150).astype(np.uint64)]
    wanted = near_duplicates.probability_jaccard(a, b)
    assert wanted == pytest.approx(exact(a.tolist(), b.tolist()))
    row = np.r_[np.zeros(len(a), np.int64), np.ones(len(b), np.int64)]
    hashes = rng.integers(0, 2**63, 140, dtype=np.uint64)[np.r_[a, b]]
    kept = near_duplicates.signatures(row, hashes, 2, 20_000)
    assert (kept[0] == kept[1]).mean() == pytest.approx(wanted, abs=0.015)


def test_components_of_chains_and_stars(spark):
    rng = random.Random(1)
    links = [(k, k + 1) for k in range(60)] + [(100, k) for k in range(101, 150)] + [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(70)]
    nodes = {n for link in links for n in link if link[0] != link[1]}
    found = components(spark.createDataFrame(links, "a long, b long"))
    assert dict(map(tuple, found.collect())) == {n: c for n, c in smallest_linked(links, {n for x in links for n in x}).items() if n in nodes}
    assert found.count() == len(nodes)


def test_empty_table(spark):
    assert near_duplicates.duplicate_classes(spark.createDataFrame([], "doc_id long, text string")).count() == 0
