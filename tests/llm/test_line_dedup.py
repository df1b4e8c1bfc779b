"""Repeated lines against a comparison of all pairs of lines."""

import itertools
import random

import pytest

from commentlab.llm import line_dedup


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def edited(rng, line, times):
    """A line deliberately corrupted for the test."""
    line = list(line)
    for _ in range(times):
        k = rng.randrange(len(line))
        line[k : k + rng.randrange(2)] = rng.choice(["", "x", "é"])
    return "".join(line)


@pytest.mark.parametrize("edits", [((20, 1),), ((20, 2),), ((20, 1), (31, 2))])
def test_lines_equal_those_of_all_pairs(spark, edits):
    rng = random.Random(len(edits) + edits[0][1])
    lines = ["".join(rng.choices("abcdeé. ", k=rng.choice([5, 12, 21, 30, 31, 50]))) for _ in range(25)]
    lines += [edited(rng, rng.choice(lines[:25]), rng.randrange(1, 4)) for _ in range(70)] + ["", "short"]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(1, 6))) for _ in range(60)]
    rows = [*zip(rng.sample(range(900), 60), texts, strict=True), (1000, None), (1001, ""), (1002, "\n\n"), (1003, "\n".join([lines[0]] * 300))]
    seen, want = [], {}
    allowed = lambda a, b: max([n for least, n in edits if max(len(a), len(b)) >= least], default=0)
    near = {(a, b): distance(a, b) <= allowed(a, b) for a, b in itertools.product(set(lines), repeat=2) if min(len(a), len(b)) >= 20 and abs(len(a) - len(b)) <= 2}
    for doc_id, text in sorted(rows):
        kept = []
        for line in (text or "").split("\n"):
            if len(line) < 10 or not any(line == x or near.get((line, x)) for x in seen):
                kept.append(line)
            seen.append(line)
        want[doc_id] = None if text is None else "\n".join(kept)
    table = spark.createDataFrame([*rows, rows[0]], "doc_id long, text string").selectExpr("*", "1 AS n_links", "'k' AS id")
    found = line_dedup.drop_repeated_lines(table, edits=edits).collect()
    assert len(found) == len(rows) + 1
    assert {r.doc_id: r.text for r in found} == want
    present = {line for _, text in rows for line in (text or "").split("\n")}
    links = {x: sum(y != x and near.get((x, y), False) for y in present) for x in present}
    for r in found:
        text = dict(rows)[r.doc_id]
        assert r.n_links == sum(links[x] for x in (text or "").split("\n"))
        assert r.n_lines - r.n_removed == (0 if text is None else r.text.count("\n") + 1 if r.n_lines > r.n_removed else 0)


def test_rows_without_an_id_and_empty_tables(spark):
    line = "a line that is repeated here"
    table = spark.createDataFrame([(None, line), (5, line)], "doc_id long, text string")
    assert {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(table).collect()} == {5: line, None: ""}
    assert line_dedup.drop_repeated_lines(table.limit(0)).count() == 0
