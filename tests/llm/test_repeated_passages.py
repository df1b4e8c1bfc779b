"""Passages cut from later documents, against a dictionary of all windows."""

import random
import re

import pytest

from commentlab.llm import repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(rows, window):
    first = {}
    for doc_id, text in rows:
        words = WORD.findall(text or "")
        for k in range(len(words) - window + 1) if doc_id is not None else ():
            key = tuple(words[k : k + window])
            first[key] = min(doc_id, first.get(key, doc_id))
    for doc_id, text in rows:
        words, cut = WORD.findall(text or ""), set()
        for k in range(len(words) - window + 1) if doc_id is not None else ():
            if first[tuple(words[k : k + window])] < doc_id:
                cut.update(range(k, k + window))
        yield doc_id, len(words), len(cut), " ".join(w for k, w in enumerate(words) if k not in cut)


@pytest.mark.parametrize("sketch_bits", [8, 20])
def test_cut_words_equal_an_exact_search(spark, sketch_bits):
    """A sketch with far too few counters must not change the result."""
    rng = random.Random(5)
    fresh = iter(range(10**6))
    say = lambda n: [f"w{next(fresh)}é" for _ in range(n)]
    passages = [say(n) for n in (13, 20, 60, 12)]
    rows = []
    for k in range(80):  # texts made up for the test, with shared passages and copies
        words = say(rng.randrange(30)) + rng.choice(passages) + say(rng.randrange(9)) + rng.choice(passages)
        rows.append((k, rng.choice([" ", "\n", " \t "]).join(words)))
    rows += [(100 + k, rows[3][1]) for k in range(30)] + [(3, rows[3][1]), (3, "other " + rows[7][1])]
    rows += [(None, rows[5][1]), (200, None), (201, ""), (202, " \n"), (203, "a " * 40_000), (204, "a " * 20), (-1, " ".join(passages[1]))]
    table = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n_words int").repartition(5)
    found = repeated_passages.cut_repeats(table, sketch_bits=sketch_bits)
    assert found.columns == ["doc_id", "n_words", "n_removed", "kept_text"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected(rows, 13), key=str)


def test_empty_table(spark):
    assert repeated_passages.cut_repeats(spark.createDataFrame([], "doc_id long, text string"), sketch_bits=10).count() == 0
