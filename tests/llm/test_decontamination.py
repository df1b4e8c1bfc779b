"""Benchmark passages in training texts, against a plain window search."""

import hashlib
import random
import re

import pyarrow as pa
import pytest

from commentlab.llm import decontamination
from commentlab.llm.words import BLANKS, NOT_ALPHANUMERIC, windows_of, words_of

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def expected(text, items, window=10):
    words, hit, names = WORD.findall(lowered(text)), set(), set()
    for name, item in items:
        wanted = WORD.findall(lowered(item))
        size = min(window, len(wanted))
        windows = {tuple(wanted[k : k + size]) for k in range(len(wanted) - size + 1)} if size else set()
        for k in range(len(words) - size + 1) if size else ():
            if tuple(words[k : k + size]) in windows:
                hit.update(range(k, k + size))
                names.add(str(name))
    return len(words), len(hit), sorted(names)


@pytest.fixture(scope="module")
def rows():
    """Texts made up for the test from a few words, so that passages repeat by chance."""
    rng = random.Random(3)
    say = lambda n: " ".join(rng.choices(["Ab", "cé", "d9", "e", "Ünd", "f-g"], [9, 9, 9, 3, 2, 1], k=n))
    items = [(k, say(n)) for k, n in enumerate([25, 14, 10, 7, 40, 12, 30])] + [(7, None), (8, ""), (9, "..."), (10, "ab " * 30), (11, "Zz")]
    texts = [say(rng.randrange(120)) for _ in range(60)]
    texts += [f"xx {item} yy{say(8)}" for _, item in items if item] * 3 + [None, "", "!?", "ab " * 5000, say(40_000), "zz", "AB\x7fcé"]
    return list(enumerate(texts)), items


@pytest.mark.parametrize("item_bytes", [decontamination.ITEM_BYTES, 150])
def test_hits_equal_a_plain_window_search(spark, rows, item_bytes):
    docs, items = rows
    found = decontamination.find_items(
        spark.createDataFrame(docs, "doc_id long, text string").withColumnRenamed("doc_id", "n_words").withColumn("doc_id", decontamination.F.col("n_words")),
        spark.createDataFrame(items, "item_id long, text string"), item_bytes=item_bytes,
    ).collect()
    assert len(found) == len(docs)
    for r in found:
        n_words, n_hit, names = expected(docs[r.doc_id][1], items)
        assert (r.n_words, sum(s.n_words for s in r.hit_spans)) == (n_words, n_hit)
        assert sorted({m.item_id for m in r.item_matches}) == names
        words = WORD.findall(lowered(docs[r.doc_id][1]))
        for m in r.item_matches:
            item = WORD.findall(lowered(dict(items)[int(m.item_id)]))
            size = m.n_words
            assert words[m.first : m.first + size] == item[m.item_first : m.item_first + size]
            longer = {tuple(item[k : k + size + 1]) for k in range(len(item) - size)}
            assert not any(tuple(words[k : k + size + 1]) in longer for k in range(len(words) - size))


def test_documents_with_a_passage_are_removed_whole(spark, rows):
    docs, items = rows
    table = spark.createDataFrame(docs * 2, "doc_id long, text string")
    kept = decontamination.without_items(table, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(kept.collect(), key=str) == sorted((r for r in table.collect() if not expected(r.text, items)[1]), key=str)
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.without_items(table, none).count() == len(docs) * 2


def test_report_digest(spark, tmp_path):
    passage = "one two three four five six seven eight nine ten"
    spark.createDataFrame([(1, f"so {passage} eleven"), (2, passage[:-4])], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(10, passage), (9, passage + " more")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    first, second = decontamination.contamination_report(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert (first.n_words, first.n_hit, first.n_items, first.contaminated) == (12, 10, 2, True)
    assert first.items_sha256 == hashlib.sha256(b"10,9").hexdigest()
    assert (second.n_hit, second.n_items, second.contaminated) == (0, 0, False)
    assert second.items_sha256 == hashlib.sha256(b"").hexdigest()


@pytest.mark.parametrize("separators", [BLANKS, NOT_ALPHANUMERIC])
def test_words_and_windows(separators, rows):
    texts = [t for _, t in rows[0]]
    words = words_of(pa.array(texts), separators)
    pattern = re.compile(b"[^" + re.escape(separators) + b"]+")
    expected = [[m[0] for m in pattern.finditer((t or "").encode())] for t in texts]
    assert [bytes(words.data[a:b]) for a, b in zip(words.start, words.end, strict=True)] == sum(expected, [])
    at, hashes = windows_of(words, 3)
    windows = [tuple(w[k : k + 3]) for w in expected for k in range(len(w) - 2)]
    assert len(windows) == len(at) and len(set(windows)) == len(set(hashes.tolist())) == len(set(zip(windows, hashes.tolist(), strict=True)))
