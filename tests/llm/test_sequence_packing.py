"""Packing: every token once, all limits kept, hardly any padding."""

import os
import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from commentlab.llm import sequence_packing
from tests.llm.test_token_alignment import TEXTS


def check(pieces, examples, limits, loss=None):
    """Tokens of the examples come out once, in sequences without gaps; returns their lengths."""
    of_example, of_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert p.length == len(p.ids) // 4 > 0
        of_example[p.key].append((p.start, np.frombuffer(p.ids, "<u4").tolist(), p.tokens))
        of_sequence[p.sequence_id].append((p.offset, p.length, sum((loss or {}).get(p.key, [1] * p.tokens)[p.start : p.start + p.length])))
    for key, ids in examples.items():
        found = sorted(of_example.pop(key, []))
        assert [k for _, part, _ in found for k in part] == ids and all(n == len(ids) for *_, n in found)
        assert [start for start, *_ in found] == np.cumsum([0, *(len(part) for _, part, _ in found)])[:-1].tolist()
    assert not of_example
    lengths = []
    for rows in of_sequence.values():
        rows.sort()
        lengths.append(sum(n for _, n, _ in rows))
        assert [at for at, *_ in rows] == np.cumsum([0, *(n for _, n, _ in rows)])[:-1].tolist()
        assert lengths[-1] <= limits[0] and len(rows) <= limits[1] and sum(x for *_, x in rows) <= limits[2]
    assert all(n == limits[0] or n & (n - 1) == 0 for n in lengths)
    return lengths


def test_all_limits_at_once(spark, monkeypatch):
    monkeypatch.setattr(sequence_packing, "GATHERED_EXAMPLES", 100)
    rng = random.Random(8)
    examples = {k: [rng.randrange(2**32) for _ in range(rng.choice([1, 3, 20, 60, 100, 128, 500]))] for k in range(700)} | {700: []}
    loss = {k: [int(at >= len(ids) * rng.choice([0, 0.5, 0.9])) for at in range(len(ids))] for k, ids in examples.items()}
    rows = [(k, np.array(ids, "<u4").tobytes(), bytes(loss[k])) for k, ids in examples.items()]
    table = spark.createDataFrame([*rows, (-1, None, None)], "key long, ids binary, loss binary").coalesce(2)
    for limits in ((128, 4, 70), (128, 128, 128), (100, 3, 1), (128, 1, 128)):
        found = sequence_packing.pack_sequences(table, loss="loss", tokens=limits[0], segments=limits[1], loss_tokens=limits[2]).collect()
        lengths = check(found, examples, limits, loss)
        if limits == (128, 128, 128):
            assert sum(n < 128 for n in lengths) <= 14
            assert len(found) < 700 + len(lengths) + sum(len(x) // 128 for x in examples.values())  # at most one cut a sequence


def test_ids_of_whole_texts(spark, scratch):
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{sequence_packing.WORD_FILE}")
    texts = [*TEXTS, "CAPS İstanbul ΣΑΣ <|endoftext|>end <|startoftext|>", *TEXTS[:3]]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "key long, text string, offset string")
    examples = {k: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for k, t in enumerate(texts)}
    found = sequence_packing.pack_sequences(sequence_packing.with_token_ids(docs)).collect()
    assert check(found, examples, (4096, 256, 4096))
    docs.withColumnRenamed("key", "doc_id").write.parquet(f"{scratch}/documents.parquet")
    report = sequence_packing.packing_report(spark, scratch)
    assert report.columns == ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    assert report.agg({"length": "sum"}).first()[0] == sum(map(len, examples.values()))


def test_empty_table(spark):
    none = spark.createDataFrame([], "key long, ids binary")
    assert sequence_packing.pack_sequences(none).count() == 0
    assert sequence_packing.pack_sequences(spark.createDataFrame([(1, b"")], "key long, ids binary")).count() == 0
