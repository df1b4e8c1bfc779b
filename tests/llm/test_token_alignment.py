"""Token groups and links against whole texts, encoded one by one."""

import hashlib
import os
from base64 import b64decode
from collections import Counter, defaultdict

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from commentlab.llm import token_alignment
from commentlab.llm.words import spaced_chunks

#: Texts made up for the test.
TEXTS = [
    "Plain words, then  two spaces and\ta tab.\n\nNew paragraph's end ", " leading", "a", " ", "   ", "", None, "<|endoftext|> is <s>text</s> here",
    "naïve café — “quoted” text… 東京は 大きい　都市 ", "no break   spaces   wide", "emoji 👩‍👩‍👧 and 🏳️‍🌈 flags", "literal ▁ mark", "tab\u0085next line \u0000 null",
    "Слово за словом, ещё раз", "x" * 5000, "word " * 3000, "é ́ combining", "12345 67 8,900.10", "I'll don't we've 'tis", "\r\n windows \r\n lines\r\n",
]


def brute(texts):
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=f"{folder}/{token_alignment.PIECE_FILE}")
    with open(f"{folder}/{token_alignment.RANK_FILE}", "rb") as file:
        spelled_a = [b64decode(line.split()[0]) for line in file]
    spelled_b = token_alignment.piece_bytes(b)
    rows = []
    for text in texts:
        whole = " " + (text or "")
        sides = [a.encode(whole, add_special_tokens=False).ids, b.encode(whole[1:])]
        if not text or any(b"".join(s[k] for k in ids) != whole.encode() for s, ids in zip((spelled_a, spelled_b), sides, strict=True)):
            rows.append([])
            continue
        ends = []
        for spelled, ids in zip((spelled_a, spelled_b), sides, strict=True):
            at, found = 0, {}
            for k in ids:
                at += len(spelled[k])
                found[at] = k
            ends.append(found)
        groups, open_ = [], ([], [])
        for end in sorted(ends[0].keys() | ends[1].keys()):
            for side in range(2):
                if end in ends[side]:
                    open_[side].append(ends[side][end])
            if end in ends[0] and end in ends[1]:
                groups.append(open_)
                open_ = ([], [])
        rows.append(groups)
    links = Counter((g[0][-1], g[1][-1]) for groups in rows for g in groups)
    best = defaultdict(int)
    for (_, b_id), n in links.items():
        best[b_id] = max(best[b_id], n)
    out = []
    for groups in rows:
        own = [(g[0][-1], g[1][-1]) for g in groups]
        text = ";".join(",".join(map(str, g[0])) + "|" + ",".join(map(str, g[1])) for g in groups)
        out.append((
            sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), len(own),
            sum(links[link] == best[link[1]] for link in own), sum(links[link] for link in own), hashlib.sha256(text.encode()).hexdigest() if groups else "",
        ))
    return out


def test_report_equals_whole_texts(spark, scratch):
    texts = TEXTS + [TEXTS[0]] * 3 + [" ".join(t for t in TEXTS if t and "▁" not in t)]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    found = {r.doc_id: tuple(r)[1:] for r in token_alignment.alignment_report(spark, scratch).collect()}
    wanted = brute(texts)
    assert [found[k] for k in range(len(texts))] == wanted
    assert sum(row[0] > 0 for row in wanted) > 15


def test_chunks_are_cut_between_words_only():
    import pyarrow as pa

    chunks = spaced_chunks(pa.array(["one two  three ", None, "four　 five six"]))
    cut = [chunks.data[s:e].tobytes().decode() for s, e in zip(chunks.start, chunks.end, strict=True)]
    assert cut == [" one", " two  three ", " ", " four　 five", " six"]
    assert chunks.row.tolist() == [0, 0, 1, 2, 2]


def test_overlaps_inside_a_group():
    import numpy as np

    a, b = (np.array(x) for x in ([0, 3, 5, 9], [0, 2, 5, 7, 9]))  # where tokens begin and end
    group_a, group_b = token_alignment.coalesced(a[:-1], a[1:], b[:-1], b[1:])
    assert group_a.tolist() == [0, 0, 1] and group_b.tolist() == [0, 0, 1, 1]
    pairs = zip(*(side.tolist() for side in token_alignment.overlapping(a[:-1], a[1:], b[:-1], b[1:])), strict=True)
    assert list(pairs) == [(0, 0), (0, 1), (1, 1), (2, 2), (2, 3)]


def test_other_columns_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b", 7)], "id string, body string, n_links int")
    row = token_alignment.align_tokens(docs, text="body").first()
    assert row.id is None and row.n_links == 2 and row.groups.count(";") == 1
    assert token_alignment.align_tokens(docs.where("false"), text="body").count() == 0


def test_groups_are_written_only_if_asked_for():
    import pyarrow as pa

    texts = pa.array(TEXTS)
    (counted, of, row), (written, *same) = (token_alignment.aligned_block(texts, None, written) for written in (False, True))
    assert [entry._replace(groups="") for entry in written] == counted
    assert any(entry.groups for entry in written)
    assert [x.tolist() for x in same] == [of.tolist(), row.tolist()]
