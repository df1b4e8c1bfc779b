"""Cut passages that an earlier document already has.

A passage is a window of consecutive words.  Two passes over the texts:

1. Every partition counts its windows in a count-min sketch whose counters stop
   at two.  The merged sketch can only overestimate, so a window it has seen
   less than twice is unique.
2. The other windows are grouped exactly, by hash, to find the smallest
   document id each of them starts in.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentlab.llm.words import blocks, mixed, windows_of, words_of

WINDOW_WORDS = 13
#: log2 of the counters in each of the two rows of the sketch.  28 makes 64 MB
#: for the tasks to hold, whatever the input; past a billion windows more and
#: more unique windows reach the second pass, which sorts them out exactly.
SKETCH_BITS = 28
PIECE_BYTES = 1 << 20
#: Windows that a task gathers before it sends them to their groups.
GATHERED = 1 << 21
NEW = ("n_words", "n_removed", "kept_text")


def counters(hashes: np.ndarray, bits: int) -> list[np.ndarray]:
    """The counter of each window, per row of the sketch."""
    mask = np.uint64((1 << bits) - 1)
    return [(hashes >> np.uint64(row * bits) & mask) + np.uint64(row << bits) for row in (0, 1)]


def is_set(flags: np.ndarray, at: np.ndarray) -> np.ndarray:
    return flags[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1 == 1


def set_flags(flags: np.ndarray, at: np.ndarray) -> None:
    np.bitwise_or.at(flags, at >> np.uint64(3), np.uint8(1) << (at & np.uint64(7)).astype(np.uint8))


def repeat_sketch(docs: DataFrame, window: int, bits: int) -> np.ndarray:
    """One flag per counter: set if it counted two windows or more."""
    size = 2 << bits >> 3
    piece_bytes = min(PIECE_BYTES, size)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros(size, np.uint8), np.zeros(size, np.uint8)
        for batch in batches:
            for block in blocks(batch, "text"):
                for at in counters(windows_of(words_of(block.column(1)), window)[1], bits):
                    at.sort()
                    new = np.r_[True, at[1:] != at[:-1]][: len(at)]
                    set_flags(twice, at[~new | is_set(once, at)])
                    set_flags(once, at[new])
        for k in range(size // piece_bytes):
            piece = slice(k * piece_bytes, (k + 1) * piece_bytes)
            if once[piece].any():
                packed = [pa.array([pa.compress(x[piece].tobytes(), "zstd", asbytes=True)]) for x in (once, twice)]
                yield pa.RecordBatch.from_arrays([pa.array([k], pa.int32()), *packed], names=["piece", "once", "twice"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for k, *packed in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                more, more_twice = (np.frombuffer(pa.decompress(x, piece_bytes, "zstd"), np.uint8) for x in packed)
                once, twice = merged.get(k, (np.uint8(0), np.uint8(0)))
                merged[k] = once | more, twice | more_twice | once & more
        for k, (_, twice) in merged.items():
            yield pa.RecordBatch.from_arrays([pa.array([k], pa.int32()), pa.array([twice.tobytes()])], names=["piece", "twice"])

    pieces = docs.mapInArrow(count, "piece int, once binary, twice binary").repartition("piece").mapInArrow(merge, "piece int, twice binary")
    flags = np.zeros(size, np.uint8)
    for piece in pieces.toLocalIterator():
        flags[piece.piece * piece_bytes : (piece.piece + 1) * piece_bytes] = np.frombuffer(piece.twice, np.uint8)
    return flags


def _pack(*columns: np.ndarray) -> bytes:
    """Columns of 64-bit or 32-bit integers, kept as steps from row to row."""
    return pa.compress(b"".join(np.diff(c, prepend=c.dtype.type(0)).tobytes() for c in columns), "zstd", asbytes=True)


def _unpack(packed: bytes, n: int, *kinds: type) -> list[np.ndarray]:
    sizes = [n * np.dtype(k).itemsize for k in kinds]
    data, begin = pa.decompress(packed, sum(sizes), "zstd", asbytes=True), np.cumsum([0, *sizes])
    return [np.cumsum(np.frombuffer(data[b : b + s], k), dtype=k) for b, s, k in zip(begin, sizes, kinds, strict=False)]


def _dealt(part: np.ndarray, parts: int) -> Iterator[tuple[int, np.ndarray]]:
    """The row numbers that go to each part."""
    order = np.argsort(part, kind="stable")
    edge = np.searchsorted(part[order], np.arange(parts + 1, dtype=part.dtype))
    for k in np.flatnonzero(np.diff(edge)):
        yield int(k), order[edge[k] : edge[k + 1]]


def _scaled(hashes: np.ndarray, parts: int) -> np.ndarray:
    return (hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)


def _repeated_spans(docs: DataFrame, window: int, bits: int) -> DataFrame:
    """Per document (id, and hash of its text): the spans of words that also
    occur, as a whole window, in a document with a smaller id."""
    spark = docs.sparkSession
    sketch = spark.sparkContext.broadcast(repeat_sketch(docs, window, bits))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    row = lambda names, *values: pa.RecordBatch.from_arrays([pa.array([values[0]], pa.int32()), pa.array([values[1]], pa.int32()), *(pa.array([x], pa.binary()) for x in values[2:])], names=names)

    def send(gathered: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
        doc, text, place, hashes = (np.concatenate(x) for x in zip(*gathered, strict=True))
        for part, at in _dealt(_scaled(hashes, parts), parts):
            yield row(["part", "n", "places", "hashes"], part, len(at), _pack(doc[at], text[at], place[at]), hashes[at].tobytes())

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, held = [], 0
        for batch in batches:
            for block in blocks(batch, "text"):
                words = words_of(block.column(1))
                at, hashes = windows_of(words, window)
                maybe = np.logical_and(*(is_set(sketch.value, c) for c in counters(hashes, bits)))
                at, hashes = at[maybe], hashes[maybe]
                of = words.row[at]
                gathered.append((np.asarray(block.column(0))[of], np.asarray(block.column(2))[of], (at - words.first[of]).astype(np.int32), hashes))
                held += len(at)
                if held >= GATHERED:
                    yield from send(gathered)
                    gathered, held = [], 0
        if held:
            yield from send(gathered)

    def later_starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered = [
            (*_unpack(places, n, np.int64, np.int64, np.int32), np.frombuffer(hashes, np.uint64))
            for batch in batches for _, n, places, hashes in zip(*(c.to_pylist() for c in batch.columns), strict=True)
        ]
        if not gathered:
            return
        doc, text, place, key = (np.concatenate(x) for x in zip(*gathered, strict=True))
        order = np.argsort(key)
        begin = np.flatnonzero(np.r_[True, np.diff(key[order]) != 0])
        least = np.repeat(np.minimum.reduceat(doc[order], begin), np.diff(np.r_[begin, len(key)]))
        later = np.sort(order[doc[order] > least])
        doc, text, place = doc[later], text[later], place[later]
        for part, at in _dealt(_scaled(mixed(doc.view(np.uint64)), parts), parts):
            yield row(["part", "n", "places"], part, len(at), _pack(doc[at], text[at], place[at]))

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered = [_unpack(places, n, np.int64, np.int64, np.int32) for batch in batches for _, n, places in zip(*(c.to_pylist() for c in batch.columns), strict=True)]
        if not gathered:
            return
        doc, text, place = (np.concatenate(x) for x in zip(*gathered, strict=True))
        order = np.lexsort((place, text, doc))
        doc, text, place = doc[order], text[order], place[order]
        new_doc = np.r_[True, (np.diff(doc) != 0) | (np.diff(text) != 0)]
        begin = np.flatnonzero(new_doc | np.r_[True, np.diff(place) > window])
        first, last = place[begin], place[np.r_[begin[1:], len(place)] - 1] + np.int32(window)
        of = np.flatnonzero(new_doc)
        offsets = np.searchsorted(begin, np.r_[of, len(place)]).astype(np.int32)
        lists = [pa.ListArray.from_arrays(pa.array(offsets), pa.array(x)) for x in (first, last)]
        yield pa.RecordBatch.from_arrays([pa.array(doc[of]), pa.array(text[of]), *lists], names=["id", "text_hash", "first", "last"])

    sent = docs.where("id is not null").mapInArrow(suspects, "part int, n int, places binary, hashes binary")
    starts = sent.repartitionById(parts, "part").mapInArrow(later_starts, "part int, n int, places binary")
    return starts.repartitionById(parts, "part").mapInArrow(spans, "id bigint, text_hash bigint, first array<int>, last array<int>")


def cut_repeats(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", window: int = WINDOW_WORDS, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """Every row of `docs`, with three columns in place of its text: `n_words`,
    `n_removed` and `kept_text`, the words that are left, joined by one space.

    Words are separated by ASCII white space.  A word is removed if it lies in
    a window of `window` words that also starts in a document with a smaller
    id; so the first document with a passage keeps it.  Rows with the same id
    never cut each other, rows without an id neither cut nor are cut, and a
    null text counts as empty.  Columns of `docs` with the three names are
    replaced.
    """
    kept = [f for f in docs.schema if f.name not in NEW]
    key = [F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"), F.xxhash64(text).alias("text_hash")]
    spans = _repeated_spans(docs.select(*key), window, sketch_bits)
    rows = docs.select(*key, F.struct(*(f"`{f.name}`" for f in kept if f.name != text)).alias("row"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text"):
                texts, row, first, last = (block.column(block.schema.get_field_index(c)) for c in ("text", "row", "first", "last"))
                words = words_of(texts)
                cover = np.zeros(len(words.row) + 1, np.int32)
                for places, step in ((first, 1), (last, -1)):
                    of = np.asarray(pc.list_parent_indices(places))
                    np.add.at(cover, np.asarray(places.flatten()) + words.first[of], step)
                left = np.cumsum(cover)[:-1] == 0
                n_words = np.diff(words.first)
                n_left = np.diff(np.r_[0, np.cumsum(left)][words.first])
                yield pa.RecordBatch.from_arrays([row, pa.array(n_words), pa.array(n_words - n_left), joined(words, left, n_left)], names=["row", *NEW])

    fields = ", ".join(f"`{f.name}`: {f.dataType.simpleString()}" for f in kept if f.name != text)
    out = rows.join(spans, ["id", "text_hash"], "left").select("text", "row", "first", "last").mapInArrow(cut, f"row struct<{fields}>, n_words bigint, n_removed bigint, kept_text string")
    return out.select("row.*", *NEW)


def joined(words, left: np.ndarray, n_left: np.ndarray) -> pa.Array:
    """Per text: its words that are left, joined by one space."""
    start, size = words.start[left], (words.end - words.start)[left] + 1  # each with a space after it
    stop = np.cumsum(size)
    take = np.arange(stop[-1] if len(stop) else 0) + np.repeat(start - (stop - size), size)
    data = np.append(words.data, np.uint8(32))[np.minimum(take, len(words.data))]
    data[stop - 1] = 32
    ends = np.r_[0, stop][np.cumsum(n_left)]
    keep = np.ones(len(data), bool)
    keep[ends[n_left > 0] - 1] = False  # no space after the last word of a text
    offsets = np.r_[0, ends - np.cumsum(n_left > 0)].astype(np.int32)
    return pa.Array.from_buffers(pa.string(), len(n_left), [None, pa.py_buffer(offsets), pa.py_buffer(data[keep])])


def passage_report(spark, root: str) -> DataFrame:
    """For each document: its words, how many of them repeat passages of
    earlier documents, and a digest of what is left."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return cut_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
