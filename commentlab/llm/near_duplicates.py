"""Groups of near-duplicate documents, by weighted minwise hashing.

A document is a bag of shingles: runs of five words, each weighted by how often
it occurs.  Its signature follows ProbMinHash.  Every shingle sends arrivals of
a Poisson process, as fast as its weight, to random registers; a register keeps
the shingle that arrives first, and a shingle stops once its next arrival is
later than all that the registers hold.  Two signatures agree in a register
with the probability Jaccard similarity of the bags.

Documents that agree in a band of registers are candidates; a link counts only
after the similarity of the two whole bags has been computed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentlab.llm.components import components
from commentlab.llm.words import NOT_ALPHANUMERIC, WORD_BASE, Words, blocks, mixed, range_hashes, windows_of, words_of

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: A pair at similarity 0.8 shares no band with probability 0.00005.
BANDS, BAND_REGISTERS = 25, 5
#: A larger bucket is cut into blocks of about so many documents, which are compared block by block.
BLOCK_DOCS = 1024


def shingles(words: Words, n_texts: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The text and hash of each run of `size` words; a shorter text is one shingle."""
    at, hashes = windows_of(words, size)
    short = np.flatnonzero((np.diff(words.first) > 0) & (np.diff(words.first) < size))
    whole = range_hashes(words.hash, words.first[short], words.first[short + 1], WORD_BASE)
    row, hashes = np.r_[words.row[at], short], np.r_[hashes, whole]
    order = np.argsort(row, kind="stable")
    return row[order], hashes[order]


def signatures(row: np.ndarray, hashes: np.ndarray, n_texts: int, registers: int) -> np.ndarray:
    """The shingle that each register of each text keeps."""
    _, first, weight = np.unique(hashes ^ mixed(row.astype(np.uint64) + np.uint64(1)), return_index=True, return_counts=True)
    row, hashes, weight = row[first], hashes[first], weight.astype(np.float64)
    earliest, kept = np.full(n_texts * registers, np.inf), np.zeros(n_texts * registers, np.uint64)
    now, latest, step = np.zeros(len(row)), np.full(n_texts, np.inf), 0
    while len(row):
        step += 1
        random = mixed(hashes + np.uint64(step * 0x9E3779B97F4A7C15 % 2**64))
        now = now - np.log(((random >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53) / weight
        register = row * registers + (mixed(random) >> np.uint64(32)).astype(np.int64) * registers // 2**32
        np.minimum.at(earliest, register, now)
        won = earliest[register] == now
        kept[register[won]] = hashes[won]
        open_ = np.unique(row) if len(row) < n_texts else slice(None)
        latest[open_] = earliest.reshape(n_texts, registers)[open_].max(axis=1)
        on = now < latest[row]
        row, hashes, weight, now = row[on], hashes[on], weight[on], now[on]
    return kept.reshape(n_texts, registers)


def probability_jaccard(a: np.ndarray, b: np.ndarray) -> float:
    """The probability Jaccard similarity of two bags, given with repeats."""
    (keys_a, counts_a), (keys_b, counts_b) = (np.unique(x, return_counts=True) for x in (a, b))
    keys = np.union1d(keys_a, keys_b)
    x, y = np.zeros(len(keys)), np.zeros(len(keys))
    x[np.searchsorted(keys, keys_a)], y[np.searchsorted(keys, keys_b)] = counts_a, counts_b
    shared = (x > 0) & (y > 0)
    ratios, of = np.unique(y[shared] / x[shared], return_inverse=True)
    totals = np.array([np.maximum(x, y / ratio).sum() for ratio in ratios])
    return float((x[shared] / totals[of]).sum()) if len(ratios) else 0.0


def _signed(docs: DataFrame, size: int, bands: int, registers: int) -> DataFrame:
    """Per document with words: a hash of its word sequence and one key per band."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text"):
                words, n = words_of(block.column(1), NOT_ALPHANUMERIC, lower=True), block.num_rows
                kept = signatures(*shingles(words, n, size), n, bands * registers)
                begin = np.arange(n * bands) * registers
                keys = range_hashes(kept.ravel(), begin, begin + registers, WORD_BASE)
                keys = mixed(keys + np.tile(np.arange(bands, dtype=np.uint64), n)).view(np.int64)
                content = range_hashes(words.hash, words.first[:-1], words.first[1:], WORD_BASE).view(np.int64)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * bands), pa.array(keys))
                out = pa.RecordBatch.from_arrays([block.column(0), pa.array(content), lists], names=["id", "content", "keys"])
                yield out.filter(pa.array(np.diff(words.first) > 0))

    return docs.mapInArrow(sign, "id bigint, content bigint, keys array<bigint>")


def _bags(docs: DataFrame, size: int) -> DataFrame:
    def bag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text"):
                row, hashes = shingles(words_of(block.column(1), NOT_ALPHANUMERIC, lower=True), block.num_rows, size)
                offsets = (np.searchsorted(row, np.arange(block.num_rows + 1)) * 4).astype(np.int32)
                data = (hashes >> np.uint64(32)).astype(np.uint32)
                packed = pa.Array.from_buffers(pa.binary(), block.num_rows, [None, pa.py_buffer(offsets), pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays([block.column(0), packed], names=["id", "bag"])

    return docs.mapInArrow(bag, "id bigint, bag binary")


def _similar(pairs: DataFrame, bags: DataFrame, least: float) -> DataFrame:
    """The pairs whose whole bags are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bags_a, bags_b = (batch.column(k) for k in (2, 3))
            similar = [probability_jaccard(np.frombuffer(x.as_buffer(), np.uint32), np.frombuffer(y.as_buffer(), np.uint32)) >= least for x, y in zip(bags_a, bags_b, strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    sides = pairs.join(bags.withColumnsRenamed({"id": "a", "bag": "bag_a"}), "a").join(bags.withColumnsRenamed({"id": "b", "bag": "bag_b"}), "b")
    return sides.select("a", "b", "bag_a", "bag_b").mapInArrow(compare, "a bigint, b bigint").checkpoint()


def highest_similarities(bags: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each bag of `left` with each of `right` (places in `bags`): a bound
    that their probability Jaccard similarity can't exceed.

    With a and b the parts of the two bags that lie on shared items, it is
    1 / (1 / a + 1 / b - 1); for bags without repeats, the similarity itself."""
    sizes = np.array([len(x) for x in bags])
    items, counts = np.unique(np.repeat(np.arange(len(bags), dtype=np.uint64), sizes) << np.uint64(32) | np.concatenate(bags), return_counts=True)
    of = (items >> np.uint64(32)).astype(np.int64)
    _, column, holders = np.unique(items & np.uint64(0xFFFFFFFF), return_inverse=True, return_counts=True)
    shared = np.flatnonzero(holders[column] > 1)
    shared = shared[np.argsort(column[shared], kind="stable")]
    of, counts, column = of[shared], counts[shared], np.cumsum(np.diff(column[shared], prepend=-1) > 0) - 1
    a, b = (np.zeros((len(left), len(right)), np.float32) for _ in range(2))
    for begin in range(0, column[-1] + 1 if len(column) else 0, 4096):
        part = slice(*np.searchsorted(column, [begin, begin + 4096]))
        weights = np.zeros((len(bags), min(4096, column[-1] + 1 - begin)), np.float32)
        weights[of[part], column[part] - begin] = counts[part]
        held = (weights > 0).astype(np.float32)
        a += weights[left] @ held[right].T
        b += held[left] @ weights[right].T
    with np.errstate(divide="ignore"):
        return 1 / (sizes[left][:, None] / a + sizes[right] / b - 1)


def _links_between_groups(members: DataFrame, bags: DataFrame, least: float) -> DataFrame:
    """`members` has `key`, `id` and `group`.  Links that join all groups between
    which two members of one bucket are similar enough.

    Every pair of different groups is compared, inside the tasks; a task returns
    fewer links than it has documents."""

    def compare(table: pa.Table) -> pa.Table:
        ids, block, group = (table.column(c).to_numpy() for c in ("id", "block", "group"))
        held = [np.frombuffer(x.as_buffer(), np.uint32) for x in table.column("bag")]
        left, right = np.flatnonzero(block == block.min()), np.flatnonzero(block == block.max())
        close = (highest_similarities(held, left, right) >= least - 1e-5) & (group[left][:, None] != group[right])
        joined: dict[int, int] = {}

        def top(g: int) -> int:
            while g in joined:
                g = joined[g]
            return g

        links = []
        for a, b in zip(*(side[at].tolist() for side, at in zip((left, right), np.nonzero(close), strict=True)), strict=True):
            x, y = top(int(group[a])), top(int(group[b]))
            if x != y and probability_jaccard(held[a], held[b]) >= least:
                joined[max(x, y)] = min(x, y)
                links.append((ids[a], ids[b]))
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    # Buckets with the same members are compared once; those of two have been.
    buckets = members.groupBy("key").agg(F.count("*").alias("size"), F.bit_xor(F.xxhash64("id")).alias("content"), (F.min("group") != F.max("group")).alias("apart"))
    buckets = buckets.where("apart AND size > 2").groupBy("size", "content").agg(F.min("key").alias("key"))
    n = F.ceil(F.col("size") / BLOCK_DOCS)
    dealt = members.join(buckets, "key").withColumn("block", F.pmod(F.xxhash64("id", F.lit("block")), n)).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), n - 1)))
    dealt = dealt.select("key", "id", "group", "block", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"))
    return dealt.join(bags, "id").groupBy("key", "first", "second").applyInArrow(compare, "a bigint, b bigint").checkpoint()


def duplicate_classes(
    docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", similarity: float = SIMILARITY,
    shingle_words: int = SHINGLE_WORDS, bands: int = BANDS, band_registers: int = BAND_REGISTERS,
) -> DataFrame:
    """One row per distinct document id: `doc_id` and `class_id`, the smallest
    id among the documents it is linked to, directly or through others.

    Words are runs of ASCII letters (in any case), digits and all characters
    beyond ASCII; so documents that differ in case or punctuation only are
    copies.  A text of fewer than `shingle_words` words is one shingle.  A
    document without words is a class of its own, and rows without an id are
    left out.

    Copies are represented by the smallest id.  The members of a bucket are
    compared with the one that shares most bands with others, which joins most
    copies; then all members that are still apart with each other.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text")).where("id is not null")
    signed = _signed(docs, shingle_words, bands, band_registers).checkpoint()
    distinct = signed.groupBy("content").agg(F.min_by(F.struct("id", "keys"), "id").alias("of")).select("content", "of.id", "of.keys")
    keyed = distinct.select("id", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    members = keyed.join(shared, "key").checkpoint()
    bags = _bags(docs, shingle_words).join(members.select("id").distinct(), "id", "left_semi")
    bags = bags.groupBy("id").agg(F.max("bag").alias("bag")).checkpoint()

    hubs = members.groupBy("id").agg(F.sum("size").alias("reach"))
    centres = members.join(hubs, "id").groupBy("key").agg(F.max(F.struct("reach", -F.col("id"))).alias("hub")).select("key", (-F.col("hub.col2")).alias("b"))
    spokes = members.join(centres, "key").select(F.col("id").alias("a"), "b").where("a != b").distinct()
    links = _similar(spokes, bags, similarity)

    groups = components(links).withColumnsRenamed({"node": "id", "component": "group"})
    grouped = members.join(groups, "id", "left").select("key", "id", F.coalesce("group", "id").alias("group")).checkpoint()
    links = links.union(_links_between_groups(grouped, bags, similarity))

    classes = components(links)
    copies = signed.select("id", "content").join(distinct.select("content", F.col("id").alias("node")), "content")
    classed = copies.join(classes, "node", "left").groupBy("id").agg(F.min(F.coalesce("component", "node")).alias("class_id"))
    return docs.select("id").distinct().join(classed, "id", "left").select(F.col("id").alias("doc_id"), F.coalesce("class_id", "id").alias("class_id"))


def near_duplicate_classes(spark, root: str) -> DataFrame:
    """For each document: the class of near-duplicates it belongs to."""
    return duplicate_classes(spark.read.parquet(f"{root}/documents.parquet"))
