"""Find passages of test items in training texts with suffix arrays.

The texts are read in blocks.  In each block the word suffixes that can match
are sorted into a suffix array, and every suffix of every test item is binary
searched in it.  A match counts from `window` words on (or from the whole item,
when the item is shorter); it is followed to its full length.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentlab.llm.words import NOT_ALPHANUMERIC, Words, blocks, words_of

WINDOW_WORDS = 10
#: Test items are shipped to the tasks in portions of about this size.
ITEM_BYTES = 32 << 20
PAIRS = 1 << 20

MATCH = "struct<item_id: string, item_first: int, first: int, n_words: int>"
SPAN = "struct<first: int, n_words: int>"
NEW = ("n_words", "hit_spans", "item_matches")


class ItemSuffixes(NamedTuple):
    """The words of all items in one sequence, and the suffixes to look up."""

    names: list[str | None]
    vocabulary: np.ndarray  # sorted word hashes
    sequence: np.ndarray  # 1-based index of each word in the vocabulary
    start: np.ndarray  # of each suffix, in the sequence
    stop: np.ndarray  # end of its item
    item: np.ndarray
    item_first: np.ndarray
    least: np.ndarray  # words from which a match counts


def item_suffixes(names: list[str | None], texts: list[str | None], window: int) -> ItemSuffixes:
    words = words_of(pa.array(texts, pa.string()), NOT_ALPHANUMERIC, lower=True)
    vocabulary, sequence = np.unique(words.hash, return_inverse=True)
    at = np.arange(len(words.row))
    begin, stop = words.first[words.row], words.first[words.row + 1]
    least = np.minimum(window, stop - begin)
    fits = at + least <= stop
    return ItemSuffixes(names, vocabulary, sequence + 1, at[fits], stop[fits], words.row[fits], (at - begin)[fits], least[fits])


def suffix_array(sequence: np.ndarray, depth: int) -> np.ndarray:
    """Positions of the sequence, sorted by the values from there on, up to
    `depth` values at least (prefix doubling)."""
    rank, step = sequence.astype(np.int64), 1
    while step < depth:
        after = np.zeros_like(rank)
        after[:-step] = rank[step:] + 1
        keys, rank = np.unique(rank * (len(rank) + rank.max() + 2) + after, return_inverse=True)
        step *= 2
        if len(keys) == len(rank):
            break
    return np.argsort(rank, kind="stable")


def _bound(values: np.ndarray, order: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Per suffix: the first place in [low, high) whose value at `depth` is not below `wanted`."""
    low, high = low.copy(), high.copy()
    while (open_ := low < high).any():
        middle = (low + high) // 2
        below = open_ & (values[np.minimum(order[np.minimum(middle, len(order) - 1)] + depth, len(values) - 1)] < wanted)
        low = np.where(below, middle + 1, low)
        high = np.where(open_ & ~below, middle, high)
    return low


def search(items: ItemSuffixes, values: np.ndarray, order: np.ndarray) -> list[np.ndarray]:
    """Ranges of the suffix array that share their first words with an item's
    suffix: [suffix, low, high, words shared].  A range is listed where it
    narrows, so each place's longest match is in one of its ranges."""
    found: list[np.ndarray] = []
    who = np.arange(len(items.start))
    low, high = np.zeros(len(who), np.int64), np.full(len(who), len(order))
    depth = 0
    while len(who):
        wanted = items.sequence[items.start[who] + depth]
        first = _bound(values, order, depth, low, high, wanted)
        last = _bound(values, order, depth, first, high, wanted + 1)
        left = (depth >= items.least[who]) & (last - first < high - low)
        found.append(np.stack([who, low, high, np.full(len(who), depth)])[:, left])
        depth += 1
        at_end = items.start[who] + depth == items.stop[who]
        ended = at_end & (first < last)
        found.append(np.stack([who, first, last, np.full(len(who), depth)])[:, ended])
        on = (first < last) & ~at_end
        who, low, high = who[on], first[on], last[on]
    return found


def _matches(items: ItemSuffixes, words: Words) -> Iterator[np.ndarray]:
    """Portions of [text, item, words shared, first word, first word in the item]."""
    if not len(words.hash) or not len(items.start):
        return
    near = np.minimum(np.searchsorted(items.vocabulary, words.hash), len(items.vocabulary) - 1)
    known = items.vocabulary[near] == words.hash
    # Only runs of known words can hold a match; each is closed by a 0.
    edge = np.flatnonzero(np.diff(np.concatenate([[-1], np.where(known, words.row, -1), [-1]])))
    begin, end = edge[:-1], edge[1:]
    long = known[begin] & (end - begin >= items.least.min())
    begin, end = begin[long], end[long]
    if not len(begin):
        return
    size = end - begin + 1
    place = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + np.repeat(begin, size)
    values = np.where(place < np.repeat(end, size), near[np.minimum(place, len(near) - 1)] + 1, 0)
    order = suffix_array(values, int((items.stop - items.start).max()))
    who, low, high, shared = np.concatenate(search(items, values, order), axis=1)
    done = np.concatenate([[0], np.cumsum(high - low)])
    for k in range(0, int(done[-1]), PAIRS):
        pair = np.arange(k, min(k + PAIRS, int(done[-1])))
        of = np.searchsorted(done, pair, side="right") - 1
        first = place[order[low[of] + pair - done[of]]]
        yield np.stack([words.row[first], items.item[who[of]], shared[of], first, items.item_first[who[of]]])


def match_block(items: ItemSuffixes, texts: pa.Array, earlier: pa.Array | None = None) -> list[pa.Array]:
    """Per text: the number of words, the spans that match (together with
    those found earlier), and the longest match of each item."""
    words = words_of(texts, NOT_ALPHANUMERIC, lower=True)
    cover = np.zeros(len(words.row) + 1, np.int64)
    if earlier is not None:
        first, n_words = (np.asarray(x) for x in earlier.flatten().flatten())
        first = first + words.first[np.asarray(pc.list_parent_indices(earlier))]
        np.add.at(cover, first, 1)
        np.add.at(cover, first + n_words, -1)
    best = np.empty((5, 0), np.int64)
    for found in _matches(items, words):
        np.add.at(cover, found[3], 1)
        np.add.at(cover, found[3] + found[2], -1)
        best = np.concatenate([best, found], axis=1)
        best = best[:, np.lexsort((best[4], best[3], -best[2], best[1], best[0]))]
        best = best[:, np.r_[True, (np.diff(best[0]) != 0) | (np.diff(best[1]) != 0)]]
    hit = np.where(np.cumsum(cover)[:-1] > 0, words.row, -1)
    edge = np.flatnonzero(np.diff(np.concatenate([[-1], hit, [-1]])))
    begin, end = (edge[:-1], edge[1:]) if len(edge) else (edge, edge)
    begin, end = begin[hit[begin] >= 0], end[hit[begin] >= 0]
    rows = np.arange(len(texts) + 1)
    int32 = lambda x: pa.array(x.astype(np.int32))
    offset = lambda row: int32(np.searchsorted(row, rows))
    spans = pa.StructArray.from_arrays([int32(begin - words.first[hit[begin]]), int32(end - begin)], ["first", "n_words"])
    matches = pa.StructArray.from_arrays(
        [pa.array([items.names[k] for k in best[1]], pa.string()), int32(best[4]), int32(best[3] - words.first[best[0]]), int32(best[2])],
        ["item_id", "item_first", "first", "n_words"],
    )
    return [pa.array(np.diff(words.first)), pa.ListArray.from_arrays(offset(hit[begin]), spans), pa.ListArray.from_arrays(offset(best[0]), matches)]


def find_items(
    docs: DataFrame, items: DataFrame, *, text: str = "text", item_id: str = "item_id", item_text: str = "text",
    window: int = WINDOW_WORDS, item_bytes: int = ITEM_BYTES,
) -> DataFrame:
    """Every row of `docs` with three more columns: `n_words`, `hit_spans` (runs
    of words that lie in a match) and `item_matches` (the longest match of each
    item found, with its places in both texts).

    Words are runs of ASCII letters (in any case), digits and all characters
    beyond ASCII.  Null and empty texts, and an empty `items`, give no matches.
    Rows are never merged, so repeated rows come out as often as they came in.
    Columns of `docs` with the three names are replaced.

    The items are read to the driver in portions of about `item_bytes`, one
    pass over the texts for each portion.
    """
    items = items.select(F.col(item_id).cast("string").alias("name"), F.col(item_text).alias("words")).where("words is not null")
    portions = 1 + (items.agg(F.sum(F.octet_length("words"))).first()[0] or 0) // item_bytes
    out = docs.drop(*NEW)
    for k in range(portions):
        portion = items.where(F.pmod(F.xxhash64("name", "words"), F.lit(portions)) == k).collect()
        suffixes = item_suffixes([r.name for r in portion], [r.words for r in portion], window)
        out = _with_matches(out, text, docs.sparkSession.sparkContext.broadcast(suffixes))
        if k:
            out = out.withColumn("item_matches", F.concat("matches_before", "item_matches")).drop("matches_before")
        if k < portions - 1:
            out = out.checkpoint().withColumnRenamed("item_matches", "matches_before")
    return out


def _with_matches(docs: DataFrame, text: str, items) -> DataFrame:
    kept = [f for f in docs.schema if f.name not in NEW]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, text):
                columns = dict(zip(block.schema.names, block.columns, strict=True))
                found = match_block(items.value, columns[text], columns.get("hit_spans"))
                yield pa.RecordBatch.from_arrays([*(columns[f.name] for f in kept), *found], names=[*(f.name for f in kept), *NEW])

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return docs.mapInArrow(run, f"{columns}, n_words bigint, hit_spans array<{SPAN}>, item_matches array<{MATCH}>")


def without_items(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """The rows of `docs` that share no passage with any item, unchanged."""
    found = find_items(docs.select(F.struct("*").alias("row"), F.col(options.pop("text", "text")).alias("text")), items, **options)
    return found.where(F.size("hit_spans") == 0).select("row.*")


def contamination_report(spark, root: str) -> DataFrame:
    """For each document: how many of its words lie in passages of benchmark
    items, and which items they are."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    found = find_items(docs, spark.read.parquet(f"{root}/benchmark.parquet"))
    names = F.array_sort(F.array_distinct(F.col("item_matches.item_id")))
    n_hit = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, s: n + s["n_words"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(names).cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"), (F.size("hit_spans") > 0).alias("contaminated"),
        F.array_max(F.col("item_matches.n_words")).alias("longest_match"),
    )
