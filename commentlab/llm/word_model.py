"""A language model of word pairs, counted over the whole corpus.

Interpolated Kneser-Ney smoothing with three discounts.  The counts are made in
Spark and stored as sorted arrays in a folder that all workers share; the tasks
that score texts map these files into memory and look up only what they need.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from functools import lru_cache
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentlab.llm.repeated_passages import _dealt, _pack, _scaled, _unpack
from commentlab.llm.words import Words, blocks, mixed, words_of
from commentlab.session import fresh_path

END = np.uint64(1)
GATHERED = 1 << 21


def save(folder: str, name: str, array: np.ndarray) -> None:
    """Write under a new name first, so a repeated task never leaves half a file."""
    new = f"{folder}/{uuid.uuid4().hex}.part"
    with open(new, "wb") as file:
        np.save(file, array)
    os.replace(new, f"{folder}/{name}.npy")


@lru_cache(maxsize=4096)
def mapped(folder: str, name: str) -> np.ndarray:
    path = f"{folder}/{name}.npy"
    return np.load(path, mmap_mode="r") if os.path.getsize(path) > 200 else np.load(path)


def tokens_of(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The word hashes with an end after each text, and where each text begins."""
    n_texts = len(words.first) - 1
    tokens = np.full(len(words.row) + n_texts, END)
    tokens[np.arange(len(words.row)) + words.row] = words.hash
    return tokens, words.first + np.arange(n_texts + 1)


class Counts:
    """The stored counts, as a task sees them."""

    def __init__(self, folder: str, parts: int, ids: list[int], tokens: int) -> None:
        self.folder, self.parts, self.ids, self.tokens = folder, parts, np.array(ids), tokens  # ids: the first of each part, then their number

    def words(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each word, or that of all words if unknown; its count."""
        found, counts = np.full(len(hashes), self.ids[-1]), np.zeros(len(hashes), np.int64)
        for part, at in _dealt(_scaled(hashes, self.parts), self.parts):
            known = mapped(self.folder, f"words-{part}") if self.ids[part] < self.ids[part + 1] else np.empty(0, np.uint64)
            if len(known):
                near = np.minimum(np.searchsorted(known, hashes[at]), len(known) - 1)
                right = known[near] == hashes[at]
                found[at[right]] = near[right] + self.ids[part]
                counts[at[right]] = mapped(self.folder, f"counts-{part}")[near[right]]
        return found, counts

    def pair_part(self, keys: np.ndarray, before: np.ndarray) -> np.ndarray:
        """Pairs with the same first word are together, but for very frequent words."""
        hot = before * 4 * self.parts > self.tokens
        return _scaled(mixed(np.where(hot, keys, keys >> np.uint64(32))), self.parts)

    def block(self, words: Words) -> tuple[np.ndarray, ...]:
        """Per token: number, count, number and count of the one before (a text
        begins after an imagined start, numbered past all words), and where texts begin."""
        tokens, first = tokens_of(words)
        distinct, of = np.unique(tokens, return_inverse=True)
        ids, counts = (x[of] for x in self.words(distinct))
        before, n_before = np.roll(ids, 1), np.roll(counts, 1)
        before[first[:-1]], n_before[first[:-1]] = self.ids[-1] + 1, self.tokens
        return ids, counts, before, n_before, first


def _merge(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    begin = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])
    return keys[begin], np.add.reduceat(counts, begin) if len(begin) else counts


def _counted(docs: DataFrame, parts: int, keyed, store, fields: str) -> DataFrame:
    """Count the keys that `keyed` makes of each block, and hand each part's
    sorted keys and counts to `store`, which returns a batch."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered: list[tuple[np.ndarray, np.ndarray]] = []

        def send() -> Iterator[pa.RecordBatch]:
            keys, part = (np.concatenate(x) for x in zip(*gathered, strict=True))
            for k, at in _dealt(part, parts):
                found, counts = np.unique(keys[at], return_counts=True)
                columns = [pa.array([k], pa.int32()), pa.array([len(found)], pa.int32()), pa.array([_pack(found.view(np.int64), counts.astype(np.int32))])]
                yield pa.RecordBatch.from_arrays(columns, names=["part", "n", "packed"])

        for batch in batches:
            for block in blocks(batch, "text"):
                gathered.append(keyed(words_of(block.column(0), lower=True)))
                if sum(len(x) for x, _ in gathered) >= GATHERED:
                    yield from send()
                    gathered.clear()
        if gathered:
            yield from send()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {}
        for batch in batches:
            for part, n, packed in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                held.setdefault(part, []).append(_unpack(packed, n, np.int64, np.int32))
        for part, found in held.items():
            keys, counts = (np.concatenate(x) for x in zip(*found, strict=True))
            yield from store(part, *_merge(keys.view(np.uint64), counts.astype(np.int64)))

    return docs.select("text").mapInArrow(count, "part int, n int, packed binary").repartitionById(parts, "part").mapInArrow(merge, fields)


def discounts(tally: np.ndarray) -> np.ndarray:
    """From how many things were seen 1, 2, 3 and 4 times: what to take off a
    count of 0, 1, 2, and 3 or more."""
    n1, n2, n3, n4 = np.maximum(tally.astype(float), 1e-9)
    if min(tally[:3]) < 1:
        return np.array([0, 0.5, 0.5, 0.5])
    y = n1 / (n1 + 2 * n2)
    return np.array([0, *np.clip([1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], 0.05, [0.95, 1.95, 2.95])])


def tally(counts: np.ndarray) -> list[int]:
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:5].tolist()


def train(docs: DataFrame) -> dict:
    """Count the words and pairs of all texts in `docs` (column `text`)."""
    spark = docs.sparkSession
    parts, path = int(spark.conf.get("spark.sql.shuffle.partitions")), urlparse(fresh_path(spark, "word-model"))
    if path.scheme not in ("", "file"):
        raise ValueError("the word model needs a spark.checkpoint.dir that workers can open as files, such as a network mount")
    folder = unquote(path.path)
    tallies = "part int, types bigint, total bigint, tally array<bigint>"
    told = lambda part, counts: pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([len(counts)]), pa.array([int(counts.sum())]), pa.array([tally(counts)], pa.list_(pa.int64()))], names=["part", "types", "total", "tally"])

    def store_words(part: int, keys: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        os.makedirs(folder, exist_ok=True)
        save(folder, f"words-{part}", keys)
        save(folder, f"counts-{part}", counts)
        yield told(part, counts)

    def words_keyed(words: Words) -> tuple[np.ndarray, np.ndarray]:
        tokens, _ = tokens_of(words)
        return tokens, _scaled(tokens, parts)

    sizes = {r.part: r for r in _counted(docs, parts, words_keyed, store_words, tallies).collect()}
    ids = np.cumsum([0, *(sizes[k].types if k in sizes else 0 for k in range(parts))]).tolist()
    stored = Counts(folder, parts, ids, sum(r.total for r in sizes.values()))
    n_ids = ids[-1] + 2

    def pairs_keyed(words: Words) -> tuple[np.ndarray, np.ndarray]:
        number, _, before, n_before, _ = stored.block(words)
        keys = before.astype(np.uint64) << np.uint64(32) | number.astype(np.uint64)
        return keys, stored.pair_part(keys, n_before)

    def store_pairs(part: int, keys: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Also tells each word's share: as a first word, how many pairs occur
        once, twice and more often; as a second one, how many pairs there are."""
        save(folder, f"pairs-{part}", keys)
        save(folder, f"pair-counts-{part}", counts.astype(np.int32))
        first, second = (keys >> np.uint64(32)).astype(np.int64), (keys & np.uint64(2**32 - 1)).astype(np.int64)
        told_counts = tally(counts)
        kind = np.r_[np.minimum(counts, 3) - 1, np.full(len(keys), 3)]
        entry, n = np.unique(np.r_[first, second] * 4 + kind, return_counts=True)
        for to, at in _dealt(entry // 4 * parts // n_ids, parts):
            columns = [pa.array([to], pa.int32()), pa.array([len(at)], pa.int32()), pa.array([_pack(entry[at], n[at].astype(np.int32))]), pa.array([told_counts], pa.list_(pa.int64()))]
            told_counts = [0] * 4
            yield pa.RecordBatch.from_arrays(columns, names=["part", "n", "packed", "tally"])

    def store_shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {}
        pair_tally = np.zeros(4, np.int64)
        for batch in batches:
            for part, n, packed, told_counts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                held.setdefault(part, []).append((n, packed))
                pair_tally += told_counts
        for part, found in held.items():
            low, high = -(-part * n_ids // parts), -(-(part + 1) * n_ids // parts)
            shares = np.zeros((high - low) * 4, np.int32)
            for n, packed in found:
                entry, counts = _unpack(packed, n, np.int64, np.int32)
                shares[entry - low * 4] += counts
            save(folder, f"shares-{part}", shares.reshape(-1, 4))
            seen = shares[3::4]
            yield pa.RecordBatch.from_arrays([pa.array([int(seen.sum())]), pa.array([tally(seen)], pa.list_(pa.int64())), pa.array([pair_tally.tolist()], pa.list_(pa.int64()))], names=["total", "tally", "pair_tally"])
            pair_tally[:] = 0

    sent = _counted(docs, parts, pairs_keyed, store_pairs, "part int, n int, packed binary, tally array<bigint>")
    shares = sent.repartitionById(parts, "part").mapInArrow(store_shares, "total bigint, tally array<bigint>, pair_tally array<bigint>").collect()
    add = lambda name: np.sum([r[name] for r in shares], axis=0) if shares else np.zeros(4)
    return {"counts": stored, "texts": docs.count(), "pairs": sum(r.total for r in shares), "word_tally": add("tally"), "pair_tally": add("pair_tally")}


def score_texts(docs: DataFrame, model: dict) -> DataFrame:
    """Every row of `docs` with `n_tokens`, `n_known` (tokens seen in training),
    `base_score` (each word on its own, by its count and a half) and `score`
    (the model's log10 probability of the text).

    Tokens are the words between white space, A to Z in lower case, and one end
    per text; a null text has only the end.  Columns of `docs` with the four
    names are replaced.
    """
    new = ["n_tokens", "n_known", "base_score", "score"]
    docs = docs.drop(*new)
    stored, pairs = model["counts"], max(model["pairs"], 1)
    n_types, off_word, off_pair = stored.ids[-1], discounts(model["word_tally"]), discounts(model["pair_tally"])
    n_ids = n_types + 2

    def shares(numbers: np.ndarray) -> np.ndarray:
        out = np.zeros((len(numbers), 4))
        distinct, of = np.unique(numbers, return_inverse=True)
        found = np.zeros((len(distinct), 4))
        for part, at in _dealt(distinct * stored.parts // n_ids, stored.parts):
            if os.path.exists(f"{stored.folder}/shares-{part}.npy"):
                found[at] = mapped(stored.folder, f"shares-{part}")[distinct[at] - -(-part * n_ids // stored.parts)]
        out[:] = found[of]
        return out

    tallied = np.array(model["word_tally"], float)
    more = n_types - tallied[:2].sum()
    spare_word = (off_word[1:] * [tallied[0], tallied[1], more]).sum() / pairs if n_types else 1.0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text"):
                words = words_of(block.column(block.schema.get_field_index("text")), lower=True)
                number, count, before, n_before, first = stored.block(words)
                n_before[first[:-1]] = model["texts"]
                base = np.log10((count + 0.5) / (stored.tokens + 0.5 * (n_types + 1)))
                seen = np.where(number < n_types, shares(number)[:, 3], 0)
                p_word = np.maximum(seen - off_word[np.minimum(seen, 3).astype(int)], 0) / pairs + spare_word / (n_types + 1)
                keys = before.astype(np.uint64) << np.uint64(32) | number.astype(np.uint64)
                together = np.zeros(len(keys), np.int64)
                hot = n_before.copy()
                hot[first[:-1]] = stored.tokens
                for part, at in _dealt(stored.pair_part(keys, hot), stored.parts):
                    if os.path.exists(f"{stored.folder}/pairs-{part}.npy"):
                        known = mapped(stored.folder, f"pairs-{part}")
                        near = np.minimum(np.searchsorted(known, keys[at]), len(known) - 1)
                        together[at] = np.where(known[near] == keys[at], mapped(stored.folder, f"pair-counts-{part}")[near], 0)
                spare = shares(before)[:, :3] @ off_pair[1:]
                taken = np.maximum(together - off_pair[np.minimum(together, 3)], 0)
                p = np.where(n_before > 0, (taken + spare * p_word) / np.maximum(n_before, 1), p_word)
                columns = [np.diff(first), *(np.add.reduceat(x, first[:-1]) for x in ((count > 0).astype(np.int64), base, np.log10(p)))]
                yield pa.RecordBatch.from_arrays([*block.columns, *map(pa.array, columns)], names=[*block.schema.names, *new])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(run, f"{fields}, n_tokens bigint, n_known bigint, base_score double, score double")


def held_out_scores(spark, root: str) -> DataFrame:
    """Score every document with a model of four fifths of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", held_out.alias("held_out"), "text")
    model = train(docs.where(~F.col("held_out")))
    found = score_texts(docs, model).withColumn("train_tokens", F.lit(int(model["counts"].tokens)).cast("long"))
    return found.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
