"""Pack tokenized examples into training sequences, within several limits at once.

A sequence has room for so many tokens, segments (pieces of examples) and
tokens that bear loss.  Of the examples that fit, the one goes in whose needs,
as parts of the limits, have the largest dot product with the room left: while
a sequence is short of one thing, examples that need little of it are taken.

If nothing fits, an example is cut.  A sequence that can't be filled is cut back
to a power of two, a length that needs no padding either.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentlab.llm.words import CHUNK_BLOCK_BYTES, ChunkTable, blocks, repeated, spaced_chunks

TOKENS, SEGMENTS, LOSS_TOKENS = 4096, 256, 4096
#: Examples to choose from: a task packs so many tokens at a time, or so many examples.
GATHERED_TOKENS, GATHERED_EXAMPLES = 1 << 20, 4096
WORD_FILE, END_ID = "word_bpe_49k.json", 2


@lru_cache(maxsize=2)
def _id_table(path: str) -> ChunkTable:
    """Encodes chunks of text.  Normalizing, splitting and merging follow the
    tokenizer's file; chunks with a special token, or with the mark that joins
    them here, go through the whole tokenizer."""
    import regex  # the libraries are loaded in the tasks only
    from tokenizers import Tokenizer
    from tokenizers.pre_tokenizers import ByteLevel

    tokenizer, mark = Tokenizer.from_file(path), "\0"
    steps = json.loads(tokenizer.to_str())
    words = regex.compile(steps["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
    apart = regex.compile("|".join(map(regex.escape, [mark, *(token["content"] for token in steps["added_tokens"])])))
    spelled = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str

    def word_ids(word: str) -> list[int]:
        plain = word.isascii() and word.isprintable()  # such bytes are written as themselves
        return [token.id for token in tokenizer.model.tokenize(word if plain else spelled(word)[0][0])]

    def encode(chunks: list[str]) -> list[bytes]:
        any_special = len(apart.findall(mark.join(chunks))) >= len(chunks)  # more than the marks between them
        special = {k: tokenizer.encode(chunk, add_special_tokens=False).ids for k, chunk in enumerate(chunks) if apart.search(chunk)} if any_special else {}
        normal = tokenizer.normalizer.normalize_str(mark.join(["" if k in special else chunk for k, chunk in enumerate(chunks)])).split(mark)
        found = [special.get(k) or [n for word in words.findall(chunk) for n in word_ids(word)] for k, chunk in enumerate(normal)]
        return [array("I", ids).tobytes() for ids in found]

    return ChunkTable(encode, 3 << 17)


def with_token_ids(docs: DataFrame, *, text: str = "text", path: str | None = None, end_id: int = END_ID) -> DataFrame:
    """Every row of `docs` with `ids` in place of its text: the tokens' ids and
    `end_id`, as unsigned little-endian 32-bit numbers.  A null text is empty.
    The tokenizer at `path` must normalize, drop white space and split into words
    by a pattern that keeps letters and marks apart, and then merge the bytes of
    each word."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _id_table(path or f"{os.environ['TOKENIZER_DIR']}/{WORD_FILE}")
        for batch in batches:
            for block in blocks(batch, text, CHUNK_BLOCK_BYTES):
                at = block.schema.get_field_index(text)
                chunks = spaced_chunks(block.column(at), at_marks=True)
                entries, of = table.of(chunks)
                entries.append(np.array([end_id], "<u4").tobytes())
                of = np.insert(of, chunks.first[1:], len(entries) - 1)
                ends = np.r_[0, np.cumsum(np.array([len(entry) for entry in entries])[of])][np.r_[0, chunks.first[1:] + np.arange(1, block.num_rows + 1)]]
                data = repeated(entries, of, "<u4")
                ids = pa.Array.from_buffers(pa.large_binary(), block.num_rows, [None, pa.py_buffer(ends), pa.py_buffer(data)]).cast(pa.binary())
                kept = [k for k in range(block.num_columns) if k != at]
                yield pa.RecordBatch.from_arrays([*(block.column(k) for k in kept), ids], names=[*(block.schema.names[k] for k in kept), "ids"])

    docs = docs.drop(*({"ids"} - {text}))
    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.schema if f.name != text)
    return docs.mapInArrow(encode, f"{fields}ids binary")


class Pool:
    """Examples waiting for a place: ranges of one array of tokens.  Each needs
    one segment, its tokens and those of them that bear loss."""

    def __init__(self, begin: np.ndarray, end: np.ndarray, loss: np.ndarray, limits: np.ndarray) -> None:
        self.begin, self.end, self.limits = begin, end, limits
        self.loss_before = np.r_[0, np.cumsum(loss)]  # of all tokens
        self.tokens, self.loss = (end - begin).astype(float), (self.loss_before[end] - self.loss_before[begin]).astype(float)

    def take(self, room: np.ndarray) -> tuple[int, int, int] | None:
        """An example, or the beginning of one, for the room left; it leaves the pool."""
        fits = (self.tokens <= room[0]) & (self.loss <= room[2])
        if room[1] == 1:  # the last segment has to fill the sequence
            fits &= self.tokens == room[0]
        # The segment adds the same to each product.
        products = (self.tokens * (room[0] / self.limits[0] ** 2) + self.loss * (room[2] / self.limits[2] ** 2)) * fits
        k = int(products.argmax())
        stop = self.end[k]
        if not products[k]:
            k = int(self.tokens.argmax())
            loss_stop = np.searchsorted(self.loss_before, self.loss_before[self.begin[k]] + room[2], "right") - 1
            stop = min(self.end[k], self.begin[k] + room[0], loss_stop)
        piece = (k, int(self.begin[k]), int(stop))
        if piece[1] == piece[2]:
            return None
        self.put_back(k, stop)
        return piece

    def put_back(self, k: int, begin: int) -> None:
        """The example waits from here on."""
        self.begin[k] = begin
        self.tokens[k] = self.end[k] - begin
        self.loss[k] = self.loss_before[self.end[k]] - self.loss_before[begin]

    def sequence(self) -> list[tuple[int, int, int]]:
        """The pieces (example, begin, end) of the next sequence.  If it can't be
        filled, its length is a power of two."""
        room, pieces = self.limits.copy(), []
        while room[0] and room[1] and (piece := self.take(room)):
            k, begin, stop = piece
            pieces.append(piece)
            room -= [stop - begin, 1, self.loss_before[stop] - self.loss_before[begin]]
        length = int(self.limits[0] - room[0])
        over = length - (1 << length.bit_length() - 1) if room[0] else 0
        while over:
            k, begin, stop = pieces.pop()
            kept = max(begin, stop - over)
            over -= stop - kept
            self.put_back(k, kept)
            if kept > begin:
                pieces.append((k, begin, kept))
        return pieces


def pack_sequences(examples: DataFrame, *, ids: str = "ids", loss: str | None = None, tokens: int = TOKENS, segments: int = SEGMENTS, loss_tokens: int = LOSS_TOKENS) -> DataFrame:
    """Cut and place the examples; returns one row per piece.

    `ids` holds 32-bit token ids, `loss` a byte for each, 0 for tokens that bear
    no loss, such as prompts; tokens without such a byte bear loss.  The other
    columns stay, with `ids` (those of the piece), `start` (the example's tokens
    before it), `length`, `tokens` (the example's), `sequence_id` and `offset`
    (the sequence's tokens before it); columns of these names are replaced.

    An example without tokens, or with null, has no pieces.  Each partition is
    packed by itself, so nothing is shuffled, and its rows must come in the same
    order if it is computed again, as those of a scan do.  Sequences that are not
    full only arise at the end of a partition, or where the examples are so short
    or bear so much loss that another limit is met first.
    """
    limits = np.array([tokens, segments, loss_tokens])
    if limits.min() < 1:
        raise ValueError("each limit must be 1 or more")
    new = ["start", "length", "tokens", "sequence_id", "offset"]
    kept = [c for c in examples.columns if c not in {ids, loss, "ids", *new}]
    rows = examples.select(*(f"`{c}`" for c in kept), F.col(ids).alias("ids"), (F.col(loss) if loss else F.lit(None)).cast("binary").alias("loss"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence_id = TaskContext.get().partitionId() << 33

        def packed(block: pa.RecordBatch, starts: np.ndarray, last: bool) -> tuple[pa.RecordBatch | None, pa.RecordBatch, np.ndarray]:
            """The pieces of full sequences, and the examples left with where they go on."""
            nonlocal sequence_id
            data = [np.frombuffer(x.as_buffer(), "<u4") if x.is_valid else np.empty(0, "<u4") for x in block.column(len(kept))]
            masks = [np.ones(len(one), bool) for one in data]
            for mask, x in zip(masks, block.column(len(kept) + 1), strict=True):
                given = np.frombuffer(x.as_buffer() if x.is_valid else b"", np.uint8)[: len(mask)]
                mask[: len(given)] = given > 0
            sizes = np.array([len(one) for one in data], np.int64)
            first = np.cumsum(sizes) - sizes
            flat = np.concatenate(data)
            pool = Pool(first + starts, first + sizes, np.concatenate(masks), limits)
            waiting, found = pool.tokens.sum(), []
            while waiting and (last or waiting >= 8 * tokens):
                pieces = pool.sequence()
                at = 0
                for k, begin, stop in pieces:
                    found.append((k, begin, stop, sequence_id, at))
                    at += stop - begin
                waiting, sequence_id = waiting - at, sequence_id + 1
            left = np.flatnonzero(pool.tokens)
            rest = block.take(pa.array(left)), (pool.begin - first)[left]
            if not found:
                return None, *rest
            k, begin, stop, sequence, at = np.array(found, np.int64).T
            cut = pa.array([flat[x:y].tobytes() for x, y in zip(begin, stop, strict=True)], pa.binary())
            whole = block.select(kept).take(pa.array(k))
            columns = [*whole.columns, cut, *map(pa.array, (begin - first[k], stop - begin, sizes[k], sequence, at))]
            return pa.RecordBatch.from_arrays(columns, names=[*kept, "ids", *new]), *rest

        held, starts = None, np.empty(0, np.int64)
        for batch in batches:
            for block in blocks(batch, "ids", 4 * GATHERED_TOKENS):
                for at in range(0, block.num_rows, GATHERED_EXAMPLES):
                    part = block.slice(at, GATHERED_EXAMPLES)
                    starts = np.r_[starts, np.zeros(part.num_rows, np.int64)]
                    done, held, starts = packed(part if held is None else pa.concat_batches([held, part]), starts, last=False)
                    if done:
                        yield done
        if held is not None and held.num_rows:
            yield packed(held, starts, last=True)[0]

    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in rows.schema if f.name in kept)
    return rows.mapInArrow(pack, f"{fields}ids binary, start bigint, length bigint, tokens bigint, sequence_id bigint, offset bigint")


def packing_report(spark, root: str) -> DataFrame:
    """Where each piece of each document lies in which training sequence."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    found = pack_sequences(with_token_ids(docs))
    return found.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), F.col("tokens").alias("doc_tokens"), "sequence_id", "offset")
