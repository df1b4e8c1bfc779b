"""Which tokens of one tokenizer cover the same text as those of another.

Both tokenizers split a text into byte ranges.  Sorted by start, the tokens of
both fall into groups: a new group begins where a token starts at or beyond the
end of all before it.  Inside a group, tokens that overlap are paired; pairs
that also end together are links.  How often two token ids are linked in the
whole corpus tells which id of one vocabulary stands for an id of the other.
"""

from __future__ import annotations

import os
from base64 import b64decode
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, compress, pairwise, repeat
from typing import TYPE_CHECKING, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentlab.llm.words import CHUNK_BLOCK_BYTES, ChunkTable, blocks, spaced_chunks

if TYPE_CHECKING:
    from sentencepiece import SentencePieceProcessor

RANK_FILE, PIECE_FILE = "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"
#: How the byte-level vocabulary splits a text before it merges bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class Aligned(NamedTuple):
    """The tokens of a chunk of text."""

    groups: str
    links: bytes  # 64 bits each: A's id << 32 | B's id
    n_a: int
    n_b: int
    n_groups: int


NOTHING = Aligned("", b"", 0, 0, 0)


def coalesced(a_start: np.ndarray, a_end: np.ndarray, b_start: np.ndarray, b_end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of each token of A and of B, numbered in order of the text."""
    start, end = np.r_[a_start, b_start], np.r_[a_end, b_end]
    order = np.lexsort((end, start))
    reach = np.maximum.accumulate(end[order])
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(np.r_[0, start[order][1:] >= reach[:-1]][: len(order)])
    return group[: len(a_start)], group[len(a_start) :]


def overlapping(a_start: np.ndarray, a_end: np.ndarray, b_start: np.ndarray, b_end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs (place in A, place in B) of tokens that share a byte."""
    first, last = np.searchsorted(b_end, a_start, "right"), np.searchsorted(b_start, a_end, "left")
    n = np.maximum(last - first, 0)
    a = np.repeat(np.arange(len(a_start)), n)
    return a, np.arange(n.sum()) + np.repeat(first - (np.cumsum(n) - n), n)


def piece_bytes(model: SentencePieceProcessor) -> list[bytes]:
    """The bytes of each id; one byte for a piece such as <0x0A>."""
    return [bytes([int(model.id_to_piece(k)[3:5], 16)]) if model.is_byte(k) else model.id_to_piece(k).replace("▁", " ").encode() for k in range(model.get_piece_size())]


@lru_cache(maxsize=1)  # one at a time, as a table takes much memory
def chunk_table(folder: str | None, written: bool) -> ChunkTable:
    """Aligns chunks of text; None for one that the tokens don't spell.  The
    groups are written out only if asked for."""
    from sentencepiece import SentencePieceProcessor  # the libraries are loaded in the tasks only
    from tiktoken import Encoding

    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/{RANK_FILE}", "rb") as file:
        ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    encode_a = Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    model = SentencePieceProcessor(model_file=f"{folder}/{PIECE_FILE}")
    spelled_a, spelled_b = sorted(ranks, key=ranks.get), piece_bytes(model)
    lengths_a, lengths_b = (np.array([len(x) for x in spelled]) for spelled in (spelled_a, spelled_b))
    # Ids with the mark before them: the group's start, or a comma inside a group.
    marked = np.array([mark + str(k) for marks, n in ((";,", len(spelled_a)), ("|,", len(spelled_b))) for mark in marks for k in range(n)], object)

    def align(chunks: list[str]) -> list[Aligned | None]:
        ids_a = [encode_a(chunk) for chunk in chunks]
        ids_b = model.encode([chunk[1:] for chunk in chunks], num_threads=1)  # it adds the space itself
        texts, right, sides = [chunk.encode() for chunk in chunks], np.ones(len(chunks), bool), []
        found = [(np.fromiter(chain.from_iterable(ids), np.int64), np.fromiter(map(len, ids), np.int64)) for ids in (ids_a, ids_b)]
        for (flat, sizes), spelled, lengths in zip(found, (spelled_a, spelled_b), (lengths_a, lengths_b), strict=True):
            data = b"".join(map(spelled.__getitem__, flat.tolist()))
            stops = np.r_[0, np.cumsum(lengths[flat])][np.r_[0, np.cumsum(sizes)]].tolist()
            right &= [data[start:stop] == text for (start, stop), text in zip(pairwise(stops), texts, strict=True)]
        ends = np.cumsum([len(text) for text in compress(texts, right)])
        for (flat, sizes), lengths in zip(found, (lengths_a, lengths_b), strict=True):
            flat = flat[np.repeat(right, sizes)]
            end = np.cumsum(lengths[flat])
            sides.append((flat, end - lengths[flat], end))
        (a, *range_a), (b, *range_b) = sides
        group_a, group_b = coalesced(*range_a, *range_b)
        at_a, at_b = overlapping(*range_a, *range_b)
        together = range_a[1][at_a] == range_b[1][at_b]
        links = (a[at_a] << 32 | b[at_b])[together].tobytes()
        last_a, last_b, last_link = (np.searchsorted(end, ends, "right") for end in (range_a[1], range_b[1], range_a[1][at_a[together]]))
        last_group = group_a[last_a - 1] + 1
        sizes = [np.diff(last, prepend=0).tolist() for last in (last_a, last_b, last_group)]
        if written:
            inside_a, inside_b = (np.diff(group, prepend=-1) == 0 for group in (group_a, group_b))
            codes = np.r_[a + len(spelled_a) * inside_a, b + len(spelled_b) * inside_b + 2 * len(spelled_a)]
            text = marked[codes[np.argsort(np.r_[2 * group_a, 2 * group_b + 1], kind="stable")]].tolist()
            groups = ["".join(text[start:stop])[1:] for start, stop in pairwise([0, *(last_a + last_b).tolist()])]
        else:
            groups = repeat("")
        aligned = map(Aligned, groups, [links[start:stop] for start, stop in pairwise([0, *(last_link * 8).tolist()])], *sizes)
        return [next(aligned) if fits else None for fits in right.tolist()]

    return ChunkTable(align, 3 << 17)


def aligned_block(texts: pa.Array, folder: str | None, written: bool = True) -> tuple[list[Aligned], np.ndarray, np.ndarray]:
    """The distinct chunks, and for each chunk in use its place there and its text.
    Chunks of null and empty texts, and of those that the tokens don't spell, are
    not in use."""
    chunks = spaced_chunks(texts)
    entries, of = chunk_table(folder, written).of(chunks)
    wrong = np.array([entry is None for entry in entries], bool)
    empty = np.diff(np.r_[chunks.start[chunks.first[:-1]], len(chunks.data)]) == 1
    left_out = empty | (np.bincount(chunks.row, wrong[of], len(texts)) > 0)
    used = ~left_out[chunks.row]
    return [entry or NOTHING for entry in entries], of[used], chunks.row[used]


def summed(values: np.ndarray, of: np.ndarray, n: int) -> np.ndarray:
    out = np.zeros(n, np.int64)
    np.add.at(out, of, values)
    return out


def link_counts(docs: DataFrame, text: str = "text", folder: str | None = None) -> DataFrame:
    """How often each pair of ids is linked in all texts: `link` and `n`."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text", CHUNK_BLOCK_BYTES):
                entries, of, _ = aligned_block(block.column(0), folder, written=False)
                times = np.repeat(np.bincount(of, minlength=len(entries)), [len(entry.links) // 8 for entry in entries])
                links, place = np.unique(np.frombuffer(b"".join([entry.links for entry in entries]), "i8"), return_inverse=True)
                yield pa.RecordBatch.from_arrays([pa.array(links), pa.array(np.bincount(place, times, len(links)).astype(np.int64))], names=["link", "n"])

    found = docs.select(F.col(text).alias("text")).mapInArrow(count, "link bigint, n bigint")
    return found.groupBy("link").agg(F.sum("n").alias("n")).where("n > 0")


def align_tokens(docs: DataFrame, *, text: str = "text", folder: str | None = None) -> DataFrame:
    """Every row of `docs` with both tokenizers' tokens of " " + text:

    `groups`: for each shortest stretch of text at whose ends both have a token
    boundary, A's ids and B's, as in `17,4|9;3|8,5`; `n_a`, `n_b` and `n_groups`:
    their numbers; `n_links`: pairs of tokens that end together; `count_sum`: over
    these, how often the corpus links the two ids; `n_best`: those whose ids are
    linked as often as any pair with the same id of B.

    `folder` holds the tokenizers' files, TOKENIZER_DIR by default.  A null or
    empty text has no groups; nor has one that the tokens of A or B don't spell
    byte by byte.  Repeated rows count each time.  Columns of `docs` with the
    seven names are replaced.

    Of two tokens that end together, one's bytes end with the other's.  So there
    are fewer pairs than bytes in both vocabularies, about half a million,
    whatever the size of the corpus; they are sent to every task.
    """
    new = ["groups", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    docs = docs.drop(*new)
    table = link_counts(docs, text, folder).orderBy("link").toArrow()
    links, counts = (table.column(k).to_numpy() for k in range(2))
    ids, of = np.unique(links & 0xFFFFFFFF, return_inverse=True)
    highest = np.zeros(len(ids), np.int64)
    np.maximum.at(highest, of, counts)
    # The last entry stands for links that no text in use has.
    sent = docs.sparkSession.sparkContext.broadcast((links, np.r_[counts, 0], np.r_[counts == highest[of], False]))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, counts, best = sent.value
        for batch in batches:
            for block in blocks(batch, text, CHUNK_BLOCK_BYTES):
                entries, of, row = aligned_block(block.column(block.schema.get_field_index(text)), folder)
                at = np.searchsorted(links, np.frombuffer(b"".join([entry.links for entry in entries]), "i8"))
                n_links = np.array([len(entry.links) // 8 for entry in entries], np.int64)
                entry_of = np.repeat(np.arange(len(entries)), n_links)
                sizes = [np.array([entry[k] for entry in entries], np.int64) for k in (2, 3, 4)]
                sums = [summed(values[of], row, block.num_rows) for values in (*sizes, n_links, summed(best[at], entry_of, len(entries)), summed(counts[at], entry_of, len(entries)))]
                written, stops = [entries[k].groups for k in of.tolist()], np.searchsorted(row, np.arange(block.num_rows + 1)).tolist()
                groups = [";".join(written[start:stop]) for start, stop in pairwise(stops)]
                yield pa.RecordBatch.from_arrays([*block.columns, pa.array(groups, pa.string()), *map(pa.array, sums)], names=[*block.schema.names, *new])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(align, f"{fields}, groups string, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint")


def alignment_report(spark, root: str) -> DataFrame:
    """For each document: how its tokens of the two vocabularies line up, with a
    digest of the groups."""
    found = align_tokens(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest.alias("groups_sha256"))
