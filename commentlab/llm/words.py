"""Word tables over Arrow text columns.

A task sees its texts as one UTF-8 byte array.  Words are found and hashed
with numpy over that array, so no Python object is made per word.  Hashes are
64-bit polynomial sums over the bytes of a word, and of a window of words over
the hashes of its words; both are mixed so that every bit can be used.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xC2B2AE3D27D4EB4F
BLOCK_BYTES = 4 << 20
#: Smaller, as the chunks held between blocks take memory too.
CHUNK_BLOCK_BYTES = 1 << 20
BLANKS = bytes([0x20, *range(0x09, 0x0E)])
#: Everything in ASCII but digits and small letters; used on lower-cased text.
NOT_ALPHANUMERIC = bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])

_MARKS, _LETTERS = (np.isin(np.arange(256), list(of)) for of in (b".,;:!?", bytes([*range(65, 91), *range(97, 123)])))


class Words(NamedTuple):
    """The words of a block of texts, in order."""

    row: np.ndarray  # index of the text in the block
    start: np.ndarray  # byte range in `data`
    end: np.ndarray
    hash: np.ndarray  # uint64
    first: np.ndarray  # per text, and one past the last: index of its first word
    data: np.ndarray  # the bytes of all texts, lower-cased if asked for


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread a 64-bit value over all its bits; one to one."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


@lru_cache(maxsize=8)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def powers(base: int, n: int) -> np.ndarray:
    """The powers 0 to n - 1 of base, modulo 2**64."""
    return _powers(base % 2**64, 1 << max(n - 1, 1).bit_length())[:n]


def range_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray, base: int) -> np.ndarray:
    """For each range: the sum of value * base**(position in the range), mixed."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(base, len(values)), out=sums[1:])
    inverse = powers(pow(base, -1, 2**64), len(values) + 1)
    return mixed((sums[end] - sums[start]) * inverse[start])


@lru_cache(maxsize=4)
def _byte_tables(separators: bytes, lower: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    folded = np.arange(256, dtype=np.uint8)
    if lower:
        folded[65:91] += 32
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    values = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
    return folded, inside, values


def words_of(texts: pa.Array, separators: bytes = BLANKS, lower: bool = False) -> Words:
    """Find the maximal runs of bytes outside `separators` in each text.
    A null text has no words.  Separators are ASCII, so a character of several
    bytes is never split."""
    folded, inside, values = _byte_tables(separators, lower)
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]] if raw is not None else np.empty(0, np.uint8)
    if lower:
        data = folded[data]
    offsets = offsets - offsets[0]
    within = np.zeros(len(data) + 2, bool)
    within[1:-1] = inside[data]
    begins, ends = within[1:] & ~within[:-1], within[:-1] & ~within[1:]
    edge = offsets[(offsets > 0) & (offsets < len(data))]
    joined = edge[within[edge] & within[edge + 1]]  # a text ends and the next begins inside a word
    begins[joined] = ends[joined] = True
    start, end = np.flatnonzero(begins), np.flatnonzero(ends)
    first = np.searchsorted(start, offsets)
    row = np.repeat(np.arange(len(texts)), np.diff(first))
    return Words(row, start, end, range_hashes(values[data], start, end, BYTE_BASE), first, data)


def windows_of(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The index of the first word and the hash of each run of n words within one text."""
    if len(words.row) < n:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    at = np.flatnonzero(words.row[: len(words.row) - n + 1] == words.row[n - 1 :])
    return at, range_hashes(words.hash, at, at + n, WORD_BASE)


def blocks(batch: pa.RecordBatch, column: str, most: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about `most` bytes at
    most; a longer text is a block of its own.  This bounds a task's memory."""
    sizes = pc.binary_length(batch.column(batch.schema.get_field_index(column))).fill_null(0)
    begin, held = 0, 0
    for k, size in enumerate(sizes.to_pylist()):
        if held and held + size > most:
            yield batch.slice(begin, k - begin)
            begin, held = k, 0
        held += size
    if begin < batch.num_rows:
        yield batch.slice(begin)


def spaced_chunks(texts: pa.Array, at_marks: bool = False) -> Words:
    """Cut each text, with a space put before it, at single spaces between words.

    A cut lies before a space that follows a character other than white space and
    has no ASCII white space behind it.  Tokenizers that join a space to the word
    behind it, or drop spaces, never have a token across such a place, so the
    tokens of a text are those of its chunks.  After some marks beyond ASCII,
    whose bytes begin like those of wide spaces, no cut is made.  A null text is
    a single space.

    With `at_marks`, texts are also cut between a letter from a to z and a mark
    such as a comma, for tokenizers that never join the two."""
    _, inside, values = _byte_tables(BLANKS, False)
    texts = pc.binary_join_element_wise(pa.scalar("", pa.large_string()), texts.cast(pa.large_string()).fill_null(""), pa.scalar(" ", pa.large_string()))
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    at = np.flatnonzero(data[3:-1] == 0x20) + 3
    third, second, last = data[at - 3], data[at - 2], data[at - 1]
    wide = (second == 0xC2) | ((third == 0xE1) & (second == 0x9A)) | ((third == 0xE2) & (second <= 0x81)) | ((third == 0xE3) & (second == 0x80))
    at = at[inside[last] & ~((last >= 0x80) & wide) & inside[data[at + 1]]]
    if at_marks:
        mark = np.flatnonzero(_MARKS[data])
        at = np.r_[at, mark[_LETTERS[data[mark - 1]]]]
    cuts = np.zeros(len(data), bool)
    cuts[offsets[:-1]] = cuts[at] = True
    start = np.flatnonzero(cuts)
    end = np.r_[start[1:], len(data)][: len(start)]
    first = np.searchsorted(start, offsets)
    return Words(np.repeat(np.arange(len(texts)), np.diff(first)), start, end, range_hashes(values[data], start, end, BYTE_BASE), first, data)


def repeated(parts: list[bytes], of: np.ndarray, kind: str) -> np.ndarray:
    """The numbers in `parts[k]`, one after the other, for each k of `of`."""
    sizes = np.array([len(part) for part in parts], np.int64) // np.dtype(kind).itemsize
    taken = sizes[of]
    places = np.arange(taken.sum()) + np.repeat((np.cumsum(sizes) - sizes)[of] - (np.cumsum(taken) - taken), taken)
    return np.frombuffer(b"".join(parts), kind)[places]


class ChunkTable:
    """What `encode` returns for each distinct chunk, kept between blocks, up to
    `most` of them.  Only chunks not seen before are encoded."""

    def __init__(self, encode: Callable[[list[str]], list], most: int) -> None:
        self.encode, self.most, self.held = encode, most, {}

    def of(self, chunks: Words) -> tuple[list, np.ndarray]:
        """The entries of the distinct chunks, and the entry's place for each chunk."""
        distinct, at, of = np.unique(chunks.hash, return_index=True, return_inverse=True)
        keys = distinct.tolist()
        new = [k for k, key in enumerate(keys) if key not in self.held]
        if len(self.held) + len(new) > self.most:
            self.held.clear()
            new = range(len(keys))
        places, data = at[new], chunks.data.tobytes()
        texts = [data[start:end].decode(errors="replace") for start, end in zip(chunks.start[places].tolist(), chunks.end[places].tolist(), strict=True)]
        if new:
            self.held.update(zip((keys[k] for k in new), self.encode(texts), strict=True))
        return [self.held[key] for key in keys], of
