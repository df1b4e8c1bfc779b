"""The main text of web pages, by a conditional random field over their blocks.

A page is cut into blocks of text, the leaves of its element tree.  Each block
is described by its own and its ancestors' tags, by the words of their class
and id, and by its text.  A linear chain over the blocks says which belong to
the article; it is trained on pages whose blocks are labelled.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled pages that the field is fitted on at most, the first by a hash of the page.
TRAINING_PAGES = 1_000
EPOCHS, STEP, DECAY = 6, 0.3, 1e-4

#: A quote opens a value right after "=" only; elsewhere it is a character like others.
ATTRIBUTE = r"[^\s/>][^\s/>=]*(?:\s*=\s*(?:\"[^\"]*\"|'[^']*'|[^\s>]*))?"
MARKUP = re.compile(rf"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[\s/]+|{ATTRIBUTE})*)(>|\Z)", re.S)
NAMES = re.compile(r"\b(?:class|id|role|aria-label)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
WORD = re.compile(r"[A-Za-z][a-z]*")
#: Elements that never show text.
HIDDEN = {"script", "style", "template", "noscript", "title", "svg", "iframe", "object"}
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
ENDS_P = set("address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())
SPACE = re.compile(r"\s+")


class Block(NamedTuple):
    text: str
    features: list[str]


def page_blocks(page: str | None) -> list[Block]:
    """Blocks in page order.  Character references are decoded and white space
    becomes one space.  Unclosed elements end with their parent."""
    page = page or ""
    out: list[Block] = []
    stack: list[tuple[str, list[str]]] = []
    pieces: list[str] = []
    linked, at, end = 0, 0, len(page)

    def close() -> None:
        nonlocal linked
        text = SPACE.sub(" ", html.unescape("".join(pieces))).strip()
        if text:
            out.append(Block(text, _features(text, stack, linked / max(1, sum(map(len, pieces))))))
        pieces.clear()
        linked = 0

    while at < end:
        tag = MARKUP.search(page, at)
        text = page[at : tag.start() if tag else end]
        if text:
            pieces.append(text)
            linked += len(text) * any(name == "a" for name, _ in stack)
        if not tag:
            break
        at = tag.end()
        closing, name = tag[1], (tag[2] or "").lower()
        if not name or not tag[4]:
            continue
        if name in HIDDEN and not closing:
            stop = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
            at = stop.end() if stop else end
            continue
        if name not in INLINE:
            close()
        elif name == "br":
            pieces.append("\n")
        if closing:
            if any(name == open_ for open_, _ in stack):
                while stack.pop()[0] != name:
                    pass
        elif name not in EMPTY:
            if name in ENDS_P and any(open_ == "p" for open_, _ in stack):
                while stack.pop()[0] != "p":
                    pass
            if name in ("li", "td", "tr", "dd", "dt", "option") and stack and stack[-1][0] == name:
                stack.pop()
            names = [w.lower() for value in NAMES.findall(tag[3]) for w in WORD.findall(value)]
            stack.append((name, names))
    close()
    return out


def _features(text: str, stack: list[tuple[str, list[str]]], linked: float) -> list[str]:
    own = next((name for name, _ in reversed(stack) if name not in INLINE), "")
    found = {f"in {name}" for name, _ in stack} | {f"named {w}" for _, names in stack for w in names}
    words = text.count(" ") + 1
    found |= {"always", f"tag {own}", f"words {min(words.bit_length(), 7)}", f"linked {round(linked * 3)}"}
    if text[-1] in ".!?…»\"”":
        found.add("ends a sentence")
    if text[0] in "©" or "©" in text[:40]:
        found.add("copyright")
    return sorted(found)


class Field(NamedTuple):
    """Weights per feature and label (0: other, 1: article), and per pair of labels in a row."""

    index: dict[str, int]
    weights: np.ndarray
    steps: np.ndarray

    def scores(self, blocks: list[Block]) -> np.ndarray:
        return np.array([self.weights[[self.index[f] for f in b.features if f in self.index]].sum(axis=0) for b in blocks]).reshape(-1, 2)

    def labels(self, blocks: list[Block]) -> list[bool]:
        """The likeliest labels together (Viterbi)."""
        scores, back = self.scores(blocks), []
        if not blocks:
            return []
        best = scores[0]
        for s in scores[1:]:
            through = best[:, None] + self.steps
            back.append(through.argmax(axis=0))
            best = through.max(axis=0) + s
        path = [int(best.argmax())]
        for b in reversed(back):
            path.append(int(b[path[-1]]))
        return [x == 1 for x in reversed(path)]


def fit_field(pages: list[tuple[list[Block], list[bool]]], epochs: int = EPOCHS) -> Field:
    """Gradient ascent on the log likelihood of the labels, page by page."""
    index = {f: k for k, f in enumerate(sorted({f for blocks, _ in pages for b in blocks for f in b.features}))}
    field = Field(index, np.zeros((len(index), 2)), np.zeros((2, 2)))
    squares, step_squares = np.full((len(index), 2), 1e-6), np.full((2, 2), 1e-6)
    for _ in range(epochs):
        for blocks, labels in pages:
            if not blocks:
                continue
            scores, n = field.scores(blocks), len(blocks)
            forward, backward = scores.copy(), np.zeros((n, 2))
            for k in range(1, n):
                forward[k] += np.logaddexp(*(forward[k - 1][:, None] + field.steps))
                backward[n - 1 - k] = np.logaddexp(*(field.steps + scores[n - k] + backward[n - k]).T)
            whole = np.logaddexp(*forward[-1])
            truth = np.eye(2)[np.array(labels, int)]
            wrong = truth - np.exp(forward + backward - whole)
            pairs = np.exp(forward[:-1, :, None] + field.steps + (scores[1:] + backward[1:])[:, None, :] - whole)
            step_wrong = truth[:-1].T @ truth[1:] - pairs.sum(axis=0)
            where = np.array([index[f] for b in blocks for f in b.features])
            change = np.zeros_like(field.weights)
            np.add.at(change, where, np.repeat(wrong, [len(b.features) for b in blocks], axis=0))
            change -= DECAY * field.weights
            squares += change**2
            step_squares += step_wrong**2
            field.weights[:] += STEP * change / np.sqrt(squares)
            field.steps[:] += STEP * step_wrong / np.sqrt(step_squares)
    return field


def train_field(labelled: DataFrame, pages: int = TRAINING_PAGES) -> Field:
    """`labelled` has `html` and `article`, the texts of the blocks that belong
    to the article."""
    sample = labelled.where("html is not null").orderBy(F.xxhash64("html"), "html").limit(pages).collect()
    found = []
    for row in sample:
        wanted, blocks = set(row.article or []), page_blocks(row.html)
        found.append((blocks, [b.text in wanted for b in blocks]))
    return fit_field(found)


def extract_text(pages: DataFrame, field: Field, html_column: str = "html") -> DataFrame:
    """Every row of `pages` with `text`, the blocks of the article in page order
    with an empty line between them, and `n_chars`, its length, in place of the
    markup.  A null or empty page, or one without an article, has an empty text.
    Columns with the two names are replaced."""
    kept = [f for f in pages.schema if f.name not in ("text", "n_chars", html_column)]
    shipped = pages.sparkSession.sparkContext.broadcast(field)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for page in batch.column(batch.schema.get_field_index(html_column)):
                blocks = page_blocks(page.as_py())
                texts.append("\n\n".join(b.text for b, wanted in zip(blocks, shipped.value.labels(blocks), strict=True) if wanted))
            columns = [batch.column(batch.schema.get_field_index(f.name)) for f in kept]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())], names=[*(f.name for f in kept), "text", "n_chars"])

    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in kept)
    return pages.mapInArrow(run, f"{fields}text string, n_chars bigint")
