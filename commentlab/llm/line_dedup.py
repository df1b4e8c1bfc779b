"""Remove lines that an earlier line repeats, exactly or but for an edit.

Everything here is a DataFrame expression.  Two different lines within `edits`
edits of each other agree in at least one of `edits` + 1 segments, at a place
that can be shifted by a few characters only.  So each line is indexed by its
own segments and looks up, for each length its partner may have, the substrings
that can equal one of the partner's.  Pairs with too different letter counts
are dropped in the join; the rest are checked with the banded edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commentlab.session import fresh_path

#: From so many characters on, a line repeats another within so many edits;
#: the longer of the two counts.  Shorter lines are removed for exact repeats only.
EDITS = ((20, 1), (80, 2))
#: Shorter lines are left alone: they say too little to count as repeats.
MIN_CHARS = 10
#: Characters whose counts are compared; one edit changes two counts by one at most.
LETTERS = "etan"
#: Tables of up to so many numbers, about 64 MB, are sent to every task; beyond that, the texts are shuffled to them.
MOST_SENT = 1 << 22


def sent_if_small(df: DataFrame, numbers: int) -> DataFrame:
    return F.broadcast(df) if numbers <= MOST_SENT else df


def segment(length: Column, edits: int, k: int) -> tuple[Column, Column]:
    """The 0-based start and the size of segment k of a line of this length."""
    start = F.floor(length * k / (edits + 1))
    return start, F.floor(length * (k + 1) / (edits + 1)) - start


def own_segments(line: Column, edits: int) -> Iterator[Column]:
    length = F.length(line)
    for k in range(edits + 1):
        start, size = segment(length, edits, k)
        yield F.xxhash64(F.lit(k), length, F.substring(line, start + 1, size))


def partner_segments(line: Column, edits: int) -> Iterator[Column]:
    """The segments that a line of the same length, or up to `edits` characters
    shorter, can share with this one.  If segment k is the first to agree, at
    most k edits lie before it and at most `edits` - k behind it."""
    for shorter in range(edits + 1):
        length = F.length(line) - shorter
        for k in range(edits + 1):
            start, size = segment(length, edits, k)
            for shift in range(max(-k, shorter - (edits - k)), min(k, shorter + edits - k) + 1):
                yield F.xxhash64(F.lit(k), length, F.substring(line, start + 1 + shift, size))


def near_pairs(lines: DataFrame, edits: int, least: int = 0) -> DataFrame:
    """`lines` has `line_hash` and `line`, repeats allowed.  Returns the pairs of
    hashes `a` and `b` of lines that are 1 to `edits` edits apart, each once; the
    longer one has `least` characters or more.

    Only hashes travel to find the candidates; the texts of these follow."""
    keys = [(own, key) for own, found in ((True, own_segments), (False, partner_segments)) for key in found(F.col("line"), edits)]
    counts = [(F.length("line") - F.length(F.replace("line", F.lit(letter)))).cast("short").alias(f"n{k}") for k, letter in enumerate(LETTERS)]
    once = lines.select("line_hash", *counts, *(key.alias(f"key{k}") for k, (_, key) in enumerate(keys))).dropDuplicates(["line_hash"])
    keyed = once.select("line_hash", *(f"n{k}" for k in range(len(LETTERS))), F.inline(F.array(*(F.struct(F.lit(own).alias("own"), F.col(f"key{k}").alias("key")) for k, (own, _) in enumerate(keys)))))
    side = lambda own, name: keyed.where(own).select("key", F.col("line_hash").alias(name), *(F.col(f"n{k}").alias(f"{name}{k}") for k in range(len(LETTERS))))
    apart = sum((F.abs(F.col(f"a{k}") - F.col(f"b{k}")) for k in range(len(LETTERS))), F.lit(0))
    pairs = side(F.col("own"), "a").join(side(~F.col("own"), "b"), "key").where((F.col("a") != F.col("b")) & (apart <= 2 * edits))

    spark = lines.sparkSession
    path = fresh_path(spark, "line-pairs")  # a table, so that its size is known to the joins below
    pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().write.parquet(path)
    pairs = spark.read.parquet(path)
    wanted = sent_if_small(pairs.select(F.explode(F.array("a", "b")).alias("line_hash")), 2 * pairs.count())
    texts = lines.join(wanted, "line_hash", "left_semi").groupBy("line_hash").agg(F.first("line").alias("line"))
    text = lambda name: texts.select(F.col("line_hash").alias(name), F.col("line").alias(f"line_{name}"))
    whole = pairs.join(text("a"), "a").join(text("b"), "b")
    long_enough = F.greatest(F.length("line_a"), F.length("line_b")) >= least
    return whole.where(long_enough & (F.levenshtein("line_a", "line_b", edits) > 0)).select("a", "b")


def drop_repeated_lines(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", edits: tuple[tuple[int, int], ...] = EDITS, min_chars: int = MIN_CHARS) -> DataFrame:
    """Every row of `docs` with the repeated lines taken out of its text, and
    with `n_lines`, `n_removed` and `n_links`: the number of links between its
    lines and different lines within the edits that their length allows.

    Lines are in order of document id, then of place.  A line is removed if an
    earlier one equals it or lies within those edits.  `edits` has pairs of a
    number of characters, rising, and the edits allowed from there on.  Lines
    under `min_chars` characters are kept, those under the first number are
    removed for exact repeats only.  Rows with the same id and text count as one document, rows
    without an id come last.  A null text stays null.  Columns of `docs` with
    the three names are replaced.
    """
    new = ("n_lines", "n_removed", "n_links")
    docs = docs.drop(*new)
    key = [F.coalesce(F.col(doc_id).cast("string"), F.lit("")).alias("id"), F.xxhash64(text).alias("text_hash")]
    exploded = docs.select(*key, F.col(doc_id).alias("rank"), F.posexplode(F.split(text, "\n")).alias("place", "line")).where(F.length("line") >= min_chars)
    hashed = exploded.withColumn("line_hash", F.xxhash64("line", F.length("line")))
    order = F.struct(F.col("rank").isNull().alias("last"), "rank", "text_hash", "place")
    places = hashed.select("id", "text_hash", "line_hash", "place", order.alias("at"))
    first = places.groupBy("line_hash").agg(F.min("at").alias("first"))

    lines, length, near = hashed.select("line_hash", "line"), F.length("line"), None
    for (least, allowed), (beyond, _) in zip(edits, [*edits[1:], (1 << 31, 0)], strict=True):
        shortest = max(least - allowed, edits[0][0])
        found = near_pairs(lines.where((length >= shortest) & (length < beyond)), allowed, least)
        near = found if near is None else near.union(found)
    near = near.checkpoint()
    both = near.union(near.select("b", "a")).toDF("line_hash", "other")
    ends = both.join(first, "line_hash").join(first.toDF("other", "other_first"), "other")
    linked = ends.groupBy("line_hash").agg(F.count("*").alias("links"), F.max(F.col("other_first") < F.col("first")).alias("late"))

    judged = places.join(first.join(linked, "line_hash", "left"), "line_hash")
    repeated = F.coalesce("late", F.lit(False)) | (F.col("at") != F.col("first"))
    marks = judged.where(repeated | F.col("links").isNotNull()).groupBy("id", "text_hash").agg(
        F.collect_set(F.when(repeated, F.col("place"))).alias("gone"), F.collect_set(F.struct("place", F.coalesce("links", F.lit(0)).alias("links"))).alias("linked"),
    ).checkpoint()
    marked = marks.agg(F.sum(4 + F.size("gone") + 2 * F.size("linked"))).first()[0] or 0
    row = F.struct(*(f"`{c}`" for c in docs.columns))
    found = docs.select(*key, row.alias("row")).join(sent_if_small(marks, marked), ["id", "text_hash"], "left")
    lines = F.split(F.col(f"row.`{text}`"), "\n")
    kept = F.array_join(F.filter(lines, lambda line, k: ~F.array_contains("gone", k)), "\n")
    return found.select(
        *(F.when(F.size("gone") > 0, kept).otherwise(F.col(f"row.`{c}`")).alias(c) if c == text else F.col(f"row.`{c}`").alias(c) for c in docs.columns),
        F.coalesce(F.size(lines), F.lit(0)).cast("long").alias("n_lines"), F.greatest(F.size("gone"), F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce(F.aggregate("linked", F.lit(0).cast("long"), lambda n, x: n + x["links"]), F.lit(0)).alias("n_links"),
    )


def line_report(spark, root: str) -> DataFrame:
    """Each document without the lines that earlier documents or lines have."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return drop_repeated_lines(docs)
