"""The language of a text, from the text and from where it was found.

Three kinds of evidence are multiplied, in the manner of Bayes:

- the text: byte trigrams under a model of each language, fitted on labelled
  texts, and under an even model for everything else ("und");
- the language that the markup declares, as reliable as it proves to be over
  the whole table;
- the languages of the other texts of the same host.  A host with few texts
  leans on its address suffix, and a suffix with few texts on the whole table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commentlab.llm.words import blocks

#: Different labelled texts that each language's trigram model is fitted on at most, the first by a hash of the text.
TRAINING_ROWS = 4_000
BINS = 1 << 16
UNKNOWN = "und"
#: Texts that a prior or a reliability counts for, besides those seen.
PRIOR_TEXTS = 20.0
LEAST_POSTERIOR = 0.5
#: Bytes whose trigrams are looked up at a time; they take about 25 times the memory.
SCORED_BYTES = 1 << 19


def lowered(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and two spaces, and where each text begins, with the end of the last."""
    texts = pc.utf8_lower(texts.cast(pa.large_string()).fill_null(""))
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]] if raw is not None else np.empty(0, np.uint8)
    return np.r_[data, np.uint8(32), np.uint8(32)], offsets - offsets[0]


def trigrams(data: np.ndarray) -> np.ndarray:
    """The bin of each byte trigram."""
    data = data.astype(np.uint32)
    codes = data[:-2] << np.uint32(16) | data[1:-1] << np.uint32(8) | data[2:]
    return codes * np.uint32(2654435761) >> np.uint32(16)


def trigram_models(labelled: DataFrame, rows: int = TRAINING_ROWS) -> tuple[list[str], np.ndarray]:
    """`labelled` has `text` and `language`.  Returns the languages and, per
    language and trigram bin, the log probability; the last row is the even model.

    Each language has a model, fitted on up to `rows` different texts.  They are
    chosen by hash, so that only the chosen texts are shuffled."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for block in blocks(batch, "text"):
                data, offsets = lowered(block.column(0))
                bins = trigrams(data)
                for language, begin, end in zip(block.column(1).to_pylist(), offsets[:-1], offsets[1:], strict=True):
                    counts[language] = counts.get(language, 0) + np.bincount(bins[begin:end], minlength=BINS)
        if counts:
            yield pa.RecordBatch.from_arrays([pa.array(counts), pa.array([c.astype(np.int64).tobytes() for c in counts.values()])], names=["language", "counts"])

    hashed = labelled.where("text is not null and language is not null").select("text", "language", F.xxhash64("text").alias("hash"))
    place = F.row_number().over(Window.partitionBy("language").orderBy("hash"))
    chosen = hashed.select("language", "hash").distinct().withColumn("place", place).where(F.col("place") <= rows).drop("place")
    sample = hashed.join(F.broadcast(chosen), ["language", "hash"]).groupBy("language", "hash").agg(F.first("text").alias("text"))
    sample = sample.select("text", "language").repartition("language")  # one count per language
    counted = {r.language: np.frombuffer(r.counts, np.int64) for r in sample.mapInArrow(count, "language string, counts binary").collect()}
    languages = sorted(counted)
    even = np.full((1, BINS), -np.log(BINS))
    if not languages:
        return [UNKNOWN], even
    counts = np.stack([counted[x] for x in languages]) + 0.5
    return [*languages, UNKNOWN], np.concatenate([np.log(counts / counts.sum(axis=1, keepdims=True)), even])


def _with_text_scores(docs: DataFrame, text: str, models: np.ndarray) -> DataFrame:
    """Add `scores`: per language, a third of the text's log likelihood, as each
    byte is in three trigrams.  The text is the field `text` of the column `row`."""
    shipped = docs.sparkSession.sparkContext.broadcast(models.astype(np.float32))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("row")).field(text)
            for block in blocks(pa.RecordBatch.from_arrays([*batch.columns, texts], names=[*batch.schema.names, "__text"]), "__text"):
                data, offsets = lowered(block.column(block.num_columns - 1))
                block = block.select(batch.schema.names)
                scores = np.zeros((block.num_rows, len(shipped.value)))
                filled = np.flatnonzero(np.diff(offsets))
                for some in np.split(filled, np.flatnonzero(np.diff(offsets[filled] // SCORED_BYTES)) + 1):
                    if len(some):
                        begin = offsets[some[0]]
                        bins = trigrams(data[begin : offsets[some[-1] + 1] + 2])
                        for k, model in enumerate(shipped.value):
                            scores[some, k] = np.add.reduceat(model[bins], offsets[some] - begin, dtype=np.float64) / 3
                lists = pa.ListArray.from_arrays(pa.array(np.arange(block.num_rows + 1, dtype=np.int32) * scores.shape[1]), pa.array(scores.ravel()))
                yield pa.RecordBatch.from_arrays([*block.columns, lists], names=[*block.schema.names, "scores"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(score, f"{fields}, scores array<double>")


def _best(scores: Column) -> Column:
    """The 0-based place of the highest score, the first of equals."""
    return (F.array_position(scores, F.array_max(scores)) - 1).cast("int")


def identify_languages(
    docs: DataFrame, labelled: DataFrame, *, text: str = "text", declared: Column | None = None, suffix: Column | None = None, host: Column | None = None,
    training_rows: int = TRAINING_ROWS,
) -> DataFrame:
    """Every row of `docs` with `language`, its `posterior` probability and
    `accepted`: false for texts without a letter, for those that look like none
    of the languages, and where no language has half of the probability.

    `labelled` has `text` and `language`.  Evidence that is null counts for
    nothing; so a null or empty text gets the likeliest language of its host,
    and is not accepted.  Columns of `docs` with the three names are replaced.
    """
    languages, models = trigram_models(labelled, training_rows)
    n, none = len(languages), F.lit(None).cast("string")
    kept = [c for c in docs.columns if c not in ("language", "posterior", "accepted")]
    primary = F.lower(F.regexp_extract(F.coalesce(declared if declared is not None else none, F.lit("")), "^[A-Za-z]+", 0))
    declares = F.coalesce(F.array_position(F.array(*map(F.lit, languages)), F.when(primary != "", primary)) - 1, F.lit(-1)).cast("int")
    evidence = docs.select(
        F.struct(*(f"`{c}`" for c in kept)).alias("row"), declares.alias("declares"),
        (suffix if suffix is not None else none).alias("suffix"), (host if host is not None else none).alias("host"),
    )
    content = F.col(f"row.`{text}`")
    scored = _with_text_scores(evidence, text, models).withColumn("votes", F.when(F.length(content) > 0, _best(F.col("scores"))))
    scored = scored.withColumn("lettered", F.coalesce(content.rlike(r"\p{L}"), F.lit(False)))

    # Per host, suffix and declared language: how many texts speak for each language.
    votes = [F.sum(F.when(F.col("votes") == k, 1).otherwise(0)).alias(f"n{k}") for k in range(n)]
    counted = scored.groupBy("suffix", "host", "declares").agg(*votes).checkpoint()
    added = lambda *by: counted.groupBy(*by).agg(F.array(*(F.sum(f"n{k}").cast("double") for k in range(n))).alias("counts"))
    whole = np.array(next((r.counts for r in added().collect() if r.counts[0] is not None), [0.0] * n)) + 1
    said = {r.declares: np.array(r.counts) for r in added("declares").collect()}  # a row per language at most
    smoothed = lambda counts, prior: F.zip_with(counts, prior, lambda c, p: (c + PRIOR_TEXTS * p) / (F.aggregate(counts, F.lit(0.0), lambda a, x: a + x) + PRIOR_TEXTS))
    general = F.array(*(F.lit(float(x)) for x in whole / whole.sum()))
    suffixes = added("suffix").select(F.col("suffix").alias("of"), smoothed(F.col("counts"), general).alias("wider"))
    hosts = added("suffix", "host").join(suffixes, F.col("suffix").eqNullSafe(F.col("of"))).select(
        F.col("suffix").alias("host_suffix"), F.col("host").alias("host_name"), "wider", F.when(F.col("host").isNotNull(), F.col("counts")).alias("counts"),
    )
    # How often each declaration goes with each language, as a ratio to its part of the whole.
    reliability = F.create_map(*(x for d, counts in said.items() if d is not None and d >= 0 for x in (
        F.lit(d), F.array(*(F.lit(float(np.log((counts[k] + PRIOR_TEXTS * (k == d) + 0.5) / (whole[k] + PRIOR_TEXTS)))) for k in range(n)))))) if any(d is not None and d >= 0 for d in said) else None

    found = scored.join(hosts, F.col("suffix").eqNullSafe(F.col("host_suffix")) & F.col("host").eqNullSafe(F.col("host_name")), "left")
    others = F.transform("counts", lambda c, k: c - F.when(F.col("votes") == k, 1.0).otherwise(0.0))  # not the text's own vote
    prior = F.coalesce(smoothed(others, F.col("wider")), F.col("wider"), general)
    total = F.zip_with("scores", prior, lambda s, p: s + F.log(F.greatest(p, F.lit(1e-9))))
    if reliability is not None:
        even = F.array(*(F.lit(0.0) for _ in languages))
        total = F.zip_with(total, F.coalesce(F.try_element_at(reliability, F.col("declares")), even), lambda s, d: s + d)
    found = found.withColumn("total", total)
    posterior = 1 / F.aggregate("total", F.lit(0.0), lambda a, s: a + F.exp(s - F.array_max("total")))
    language = F.element_at(F.array(*map(F.lit, languages)), _best(F.col("total")) + 1)
    accepted = F.col("lettered") & (language != UNKNOWN) & (posterior >= LEAST_POSTERIOR)
    return found.select("row.*", language.alias("language"), posterior.alias("posterior"), accepted.alias("accepted"))


def language_report(spark, root: str) -> DataFrame:
    """The language of every document and web page.  Documents declare it in
    `lang` and come from a source; pages declare it in their markup."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    address = F.lower(F.regexp_extract("url", r"^\w+://([^/:?#]+)", 1))
    text = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1>|<!--.*?-->|<[^>]*>", " ")
    pages = spark.read.parquet(f"{root}/pages.parquet").select(
        F.lit(None).cast("long").alias("doc_id"), "page_id", text.alias("text"), F.regexp_extract("html", r"(?i)<html[^>]*\blang\s*=\s*[\"']?([\w-]+)", 1).alias("declared"),
        F.regexp_extract(address, r"([^.]+)$", 1).alias("suffix"), address.alias("host"),
    )
    both = documents.select("doc_id", F.lit(None).cast("long").alias("page_id"), "text", F.col("lang").alias("declared"), F.lit(None).cast("string").alias("suffix"), F.col("source").alias("host")).unionByName(pages)
    labelled = documents.select("text", F.col("lang").alias("language"))
    found = identify_languages(both, labelled, declared=F.col("declared"), suffix=F.col("suffix"), host=F.col("host"))
    return found.select("doc_id", "page_id", "declared", "language", "posterior", "accepted")
