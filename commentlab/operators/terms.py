"""Term statistics over term bags: per-line counts, per-term document and
occurrence counts, ranked vocabularies and sketches.

Per-line counting happens inside each row (sort the bag, count the runs),
so the only shuffle is the per-term aggregation, and that one is combined
map-side: a term found in a third of all lines still reaches the reducer
as one partial row per map task.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commentlab.session import fresh_path

# The largest vocabulary kept, as in Spark ML's CountVectorizer default.
MAX_VOCABULARY = 1 << 18
MIN_DOC_COUNT = 10


def with_counted_terms(df: DataFrame, terms: str = "terms", out: str = "counted") -> DataFrame:
    """Append `out`: struct<term, occurrences> for each distinct term of the
    bag.  A NULL or empty bag gives an empty array."""
    s, starts = "__sorted", "__starts"
    staged = df.withColumn(s, F.sort_array(F.coalesce(F.col(terms), F.array().cast("array<string>"))))
    n = F.size(s)
    staged = staged.withColumn(
        starts,
        F.when(
            n > 0,
            F.filter(
                F.sequence(F.lit(1), n),
                lambda i: F.when(i == 1, F.lit(True)).otherwise(F.element_at(F.col(s), i) != F.element_at(F.col(s), i - 1)),
            ),
        ).otherwise(F.array().cast("array<int>")),
    )
    ends = F.when(
        F.size(starts) > 0, F.concat(F.slice(F.col(starts), 2, F.size(starts)), F.array(n + 1))
    ).otherwise(F.array().cast("array<int>"))
    counted = F.zip_with(
        F.col(starts),
        ends,
        lambda a, b: F.struct(F.element_at(F.col(s), a).alias("term"), (b - a).cast("bigint").alias("occurrences")),
    )
    return staged.withColumn(out, counted).drop(s, starts)


def term_occurrences(df: DataFrame, terms: str = "terms", keep: list[str] | None = None) -> DataFrame:
    """One row per (line, distinct term) with the term's count in that line.
    Lines with a NULL or empty bag give no rows."""
    keep = keep or []
    counted = with_counted_terms(df.select(*keep, terms), terms, "__counted")
    exploded = counted.select(*keep, F.explode_outer("__counted").alias("__t"))
    return exploded.where(F.col("__t").isNotNull()).select(
        *keep, F.col("__t.term").alias("term"), F.col("__t.occurrences").alias("occurrences")
    )


def term_statistics(df: DataFrame, terms: str = "terms") -> DataFrame:
    """Per distinct term: doc_count (lines whose bag holds it) and
    total_count (occurrences summed over lines).

    Each bag is sorted, so a term's first place in a line is the one that
    differs from the place before it."""
    bags = df.select(F.sort_array(terms).alias("__sorted"))
    # posexplode would filter on the bag first, which cleans every text once more.
    places = bags.select("__sorted", F.posexplode_outer("__sorted").alias("__place", "term")).where(F.col("term").isNotNull())
    first = (F.col("__place") == 0) | (F.get("__sorted", F.col("__place") - 1) != F.col("term"))
    return places.select("term", first.alias("__first")).groupBy("term").agg(
        F.count(F.when(F.col("__first"), 1)).alias("doc_count"), F.sum(F.lit(1)).alias("total_count")
    )


def rank_vocabulary(
    stats: DataFrame,
    min_doc_count: int = MIN_DOC_COUNT,
    max_terms: int = MAX_VOCABULARY,
    path: str | None = None,
    total: str = "total_count",
    doc: str = "doc_count",
) -> DataFrame:
    """Keep terms with doc >= min_doc_count, rank them by total descending and
    term ascending, keep the first max_terms and number them from 0.

    The smallest total count that can still make the cut is found first from
    a histogram of total counts, so the one task that numbers the terms gets
    at most max_terms of them and those tied at the cut.  The result is
    written to `path` (a fresh folder under the checkpoint folder by default)
    and read back, which cuts the lineage.
    """
    spark = stats.sparkSession
    kept = stats.where(F.col(doc) >= min_doc_count).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        histogram = kept.groupBy(total).agg(F.count(F.lit(1)).alias("__terms"))
        from_top = Window.orderBy(F.col(total).desc()).rowsBetween(Window.unboundedPreceding, 0)
        reached = histogram.withColumn("__at_least", F.sum("__terms").over(from_top)).where(F.col("__at_least") >= max_terms)
        cut = reached.agg(F.max(total).alias("cut")).first()["cut"]  # None: all terms fit
        ranked = (kept if cut is None else kept.where(F.col(total) >= cut)).orderBy(F.col(total).desc(), F.col("term").asc()).limit(max_terms)
        order = Window.orderBy(F.col(total).desc(), F.col("term").asc())
        vocab = ranked.select(
            "term",
            (F.row_number().over(order) - 1).cast("int").alias("term_index"),
            F.col(total).cast("bigint").alias(total),
            F.col(doc).cast("bigint").alias(doc),
        )
        target = path or fresh_path(spark, "vocabulary")
        vocab.coalesce(1).write.mode("overwrite").parquet(target)
    finally:
        kept.unpersist()
    return spark.read.parquet(target)


def vocabulary(
    df: DataFrame,
    terms: str = "terms",
    min_doc_count: int = MIN_DOC_COUNT,
    max_terms: int = MAX_VOCABULARY,
    path: str | None = None,
) -> DataFrame:
    """Terms in at least min_doc_count lines, ranked by total count:
    term, term_index, total_count, doc_count."""
    return rank_vocabulary(term_statistics(df, terms), min_doc_count, max_terms, path)


def top_terms_by_doc_count(df: DataFrame, terms: str = "terms", k: int = 1000) -> DataFrame:
    """The k terms in the most lines, exactly: term, doc_count_estimate.
    Ties at the cut go to the smaller term.  Only k rows per task reach the
    final merge."""
    stats = term_statistics(df, terms)
    top = stats.orderBy(F.col("doc_count").desc(), F.col("term").asc()).limit(k)
    return top.select("term", F.col("doc_count").cast("bigint").alias("doc_count_estimate"))


def top_terms_by_lines(
    df: DataFrame, terms: str = "terms", k: int = 1000, tracked: int = 1 << 16, groups: int = 64
) -> DataFrame:
    """The k terms found in the most lines, estimated with frequent-items
    sketches (Spark's approx_top_k) in bounded memory: term, doc_count_estimate.

    Terms are split by hash into `groups` disjoint groups, each with its own
    sketch of at most `tracked` items.  A term in the overall top k is in the
    top k of its group, so the per-group results hold the answer; groups
    merge their partial sketches in parallel, and each sketch sees only its
    group's share of the stream, which also shrinks the error.  Each line
    contributes each of its distinct terms once."""
    distinct = df.select(F.explode_outer(F.array_distinct(terms)).alias("term")).where(F.col("term").isNotNull())
    grouped = distinct.groupBy(F.pmod(F.xxhash64("term"), F.lit(groups)).alias("__group")).agg(
        F.expr(f"approx_top_k(term, {int(k)}, {int(tracked)})").alias("top")
    )
    items = grouped.select(F.explode("top").alias("t")).select(
        F.col("t.item").alias("term"), F.col("t.count").cast("bigint").alias("doc_count_estimate")
    )
    return items.orderBy(F.col("doc_count_estimate").desc(), F.col("term").asc()).limit(k)


def distinct_terms_estimate(df: DataFrame, terms: str = "terms", lg_config_k: int = 12, buckets: int = 64) -> DataFrame:
    """HyperLogLog estimate of the number of distinct terms and the exact
    line count.

    Terms are split by hash into `buckets` disjoint groups, each with its own
    sketch, and the per-group estimates are summed.  The groups merge their
    partial sketches in parallel instead of in one task, and the sum's
    relative standard error is about 1.04 / 2^(lg_config_k / 2) / sqrt(buckets)
    (0.2 % with the defaults)."""
    exploded = df.select(F.posexplode_outer(F.array_distinct(terms)).alias("pos", "term"))
    first_of_line = F.col("pos").isNull() | (F.col("pos") == 0)
    per_bucket = exploded.groupBy(F.pmod(F.xxhash64("term"), F.lit(buckets)).alias("__bucket")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("term", lg_config_k)).alias("__estimate"),
        F.sum(F.when(first_of_line, 1).otherwise(0)).alias("__lines"),
    )
    return per_bucket.agg(
        F.sum("__estimate").cast("bigint").alias("distinct_terms_estimate"),
        F.sum("__lines").cast("bigint").alias("lines"),
    )
