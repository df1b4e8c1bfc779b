"""Re-crawled copies of the same comment or submission.

The crawler fetches some items more than once.  Copies share the id and
differ in retrieved_on; copies equal in both are identical.  The latest copy
wins, whatever it holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_copy(df: DataFrame, key: str = "id", order: str = "retrieved_on", part: str | None = None) -> DataFrame:
    """One row per key: the row with the greatest `order`.

    The winner is the maximum of struct(order, row), an aggregate that
    combines map-side: a key with millions of copies is reduced in each map
    task before the shuffle, and no key's rows are ever gathered in one task.
    `part` may name a column that depends on the key alone; rows that are
    partitioned by it already aren't shuffled again.
    """
    keys = [key] if part is None else [part, key]
    others = [c for c in df.columns if c not in (*keys, order)]
    packed = F.struct(F.col(order).alias(order), *[F.col(c) for c in others])
    best = df.groupBy(*keys).agg(F.max(packed).alias("__best"))
    return best.select(*[F.col(c) if c in keys else F.col(f"__best.{c}").alias(c) for c in df.columns])


def repeat_report(df: DataFrame, key: str = "id", order: str = "retrieved_on", text: str = "body") -> DataFrame:
    """Per key with two or more lines: lines, distinct crawls, exact repeats
    and whether the text differs between lines (NULL counting as a value)."""
    wrapped = F.struct(F.col(text))
    grouped = df.groupBy(key).agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.count_distinct(order).cast("bigint").alias("crawls"),
        F.min(wrapped).alias("__lo"),
        F.max(wrapped).alias("__hi"),
    )
    return grouped.where(F.col("lines") >= 2).select(
        key,
        "lines",
        "crawls",
        (F.col("lines") - F.col("crawls")).alias("exact_repeats"),
        (~F.col("__lo").eqNullSafe(F.col("__hi"))).alias("body_changed"),
    )
