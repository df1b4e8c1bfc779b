"""Label tables: binary targets, quarantine of unparseable lines and label
quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentlab.functions import labels as L


def with_targets(df: DataFrame, label: str = "label_main") -> DataFrame:
    """Keep lines whose label parses and append stance, poslabel and neglabel."""
    return (
        df.where(L.is_valid_label(label))
        .withColumn("stance", L.stance_value(label))
        .withColumn("poslabel", L.positive_target(label))
        .withColumn("neglabel", L.negative_target(label))
    )


def quarantine(df: DataFrame, label: str = "label_main") -> DataFrame:
    """Lines whose label does not parse, with the reason."""
    return df.where(~L.is_valid_label(label)).withColumn("reason", L.invalid_reason(label))


def class_balance(df: DataFrame, label: str = "label_main") -> DataFrame:
    """Lines per (valid, stance) with the targets each class maps to."""
    parsed = df.select(L.is_valid_label(label).alias("valid"), L.stance_value(label).alias("stance"))
    counts = parsed.groupBy("valid", "stance").agg(F.count(F.lit(1)).cast("bigint").alias("lines"))
    return counts.select(
        "valid",
        "stance",
        "lines",
        F.when(F.col("valid"), F.coalesce((F.col("stance") == L.POSITIVE).cast("int"), F.lit(0))).alias("positive_target"),
        F.when(F.col("valid"), F.coalesce((F.col("stance") == L.NEGATIVE).cast("int"), F.lit(0))).alias("negative_target"),
    )


def conflicts(df: DataFrame, key: str = "input_id", labels: tuple[str, ...] = ("label_one", "label_two", "label_main")) -> DataFrame:
    """Ids whose lines are not all equal in the label columns (NULL equal to
    NULL), with their line count and the number of distinct main labels.

    Equality of all lines is tested as min == max of the label struct, which
    combines map-side, so an id with a huge number of lines stays cheap."""
    row = F.struct(*[F.col(c) for c in labels])
    grouped = df.groupBy(key).agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.min(row).alias("__lo"),
        F.max(row).alias("__hi"),
        F.count_distinct(F.struct(F.col(labels[-1]))).cast("bigint").alias("distinct_main"),
    )
    return grouped.where(~F.col("__lo").eqNullSafe(F.col("__hi"))).select(key, "lines", "distinct_main")
