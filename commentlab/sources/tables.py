"""Readers for the forum tables stored as Parquet under one folder, one
file or folder per table named <table>.parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read one table; selecting columns here lets the scan prune the rest."""
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def comments(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, root, "forum_comments", columns)


def submissions(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, root, "forum_submissions", columns)


def labels(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, root, "stance_labels", columns)
