"""Staging of the raw deliveries into Parquet, and the full training job
from raw files.

Each raw input is read once: a complete staged copy (with its _SUCCESS
marker) is reused on later runs without touching the raw files, and a
partial one is rebuilt.  Of a dump that has grown by whole files, only
these are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentlab.plans import corpus as corpus_plan
from commentlab.plans import training_run
from commentlab.schemas import COMMENT_COLUMNS, COMMENTS
from commentlab.sources import raw, staging


def stage_raw_comments(spark: SparkSession, raw_path: str, staged_path: str, refresh: bool = False) -> DataFrame:
    """bzip2 JSON-line comments staged as Parquet."""
    return staging.stage(spark, staged_path, lambda: raw.read_comments_json(spark, raw_path), refresh, inputs=[raw_path], read_added=lambda files: raw.read_comments_json(spark, files))


def stage_damaged_comments(spark: SparkSession, raw_path: str, staged_path: str, refresh: bool = False) -> tuple[DataFrame, dict[str, int]]:
    """Stage a comment dump that holds malformed lines.  One pass over the
    dump writes two tables below staged_path: `malformed=false` has the
    comments, `malformed=true` the text of the lines set aside.

    Returns both together, one row per line with `raw_line` NULL for the
    comments, and how many lines went to each table."""
    def build() -> DataFrame:
        lines = raw.read_damaged_json_lines(spark, raw_path, COMMENTS)
        return lines.withColumn("malformed", F.col(raw.RAW_LINE).isNotNull())

    staged = staging.stage(spark, staged_path, build, refresh, partition_by=["malformed"], inputs=[raw_path])
    lines = {str(r["malformed"]).lower(): r["count"] for r in staged.groupBy("malformed").count().collect()}
    counts = {"comments": lines.get("false", 0), "malformed": lines.get("true", 0)}
    return staged.drop("malformed"), counts


def stage_raw_submissions(spark: SparkSession, raw_path: str, staged_path: str, refresh: bool = False) -> DataFrame:
    """bzip2 JSON-line submissions staged as Parquet."""
    return staging.stage(spark, staged_path, lambda: raw.read_submissions_json(spark, raw_path), refresh, inputs=[raw_path], read_added=lambda files: raw.read_submissions_json(spark, files))


def stage_raw_labels(spark: SparkSession, raw_path: str, staged_path: str, refresh: bool = False) -> DataFrame:
    """The label CSV file staged as Parquet of string columns."""
    return staging.stage(spark, staged_path, lambda: raw.read_labels_csv(spark, raw_path), refresh, inputs=[raw_path])


def scan_json_comments(spark: SparkSession, raw_path: str) -> DataFrame:
    """The raw comment dump with its schema inferred from every line.
    Known columns come first in their usual order, then any others."""
    df = raw.read_json_lines(spark, raw_path, schema=None)
    known = [c for c in COMMENT_COLUMNS if c in df.columns]
    return df.select(*known, *[c for c in df.columns if c not in known])


def scan_labels_csv(spark: SparkSession, raw_path: str) -> DataFrame:
    """The label file read directly: header names, every column a string."""
    return raw.read_labels_csv(spark, raw_path)


def train_from_raw(spark: SparkSession, comments_path: str, labels_path: str, run_root: str, refresh: bool = False) -> DataFrame:
    """The training job from raw files: stage comments and labels as
    Parquet under run_root, then run the staged training pipeline on them.

    run_root becomes the table root of the run: the staged inputs are
    written there as forum_comments.parquet and stance_labels.parquet.
    """
    stage_raw_comments(spark, comments_path, f"{run_root}/forum_comments.parquet", refresh)
    stage_raw_labels(spark, labels_path, f"{run_root}/stance_labels.parquet", refresh)
    return training_run.run_training(spark, run_root, refresh)


def staged_corpus(spark: SparkSession, run_root: str) -> DataFrame:
    """The labelled corpus a run staged under run_root."""
    return corpus_plan.corpus_for(spark, run_root)
