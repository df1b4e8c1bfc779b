"""From raw documents to a training corpus, in five stages.

Each stage takes the documents that the one before it kept, and returns
documents.  `run` writes what a stage returns as Parquet under
spark.checkpoint.dir and reads it again, so a lost executor costs one stage's
tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentlab.llm import decontamination, language_id, line_dedup, near_duplicates, source_mixing
from commentlab.session import fresh_path

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def send_small_batches(spark: SparkSession) -> None:
    """Send texts to Python workers 4 MB at a time.  Spark and the worker hold a
    whole batch in each running task; by default it may take 64 MB."""
    spark.conf.set(BATCH_BYTES, "4m")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are in no known language."""
    send_small_batches(spark)
    labelled = docs.select("text", F.col("lang").alias("language"))
    found = language_id.identify_languages(docs, labelled, declared=F.col("lang"), host=F.col("source"))
    return found.where("accepted").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take repeated lines out of the texts; a document left without any text goes."""
    found = line_dedup.drop_repeated_lines(docs).where("n_removed = 0 OR trim(text) != ''")
    return found.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of near-duplicate documents, keep the one with the smallest id; of rows
    with the same id and text, or without an id and with the same text, keep one."""
    send_small_batches(spark)
    classes = near_duplicates.duplicate_classes(docs)
    kept = docs.join(classes.where("doc_id != class_id").select("doc_id"), "doc_id", "left_anti")
    again = docs.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select("doc_id", F.lit(True).alias("again"))
    marked = kept.join(again, "doc_id", "left")
    once = F.col("doc_id").isNotNull() & F.col("again").isNull()
    return marked.where(once).union(marked.where(~once).dropDuplicates(["doc_id", "text"])).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a passage with the benchmark."""
    send_small_batches(spark)
    return decontamination.without_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give each document the rate at which to take it; those never taken go."""
    labelled = source_mixing.labelled_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return source_mixing.mixing_rates(docs, labelled, list(source_mixing.TARGETS.values())).where("rate > 0")


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", drop_repeated_lines),
    ("near-duplicate removal", keep_one_of_each_class),
    ("benchmark decontamination", drop_contaminated),
    ("domain mixing", mix_domains),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents that all stages keep, with their rates."""
    docs, before = spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.conf.get(BATCH_BYTES)
    try:
        for name, stage in STAGES:
            path = fresh_path(spark, name.replace(" ", "-"))
            stage(spark, docs, sf_dir).write.parquet(path)
            docs = spark.read.parquet(path)
    finally:
        spark.conf.set(BATCH_BYTES, before)
    return docs
