"""A Parquet table holding the latest crawled copy of each item, kept up to
date by upserts.

The table is partitioned by a value that depends on the key alone, so all
copies of an item live in one partition.  An upsert rewrites only the
partitions its batch touches, with Spark's dynamic partition overwrite.
Comment ids are base-36 and grow with posting time, so partitioning by an
id prefix keeps a crawl-ordered batch to a few partitions; keys without
such order use hash buckets.  Merging is "greatest order value wins", which
makes replaying a batch a no-op: an upsert is idempotent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from commentlab.operators.recrawls import latest_copy
from commentlab.session import delete_path, fresh_path, is_complete, path_exists
from commentlab.sources.staging import write_parquet

PART = "part"
# Characters cut from the end of an id to name its partition: 36^4 ids of
# one length share a partition.
ID_RANGE_DROP = 4
DEFAULT_BUCKETS = 64


def key_range(key: str, drop: int = ID_RANGE_DROP) -> Column:
    """Partition of a sequential id: the id without its last `drop`
    characters (and its length, so ids of different lengths never mix)."""
    k = F.col(key)
    return F.concat(F.length(k).cast("string"), F.lit("-"), F.expr(f"substring({key}, 1, greatest(length({key}) - {drop}, 0))"))


def key_hash(key: str, buckets: int = DEFAULT_BUCKETS) -> Column:
    """Partition of a key without order: one of `buckets` hash buckets."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("string")


def _write_parts(df: DataFrame, path: str) -> None:
    df.repartition(PART).write.partitionBy(PART).mode("overwrite").parquet(path)


def _publish(spark: SparkSession, merged_path: str, path: str) -> None:
    """Replace the partitions that the merged copy holds.  Its files have each
    partition's rows together, so they are not shuffled."""
    writer = spark.read.parquet(merged_path).write.partitionBy(PART).mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").parquet(path)


def create_latest_table(
    df: DataFrame, path: str, key: str = "id", order: str = "retrieved_on",
    partition: Column | None = None, overwrite: bool = False,
) -> None:
    """Write the latest copy per key of df as a new partitioned table."""
    if path_exists(df.sparkSession, path) and not overwrite:
        raise FileExistsError(path)
    part = partition if partition is not None else key_range(key)
    latest = latest_copy(df, key, order).withColumn(PART, part)
    _write_parts(latest, path)


def read_latest_table(spark: SparkSession, path: str) -> DataFrame:
    """The table without its partition column."""
    return spark.read.parquet(path).drop(PART)


def upsert_latest(
    spark: SparkSession, path: str, batch: DataFrame, key: str = "id", order: str = "retrieved_on",
    partition: Column | None = None,
) -> None:
    """Merge batch into the table at path: new keys are inserted, a stored
    row is replaced only by a copy with a greater `order`.  `partition` must
    be the expression the table was created with.  Partitions for which the
    batch holds only rows that are stored already are left alone.

    The merged partitions are first written beside the table, then published.
    If the job stops in between, the next upsert publishes the complete merged
    copy it finds before anything else, so no stored row is lost.
    """
    part = partition if partition is not None else key_range(key)
    columns = [c for c in batch.columns if c != PART]
    batch_path, merged_path = fresh_path(spark, "upsert-batch"), f"{path.rstrip('/')}-merged"
    if is_complete(spark, merged_path):
        _publish(spark, merged_path, path)
    latest = latest_copy(batch.select(*columns), key, order).withColumn(PART, part)
    write_parquet(latest, batch_path)
    staged = spark.read.parquet(batch_path)
    if is_complete(spark, path):
        touched = [r[0] for r in staged.select(PART).distinct().collect()]
        changed = _changed_partitions(stored_partitions(spark, path, touched), staged, key, columns)
        if changed:
            both = stored_partitions(spark, path, changed).select(*columns, PART).unionByName(staged.where(F.col(PART).isin(changed)).select(*columns, PART))
            write_parquet(latest_copy(both.repartition(PART), key, order, PART), merged_path, overwrite=True)
            _publish(spark, merged_path, path)
            delete_path(spark, merged_path)
    else:
        _write_parts(staged, path)
    delete_path(spark, batch_path)


def _changed_partitions(stored: DataFrame, batch: DataFrame, key: str, columns: list[str]) -> list[str]:
    """The partitions of `batch` with a row that `stored` doesn't hold as it is."""
    content = F.xxhash64(*[F.struct(F.col(c).isNull(), F.col(c)) for c in columns])
    known = stored.select(key, content.alias("__stored"))
    new = batch.select(key, PART, content.alias("__new")).join(known, key, "left").where(~F.col("__new").eqNullSafe(F.col("__stored")))
    return [r[0] for r in new.select(PART).distinct().collect()]


def stored_partitions(spark: SparkSession, path: str, parts: list[str]) -> DataFrame:
    """The named partitions of the table; no file of another one is read."""
    table = spark.read.parquet(path)
    return table.withColumn(PART, F.col(PART).cast("string")).where(F.col(PART).isin(parts))
