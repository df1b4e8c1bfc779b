"""A Parquet table by day that shows the newest state of each item and
remembers the items that were withdrawn.

A withdrawn row stays in its day's partition without being shown.  So an older
state that arrives late finds the newer one and changes nothing, and batches
can be repeated.  An item whose day changed is withdrawn from its old day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentlab.session import delete_path, is_complete
from commentlab.sources.staging import write_parquet

WITHDRAWN = "withdrawn"


def shown(spark: SparkSession, path: str) -> DataFrame:
    """The rows that are not withdrawn."""
    return spark.read.parquet(path).where(~F.col(WITHDRAWN)).drop(WITHDRAWN)


def newer_rows(spark: SparkSession, path: str, batch: DataFrame, key: str, order: str) -> DataFrame:
    """The rows of `batch`, one per key, that have no equal or greater `order` in
    the table.  Only these two columns of the table are read."""
    if not is_complete(spark, path):
        return batch
    stored = spark.read.parquet(path).select(key, F.col(order).alias("__stored"))
    known = stored.join(batch.select(key), key, "left_semi").groupBy(key).agg(F.max("__stored").alias("__stored"))
    return batch.join(known, key, "left").where(F.col("__stored").isNull() | (F.col(order) > F.col("__stored"))).drop("__stored")


def put_rows(spark: SparkSession, path: str, rows: DataFrame, key: str, order: str, day: str) -> None:
    """Put `rows`, one per key and newer than all the table has, in the table at
    `path`; a true column `withdrawn` hides a row.  Only the days that change are
    rewritten.

    The new days are first written beside the table, then published.  `finish`
    completes a publication that was stopped; call it before reading the table
    for the next batch."""
    if not is_complete(spark, path):
        rows.repartition(day).write.partitionBy(day).mode("overwrite").parquet(path)
        return
    stored = spark.read.parquet(path).select(*rows.columns)
    elsewhere = stored.select(key, day).join(rows.select(key, F.col(day).alias("__new"), F.col(order)), key).where(F.col(day) != F.col("__new"))
    empty = [F.lit(None).cast(f.dataType).alias(f.name) if f.name not in (key, order, day, WITHDRAWN) else F.lit(True).alias(f.name) if f.name == WITHDRAWN else F.col(f.name) for f in rows.schema]
    changes = rows.unionByName(elsewhere.select(*empty)).checkpoint()
    days = [r[0] for r in changes.select(day).distinct().collect()]
    if not days:
        return
    kept = stored.where(F.col(day).isin(days)).join(changes.select(key, day), [key, day], "left_anti")
    write_parquet(kept.select(*rows.columns).unionByName(changes), f"{path}-merged", overwrite=True)
    finish(spark, path, day)
    delete_path(spark, f"{path}-merged")


def finish(spark: SparkSession, path: str, day: str) -> None:
    """Publish the new days of a batch that was stopped while doing so."""
    merged = f"{path}-merged"
    if is_complete(spark, merged):
        writer = spark.read.parquet(merged).repartition(day).write.partitionBy(day).mode("overwrite")
        writer.option("partitionOverwriteMode", "dynamic").parquet(path)
