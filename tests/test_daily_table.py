"""A table by day under repeated, late and stopped batches."""

import os

from pyspark.sql import functions as F

from commentlab.operators import daily_table
from commentlab.session import work_root

SCHEMA = "id string, seen long, day string, value int, withdrawn boolean"


def put(spark, path, rows):
    work_root(spark)
    daily_table.finish(spark, path, "day")
    newer = daily_table.newer_rows(spark, path, spark.createDataFrame(rows, SCHEMA), "id", "seen")
    daily_table.put_rows(spark, path, newer, "id", "seen", "day")
    return {tuple(r) for r in daily_table.shown(spark, path).select("id", "seen", F.col("day").cast("string"), "value").collect()}


def test_withdrawn_late_and_moved_rows(spark, scratch):
    path = f"{scratch}/table"
    first = [("a", 5, "d1", 1, False), ("b", 5, "d1", 2, False), ("c", 5, "d2", 3, False)]
    shown = {("a", 5, "d1", 1), ("b", 5, "d1", 2), ("c", 5, "d2", 3)}
    assert put(spark, path, first) == put(spark, path, first) == shown
    second = [("a", 7, "d1", None, True), ("c", 8, "d3", 4, False), ("b", 5, "d1", 99, False)]
    shown = {("b", 5, "d1", 2), ("c", 8, "d3", 4)}
    assert put(spark, path, second) == put(spark, path, second) == put(spark, path, first) == shown
    assert put(spark, path, [("a", 6, "d1", 7, False), ("c", 7, "d2", 7, False)]) == shown
    assert put(spark, path, [("a", 9, "d1", 8, False)]) == shown | {("a", 9, "d1", 8)}
    assert put(spark, path, []) == shown | {("a", 9, "d1", 8)}


def test_a_stopped_publication_is_finished(spark, scratch):
    """Stopped after a day was deleted and before it was written again."""
    path = f"{scratch}/table"
    put(spark, path, [("a", 1, "d1", 1, False), ("b", 1, "d2", 2, False)])
    spark.createDataFrame([("a", 2, "d1", 5, False)], SCHEMA).write.parquet(f"{path}-merged")
    os.rename(f"{path}/day=d1", f"{scratch}/gone")
    assert put(spark, path, [("a", 2, "d1", 5, False)]) == {("a", 2, "d1", 5), ("b", 1, "d2", 2)}


def test_changed_rows_are_computed_once(spark, scratch):
    path = f"{scratch}/table"
    put(spark, path, [("a", 1, "d1", 1, False), ("b", 1, "d2", 2, False)])
    computed = spark.sparkContext.accumulator(0)

    def scored(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    work_root(spark)
    rows = spark.createDataFrame([("a", 2, "d1", 5, False), ("c", 2, "d2", 6, False)], SCHEMA)
    changed = rows.mapInArrow(scored, rows.schema)
    daily_table.put_rows(spark, path, changed, "id", "seen", "day")
    assert computed.value <= 4  # once for the rows, once to look for their other days
    assert {tuple(r) for r in daily_table.shown(spark, path).select("id", "value").collect()} == {("a", 5), ("b", 2), ("c", 6)}
