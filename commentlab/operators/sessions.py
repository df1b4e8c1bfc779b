"""Sessions: runs of one key's events with no long pause between them.

Events of a key in the same stretch of `gap` + 1 seconds always share a
session.  So each stretch is first reduced to its first and last event, which
combines before the shuffle, and only these rows are put in order: a key has at
most one per stretch of time, however many events it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GAP_SECONDS = 3600


def sessions(events: DataFrame, key: str, time: str, item: str, gap: int = GAP_SECONDS) -> DataFrame:
    """One row per session: `key`, `session_start`, `session_end`, `events` and
    `items`, the number of distinct non-NULL values of `item`.

    `time` is in whole seconds.  An event up to `gap` seconds after the one
    before it belongs to the same session.  Rows without a time are left out; a
    NULL key is a key like any other."""
    stretch = F.floor(F.col(time) / F.lit(gap + 1)).alias("stretch")
    timed = events.where(F.col(time).isNotNull()).select(F.struct(key).alias("key"), stretch, F.col(time).alias("time"), F.col(item).alias("item"))
    per_item = timed.groupBy("key", "stretch", "item").agg(F.min("time").alias("first"), F.max("time").alias("last"), F.count(F.lit(1)).alias("events"))
    per_item = per_item.checkpoint()  # read twice below
    stretches = per_item.groupBy("key", "stretch").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    in_order = Window.partitionBy("key").orderBy("stretch")
    pause = F.col("first") - F.lag("last").over(in_order)
    opened = stretches.withColumn("opens", F.when(pause.isNull() | (pause > gap), F.col("first")))
    starts = opened.select("key", "stretch", F.last("opens", ignorenulls=True).over(in_order).alias("session_start"))
    # Summed per item before items are counted, so a busy key is spread over tasks by item.
    named = per_item.join(starts, ["key", "stretch"]).groupBy("key", "session_start", "item").agg(F.max("last").alias("last"), F.sum("events").alias("events"))
    found = named.groupBy("key", "session_start").agg(F.max("last").alias("session_end"), F.sum("events").alias("events"), F.count("item").alias("items"))
    return found.select(F.col(f"key.{key}").alias(key), "session_start", "session_end", "events", "items")
