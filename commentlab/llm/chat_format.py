"""Logged conversations as training texts.

A chat service logs a conversation anew after each turn, so most logs are the
beginning of a longer one.  Every beginning gets a rolling hash over its turns;
a conversation whose hash is that of a beginning of another one is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def collapse_snapshots(turns: DataFrame) -> DataFrame:
    """`turns` has `conv_id`, `turn`, `role` and `text`.  Returns `conv_id` and
    `turns` (an array in order) of the conversations that begin no longer one.
    Of equal conversations the smallest id stays.

    A repeated row counts once, turns with the same number are in order of role
    and text, nulls count as empty, and rows without a `conv_id` are left out.
    """
    filled = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = turns.where("conv_id is not null").groupBy("conv_id").agg(F.array_sort(F.collect_set(filled)).alias("turns"))
    # Lengths keep a role and a text apart.
    rolled = lambda before, t: F.md5(F.concat_ws("\x1f", F.coalesce(F.try_element_at(before, F.lit(-1)), F.lit("")), F.length(t["role"]), t["role"], t["text"]))
    prefixes = F.aggregate("turns", F.array().cast("array<string>"), lambda before, t: F.concat(before, F.array(rolled(before, t))))
    hashed = whole.select("conv_id", prefixes.alias("prefixes")).select("conv_id", "prefixes", F.element_at("prefixes", -1).alias("whole")).checkpoint()
    begun = hashed.select(F.explode(F.slice("prefixes", 1, F.size("prefixes") - 1)).alias("whole")).distinct()
    kept = hashed.groupBy("whole").agg(F.min("conv_id").alias("conv_id")).join(begun, "whole", "left_anti")
    return whole.join(kept.select("conv_id"), "conv_id", "left_semi")


def render(conversations: DataFrame) -> DataFrame:
    """Add `text`: each turn between markers.  Markers inside a turn are broken up."""
    plain = lambda text: F.replace(text, F.lit("<|"), F.lit("< |"))
    turn = lambda t: F.concat(F.lit(START), plain(t["role"]), F.lit("\n"), plain(t["text"]), F.lit(END))
    return conversations.withColumn("text", F.array_join(F.transform("turns", turn), "\n"))


def chat_texts(spark, root: str) -> DataFrame:
    """The longest log of every conversation, rendered for training."""
    found = render(collapse_snapshots(spark.read.parquet(f"{root}/conversations.parquet")))
    return found.select("conv_id", F.size("turns").cast("long").alias("n_turns"), "text")
