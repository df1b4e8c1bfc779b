"""Joining hand labels to comments.

The join is a plain equi-join; Catalyst and adaptive execution choose
broadcast or sort-merge from the runtime sizes, so neither side is
broadcast on a guess.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_labels(labels: DataFrame, comments: DataFrame, label_key: str = "input_id", comment_key: str = "id") -> DataFrame:
    """Inner join keeping both keys; repeated keys multiply, NULL keys match nothing."""
    return labels.join(comments, labels[label_key] == comments[comment_key], "inner")


def labels_without_comment(labels: DataFrame, comments: DataFrame, label_key: str = "input_id", comment_key: str = "id") -> DataFrame:
    """Label lines whose id matches no comment line.  The comments are first
    cut to the labelled ids, so that only those reach the anti join."""
    wanted = labels.select(F.col(label_key).alias("__cid")).distinct()
    found = comments.select(F.col(comment_key).alias("__cid")).join(wanted, "__cid", "left_semi").distinct()
    return labels.join(found, labels[label_key] == found["__cid"], "left_anti")
