"""Errors of a classifier at each threshold, from one pass over its scores.

A row flagged at some threshold is flagged at all lower ones.  So each row is
counted once, at the highest threshold that flags it, and running sums over
these counts give the errors at every threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Thresholds are whole thousandths from 1 to 999.
STEPS = 1000


def highest_flag(probability: str) -> Column:
    """The highest threshold below the probability in thousandths, 0 if none."""
    p = F.col(probability)
    near = F.floor(p * STEPS).cast("int")
    # Multiplying rounds, so the neighbours are compared as they will be used.
    exact = F.when(p > (near + 1) / F.lit(float(STEPS)), near + 1).when(p > near / F.lit(float(STEPS)), near).otherwise(near - 1)
    return F.greatest(F.lit(0), F.least(exact, F.lit(STEPS - 1)))


def threshold_errors(counts: DataFrame) -> DataFrame:
    """`counts` has `target`, `half` ('train' or 'test'), `label` (0 or 1),
    `flagged_to` and `rows`.  Returns one row per target and threshold: the F1
    score on the training half, whether it is the best (ties to the smallest
    threshold), and the four counts on the held-out half."""
    groups = {f"{half}_{label}": (F.col("half") == half) & (F.col("label") == label) for half in ("train", "test") for label in (0, 1)}
    split = counts.select("target", F.col("flagged_to").alias("k"), *[F.when(chosen, F.col("rows")).otherwise(0).alias(name) for name, chosen in groups.items()])
    every = counts.select("target").distinct().select("target", F.explode(F.sequence(F.lit(0), F.lit(STEPS - 1))).alias("k"), *[F.lit(0).alias(name) for name in groups])
    summed = split.union(every).groupBy("target", "k").agg(*[F.sum(name).alias(name) for name in groups])
    all_rows = Window.partitionBy("target")
    from_top = all_rows.orderBy(F.col("k").desc()).rowsBetween(Window.unboundedPreceding, 0)
    flagged = {name: F.sum(name).over(from_top) for name in groups}
    missed = {name: F.sum(name).over(all_rows) - flagged[name] for name in groups}
    divisor = 2 * flagged["train_1"] + flagged["train_0"] + missed["train_1"]
    table = summed.select(
        "target", F.col("k").alias("threshold_permille"), F.when(divisor > 0, 2 * flagged["train_1"] / divisor).otherwise(0.0).alias("validation_f1"),
        flagged["test_1"].alias("true_positives"), flagged["test_0"].alias("false_positives"), missed["test_1"].alias("false_negatives"), missed["test_0"].alias("true_negatives"),
    ).where("threshold_permille > 0")
    best_first = all_rows.orderBy(F.col("validation_f1").desc(), "threshold_permille")
    return table.select("target", "threshold_permille", "validation_f1", (F.row_number().over(best_first) == 1).alias("chosen"), *table.columns[3:])
