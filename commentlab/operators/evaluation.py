"""Area under the ROC curve.

Spark ML's BinaryClassificationEvaluator sorts the distinct scores across
the cluster and sums the curve; with numBins=0 every distinct score is a
threshold and tied scores get half credit, which is the exact rank
statistic.  With numBins > 0 the curve is summarised into that many
thresholds, as the evaluator does by default.
"""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def class_counts(df: DataFrame, label: str) -> tuple[int, int]:
    row = df.agg(
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).alias("p"),
        F.sum(F.when(F.col(label) == 0, 1).otherwise(0)).alias("n"),
    ).first()
    return int(row["p"] or 0), int(row["n"] or 0)


def area_under_roc(
    df: DataFrame, score: str, label: str, num_bins: int = 0, counts: tuple[int, int] | None = None
) -> float | None:
    """AUC of `score` for the 0/1 `label`; None when a class is absent.
    `counts` (positives, negatives), when known, saves a pass."""
    positives, negatives = counts if counts is not None else class_counts(df, label)
    if positives == 0 or negatives == 0:
        return None
    scored = df.select(F.col(score).cast("double").alias("__score"), F.col(label).cast("double").alias("__label"))
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="__score", labelCol="__label", metricName="areaUnderROC", numBins=num_bins
    )
    return float(evaluator.evaluate(scored))
