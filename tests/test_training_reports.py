"""The training run and the reports on it, against each other and brute force."""

import math
import os

import pytest
from pyspark.sql import functions as F

from commentlab.operators import features
from commentlab.plans import corpus, training_run


@pytest.fixture(scope="module")
def root(data_root):
    return os.path.join(data_root, "sf0.01")


def brute_auc(scored):
    positive, negative = ([z for z, y in scored if y == k] for k in (1, 0))
    return sum((p > n) + 0.5 * (p == n) for p in positive for n in negative) / (len(positive) * len(negative))


def test_another_grid_gives_its_own_result(spark, root):
    found = training_run.run_training(spark, root, reg_grid=(0.01, 0.1)).collect()
    grid = spark.read.parquet(corpus.run_folder(spark, root, "cv_folds"))
    assert {r.reg_param for r in grid.select("reg_param").distinct().collect()} == {0.01, 0.1}
    assert all(r.reg_param in (0.01, 0.1) for r in found)
    assert {r.reg_param for r in training_run.run_training(spark, root).collect()} == {1.0}


def test_a_fold_with_one_class_has_no_auc(spark):
    # Made-up rows: fold 1 holds positives only.
    rows = [(k % 2, int(k % 2 == 1 or k % 4 == 0), ["a" if k % 4 == 0 else "b"]) for k in range(80)]
    frame = spark.createDataFrame(rows, "fold int, poslabel int, terms array<string>").select("*", F.lit("train").alias("half"), F.lit(0).alias("neglabel"))
    table = features.binary_vectorizer(["a", "b"], input_col="terms").transform(frame)
    table = table.unionByName(table.withColumn("fold", F.lit(2)).where("poslabel = 0"))
    found = {fold: auc for _, fold, _, auc in training_run.cross_validate(table, "poslabel", folds=2)}
    assert found[1] is None and found[0] is not None
