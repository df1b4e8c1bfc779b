"""Thresholds, the labelling queue and the monthly tests against plain counting."""

import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from commentlab.operators import thresholds
from commentlab.plans import corpus, stance_checks, training_run


@pytest.fixture(scope="module")
def root(data_root):
    return os.path.join(data_root, "sf0.01")


def test_errors_equal_counting_at_each_threshold(spark):
    dice = random.Random(3)
    values = [k / 1000 for k in range(0, 1001)] + [dice.random() ** 2 for _ in range(300)] + [1e-12, 1 - 1e-12]
    rows = [(dice.choice(["train", "test"]), int(dice.random() < p), p) for p in values]
    frame = spark.createDataFrame(rows, "half string, label int, p double")
    counts = frame.groupBy(F.lit("any").alias("target"), "half", "label", thresholds.highest_flag("p").alias("flagged_to")).agg(F.count("*").alias("rows"))
    found = thresholds.threshold_errors(counts).orderBy("threshold_permille").collect()
    assert [r.threshold_permille for r in found] == list(range(1, 1000))
    best = (0, 0)
    for r in found:
        seen = Counter((half, label, p > r.threshold_permille / 1000) for half, label, p in rows)
        assert (r.true_positives, r.false_positives) == (seen["test", 1, True], seen["test", 0, True])
        assert (r.false_negatives, r.true_negatives) == (seen["test", 1, False], seen["test", 0, False])
        hits = 2 * seen["train", 1, True]
        f1 = hits / ((hits + seen["train", 0, True] + seen["train", 1, False]) or 1)
        assert r.validation_f1 == pytest.approx(f1)
        best = max(best, (f1, -r.threshold_permille))
    assert [r.threshold_permille for r in found if r.chosen] == [-best[1]]


def test_thresholds_describe_the_saved_models(spark, root):
    found = stance_checks.stance_thresholds(spark, root).where("threshold_permille = 500").collect()
    table = corpus.feature_table_for(spark, root).where("half = 'test'").select("id", "retrieved_on", "poslabel", "neglabel")
    for row in found:
        model = training_run.load_models(spark, root)[row.target]
        scored = model.transform(spark.read.parquet(f"{root}/forum_comments.parquet").select("id", "retrieved_on", "body").distinct())
        label = dict(training_run.TARGETS)[row.target]
        joined = table.join(scored.select("id", "retrieved_on", "prediction").distinct(), ["id", "retrieved_on"])
        seen = {(r[label], r.prediction): r["count"] for r in joined.groupBy(label, "prediction").count().collect()}
        assert (row.true_positives, row.false_positives) == (seen.get((1, 1.0), 0), seen.get((0, 1.0), 0))
        assert (row.false_negatives, row.true_negatives) == (seen.get((1, 0.0), 0), seen.get((0, 0.0), 0))


def test_any_text_survives_the_queue_file(spark, scratch):
    texts = ['say "no"', "two\nlines", "old\r\nlines\r", " spaces \t", 'ends in \\', '\\"', ",;", '"', "　é😀", "null", "#x"]  # made up for the test
    rows = [(i + 1, f"c{i}", text, 0.1 + i, 1e-17, 1 / 3) for i, text in enumerate(texts)]
    back = stance_checks.write_queue(spark.createDataFrame(rows, stance_checks.QUEUE_SCHEMA), f"{scratch}/queue")
    assert sorted(map(tuple, back.collect())) == rows


def test_each_month_is_tested_on_models_of_earlier_rows(spark, root):
    rows = corpus.feature_table_for(spark, root).join(corpus.corpus_for(spark, root).select("input_id", "id", "retrieved_on", "created_utc").distinct(), ["input_id", "id", "retrieved_on"])
    seen = Counter()
    for r in rows.select(F.date_format(F.timestamp_seconds("created_utc"), "yyyy-MM").alias("month"), "poslabel", "neglabel").collect():
        seen.update({(r.month, "rows"): 1, (r.month, "positive"): r.poslabel, (r.month, "negative"): r.neglabel})
    months = sorted({m for m, _ in seen})
    found = {(r.target, r.month): r for r in stance_checks.backtest_by_month(spark, root).collect()}
    assert set(found) == {(t, m) for t in ("positive", "negative") for m in months[1:]}
    for (target, month), r in found.items():
        assert (r.test_rows, r.positives) == (seen[month, "rows"], seen[month, target])
        assert r.train_rows == sum(seen[m, "rows"] for m in months if m < month)
        assert 0.4 < r.auc < 1


def test_months_without_known_terms_or_classes(spark, data_root):
    for r in stance_checks.backtest_by_month(spark, os.path.join(data_root, "odd")).collect():
        assert r.auc is None or 0 <= r.auc <= 1
