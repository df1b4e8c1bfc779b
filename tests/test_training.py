"""Splits, AUC, training on a planted signal, saving and scoring."""

import math
import random

import pytest
from pyspark.sql import functions as F

from commentlab.operators import evaluation, features, models, splits


def test_halves_and_folds_are_balanced_and_stable(spark):
    df = spark.range(4000).select(F.concat(F.lit("c"), F.col("id").cast("string")).alias("input_id"))
    out = df.select("input_id", splits.half().alias("half"), splits.fold().alias("fold"))
    counts = {r["half"]: r["count"] for r in out.groupBy("half").count().collect()}
    assert abs(counts["train"] - 2000) <= 4 * math.sqrt(4000)
    folds = {r["fold"]: r["count"] for r in out.groupBy("fold").count().collect()}
    assert set(folds) == {0, 1, 2, 3, 4} and all(abs(v - 800) <= 4 * math.sqrt(4000) for v in folds.values())
    again = out.repartition(7).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, out.collect()))


def brute_auc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    return wins / (len(pos) * len(neg))


def test_auc_is_exact_with_ties(spark):
    rnd = random.Random(5)
    rows = [(float(rnd.randint(0, 6)), rnd.randint(0, 1)) for _ in range(300)]
    df = spark.createDataFrame(rows, "score double, y int")
    assert evaluation.area_under_roc(df, "score", "y") == pytest.approx(brute_auc(*zip(*rows)), abs=1e-12)
    one_class = spark.createDataFrame([(1.0, 1), (2.0, 1)], "score double, y int")
    assert evaluation.area_under_roc(one_class, "score", "y") is None


def planted(spark, n=800):
    # Made-up term bags: "good" raises the odds of label 1, "bad" lowers them.
    rnd = random.Random(9)
    rows = []
    for i in range(n):
        bag = [f"w{rnd.randint(0, 30)}" for _ in range(6)]
        y = rnd.random() < 0.5
        if rnd.random() < 0.8:
            bag.append("good" if y else "bad")
        rows.append((f"c{i}", bag, int(y)))
    return spark.createDataFrame(rows, "input_id string, sanitized_text array<string>, poslabel int")


def test_planted_signal_is_learned_and_saved_model_scores_alike(spark, scratch):
    df = planted(spark)
    vocab = ["good", "bad"] + [f"w{i}" for i in range(31)]
    vec = features.binary_vectorizer(vocab)
    table = vec.transform(df).cache()
    model = models.logistic("poslabel").fit(table)
    weights = model.coefficients.toArray()
    assert weights[0] > 0 > weights[1]
    scored = models.score_features(model, table, "p")
    assert evaluation.area_under_roc(scored, "p", "poslabel") > 0.8
    path = f"{scratch}/model"
    models.save_pipeline(models.stance_pipeline(vec, model), path)
    loaded = models.load_pipeline(path)
    bodies = spark.createDataFrame([("Good, good day!",), ("bad w3 w4",), (None,)], "body string")
    out = models.score_text(loaded, bodies, "pos").collect()
    for r, terms in zip(out, [["good"], ["bad", "w3", "w4"], []]):
        z = model.intercept + sum(weights[vocab.index(t)] for t in terms)
        assert r["pos_probability"] == pytest.approx(1 / (1 + math.exp(-z)), abs=1e-12)
        assert r["pos_pred"] == int(r["pos_probability"] > 0.5)


def test_feature_indices_match_the_vector(spark):
    df = spark.createDataFrame([(["b", "a", "a", "zz"],), ([],)], "sanitized_text array<string>")
    vec = features.binary_vectorizer(["a", "b", "c"])
    got = [r["feature_indices"] for r in features.with_feature_indices(df, vec).collect()]
    assert got == [[0, 1], []]


def test_refit_does_not_depend_on_partitioning(spark):
    df = planted(spark, 600)
    vec = features.binary_vectorizer(["good", "bad"] + [f"w{i}" for i in range(31)])
    table = vec.transform(df)
    a = models.logistic("poslabel").fit(table.coalesce(1))
    b = models.logistic("poslabel").fit(table.repartition(5).sortWithinPartitions("input_id"))
    for x, y in zip(list(a.coefficients) + [a.intercept], list(b.coefficients) + [b.intercept]):
        assert abs(x - y) <= 1e-6 * max(1.0, abs(x))


def test_reloading_a_replaced_model_gives_the_new_one(spark, scratch):
    df = planted(spark, 300)
    vec = features.binary_vectorizer(["good", "bad"] + [f"w{i}" for i in range(31)])
    table = vec.transform(df).cache()
    path = f"{scratch}/m"
    first = models.logistic("poslabel", reg_param=1.0).fit(table)
    models.save_pipeline(models.stance_pipeline(vec, first), path)
    assert models.load_pipeline(path) is models.load_pipeline(path)
    import time

    time.sleep(1.1)
    second = models.logistic("poslabel", reg_param=0.01).fit(table)
    models.save_pipeline(models.stance_pipeline(vec, second), path)
    reloaded = models.pipeline_parts(models.load_pipeline(path))[1]
    assert reloaded.intercept == pytest.approx(second.intercept, abs=1e-12)
