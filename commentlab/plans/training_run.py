"""The training run: cross-validated logistic regression for the positive and
the negative stance, refitted on the training half, evaluated on the
held-out half and saved with its vocabulary.

Steps, each staged so that a rerun after a stop reuses what was complete:

1. labelled corpus (labels joined to comments, with term bags),
2. vocabulary over all corpus rows,
3. feature table: valid labels, both targets, half, fold, features,
4. per target: five-fold cross-validation for every grid value, the
   choice of the penalty, a refit on the training half, the held-out AUC,
5. the two saved models, and how many rows they flag at each threshold,
6. the run summary, whose completion marker marks the whole run as complete.

Only metrics, coefficients and the bounded vocabulary reach the driver.
The fits themselves are Spark ML jobs over the persisted feature table.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from commentlab.operators import evaluation, models, thresholds
from commentlab.operators.splits import NUM_FOLDS
from commentlab.plans import corpus as corpus_plan
from commentlab.session import is_complete
from commentlab.sources import staging

TARGETS = (("positive", "poslabel"), ("negative", "neglabel"))
REG_GRID = (1.0,)

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("target", T.StringType()),
        T.StructField("train_rows", T.LongType()),
        T.StructField("test_rows", T.LongType()),
        T.StructField("vocabulary_size", T.LongType()),
        T.StructField("reg_param", T.DoubleType()),
        T.StructField("cv_auc", T.DoubleType()),
        T.StructField("test_auc", T.DoubleType()),
    ]
)
FOLD_SCHEMA = T.StructType(
    [
        T.StructField("target", T.StringType()),
        T.StructField("reg_param", T.DoubleType()),
        T.StructField("fold", T.IntegerType()),
        T.StructField("rows", T.LongType()),
        T.StructField("auc", T.DoubleType()),
    ]
)


@dataclass
class TargetResult:
    target: str
    label: str
    reg_param: float
    model: LogisticRegressionModel
    cv_auc: float | None
    test_auc: float | None
    train_rows: int
    test_rows: int
    folds: list[tuple[float, int, int, float | None]] = field(default_factory=list)
    fold_models: dict[int, LogisticRegressionModel] = field(default_factory=dict)


def _mean(values: list[float | None]) -> float | None:
    kept = [v for v in values if v is not None]
    return sum(kept) / len(kept) if kept else None


def fit_target(
    train: DataFrame, label: str, reg_param: float, max_iter: int = models.MAX_ITER, tol: float = 1e-6,
    counts: tuple[int, int] | None = None,
) -> LogisticRegressionModel:
    """Fit one classifier; refuses a training set with a single class.
    `counts` (positives, negatives) skips counting them again."""
    positives, negatives = counts if counts is not None else evaluation.class_counts(train, label)
    if positives == 0 or negatives == 0:
        raise ValueError(f"{label}: the training rows hold only one class")
    return models.logistic(label, reg_param, max_iter, tol).fit(train)


def auc_of(
    model: LogisticRegressionModel, rows: DataFrame, label: str, num_bins: int = 0, counts: tuple[int, int] | None = None
) -> float | None:
    scored = models.score_features(model, rows, "__score")
    return evaluation.area_under_roc(scored, "__score", label, num_bins, counts)


def fold_counts(table: DataFrame) -> dict[tuple[str, int], dict[str, int]]:
    """Rows and positives per (half, fold) and target, in one job."""
    sums = [F.sum(label).alias(label) for _, label in TARGETS]
    rows = table.groupBy("half", "fold").agg(F.count(F.lit(1)).alias("rows"), *sums).collect()
    return {(r["half"], r["fold"]): {"rows": r["rows"], **{label: r[label] or 0 for _, label in TARGETS}} for r in rows}


def _counts(stats, label: str, keep) -> tuple[int, int]:
    chosen = [v for k, v in stats.items() if keep(k)]
    positives = sum(v[label] for v in chosen)
    return positives, sum(v["rows"] for v in chosen) - positives


def cross_validate(train: DataFrame, label: str, reg_grid=REG_GRID, folds: int = NUM_FOLDS, parallelism: int = NUM_FOLDS, stats=None, fitted_models: dict | None = None):
    """Per grid value and fold: fit on the other folds, AUC on this one.
    Returns [(reg_param, fold, rows, auc)].  `fitted_models`, if given, receives
    the models by (reg_param, fold)."""
    stats = stats if stats is not None else fold_counts(train)

    def one(task):
        reg, k = task
        fit_counts = _counts(stats, label, lambda key: key[0] == "train" and key[1] != k)
        held_counts = _counts(stats, label, lambda key: key[0] == "train" and key[1] == k)
        fitted = fit_target(train.where(F.col("fold") != k), label, reg, counts=fit_counts)
        if fitted_models is not None:
            fitted_models[reg, k] = fitted
        auc = auc_of(fitted, train.where(F.col("fold") == k), label, counts=held_counts)
        return reg, k, int(sum(held_counts)), auc

    tasks = [(reg, k) for reg in reg_grid for k in range(folds)]
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        return list(pool.map(one, tasks))


def choose_reg_param(fold_results, reg_grid=REG_GRID) -> tuple[float, dict[float, float | None]]:
    """The grid value with the highest mean fold AUC, ties to the smaller."""
    means = {reg: _mean([a for r, _, _, a in fold_results if r == reg]) for reg in reg_grid}
    best = sorted(reg_grid, key=lambda r: (-(means[r] if means[r] is not None else float("-inf")), r))[0]
    return best, means


def train_target(table: DataFrame, target: str, label: str, reg_grid=REG_GRID, stats=None) -> TargetResult:
    stats = stats if stats is not None else fold_counts(table)
    train = table.where(F.col("half") == "train")
    test = table.where(F.col("half") == "test")
    fitted_models = {}
    fold_results = cross_validate(train, label, reg_grid, stats=stats, fitted_models=fitted_models)
    best, means = choose_reg_param(fold_results, reg_grid)
    train_counts = _counts(stats, label, lambda key: key[0] == "train")
    test_counts = _counts(stats, label, lambda key: key[0] == "test")
    model = fit_target(train, label, best, counts=train_counts)
    return TargetResult(
        target=target,
        label=label,
        reg_param=best,
        model=model,
        cv_auc=means[best],
        test_auc=auc_of(model, test, label, counts=test_counts),
        train_rows=sum(train_counts),
        test_rows=sum(test_counts),
        folds=fold_results,
        fold_models={k: m for (reg, k), m in fitted_models.items() if reg == best},
    )


# Rows per partition of the cached training table.  Each optimiser step is
# one Spark job over these partitions; fewer, fuller partitions keep small
# tables from paying per-task overhead on every step.
ROWS_PER_PARTITION = 50_000


def train_all(table: DataFrame, reg_grid=REG_GRID) -> dict[str, TargetResult]:
    """Train both targets, side by side, from one persisted feature table."""
    slim = table.select("input_id", "id", "half", "fold", "poslabel", "neglabel", "features")
    rows = slim.count()
    parts = max(1, min(slim.rdd.getNumPartitions(), math.ceil(rows / ROWS_PER_PARTITION)))
    cached = slim.coalesce(parts).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stats = fold_counts(cached)
        with ThreadPoolExecutor(max_workers=len(TARGETS)) as pool:
            futures = {t: pool.submit(train_target, cached, t, label, reg_grid, stats) for t, label in TARGETS}
            return {t: f.result() for t, f in futures.items()}
    finally:
        cached.unpersist()


def flag_counts(table: DataFrame, results: dict[str, TargetResult]) -> DataFrame:
    """The rows of the feature table by target, half, class and the highest
    threshold that flags them.  Training rows are scored by the model fitted
    without their fold, held-out rows by the final model."""
    slim = table.select("half", "fold", "poslabel", "neglabel", "features")
    parts = []
    for target, result in results.items():
        held_out = [(F.col("half") == "test", result.model)]
        for chosen, model in held_out + [((F.col("half") == "train") & (F.col("fold") == k), m) for k, m in result.fold_models.items()]:
            scored = models.score_features(model, slim.where(chosen), "__score")
            parts.append(scored.select(F.lit(target).alias("target"), "half", F.col(result.label).alias("label"), thresholds.highest_flag("__score").alias("flagged_to")))
    return reduce(DataFrame.union, parts).groupBy("target", "half", "label", "flagged_to").agg(F.count(F.lit(1)).alias("rows"))


def model_path(spark: SparkSession, root: str, target: str) -> str:
    return corpus_plan.run_folder(spark, root, "models", target)


def run_training(spark: SparkSession, root: str, refresh: bool = False, reg_grid=REG_GRID) -> DataFrame:
    """The whole run from the tables under root; returns the run summary.

    A complete summary from an earlier run is reused as it is, with the
    models saved beside it.  Otherwise the staged tables that are complete
    are reused, partial ones rebuilt, and the models saved over any left by
    a stopped run."""
    summary_path = corpus_plan.run_folder(spark, root, "training_summary")
    folds_path = corpus_plan.run_folder(spark, root, "cv_folds")
    flags_path = corpus_plan.run_folder(spark, root, "flag_counts")
    with staging.lock_for(summary_path):
        return _run_training(spark, root, summary_path, folds_path, flags_path, refresh, reg_grid)


def _run_training(spark: SparkSession, root: str, summary_path: str, folds_path: str, flags_path: str, refresh: bool, reg_grid) -> DataFrame:
    upstream = [corpus_plan.run_folder(spark, root, name) for name in ("labelled_corpus", "vocabulary", "feature_table")]
    if refresh:
        # Rebuilding the corpus makes every later stage older than its input,
        # so each of them is rebuilt once below.
        corpus_plan.corpus_for(spark, root, refresh=True)
    table = corpus_plan.feature_table_for(spark, root)
    reusable = not refresh and is_complete(spark, folds_path) and is_complete(spark, flags_path) and staging.is_current(spark, summary_path, upstream)
    if reusable and {r[0] for r in spark.read.parquet(folds_path).select("reg_param").distinct().collect()} == set(map(float, reg_grid)):
        return spark.read.parquet(summary_path)
    vectorizer = corpus_plan.vectorizer_for(spark, root)
    results = train_all(table, reg_grid)
    fold_rows = [(t, float(reg), int(k), int(n), a) for t, r in results.items() for reg, k, n, a in r.folds]
    with ThreadPoolExecutor() as pool:  # small writes that don't depend on each other
        writes = [pool.submit(lambda: staging.write_parquet(flag_counts(table, results).coalesce(1), flags_path, overwrite=True))]
        writes += [pool.submit(models.save_pipeline, models.stance_pipeline(vectorizer, r.model), model_path(spark, root, t)) for t, r in results.items()]
        writes += [pool.submit(staging.write_parquet, spark.createDataFrame(fold_rows, FOLD_SCHEMA).coalesce(1), folds_path, True)]
        for write in writes:
            write.result()
    vocab_size = len(vectorizer.vocabulary)
    summary = [
        (t, r.train_rows, r.test_rows, vocab_size, float(r.reg_param), r.cv_auc, r.test_auc)
        for t, r in results.items()
    ]
    staging.write_parquet(spark.createDataFrame(summary, SUMMARY_SCHEMA).coalesce(1), summary_path, overwrite=True)
    return spark.read.parquet(summary_path)


def load_models(spark: SparkSession, root: str) -> dict[str, object]:
    """The saved pipelines of a complete run (training first if needed)."""
    run_training(spark, root)
    return {t: models.load_pipeline(model_path(spark, root, t)) for t, _ in TARGETS}
