"""Jobs of (spark, root) that judge the stance classifiers and improve them:
thresholds, tests on newer comments, and comments to label next."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from commentlab.operators import filters, models, recrawls, thresholds
from commentlab.operators import features as feature_ops
from commentlab.operators import labels as label_ops
from commentlab.operators import terms as terms_ops
from commentlab.plans import corpus as corpus_plan
from commentlab.plans import training_run as run
from commentlab.session import fresh_path, spread
from commentlab.sources import staging, tables

QUEUE_LENGTH = 1000
#: Bodies that hold no text of the author's.
EMPTY_BODIES = ("", "[deleted]", "[removed]")
#: Quotes inside a field are doubled, and all white space is kept, so any text survives the file.
CSV_OPTIONS = {"header": True, "quoteAll": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
QUEUE_SCHEMA = "queue_rank int, id string, body string, pos_probability double, neg_probability double, margin double"


def stance_thresholds(spark: SparkSession, root: str) -> DataFrame:
    """Per classifier and threshold from 0.001 to 0.999: the F1 score in
    cross-validation, whether it is the best, and the errors on the held-out half."""
    run.run_training(spark, root)
    return thresholds.threshold_errors(spark.read.parquet(corpus_plan.run_folder(spark, root, "flag_counts")))


def least_sure(scored: DataFrame, length: int = QUEUE_LENGTH) -> DataFrame:
    """The `length` rows with a probability nearest to one half, numbered from 1."""
    margin = F.least(F.abs(F.col("pos_probability") - 0.5), F.abs(F.col("neg_probability") - 0.5))
    nearest = scored.withColumn("margin", margin).orderBy("margin", "id").limit(length)
    rank = F.row_number().over(Window.orderBy("margin", "id"))  # over `length` rows at most
    return nearest.select(rank.alias("queue_rank"), "id", "body", "pos_probability", "neg_probability", "margin")


def write_queue(queue: DataFrame, path: str) -> DataFrame:
    """Write the queue as one CSV file with a header under `path`, and read it back."""
    queue.coalesce(1).write.options(**CSV_OPTIONS).csv(path)
    return queue.sparkSession.read.options(**CSV_OPTIONS, multiLine=True).csv(path, schema=QUEUE_SCHEMA)


def labelling_queue(spark: SparkSession, root: str) -> DataFrame:
    """The 1,000 unlabelled comments that the classifiers are least sure about,
    each text once, as a CSV file for the labelling team.  Returns what the file holds."""
    pipelines = run.load_models(spark, root)
    raw = tables.comments(spark, root, ["id", "retrieved_on", "body"])
    kept = filters.drop_sarcasm_and_quotes(recrawls.latest_copy(raw)).where(~F.col("body").isin(*EMPTY_BODIES))
    labelled = tables.labels(spark, root, ["input_id"]).select(F.col("input_id").alias("id"))
    texts = kept.join(labelled, "id", "left_anti").groupBy("body").agg(F.min("id").alias("id"))
    scored = models.score_text_many({"pos": pipelines["positive"], "neg": pipelines["negative"]}, spread(texts, basis=raw))
    return write_queue(least_sure(scored), fresh_path(spark, "labelling-queue"))


def backtest_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Per classifier and month: trained on the labelled comments of all earlier
    months, its AUC on those of the month."""
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("created_utc") / 86400).cast("int"))  # UTC in any session time zone
    month = F.date_format(day, "yyyy-MM")
    rows = label_ops.with_targets(corpus_plan.corpus_for(spark, root).select("created_utc", "label_main", corpus_plan.BAG))
    rows = rows.select(month.alias("month"), "poslabel", "neglabel", corpus_plan.BAG)
    # Terms are counted once per month; each vocabulary sums the months before.
    occurrences = terms_ops.term_occurrences(rows, corpus_plan.BAG, keep=["month"])
    monthly = occurrences.groupBy("month", "term").agg(F.count(F.lit(1)).alias("doc_count"), F.sum("occurrences").alias("total_count")).checkpoint()
    sizes = rows.groupBy("month").agg(F.count(F.lit(1)).alias("rows"), F.sum("poslabel").alias("poslabel"), F.sum("neglabel").alias("neglabel"))
    sizes = {r["month"]: r for r in sizes.orderBy("month").collect()}  # one row per calendar month
    results = []
    for tested in list(sizes)[1:]:
        earlier = [size for name, size in sizes.items() if name < tested]
        stats = monthly.where(F.col("month") < tested).groupBy("term").agg(F.sum("doc_count").alias("doc_count"), F.sum("total_count").alias("total_count"))
        terms = feature_ops.vocabulary_terms(terms_ops.rank_vocabulary(stats))
        if terms:
            featured = feature_ops.binary_vectorizer(terms, corpus_plan.BAG).transform(rows.where(F.col("month") <= tested)).drop(corpus_plan.BAG)
            featured = staging.sink_parquet(featured, fresh_path(spark, "backtest"))

        def one(target, label):
            fit_rows, fit_ones = sum(s["rows"] for s in earlier), sum(s[label] for s in earlier)
            test_rows, test_ones = sizes[tested]["rows"], sizes[tested][label]
            if fit_ones in (0, fit_rows) or test_ones in (0, test_rows):
                auc = None
            elif not terms:
                auc = 0.5
            else:
                model = run.fit_target(featured.where(F.col("month") < tested), label, models.REG_PARAM, counts=(fit_ones, fit_rows - fit_ones))
                auc = run.auc_of(model, featured.where(F.col("month") == tested), label, counts=(test_ones, test_rows - test_ones))
            return target, tested, fit_rows, test_rows, test_ones, auc

        with ThreadPoolExecutor(max_workers=len(run.TARGETS)) as pool:
            results += pool.map(lambda names: one(*names), run.TARGETS)
    return spark.createDataFrame(results, "target string, month string, train_rows bigint, test_rows bigint, positives bigint, auc double")
