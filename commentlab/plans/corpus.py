"""The labelled corpus and the tables built from it: vocabulary, binary
features and the persisted training table.

Every table here is staged under the work folder of its input root: built
once, written as Parquet with a completion marker, and read back by every
later step and run.  Staging cuts the lineage, so a lost executor repeats
one stage, not the whole chain back to the raw comments.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentlab.functions import text as T
from commentlab.operators import features as feature_ops
from commentlab.operators import filters, joins, splits
from commentlab.operators import labels as label_ops
from commentlab.operators import terms as terms_ops
from commentlab.plans import duck_sql as D
from commentlab.schemas import COMMENT_COLUMNS, LABEL_COLUMNS
from commentlab.session import file_state, spread, work_path
from commentlab.sources import staging, tables

BAG = "sanitized_text"
CORPUS_COLUMNS = LABEL_COLUMNS + COMMENT_COLUMNS + [BAG]
FEATURE_COLUMNS = ["input_id", "id", "retrieved_on", "stance", "poslabel", "neglabel", "half", "fold", "features", "feature_indices"]


#: Raise it when staged tables or models of earlier versions can't be used any more.
STAGED_FORMAT = 3


def run_folder(spark: SparkSession, root: str, *parts: str) -> str:
    """Work folder for the tables staged from one state of the input files.
    Other files, or other sizes or times of files, lead to another folder, so
    everything built from them is built anew."""
    absolute = os.path.abspath(root) if "://" not in root else root
    name = os.path.basename(absolute.rstrip("/")) or "root"
    state = [file_state(spark, f"{absolute.rstrip('/')}/{table}.parquet") for table in ("forum_comments", "stance_labels")]
    digest = hashlib.sha1(repr((STAGED_FORMAT, absolute, state)).encode()).hexdigest()[:12]
    return work_path(spark, "staged", f"{name}-{digest}", *parts)


def with_term_bag(df: DataFrame, body: str = "body", out: str = BAG) -> DataFrame:
    """Append the term bag, an empty array for a NULL body."""
    bagged = T.with_term_bag(df, body, out)
    return bagged.withColumn(out, F.coalesce(F.col(out), F.array().cast("array<string>")))


def build_labelled_corpus(labels: DataFrame, comments: DataFrame) -> DataFrame:
    """Labels joined to comments, then cleaned: only labelled rows pay for
    the text work.  Every label and comment column is kept."""
    joined = joins.join_labels(labels.select(*LABEL_COLUMNS), comments.select(*COMMENT_COLUMNS))
    joined = spread(joined, basis=comments)
    cleaned = with_term_bag(joined.select(*LABEL_COLUMNS, *COMMENT_COLUMNS)).select(*CORPUS_COLUMNS)
    return cleaned.hint("rebalance")  # a few whole files, not one per scan task


def labelled_corpus(spark: SparkSession, labels: DataFrame, comments: DataFrame, path: str, refresh: bool = False) -> DataFrame:
    """The staged corpus at path, built from labels and comments on a miss."""
    return staging.stage(spark, path, lambda: build_labelled_corpus(labels, comments), refresh=refresh)


def corpus_for(spark: SparkSession, root: str, refresh: bool = False) -> DataFrame:
    path = run_folder(spark, root, "labelled_corpus")
    inputs = [tables.table_path(root, "stance_labels"), tables.table_path(root, "forum_comments")]
    return staging.stage(
        spark, path, lambda: build_labelled_corpus(tables.labels(spark, root), tables.comments(spark, root)),
        refresh=refresh, upstream=inputs,
    )


def vocabulary_for(spark: SparkSession, root: str, refresh: bool = False) -> DataFrame:
    """The classifier vocabulary over all corpus rows, staged.  It is rebuilt
    when asked, or when the corpus is newer than it."""
    corpus = corpus_for(spark, root)
    path = run_folder(spark, root, "vocabulary")
    with staging.lock_for(path):
        if refresh or not staging.is_current(spark, path, [run_folder(spark, root, "labelled_corpus")]):
            terms_ops.vocabulary(corpus.select(BAG), BAG, path=path)
    return spark.read.parquet(path)


def vectorizer_for(spark: SparkSession, root: str):
    return feature_ops.binary_vectorizer(feature_ops.vocabulary_terms(vocabulary_for(spark, root)), BAG, "features")


def build_feature_table(corpus: DataFrame, vectorizer) -> DataFrame:
    """Valid-label corpus rows with both targets, the split half, the fold,
    the binary feature vector and its active indices."""
    labelled = label_ops.with_targets(corpus.select("input_id", "id", "retrieved_on", "label_main", BAG))
    labelled = labelled.withColumn("half", splits.half("input_id")).withColumn("fold", splits.fold("input_id"))
    featured = feature_ops.with_feature_indices(labelled, vectorizer, "features", "feature_indices")
    return featured.select(*FEATURE_COLUMNS)


def feature_table_for(spark: SparkSession, root: str, refresh: bool = False) -> DataFrame:
    """The persisted training table, written once and read by both targets.
    It is rebuilt when asked, or when the corpus or vocabulary is newer."""
    corpus = corpus_for(spark, root)
    vocabulary_for(spark, root)
    path = run_folder(spark, root, "feature_table")
    return staging.stage(
        spark, path, lambda: build_feature_table(corpus, vectorizer_for(spark, root)), refresh=refresh,
        upstream=[run_folder(spark, root, "labelled_corpus"), run_folder(spark, root, "vocabulary")],
    )


# Jobs of (spark, root).

def stage_labelled_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Labels joined to comments with each row's term bag, staged as Parquet."""
    return corpus_for(spark, root)


def vocabulary_fit(spark: SparkSession, root: str) -> DataFrame:
    """Terms in at least 10 labelled corpus rows, ranked by total count."""
    return vocabulary_for(spark, root).select("term", "term_index", "total_count", "doc_count")


def vectorize_binary(spark: SparkSession, root: str) -> DataFrame:
    """Binary feature indices of every corpus row over the vocabulary."""
    corpus = corpus_for(spark, root).select("input_id", "id", "retrieved_on", BAG)
    vectorizer = vectorizer_for(spark, root)
    size = len(vectorizer.vocabulary)
    out = feature_ops.with_feature_indices(corpus, vectorizer, "features", "feature_indices")
    return out.select("input_id", "id", "retrieved_on", "feature_indices", F.lit(size).cast("int").alias("num_features"))


def feature_table(spark: SparkSession, root: str) -> DataFrame:
    """Training rows: valid labels, both targets and binary features."""
    return feature_table_for(spark, root).select("input_id", "id", "retrieved_on", "poslabel", "neglabel", "feature_indices")


def scoring_features(spark: SparkSession, root: str) -> DataFrame:
    """Filtered comments featurised with the training vocabulary."""
    kept = filters.drop_sarcasm_and_quotes(tables.comments(spark, root, ["id", "retrieved_on", "body"]))
    bagged = with_term_bag(spread(kept))
    out = feature_ops.with_feature_indices(bagged, vectorizer_for(spark, root), "features", "feature_indices")
    return out.select("id", "retrieved_on", "feature_indices")


def split_train_test(spark: SparkSession, root: str) -> DataFrame:
    """Each training-table row with its half, 'train' or 'test'."""
    return feature_table_for(spark, root).select("input_id", "id", "retrieved_on", "half")


def assign_folds(spark: SparkSession, root: str) -> DataFrame:
    """Training-half rows with their cross-validation fold."""
    return feature_table_for(spark, root).where(F.col("half") == "train").select("input_id", "id", "retrieved_on", "fold")


def vocabulary_fit_train_only(spark: SparkSession, root: str) -> DataFrame:
    """The vocabulary rule applied to the training half only."""
    corpus = corpus_for(spark, root)
    train = label_ops.with_targets(corpus.select("input_id", "label_main", BAG)).where(splits.half("input_id") == "train")
    return terms_ops.vocabulary(train.select(BAG), BAG).select("term", "term_index", "total_count", "doc_count")


# DuckDB statements of what the jobs above return.

_VOCAB = D.vocabulary_from("SELECT sanitized_text FROM corpus", "sanitized_text")
_VALID = D.valid_label("label_main")
_HALF = f"CASE WHEN {D.bucket('input_id', splits.SPLIT_SALT, 2)} = 0 THEN 'train' ELSE 'test' END"
_FOLD = D.bucket("input_id", splits.FOLD_SALT, splits.NUM_FOLDS)

LABELLED_CORPUS_SQL = f"WITH {D.corpus_sql()} SELECT * FROM corpus"
CORPUS_VOCABULARY_SQL = f"WITH {D.corpus_sql()}, {_VOCAB} SELECT * FROM vocab"
CORPUS_FEATURES_SQL = f"""WITH {D.corpus_sql()}, {_VOCAB},
{D.feature_rows("SELECT input_id, id, retrieved_on, sanitized_text AS bag FROM corpus", "input_id, id, retrieved_on")}
SELECT input_id, id, retrieved_on, feature_indices, (SELECT CAST(count(*) AS INTEGER) FROM vocab) AS num_features
FROM featured"""
TRAINING_TABLE_SQL = f"""WITH {D.corpus_sql()}, {_VOCAB},
{D.feature_rows(
    f"SELECT input_id, id, retrieved_on, {D.target('label_main', 1)} AS poslabel, "
    f"{D.target('label_main', -1)} AS neglabel, sanitized_text AS bag FROM corpus WHERE {_VALID}",
    "input_id, id, retrieved_on, poslabel, neglabel")}
SELECT * FROM featured"""
KEPT_COMMENT_FEATURES_SQL = f"""WITH {D.corpus_sql()}, {_VOCAB},
{D.feature_rows(
    "SELECT id, retrieved_on, coalesce(terms, []::VARCHAR[]) AS bag FROM t9 "
    "WHERE body IS NOT NULL AND NOT contains(body, '/s') AND NOT starts_with(body, '&gt')",
    "id, retrieved_on")}
SELECT * FROM featured"""
TRAINING_HALVES_SQL = f"WITH {D.corpus_sql()} SELECT input_id, id, retrieved_on, {_HALF} AS half FROM corpus WHERE {_VALID}"
TRAINING_FOLDS_SQL = (
    f"WITH {D.corpus_sql()} SELECT input_id, id, retrieved_on, {_FOLD} AS fold FROM corpus "
    f"WHERE {_VALID} AND {_HALF} = 'train'"
)
TRAIN_HALF_VOCABULARY_SQL = f"""WITH {D.corpus_sql()},
train AS (SELECT sanitized_text FROM corpus WHERE {_VALID} AND {_HALF} = 'train'),
{D.vocabulary_from("SELECT sanitized_text FROM train", "sanitized_text")}
SELECT * FROM vocab"""
