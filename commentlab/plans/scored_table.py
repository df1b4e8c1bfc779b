"""The published table of scored comments, kept up to date as crawls arrive."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentlab.operators import daily_table, filters, models, recrawls
from commentlab.session import delete_path, fresh_path, spread, work_root
from commentlab.sources.staging import sink_parquet

DAY = "posting_day"
COLUMNS = ["id", "retrieved_on", DAY, "community", "link_id", "pos_probability", "neg_probability", "pos_pred", "neg_pred"]


def update_scored_comments(spark: SparkSession, path: str, batch: DataFrame, classifiers: dict[str, PipelineModel]) -> None:
    """Bring the table at `path` up to the newest crawls in `batch`, a set of
    lines of the comment dump.  `classifiers` are the saved ones, by target.

    A comment whose newest crawl fails the sarcasm and quote filter is withdrawn.
    Crawls no newer than the table's change nothing and are not scored again, so
    a batch can be repeated, also after it was stopped."""
    work_root(spark)  # also sets the context's checkpoint folder
    daily_table.finish(spark, path, DAY)
    lines = batch.select("id", "retrieved_on", "community", "link_id", "body", F.to_date(F.timestamp_seconds("created_utc")).alias(DAY))
    newest = recrawls.latest_copy(lines)
    scratch = fresh_path(spark, "scored-batch")
    newer = sink_parquet(daily_table.newer_rows(spark, path, newest, "id", "retrieved_on"), scratch)
    passes = F.coalesce(filters.not_sarcastic() & filters.not_quote(), F.lit(False))
    scored = models.score_text_many({"pos": classifiers["positive"], "neg": classifiers["negative"]}, spread(newer.where(passes)))
    hidden = newer.where(~passes)
    rows = scored.select(*COLUMNS, F.lit(False).alias(daily_table.WITHDRAWN)).unionByName(
        hidden.select("id", "retrieved_on", DAY, "community", "link_id", F.lit(True).alias(daily_table.WITHDRAWN)), allowMissingColumns=True
    )
    daily_table.put_rows(spark, path, rows, "id", "retrieved_on", DAY)
    delete_path(spark, scratch)


def read_scored_comments(spark: SparkSession, path: str) -> DataFrame:
    """One row per comment whose newest crawl passes the filter."""
    return daily_table.shown(spark, path).select(*COLUMNS)
