"""Physical plans: no Python evaluation, pruned scans, pushed filters,
combined aggregation."""

import os

import pytest

from commentlab.operators import terms as TO
from commentlab.plans import table_reports, text_reports

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root(data_root):
    return os.path.join(data_root, "sf0.001")


def test_text_jobs_stay_in_the_jvm_and_prune_the_scan(spark, root):
    plan = plan_of(text_reports.text_terms(spark, root))
    assert not any(n in plan for n in PYTHON_NODES)
    assert "ReadSchema: struct<id:string,body:string,retrieved_on:bigint>" in plan


def test_term_statistics_combine_map_side(spark, root):
    plan = plan_of(TO.term_statistics(text_reports.comment_terms(spark, root)))
    assert "partial_count" in plan and "partial_sum" in plan


def test_filters_reach_the_scan(spark, root):
    plan = plan_of(table_reports.filter_comments(spark, root))
    assert "PushedFilters: [IsNotNull(body), Not(StringContains(body,/s)), Not(StringStartsWith(body,&gt))]" in plan


def test_latest_copy_combines_map_side(spark, root):
    plan = plan_of(table_reports.merge_comment_recrawls(spark, root))
    assert "partial_max" in plan


def test_skewed_thread_join_is_split_and_complete(spark, scratch):
    # Made-up comments: a third of them sit in one pinned thread.
    from commentlab.plans import table_reports

    comments = [(f"c{i:05d}", "t3_hot" if i % 3 == 0 else f"t3_s{i % 50}", "x", 1, 1, 1) for i in range(3000)]
    comments += [("c99999", "t3_missing", "x", 1, 1, 1)]
    subs = [("hot", "pinned", "x", "x", "x", "x", 1, 1, 5, "u", "d", True, False, True)]
    subs += [(f"s{i}", f"t{i}", "x", "x", "x", "x", 1, 1, i, "u", "d", False, False, False) for i in range(50)]
    root = f"{scratch}/tables"
    spark.createDataFrame(comments, "id string, link_id string, community string, created_utc long, retrieved_on long, score long") \
        .repartition(8).write.parquet(f"{root}/forum_comments.parquet")
    spark.createDataFrame(
        subs,
        "id string, title string, selftext string, author string, community string, community_id string, created_utc long, "
        "retrieved_on long, score long, url string, domain string, is_self boolean, over_18 boolean, stickied boolean",
    ).write.parquet(f"{root}/forum_submissions.parquet")
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    old = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        out = table_reports.comment_thread_context(spark, root)
        rows = out.collect()
        plan = out._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in old.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert "SortMergeJoin(skew=true)" in plan and "AQEShuffleRead skewed" in plan
    assert len(rows) == len(comments)
    hot = [r for r in rows if r["link_id"] == "t3_hot"]
    assert len(hot) == 1000 and all(r["title"] == "pinned" and r["has_submission"] for r in hot)
    missing = [r for r in rows if r["link_id"] == "t3_missing"]
    assert len(missing) == 1 and missing[0]["submission_id"] is None and not missing[0]["has_submission"]


def test_per_community_top_terms_limit_before_the_shuffle(spark, root):
    plan = plan_of(text_reports.community_top_terms(spark, root))
    partial = plan.find("WindowGroupLimit")
    assert partial >= 0 and "Partial" in plan and "Final" in plan
