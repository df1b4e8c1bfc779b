"""Label parsing, label reports and the comment filters on small built rows."""

from commentlab.operators import filters, joins
from commentlab.operators import labels as L

# Label lines and comment bodies below are made up for the tests.
LABEL_ROWS = [
    ("a", "1", "1", "1"),
    ("a", "1", "1", "1"),
    ("b", "0", None, " 1 "),
    ("b", "0", None, "+1"),
    ("c", None, None, "-1"),
    ("d", "1", "0", "01"),
    ("e", "0", "0", "-99"),
    ("f", "0", "0", "1.0"),
    ("g", "0", "0", "x"),
    ("h", "0", "0", ""),
    ("i", "0", "0", None),
    ("j", "0", "0", "?"),
    ("k", "0", "0", "99999999999999999999"),
    ("l", "0", "0", "\t-1　"),
]


def labels_df(spark):
    return spark.createDataFrame(LABEL_ROWS, "input_id string, label_one string, label_two string, label_main string")


def test_targets(spark):
    out = {(r["input_id"], r["label_main"]): r for r in L.with_targets(labels_df(spark)).collect()}
    assert out[("b", " 1 ")]["poslabel"] == 1 and out[("b", "+1")]["poslabel"] == 1
    assert out[("d", "01")]["stance"] == 1
    assert out[("c", "-1")]["neglabel"] == 1 and out[("c", "-1")]["poslabel"] == 0
    assert out[("e", "-99")]["poslabel"] == 0 and out[("e", "-99")]["neglabel"] == 0
    big = out[("k", "99999999999999999999")]
    assert big["stance"] is None and big["poslabel"] == 0 and big["neglabel"] == 0
    assert out[("l", "\t-1　")]["neglabel"] == 1
    assert {k[0] for k in out} == {"a", "b", "c", "d", "e", "k", "l"}
    assert all(r["poslabel"] + r["neglabel"] <= 1 for r in out.values())


def test_quarantine_and_balance(spark):
    df = labels_df(spark)
    bad = {(r["input_id"], r["reason"]) for r in L.quarantine(df).collect()}
    assert bad == {("f", "not_integer"), ("g", "not_integer"), ("h", "not_integer"), ("i", "null"), ("j", "not_integer")}
    balance = {(r["valid"], r["stance"]): r for r in L.class_balance(df).collect()}
    assert sum(r["lines"] for r in balance.values()) == len(LABEL_ROWS)
    assert balance[(False, None)]["lines"] == 5 and balance[(False, None)]["positive_target"] is None
    assert balance[(True, None)]["lines"] == 1 and balance[(True, None)]["negative_target"] == 0
    assert balance[(True, 1)]["lines"] == 5 and balance[(True, -99)]["lines"] == 1


def test_conflicts_compare_values_as_given(spark):
    rows = {r["input_id"]: r for r in L.conflicts(labels_df(spark)).collect()}
    # 'a' repeats one line exactly; 'b' has ' 1 ' against '+1'.
    assert set(rows) == {"b"}
    assert rows["b"]["lines"] == 2 and rows["b"]["distinct_main"] == 2
    extra = spark.createDataFrame([("z", None, "1", None), ("z", None, "1", None), ("y", "1", "1", None), ("y", "1", "1", "1")],
                                  "input_id string, label_one string, label_two string, label_main string")
    got = {r["input_id"]: r["distinct_main"] for r in L.conflicts(extra).collect()}
    assert got == {"y": 2}


COMMENT_BODIES = [
    ("1", "great idea /s"), ("2", "try /r/science"), ("3", "&gt; quoted"), ("4", "&gtx"), ("5", None),
    ("6", "great idea /S"), ("7", "> quoted"), ("8", "reply &gt; quoted"), ("9", ""), ("10", " &gt; x"),
    ("11", "yes/sure"), ("12", "&GT; x"), ("12", "&GT; x"),
]


def test_filters(spark):
    df = spark.createDataFrame(COMMENT_BODIES, "id string, body string")
    sarcasm = [r["id"] for r in filters.drop_sarcasm(df).collect()]
    quotes = [r["id"] for r in filters.drop_quotes(df).collect()]
    both = sorted(r["id"] for r in filters.drop_sarcasm_and_quotes(df).collect())
    assert sorted(sarcasm) == sorted(["3", "4", "6", "7", "8", "9", "10", "12", "12"])
    assert sorted(quotes) == sorted(["1", "2", "6", "7", "8", "9", "10", "11", "12", "12"])
    assert both == sorted(["6", "7", "8", "9", "10", "12", "12"])


def test_filter_pushes_into_scan(spark, data_root):
    import os

    df = spark.read.parquet(os.path.join(data_root, "sf0.001", "forum_comments.parquet"))
    plan = filters.drop_sarcasm_and_quotes(df)._jdf.queryExecution().executedPlan().toString()
    assert "StringContains(body,/s)" in plan and "StringStartsWith(body,&gt)" in plan


def test_join_multiplies_and_anti_join_completes(spark):
    labels = spark.createDataFrame([("a", "1"), ("a", "0"), ("b", "1"), ("c", "1")], "input_id string, label_main string")
    comments = spark.createDataFrame([("a", 1), ("a", 2), ("a", 3), ("b", 1), (None, 4)], "id string, retrieved_on long")
    joined = joins.join_labels(labels, comments)
    assert joined.count() == 2 * 3 + 1
    orphans = [r["input_id"] for r in joins.labels_without_comment(labels, comments).collect()]
    assert orphans == ["c"]
