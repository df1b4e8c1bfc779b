"""The Spark cleaner against a plain-Python statement of the same rules, on
generated text that is dense in edge cases (marks, apostrophes, links,
addresses, odd white space)."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from commentlab.functions import text as T

MARKS = set("!.,?;:")
PY_WS = re.compile(r"\s+")


def py_delink(t: str) -> str:
    first = t.find("[")
    if first < 0:
        return t
    last_close = t.rfind(")")
    cut = t.rfind("](", first + 1, last_close if last_close >= 0 else 0)
    if cut < 0 or last_close < cut + 1:
        return t
    return t[: cut + 1] + t[last_close + 1:]


def py_strip_urls(t: str) -> str:
    return re.sub(r"(?:https?://)?www.[^ ]+|https?://[^ ]+", "", t)


def py_clean(t: str) -> str:
    return py_strip_urls(py_delink(PY_WS.sub(" ", t.lower())))


def py_tokens(text: str) -> list[str]:
    out = []
    for w in text.split(" "):
        if not w:
            continue
        idx = [i for i, ch in enumerate(w) if ch.isalnum()]
        if idx:
            lead, core, trail = w[: idx[0]], w[idx[0]: idx[-1] + 1], w[idx[-1] + 1:]
        else:
            lead, core, trail = "", "", w
        out += [c for c in lead if c in MARKS]
        glued = "'" * lead.count("'") + core + "'" * trail.count("'")
        if glued:
            out.append(glued)
        out += [c for c in trail if c in MARKS]
    return out


def py_grams(tokens: list[str], n: int) -> list[str]:
    return [
        "_".join(tokens[i: i + n])
        for i in range(len(tokens) - n + 1)
        if not any(t in MARKS for t in tokens[i: i + n])
    ]


ALPHABET = "ab Zé9'''!.,?;:-*\"()[]/_ \t\n　\xa0ΣİŁ’&#$"
texts = st.lists(st.text(alphabet=ALPHABET, max_size=40), min_size=150, max_size=150)


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(texts)
def test_cleaner_matches_rule_statement(spark, batch):
    # Generated strings are made up for the test.
    batch = batch + ["[a](x) mid [b](y) www.x.org", "see http://x.org/p. next", "awww so cute"]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(batch)], "k int, body string")
    out = T.with_term_bag(df, "body", "terms", keep_parts=True)
    out = out.withColumn("clean", T.clean_text("body")).withColumn(
        "by_word", T.tokenize_words(T.split_words("clean"))
    )
    for r in out.collect():
        text = batch[r["k"]]
        clean = py_clean(text)
        assert r["clean"] == clean, text
        toks = py_tokens(clean)
        assert r["tokens"] == toks, text
        assert r["by_word"] == toks, text
        uni = [t for t in toks if t not in MARKS]
        assert r["unigrams"] == uni
        assert r["bigrams"] == py_grams(toks, 2)
        assert r["trigrams"] == py_grams(toks, 3)
        assert r["terms"] == toks + uni + py_grams(toks, 2) + py_grams(toks, 3)


def test_lower_is_full_unicode(spark):
    cases = ["İSTANBUL", "ΛΟΓΟΣ ΣΑΣ", "ÀÉÎ Ǆ", "straße ẞ"]
    rows = spark.createDataFrame([(c,) for c in cases], "t string").select(T.lower_text("t").alias("l")).collect()
    assert [r["l"] for r in rows] == [c.lower() for c in cases]


def test_plan_stays_small(spark):
    # The term bag must not inline its intermediate arrays into every use.
    df = spark.createDataFrame([("a b",)], "body string")
    plan = T.with_term_bag(df, "body", "terms")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("https?://") <= 2
    exploded = T.with_term_bag(df, "body", "terms").select(F.explode_outer("terms"))
    assert exploded._jdf.queryExecution().optimizedPlan().toString().count("https?://") <= 2
