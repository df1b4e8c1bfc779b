"""Cleaner cases: each is (input, parsed, unigrams, bigrams, trigrams), the
last four as space-joined strings."""

import time

import pytest
from pyspark.sql import functions as F

from commentlab.functions import text as T

CASES = [
    # Marks at the edges of a word are tokens; inside a word they stay.
    (";;tea, then?.", "; ; tea , then ? .", "tea then", "", ""),
    ("half:past nine:", "half:past nine :", "half:past nine", "half:past_nine", ""),
    # Other symbols are cut from the edges and stay inside.
    ("(green)~ blue+red {pink}", "green blue+red pink", "green blue+red pink", "green_blue+red blue+red_pink", "green_blue+red_pink"),
    ("rain#;#snow ^fog^;", "rain#;#snow fog ;", "rain#;#snow fog", "rain#;#snow_fog", ""),
    # All white space separates words, and n-grams don't cross a mark.
    ("  two\r\nred \t boats; one sail ", "two red boats ; one sail", "two red boats one sail", "two_red red_boats one_sail", "two_red_boats"),
    # Of a link only its label stays; bare addresses go, mentions stay.
    ("pick [a plum](https://fruit.example/p?q=1), please", "pick a plum , please", "pick a plum please", "pick_a a_plum", "pick_a_plum"),
    ("http://only.example/x", "", "", "", ""),
    ("/u/someone likes /r/gardens", "u/someone likes r/gardens", "u/someone likes r/gardens", "u/someone_likes likes_r/gardens", "u/someone_likes_r/gardens"),
    ("Menu: [soup](http://food.example/s), bread", "menu : soup , bread", "menu soup bread", "", ""),
    ("[a](x) mid [b](y)", "a](x mid b", "a](x mid b", "a](x_mid mid_b", "a](x_mid_b"),
    ("[a](x) keep (this) end", "a end", "a end", "a_end", ""),
    ("[a](http://x.org) and [b](http://y.org)", "a and b", "a and b", "a_and and_b", "a_and_b"),
    ("awww so cute", "a cute", "a cute", "a_cute", ""),
    ("see http://x.org/p. next", "see next", "see next", "see_next", ""),
    ("'tis dogs' day", "'tis dogs' day", "'tis dogs' day", "'tis_dogs' dogs'_day", "'tis_dogs'_day"),
    ("'!a b!'", "! 'a b' !", "'a b'", "'a_b'", ""),
    ("!'?'", "'' ! ?", "''", "", ""),
    ("’tis it’s", "tis it’s", "tis it’s", "tis_it’s", ""),
    ("$100 50% _x_ -- :)", "100 50 x :", "100 50 x", "100_50 50_x", "100_50_x"),
    ("&gt; quoted", "gt ; quoted", "gt quoted", "", ""),
    ("a,b c, d", "a,b c , d", "a,b c d", "a,b_c", ""),
    ("e.g. 3.14 .5", "e.g . 3.14 . 5", "e.g 3.14 5", "", ""),
    ("x_y z", "x_y z", "x_y z", "x_y_z", ""),
    ("Élan ÜBER", "élan über", "élan über", "élan_über", ""),
    ("tab　ideographic nbsp​zero", "tab ideographic nbsp​zero",
     "tab ideographic nbsp​zero", "tab_ideographic ideographic_nbsp​zero",
     "tab_ideographic_nbsp​zero"),
    ("", "", "", "", ""),
]


@pytest.fixture(scope="module")
def cleaned(spark):
    rows = [(i, c[0]) for i, c in enumerate(CASES)] + [(len(CASES), None)]
    df = spark.createDataFrame(rows, "k int, body string")
    out = T.with_term_bag(df, "body", "terms", keep_parts=True)
    out = out.withColumn("parsed", T.parsed_text("tokens"))
    return {r["k"]: r for r in out.collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_case(cleaned, i):
    text, parsed, uni, bi, tri = CASES[i]
    r = cleaned[i]
    assert r["parsed"] == parsed
    assert " ".join(r["unigrams"]) == uni
    assert " ".join(r["bigrams"]) == bi
    assert " ".join(r["trigrams"]) == tri
    expected_bag = (parsed.split() + uni.split() + bi.split() + tri.split())
    assert r["terms"] == expected_bag


def test_null_body(cleaned):
    r = cleaned[len(CASES)]
    assert r["tokens"] is None and r["terms"] is None and r["parsed"] is None


def test_word_rule_equals_fast_rule(spark):
    # Without edge apostrophes the whole-text scan and the word rule agree.
    df = spark.createDataFrame([(c[0],) for c in CASES if "'" not in c[0]], "body string")
    df = T.with_clean_text(df, "body", "clean")
    out = df.select(
        F.regexp_extract_all("clean", F.lit(T.FAST_TOKEN_PATTERN), 0).alias("fast"),
        T.tokenize_words(T.split_words("clean")).alias("words"),
    ).collect()
    for r in out:
        assert r["fast"] == r["words"]


def test_long_symbol_runs_take_linear_time(spark):
    # A made-up text of 40,000 symbols, alone and around a word.
    run = "'-" * 20_000
    frame = lambda *bodies: T.with_tokens(spark.createDataFrame([(b,) for b in bodies], "body string"))
    frame("it's -'warm'- up").collect()
    started = time.monotonic()
    alone, around = frame(run, f"{run}word{run}").select("tokens").collect()
    assert time.monotonic() - started < 3
    quotes = "'" * 20_000
    assert alone.tokens == [quotes]
    assert around.tokens == [f"{quotes}word{quotes}"]
