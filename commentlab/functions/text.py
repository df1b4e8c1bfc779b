"""Comment cleaning as Spark column expressions.

A comment body goes through these steps, in order:

1. lower-case it (full Unicode mapping),
2. squeeze every white-space run into one space,
3. remove the target of a Markdown link,
4. delete web addresses,
5. split into words on spaces,
6. split sentence marks off the word edges and drop other edge symbols,
7. build the parsed text, unigrams, bigrams and trigrams from the tokens,
8. concatenate tokens, unigrams, bigrams and trigrams into the term bag.

Every step is a built-in expression (regular expressions and higher-order
array functions), so the work stays in the JVM and runs per partition with
no shuffle and no Python worker.  A NULL body gives NULL at every step.

The DataFrame helpers give each intermediate array its own projection:
an array referenced from inside a lambda must be a column, not an
expression, or Spark evaluates it again for every element.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sentence marks: they become tokens of their own and break n-grams.
MARKS = ["!", ".", ",", "?", ";", ":"]
MARK_CLASS = "[!.,?;:]"

# White space exactly as Python's str.isspace() defines it.  Java's own \s is
# ASCII-only, so the class is spelled out.
WHITESPACE_RUN = (
    "[\\t-\\r\\x1c-\\x20\\x85\\xa0\\x{1680}\\x{2000}-\\x{200a}"
    "\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]+"
)

# A Markdown link: from the first '[' to the last '](' that still has a ')'
# after it, then through the last ')'.  Greedy, so at most one cut per row.
LINK_PATTERN = "^([^\\[]*\\[.*\\])\\(.*\\)"

# Web addresses, up to the next space.  The character after "www" is any
# character, so "awww so" matches too; this is the intended behaviour.
URL_PATTERN = "(?:https?://)?www.[^ ]+|https?://[^ ]+"

# Letters and digits (Unicode categories L and N), i.e. Python's isalnum().
ALNUM = "[\\p{L}\\p{N}]"
NOT_ALNUM = "[^\\p{L}\\p{N}]"

# Core of a word: first to last letter or digit.
CORE_PATTERN = "(?s)" + ALNUM + "(?:.*" + ALNUM + ")?"
# Leading run of non-alphanumeric characters.
LEAD_PATTERN = "^" + NOT_ALNUM + "*"

# Whole-text tokenizer: each match is a word core with the apostrophes
# directly around it, or a sentence mark.  It equals the word rule on every
# word whose edge apostrophes all touch the core.
FAST_TOKEN_PATTERN = "'*" + ALNUM + "(?:[^ ]*" + ALNUM + ")?'*|" + MARK_CLASS

# Words the whole-text tokenizer would get wrong: an edge apostrophe with
# another edge symbol between it and the core (lead or trail), or a word
# without letters or digits that holds an apostrophe.  Rows with such a word
# are tokenized word by word.  Possessive repeats (*+, ++) never give back
# what they took, so a long run of symbols is read once.
_EDGE = "[^\\p{L}\\p{N} ]"
_EDGE_NOT_APOSTROPHE = "[^\\p{L}\\p{N}' ]"
MISPLACED_APOSTROPHE = "|".join(
    [
        "(?:^| )" + _EDGE_NOT_APOSTROPHE + "*+'++" + _EDGE_NOT_APOSTROPHE + _EDGE + "*+" + ALNUM,
        ALNUM + "'*+" + _EDGE_NOT_APOSTROPHE + "++'" + _EDGE + "*+(?: |$)",
        "(?:^| )" + _EDGE_NOT_APOSTROPHE + "*+'" + _EDGE + "*+(?: |$)",
    ]
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lower_text(c: str | Column) -> Column:
    """Full Unicode lower-casing, independent of the JVM locale."""
    return F.lower(_col(c))


def squeeze_whitespace(c: str | Column) -> Column:
    """Replace each white-space run with one space; the ends are not trimmed."""
    return F.regexp_replace(_col(c), WHITESPACE_RUN, " ")


def strip_link_targets(c: str | Column, pattern: str = LINK_PATTERN) -> Column:
    """Drop the '(target)' of a Markdown link, keeping '[text]'."""
    return F.regexp_replace(_col(c), pattern, "$1")


def strip_urls(c: str | Column, pattern: str = URL_PATTERN) -> Column:
    """Delete http://, https:// and www runs up to the next space."""
    return F.regexp_replace(_col(c), pattern, "")


def clean_text(c: str | Column) -> Column:
    """Steps 1 to 4 in one expression: the text that is split into words."""
    return strip_urls(strip_link_targets(squeeze_whitespace(lower_text(c))))


def split_words(c: str | Column) -> Column:
    """Split on single spaces and drop the empty words."""
    return F.array_remove(F.split(_col(c), " "), "")


def _word_parts(w: Column) -> Column:
    """struct<w, core, lead> of one word: core runs from the first to the
    last letter or digit, lead precedes it (empty when there is no core)."""
    core = F.regexp_extract(w, CORE_PATTERN, 0)
    return F.struct(w.alias("w"), core.alias("core"))


def _with_lead(x: Column) -> Column:
    lead = F.when(x["core"] == "", F.lit("")).otherwise(F.regexp_extract(x["w"], LEAD_PATTERN, 0))
    return F.struct(x["w"].alias("w"), x["core"].alias("core"), lead.alias("lead"))


def _part_tokens(p: Column) -> Column:
    """Tokens of one word from its parts (used inside a lambda)."""
    lead, core = p["lead"], p["core"]
    trail = F.substring(p["w"], F.length(lead) + F.length(core) + 1, 1 << 30)
    glued = F.concat(F.regexp_replace(lead, "[^']", ""), core, F.regexp_replace(trail, "[^']", ""))
    return F.concat(
        F.regexp_extract_all(lead, F.lit(MARK_CLASS), 0),
        F.filter(F.array(glued), lambda t: t != ""),
        F.regexp_extract_all(trail, F.lit(MARK_CLASS), 0),
    )


def tokenize_words(words: str | Column) -> Column:
    """Token list of a word array: edge marks split off, other edge symbols
    dropped, inner punctuation and edge apostrophes kept with the word.
    Each word's core and lead are found once, in their own passes."""
    parts = F.transform(F.transform(_col(words), _word_parts), _with_lead)
    return F.flatten(F.transform(parts, _part_tokens))


def tokenize_text(text: str | Column) -> Column:
    """Tokens of a cleaned text (steps 5 and 6).

    Most rows take one regular-expression scan of the whole text; rows with
    a misplaced edge apostrophe are split into words and tokenized word by
    word.  Both give the same tokens on rows of the first kind.
    """
    t = _col(text)
    return (
        F.when(t.isNull(), F.lit(None))
        .when(~t.contains("'") | ~t.rlike(MISPLACED_APOSTROPHE), F.regexp_extract_all(t, F.lit(FAST_TOKEN_PATTERN), 0))
        .otherwise(tokenize_words(split_words(t)))
    )


def masked_marks(tokens: str | Column) -> Column:
    """The token array with every sentence mark replaced by NULL."""
    return F.transform(_col(tokens), lambda t: F.when(t.isin(MARKS), F.lit(None)).otherwise(t))


def parsed_text(tokens: str | Column) -> Column:
    """All tokens, marks included, joined by single spaces."""
    return F.array_join(_col(tokens), " ")


def unigrams(masked: str | Column) -> Column:
    """Word tokens in order: the masked array without its NULLs."""
    return F.array_compact(_col(masked))


def raw_bigrams(masked: str | Column) -> Column:
    """Position-aligned bigrams: NULL where a pair touches a mark or the end."""
    m = _col(masked)
    return F.zip_with(m, F.slice(m, 2, F.size(m)), lambda a, b: F.concat(a, F.lit("_"), b))


def raw_trigrams(masked: str | Column, bigrams_aligned: str | Column) -> Column:
    """Position-aligned trigrams built on the aligned bigrams."""
    m = _col(masked)
    return F.zip_with(
        _col(bigrams_aligned), F.slice(m, 3, F.size(m)), lambda ab, c: F.concat(ab, F.lit("_"), c)
    )


def with_clean_text(df: DataFrame, body: str = "body", out: str = "clean") -> DataFrame:
    """Append the cleaned text (steps 1 to 4)."""
    return df.withColumn(out, clean_text(body))


def with_tokens(df: DataFrame, body: str = "body", out: str = "tokens") -> DataFrame:
    """Append the token array of a raw body column."""
    tmp = "__clean"
    return with_clean_text(df, body, tmp).withColumn(out, tokenize_text(tmp)).drop(tmp)


def with_ngrams(
    df: DataFrame,
    tokens: str = "tokens",
    unigrams_out: str = "unigrams",
    bigrams_out: str = "bigrams",
    trigrams_out: str = "trigrams",
) -> DataFrame:
    """Append unigrams, bigrams and trigrams of a token column."""
    m, b2 = "__masked", "__bigrams_aligned"
    out = df.withColumn(m, masked_marks(tokens))
    out = out.withColumn(b2, raw_bigrams(m))
    out = out.select(
        "*",
        unigrams(m).alias(unigrams_out),
        F.array_compact(b2).alias(bigrams_out),
        F.array_compact(raw_trigrams(m, b2)).alias(trigrams_out),
    )
    return out.drop(m, b2)


def with_term_bag(
    df: DataFrame, body: str = "body", out: str = "terms", keep_parts: bool = False
) -> DataFrame:
    """Append the term bag of a raw body column: tokens, then unigrams,
    bigrams and trigrams, repeats kept.  With keep_parts the four parts stay
    as columns tokens, unigrams, bigrams and trigrams."""
    parts = ["__tokens", "__unigrams", "__bigrams", "__trigrams"]
    staged = with_ngrams(with_tokens(df, body, parts[0]), parts[0], *parts[1:])
    staged = staged.withColumn(out, F.concat(*[F.col(p) for p in parts]))
    if keep_parts:
        return staged.withColumnsRenamed({p: p[2:] for p in parts})
    return staged.drop(*parts)
