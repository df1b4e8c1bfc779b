"""Building blocks of the DuckDB statements that state, independently of
Spark, what the deterministic jobs return.  The statements read views named
after the tables (forum_comments, stance_labels, forum_submissions).

The cleaning steps are written again in DuckDB's dialect (RE2 patterns,
list lambdas).  DuckDB's lower() lacks two context rules of the full Unicode
mapping (final sigma, dotted capital I), so the lowering spells them out.
"""

from __future__ import annotations

WS_RUN = (
    "[\\t-\\r\\x1c-\\x20\\x85\\xa0\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]+"
)
WS_ONE = WS_RUN[:-1]
LINK = "^([^\\[]*\\[.*\\])\\(.*\\)"
URL = "(?:https?://)?www.[^ ]+|https?://[^ ]+"
CORE = "(?s)[\\p{L}\\p{N}](?:.*[\\p{L}\\p{N}])?"
LEAD = "^[^\\p{L}\\p{N}]*"
MARK = "[!.,?;:]"
MARK_LIST = "('!', '.', ',', '?', ';', ':')"
INTEGER_LABEL = "^" + WS_ONE + "*([+-]?[0-9]+)" + WS_ONE + "*$"
DOTTED_I = "i̇"


def q(s: str) -> str:
    """A SQL string literal."""
    return "'" + s.replace("'", "''") + "'"


def lowered(col: str) -> str:
    final_sigma = f"regexp_replace({col}, '(\\p{{L}})Σ(\\P{{L}}|$)', '\\1ς\\2', 'g')"
    return f"lower(replace({final_sigma}, 'İ', {q(DOTTED_I)}))"


def _word_tokens(w: str) -> str:
    core = f"regexp_extract({w}, {q(CORE)}, 0)"
    lead = f"(CASE WHEN {core} = '' THEN '' ELSE regexp_extract({w}, {q(LEAD)}, 0) END)"
    trail = f"substr({w}, length({lead}) + length({core}) + 1)"
    glued = f"(regexp_replace({lead}, '[^'']', '', 'g') || {core} || regexp_replace({trail}, '[^'']', '', 'g'))"
    return (
        f"list_concat(list_concat(regexp_extract_all({lead}, {q(MARK)}), "
        f"CASE WHEN {glued} = '' THEN []::VARCHAR[] ELSE [{glued}] END), regexp_extract_all({trail}, {q(MARK)}))"
    )


def text_chain(source: str = "forum_comments", body: str = "body") -> str:
    """CTEs t1..t9 over `source`, adding lowered, squeezed, delinked,
    stripped, words, tokens, unigrams, bigrams, trigrams and terms."""
    return f"""
t1 AS (SELECT *, {lowered(body)} AS lowered FROM {source}),
t2 AS (SELECT *, regexp_replace(lowered, {q(WS_RUN)}, ' ', 'g') AS squeezed FROM t1),
t3 AS (SELECT *, regexp_replace(squeezed, {q(LINK)}, '\\1') AS delinked FROM t2),
t4 AS (SELECT *, regexp_replace(delinked, {q(URL)}, '', 'g') AS stripped FROM t3),
t5 AS (SELECT *, list_filter(string_split(stripped, ' '), lambda w: w <> '') AS words FROM t4),
t6 AS (SELECT *, CASE WHEN words IS NULL THEN NULL
                 ELSE flatten(list_transform(words, lambda w: {_word_tokens('w')})) END AS tokens FROM t5),
t7 AS (SELECT *, list_transform(tokens, lambda t: CASE WHEN t IN {MARK_LIST} THEN NULL ELSE t END) AS masked FROM t6),
t8 AS (SELECT *,
         list_filter(masked, lambda t: t IS NOT NULL) AS unigrams,
         list_filter(list_transform(generate_series(1, len(masked) - 1),
                     lambda i: masked[i] || '_' || masked[i + 1]), lambda x: x IS NOT NULL) AS bigrams,
         list_filter(list_transform(generate_series(1, len(masked) - 2),
                     lambda i: masked[i] || '_' || masked[i + 1] || '_' || masked[i + 2]), lambda x: x IS NOT NULL) AS trigrams
       FROM t7),
t9 AS (SELECT *, CASE WHEN tokens IS NULL THEN NULL
                 ELSE list_concat(list_concat(list_concat(tokens, unigrams), bigrams), trigrams) END AS terms FROM t8)
"""


def per_line(select: str) -> str:
    """A statement over the cleaned comment lines (CTE t9)."""
    return f"WITH {text_chain()} {select}"


def vocabulary_from(lines_sql: str, terms: str = "terms", min_df: int = 10, cap: int = 1 << 18) -> str:
    """Ranked vocabulary of the term bags in the relation `lines_sql`."""
    return f"""
lines AS (SELECT row_number() OVER () AS line, {terms} AS bag FROM ({lines_sql})),
occ AS (SELECT line, term, count(*) AS n FROM (SELECT line, unnest(bag) AS term FROM lines) GROUP BY line, term),
stats AS (SELECT term, count(*) AS doc_count, sum(n) AS total_count FROM occ GROUP BY term HAVING count(*) >= {min_df}),
ranked AS (SELECT term, row_number() OVER (ORDER BY total_count DESC, term ASC) - 1 AS rank, total_count, doc_count FROM stats),
vocab AS (SELECT term, CAST(rank AS INTEGER) AS term_index, CAST(total_count AS BIGINT) AS total_count,
                 CAST(doc_count AS BIGINT) AS doc_count FROM ranked WHERE rank < {cap})
"""


def corpus_sql() -> str:
    """CTE corpus: labels joined to comments with the term bag."""
    return f"""
{text_chain()},
corpus AS (SELECT l.input_id, l.label_one, l.label_two, l.label_main,
                  c.id, c.body, c.author, c.author_flair_text, c.community, c.community_id, c.link_id, c.parent_id,
                  c.created_utc, c.retrieved_on, c.score, c.controversiality, c.gilded, c.gildings, c.edited,
                  c.distinguished, c.stickied, coalesce(c.terms, []::VARCHAR[]) AS sanitized_text
           FROM stance_labels l JOIN t9 c ON l.input_id = c.id)
"""


def valid_label(col: str) -> str:
    return f"coalesce(regexp_matches({col}, {q(INTEGER_LABEL)}), false)"


def stance(col: str) -> str:
    return f"(CASE WHEN {valid_label(col)} THEN TRY_CAST(regexp_extract({col}, {q(INTEGER_LABEL)}, 1) AS BIGINT) END)"


def target(col: str, value: int) -> str:
    return f"(CASE WHEN {valid_label(col)} THEN coalesce(CAST({stance(col)} = {value} AS INTEGER), 0) END)"


def bucket(col: str, salt: str, n: int) -> str:
    """The salted md5 bucket used for splits and folds."""
    return f"CAST(('0x' || substr(md5({q(salt + ':')} || {col}), 1, 8))::BIGINT % {n} AS INTEGER)"


def feature_rows(rows_sql: str, keep: str) -> str:
    """CTE featured: rows of `rows_sql` (with a `bag` column and the
    columns in `keep`) with their ascending distinct vocabulary indices."""
    return f"""
frows AS (SELECT row_number() OVER () AS fline, * FROM ({rows_sql})),
fterms AS (SELECT fline, unnest(bag) AS term FROM frows),
fidx AS (SELECT fline, list_sort(list_distinct(list(v.term_index))) AS idx
         FROM fterms JOIN vocab v USING (term) GROUP BY fline),
featured AS (SELECT {keep}, coalesce(fidx.idx, []::INTEGER[]) AS feature_indices
             FROM frows LEFT JOIN fidx USING (fline))
"""
