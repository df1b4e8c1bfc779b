"""Comparing a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = ("forum_comments", "stance_labels", "forum_submissions")


def normal(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dict):
        return tuple(normal(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(normal(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(normal(x) for x in v)
    return v


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def assert_same(spark_df, folder: str, sql: str):
    columns, rows = duck_rows(folder, sql)
    assert spark_df.columns == list(columns), (spark_df.columns, columns)
    got = Counter(normal(tuple(r)) for r in spark_df.collect())
    want = Counter(normal(tuple(r)) for r in rows)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:2]}; "
        f"{sum(extra.values())} unexpected, e.g. {list(extra)[:2]}"
    )
