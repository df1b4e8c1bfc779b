"""Row filters on the raw comment body.

A sarcastic comment carries the two characters /s anywhere in its raw body;
a quoting comment starts with the escaped marker &gt.  Both tests are
literal and case-sensitive, and a NULL body is dropped.  They are plain
string predicates, so Catalyst pushes them into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SARCASM_MARKER = "/s"
QUOTE_MARKER = "&gt"


def not_sarcastic(body: str = "body", marker: str = SARCASM_MARKER) -> Column:
    b = F.col(body)
    return b.isNotNull() & ~b.contains(marker)


def not_quote(body: str = "body", marker: str = QUOTE_MARKER) -> Column:
    b = F.col(body)
    return b.isNotNull() & ~b.startswith(marker)


def drop_sarcasm(df: DataFrame, body: str = "body") -> DataFrame:
    return df.where(not_sarcastic(body))


def drop_quotes(df: DataFrame, body: str = "body") -> DataFrame:
    return df.where(not_quote(body))


def drop_sarcasm_and_quotes(df: DataFrame, body: str = "body") -> DataFrame:
    """The filter applied before scoring: keeps every column of the rest."""
    return df.where(not_sarcastic(body) & not_quote(body))
