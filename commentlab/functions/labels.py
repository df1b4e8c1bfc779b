"""Parsing of hand labels.

A stance is the text of an integer: an optional sign and ASCII digits,
with white space allowed around it.  Anything else is not a label and is
set aside instead of being trained on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.isspace() defines it (one character).
_WS = "[\\t-\\r\\x1c-\\x20\\x85\\xa0\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]"
INTEGER_LABEL = "^" + _WS + "*([+-]?[0-9]+)" + _WS + "*$"

POSITIVE = 1
NEGATIVE = -1


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_label(label: str | Column) -> Column:
    """True when the label is an integer; NULL labels are not valid."""
    c = _col(label)
    return F.coalesce(c.rlike(INTEGER_LABEL), F.lit(False))


def stance_value(label: str | Column) -> Column:
    """The label as BIGINT; NULL when invalid or beyond the 64-bit range."""
    c = _col(label)
    digits = F.regexp_extract(c, INTEGER_LABEL, 1)
    return F.when(is_valid_label(c), digits.try_cast("bigint"))


def target(label: str | Column, value: int) -> Column:
    """1 when the label is the integer `value`, 0 for any other integer
    (including ones beyond 64 bits), NULL when the label is not an integer."""
    c = _col(label)
    return F.when(is_valid_label(c), F.coalesce((stance_value(c) == value).cast("int"), F.lit(0)))


def positive_target(label: str | Column) -> Column:
    return target(label, POSITIVE)


def negative_target(label: str | Column) -> Column:
    return target(label, NEGATIVE)


def invalid_reason(label: str | Column) -> Column:
    """'null' for a NULL label, 'not_integer' for other invalid text, NULL
    for a valid label."""
    c = _col(label)
    return F.when(c.isNull(), F.lit("null")).when(~is_valid_label(c), F.lit("not_integer"))
