"""Train/test halves and cross-validation folds from salted hashes.

A row's half and fold come from a hash of its comment id and a salt, so
they are reproducible, independent of partitioning and of row order, and
survive recomputation after a lost executor (a seeded random split does
not).  All copies of one comment land on the same side, so no comment is
trained on and tested on at once.

The hash is the first 32 bits of md5(salt || ':' || id), which any SQL
engine can recompute to reproduce a split.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPLIT_SALT = "split"
FOLD_SALT = "fold"
NUM_FOLDS = 5


def salted_hash(key: str, salt: str) -> Column:
    """First eight hex digits of md5(salt:key) as a non-negative integer."""
    digest = F.md5(F.concat(F.lit(salt + ":"), F.col(key)))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def hash_bucket(key: str, salt: str, buckets: int) -> Column:
    return F.pmod(salted_hash(key, salt), F.lit(buckets)).cast("int")


def half(key: str = "input_id", salt: str = SPLIT_SALT) -> Column:
    """'train' or 'test', each with probability one half."""
    return F.when(hash_bucket(key, salt, 2) == 0, F.lit("train")).otherwise(F.lit("test"))


def fold(key: str = "input_id", salt: str = FOLD_SALT, folds: int = NUM_FOLDS) -> Column:
    """Fold number 0 .. folds-1, each with probability 1/folds."""
    return hash_bucket(key, salt, folds)
