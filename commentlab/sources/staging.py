"""Parquet sinks and staged tables.

A staged table is a Parquet folder written by one Spark job.  The job's
commit writes a _SUCCESS marker last, so a folder with the marker is
complete and one without it is the remains of a stopped run.  Staging
reads a complete folder as it is, and rebuilds anything else.

Beside the data lies a list of the input files with their sizes and times.
A copy is only reused while that list still describes the files: times alone
don't tell, as moved and copied files often keep an old one.
"""

from __future__ import annotations

import json
import re
import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from commentlab.session import completed_at, file_state, path_exists, qualified, read_small_file, write_small_file


class PathExistsError(RuntimeError):
    pass


_LOCKS: dict[str, threading.Lock] = {}
_LOCKS_GUARD = threading.Lock()


def lock_for(path: str) -> threading.Lock:
    """One lock per staged path, so jobs running in threads of one session
    never build the same stage twice at once."""
    with _LOCKS_GUARD:
        return _LOCKS.setdefault(path, threading.Lock())


def write_parquet(df: DataFrame, path: str, overwrite: bool = False, partition_by: list[str] | None = None) -> None:
    """Write unpartitioned (or partitioned) Parquet.  An existing path is
    refused unless overwrite is asked for; an overwrite replaces it whole."""
    spark = df.sparkSession
    if not overwrite and path_exists(spark, path):
        raise PathExistsError(f"{path} exists; pass overwrite=True to replace it")
    writer = df.write.mode("overwrite" if overwrite else "errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def sink_parquet(df: DataFrame, path: str, overwrite: bool = False) -> DataFrame:
    """Write df to path and return a fresh read of what was written."""
    write_parquet(df, path, overwrite=overwrite)
    return df.sparkSession.read.parquet(path)


def is_current(spark: SparkSession, path: str, upstream: list[str] | None = None) -> bool:
    """Complete, and completed no earlier than every upstream staged table."""
    done = completed_at(spark, path)
    if done is None:
        return False
    for source in upstream or []:
        before = completed_at(spark, source)
        if before is not None and before > done:
            return False
    return True


INPUT_LIST = "_input_files"


def _listed(spark: SparkSession, inputs: list[str]) -> str | None:
    """The input files with sizes and times, None if there are none any more."""
    files = [file for source in inputs for file in file_state(spark, source)]
    return json.dumps(files, indent=0) if files else None


#: Stands in place of the list while rows are added: a copy left with it is not complete.
ADDING = "[]"


def _added(spark: SparkSession, inputs: list[str], before: str | None, now: str | None) -> list[str]:
    """The files added to the input folders since, if all others are unchanged.
    None where Spark would read a file by its name otherwise than in its folder."""
    old, new = ({path: state for path, *state in json.loads(text or "[]")} for text in (before, now))
    added, folders = sorted(new.keys() - old.keys()), {qualified(spark, source) for source in inputs}
    plain = all(path.rpartition("/")[0] in folders and not re.search(r"[][{}*?\\]|/[._][^/]*$", path) for path in added)
    return added if old and plain and all(new.get(path) == state for path, state in old.items()) else []


def stage(
    spark: SparkSession,
    path: str,
    build: Callable[[], DataFrame],
    refresh: bool = False,
    partition_by: list[str] | None = None,
    upstream: list[str] | None = None,
    inputs: list[str] | None = None,
    read_added: Callable[[list[str]], DataFrame] | None = None,
) -> DataFrame:
    """Return the staged table at path, building and writing it first unless
    a complete copy is already there.  A partial folder is overwritten, and so
    is a copy older than one of its `upstream` staged tables, or one made from
    other files than its `inputs` hold now: files added, removed, or replaced
    by files of another size or time.  Once all inputs are gone, the copy stays.

    `build` is only called on a miss, so a hit never touches the raw input.
    The result is always a read of the staged files, which cuts the lineage
    back to the raw input.
    """
    with lock_for(path):
        listed = _listed(spark, inputs or [])  # before the build, so that a file changed during it counts as changed
        before = read_small_file(spark, f"{path}/{INPUT_LIST}")
        same = before != ADDING if listed is None else listed == before
        reusable = not refresh and is_current(spark, path, upstream)
        added = _added(spark, inputs, before, listed) if read_added and reusable and not same else []
        if added:
            write_small_file(spark, f"{path}/{INPUT_LIST}", ADDING)
            read_added(added).write.mode("append").parquet(path)
            write_small_file(spark, f"{path}/{INPUT_LIST}", listed)
        elif not reusable or not same:
            write_parquet(build(), path, overwrite=True, partition_by=partition_by)
            if listed:
                write_small_file(spark, f"{path}/{INPUT_LIST}", listed)
    return spark.read.parquet(path)
