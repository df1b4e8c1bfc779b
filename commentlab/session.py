"""Session-level helpers: where scratch output goes, file-system checks and
partition spreading."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.sparkContext.getConf().get(key, None)
    if value:
        return value
    try:
        return spark.conf.get(key)
    except Exception:
        return None


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """The shared folder for staged tables, models and stream checkpoints.

    It is the cluster's spark.checkpoint.dir.  Only a local session without
    that setting gets a fresh temporary folder, which is then also made the
    context's checkpoint directory.
    """
    root = _conf(spark, "spark.checkpoint.dir")
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current.rstrip("/")
    if not root:
        if not is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="commentlab-")
        spark.sparkContext.setCheckpointDir(root)
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the work root."""
    return "/".join([work_root(spark), "commentlab", *parts])


def fresh_path(spark: SparkSession, name: str) -> str:
    """A path under the work root that no earlier run has used."""
    return work_path(spark, "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def qualified(spark: SparkSession, path: str) -> str:
    """The path with its file system, as file_state gives it."""
    fs, hpath = _fs_and_path(spark, path)
    return str(fs.makeQualified(hpath).toString())


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to path finished: its _SUCCESS marker exists."""
    fs, hpath = _fs_and_path(spark, path)
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(hpath, "_SUCCESS")
    return bool(fs.exists(marker))


def completed_at(spark: SparkSession, path: str) -> int | None:
    """Modification time (ms) of path's _SUCCESS marker, None when absent."""
    fs, hpath = _fs_and_path(spark, path)
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(hpath, "_SUCCESS")
    if not fs.exists(marker):
        return None
    return int(fs.getFileStatus(marker).getModificationTime())


def file_state(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Name, size and modification time (ms) of every file at or under path."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    found, files = [], fs.listFiles(hpath, True)
    while files.hasNext():
        status = files.next()
        found.append((status.getPath().toString(), int(status.getLen()), int(status.getModificationTime())))
    return sorted(found)


def read_small_file(spark: SparkSession, path: str) -> str | None:
    """The text of a file written by write_small_file, None when absent."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_small_file(spark: SparkSession, path: str, text: str) -> None:
    fs, hpath = _fs_and_path(spark, path)
    stream = fs.create(hpath, True)
    stream.write(text.encode())
    stream.close()


def list_dir(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath))


def delete_path(spark: SparkSession, path: str) -> None:
    """Remove a path this library created in the same run."""
    fs, hpath = _fs_and_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def spread(df: DataFrame, min_partitions: int | None = None, basis: DataFrame | None = None) -> DataFrame:
    """Round-robin repartition when the input has fewer partitions than the
    cluster has cores, so that per-row text work runs on every core.  Large
    inputs already have enough splits and pass through without a shuffle.

    With `basis`, the decision is taken on that (scan) DataFrame instead,
    for a df whose partition count adaptive execution decides only later:
    asking an adaptive plan with a shuffle for its partitions runs it.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    probe = basis if basis is not None else df
    if probe.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
