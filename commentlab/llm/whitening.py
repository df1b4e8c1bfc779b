"""Whiten embeddings: turn and scale them so that their components are
uncorrelated and have variance 1.

The covariance is summed over all distinct vectors in Spark.  Its eigenvectors
are first found in single precision and then refined by the matrix products of
Ogita and Aishima in double precision.  These can't separate eigenvalues that
almost coincide; such clusters are solved again on their own, where the small
differences between them are large.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REFINEMENTS = 12
#: Eigenvalues below this part of the largest are rounding noise: all vectors agree in that direction.
LEAST_PART = 1e-11


class Whitener(NamedTuple):
    n: int  # distinct vectors
    sums: list[Decimal]  # of their components
    centre: np.ndarray  # the mean is centre + rest
    rest: np.ndarray
    components: np.ndarray  # one unit vector per column
    variances: np.ndarray  # along them, falling
    explained: np.ndarray  # their parts of the whole variance
    identity_error: float  # largest entry of the whitened vectors' covariance less the identity


def refined(a: np.ndarray, x: np.ndarray, equal: float = 0.0) -> tuple[np.ndarray, np.ndarray, float]:
    """One step towards the eigenvectors of a from x, its columns; returns them
    with the eigenvalues and the distance up to which these count as equal, at
    least the one given.  Vectors of equal ones are only made orthogonal."""
    r = np.eye(len(a)) - x.T @ x
    s = x.T @ a @ x
    values = np.diag(s) / (1 - np.diag(r))
    equal = max(equal, 2 * (np.linalg.norm(s - np.diag(values), 2) + np.linalg.norm(a, 2) * np.linalg.norm(r, 2)))
    gaps = values - values[:, None]
    apart = np.abs(gaps) > equal
    change = np.where(apart, (s + values * r) / np.where(apart, gaps, 1), r / 2)
    return x + x @ change, values, equal


def eigenvectors(a: np.ndarray, noise: float | None = None) -> np.ndarray:
    """The unit eigenvectors of a symmetric matrix by falling eigenvalue.  Entries
    up to `noise` carry no information; by default, double precision's rounding."""
    size = len(a)
    noise = 4 * size * np.finfo(float).eps * np.abs(a).max(initial=0) if noise is None else noise
    a = a - np.eye(size) * np.trace(a) / max(size, 1)  # only differences between eigenvalues matter
    scale = np.abs(a).max(initial=0)
    if size < 2 or scale <= noise:
        return np.eye(size)
    a, x, last = a / scale, np.linalg.eigh((a / scale).astype(np.float32))[1].astype(float), np.inf
    for _ in range(REFINEMENTS):
        x, values, equal = refined(a, x)
        if equal >= last / 2:  # rounding, or a cluster, is all that is left
            break
        last = equal
    order = np.argsort(-values)
    x, values = x[:, order], values[order]
    gap = max(min(1e-4, 0.5 / size), min(4 * equal, 0.5 / size))
    for cluster in np.split(np.arange(size), np.flatnonzero(-np.diff(values) > gap) + 1):
        if len(cluster) > 1:
            basis = np.linalg.qr(x[:, cluster])[0]
            inner = basis.T @ a @ basis
            x[:, cluster] = basis @ eigenvectors((inner + inner.T) / 2, noise / scale)
    x = refined(a, x, gap)[0]  # the clusters are solved already
    return x / np.linalg.norm(x, axis=0)


def _matrix(lists: pa.Array, dimensions: int) -> np.ndarray:
    """One row per vector; a shorter one is filled up with zeros."""
    lengths = np.diff(np.asarray(lists.offsets))
    out = np.zeros((len(lists), dimensions))
    out[np.arange(dimensions) < lengths[:, None]] = np.asarray(lists.flatten())
    return out


def _summed(vectors: DataFrame, dimensions: int, values, kind: str = "double") -> list:
    """The sum over all tasks of what `values` makes of each block of vectors."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(values(_matrix(batch.column(0), dimensions)) for batch in batches)
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array([total], pa.list_(pa.float64()))], names=["sums"])

    parts = vectors.select("vector").mapInArrow(add, "sums array<double>").select(F.posexplode("sums").alias("at", "part"))
    return parts.groupBy("at").agg(F.sum(F.col("part").cast(kind)).alias("total")).orderBy("at").toArrow().column(1).to_pylist()


def fit_whitener(vectors: DataFrame) -> Whitener | None:
    """`vectors` has `vector`, an array of finite doubles; each distinct one counts
    once.  The driver holds a few square matrices of the vectors' size.  Sums of
    whole numbers are exact.  None if there is no vector."""
    fit = vectors.select("vector").distinct().checkpoint()
    n, dimensions = fit.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not dimensions:
        return None
    sums = _summed(fit, dimensions, lambda rows: rows.sum(axis=0), "decimal(38,9)")
    centre = np.array([round(s / n) for s in sums], float)
    rest = np.array([float((s - round(s / n) * n) / n) for s in sums])

    def covariance(turn: np.ndarray) -> np.ndarray:
        def products(rows: np.ndarray) -> np.ndarray:
            turned = (rows - centre - rest) @ turn
            return (turned.T @ turned).ravel()

        return np.array(_summed(fit, dimensions, products)).reshape(turn.shape[1], -1) / n

    whole = covariance(np.eye(dimensions))
    components = eigenvectors(whole)
    variances = np.einsum("ij,ij->j", components, whole @ components)
    used = variances > LEAST_PART * variances.max(initial=0)
    components, variances = components[:, used], variances[used]
    error = np.abs(covariance(components / np.sqrt(variances)) - np.eye(len(variances))).max() if len(variances) else 0.0
    return Whitener(n, sums, centre, rest, components, variances, variances / np.trace(whole), float(error))


def whiten(vectors: DataFrame, whitener: Whitener, components: int | None = None) -> DataFrame:
    """Every row of `vectors` with `whitened`: its first components, all by default,
    those with the largest variance first.  It is null for a null `vector`.
    Directions in which no vector differs have no component."""
    kept = slice(components)
    turn = (whitener.components / np.sqrt(whitener.variances))[:, kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(batch.schema.get_field_index("vector"))
            found = (_matrix(lists, len(turn)) - whitener.centre - whitener.rest) @ turn
            ends = pa.array(np.arange(len(lists) + 1, dtype=np.int32) * turn.shape[1])
            whitened = pa.ListArray.from_arrays(ends, pa.array(found.ravel()), mask=lists.is_null())
            yield pa.RecordBatch.from_arrays([*batch.columns, whitened], names=[*batch.schema.names, "whitened"])

    vectors = vectors.drop("whitened")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in vectors.schema)
    return vectors.mapInArrow(run, f"{fields}, whitened array<double>")


def finite(vector: str) -> Column:
    """Whether a vector is there and has only finite components."""
    return F.coalesce(F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))), F.lit(False))


def whitening_report(spark, root: str, components: int = 16) -> DataFrame:
    """The first whitened components of every embedding, in steps of 1/64, with its
    distance from the mean.  Entries beyond 1e13 count as 1e13; a distance that
    doesn't fit a long is null."""
    rows = spark.read.parquet(f"{root}/embeddings.parquet").where(finite("embedding"))
    stepped = lambda c: F.floor(64 * F.greatest(F.lit(-1e13), F.least(F.lit(1e13), c.cast("double")))) + 1_000_000
    rows = rows.select("vec_id", F.transform("embedding", stepped).alias("steps")).withColumn("vector", F.col("steps").cast("array<double>"))
    fitted = fit_whitener(rows)
    if fitted is None:
        return spark.createDataFrame([], "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double")
    n = F.lit(fitted.n).cast("long")
    away = F.zip_with("steps", F.array(*(F.lit(int(s)).cast("long") for s in fitted.sums)), lambda x, s: F.try_subtract(F.try_multiply(F.coalesce(x, F.lit(0)), n), s).cast("decimal(19,0)"))
    deviation = F.aggregate(away, F.lit(0).cast("decimal(38,0)"), lambda total, x: F.try_add(total, x * x).cast("decimal(38,0)"))
    found = whiten(rows.select("vec_id", "vector", deviation.try_cast("long").alias("deviation")), fitted, components)
    found = found.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    explained = F.array(*map(F.lit, fitted.explained[:components].tolist()))
    return found.select(
        "vec_id", (F.col("at") + 1).alias("component"), n.alias("n"), "deviation", "whitened",
        explained[F.col("at")].alias("explained"), F.lit(fitted.identity_error).alias("identity_error"),
    )
