"""Whitened vectors against numpy on all rows at once."""

import numpy as np
import pytest

from commentlab.llm import whitening


def spectrum(values, seed=0):
    q = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values), len(values))))[0]
    return (q * values) @ q.T, q


@pytest.mark.parametrize("values", [
    np.linspace(9, 1, 40),
    np.r_[5, 5 - 1e-9, 5 - 2e-9, np.linspace(3, 1, 20), 1 - 1e-7],
    1 + 1e-7 * np.linspace(1, 0, 12),
    np.r_[1e6, 2, 2 - 1e-5, 1],
])
def test_eigenvectors_of_close_values(values):
    a, q = spectrum(values)
    found = whitening.eigenvectors((a + a.T) / 2)
    assert np.abs(found.T @ found - np.eye(len(a))).max() < 1e-14
    rounding = 1e-15 * len(a) * np.abs(a).max()
    gaps = np.array([np.abs(np.delete(values, k) - v).min() for k, v in enumerate(values)])
    assert (1 - np.abs(np.einsum("ij,ij->j", found, q)) <= 4 * (rounding / gaps) ** 2 + 1e-13).all()


def test_equal_values_and_small_matrices():
    for a in (np.eye(5), np.zeros((3, 3)), np.array([[2.0]]), np.diag([1.0, 1, 3])):
        found = whitening.eigenvectors(a)
        assert np.allclose(found.T @ found, np.eye(len(a)))
        assert np.allclose(a @ found, found * np.sort(np.diag(a))[::-1])


def test_whitened_vectors(spark):
    rng = np.random.default_rng(4)
    mixed = rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) * 50 + 1e6
    rows = [(k, np.floor(v).tolist()) for k, v in enumerate(mixed)]
    vectors = spark.createDataFrame(rows + [(1000 + k, rows[0][1]) for k in range(500)] + [(None, None)], "id long, vector array<double>")
    fitted = whitening.fit_whitener(vectors.where("vector is not null"))
    x = np.floor(mixed)
    assert fitted.n == 300 and [int(s) for s in fitted.sums] == x.sum(axis=0).astype(int).tolist()
    values, turn = np.linalg.eigh(np.cov(x.T, bias=True))
    found = whitening.whiten(vectors.withColumnRenamed("id", "whitened_id"), fitted, 4)
    got = {r.whitened_id: r.whitened for r in found.collect()}
    wanted = ((x - x.mean(axis=0)) @ turn / np.sqrt(values))[:, ::-1][:, :4]
    assert len(got) == 801 and got[None] is None and got[1007] == got[0]
    assert np.allclose(np.abs([got[k] for k in range(300)]), np.abs(wanted), atol=1e-9)
    assert fitted.identity_error < 1e-9 and fitted.explained.sum() == pytest.approx(1)


def test_report_of_odd_rows(spark, scratch):
    nan, inf = float("nan"), float("inf")
    vectors = [[0.5, 1.0, -2.0], [0.25, 1.0, 3.0], [0.5, 1.0, -2.0], [1.5, 1.0], [], None, [None, 1.0, 1.0], [nan, 1.0, 1.0], [1.0, -inf, 1.0]]
    spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>").write.parquet(f"{scratch}/embeddings.parquet")
    rows = whitening.whitening_report(spark, scratch).collect()
    assert {r.vec_id for r in rows} == {0, 1, 2, 3, 4} and {r.n for r in rows} == {4}
    x = np.array([[1000032, 1000064, 999872], [1000016, 1000064, 1000192], [1000096, 1000064, 0], [0, 0, 0]], object)
    assert {r.vec_id: r.deviation for r in rows if r.vec_id != 2} == {k: sum((4 * x[at] - x.sum(axis=0)) ** 2) for k, at in ((0, 0), (1, 1), (3, 2), (4, 3))}
    assert all(r.identity_error < 1e-4 for r in rows)


def test_no_vectors(spark, scratch):
    spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>").write.parquet(f"{scratch}/embeddings.parquet")
    assert whitening.whitening_report(spark, scratch).count() == 0
    same = spark.createDataFrame([([1.0, 2.0],)] * 3, "vector array<double>")
    fitted = whitening.fit_whitener(same)
    assert fitted.n == 1 and [r.whitened for r in whitening.whiten(same, fitted).collect()] == [[]] * 3
