"""Whitening against dense NumPy, and eigenvectors of matrices whose eigenvalues lie close together."""

from __future__ import annotations

import numpy as np
import pytest

from edupanel.llm import whitening


def matrix_with(values, seed=1):
    pick = np.random.default_rng(seed)
    turned = np.linalg.qr(pick.normal(size=(len(values), len(values))))[0]
    return turned @ np.diag(values) @ turned.T, turned


@pytest.mark.parametrize("values", [
    np.arange(40, 0, -1.0), [5, 1 + 1e-9, 1, 1 - 1e-9, 1e-3], [3, 3, 3, 1, 1, 0], np.ones(6), np.zeros(4), [7.0], 10.0 ** -np.arange(12),
    [2 + 1e-6, 2 + 1e-12, 2, 1, 1 - 1e-7]])
def test_eigenvectors_are_right_to_double_precision(values):
    matrix, _ = matrix_with(np.array(values, float))
    found, vectors = whitening.eigenvectors((matrix + matrix.T) / 2)
    top = max(np.max(values), 1e-300)
    assert np.abs(found - np.sort(values)[::-1]).max() < 1e-14 * max(top, 1)
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-15
    assert np.abs(matrix @ vectors - vectors * found).max() < 2e-15 * max(top, 1) * 2


def test_close_eigenvalues_keep_their_own_vectors():
    """A diagonal matrix with tiny couplings: its vectors are known to first order."""
    matrix = np.diag([1 + 2e-7, 1 + 1e-7, 1.0, 0.5])
    matrix[0, 1] = matrix[1, 0] = 1e-12
    _, vectors = whitening.eigenvectors(matrix)
    assert abs(vectors[1, 0] - 1e-12 / 1e-7) < 1e-8
    assert np.abs(np.abs(vectors) - np.eye(4)).max() < 1.1e-5


@pytest.fixture(scope="module")
def table(spark):
    """Vectors around a distant mean, with null, broken, short and repeated ones, and columns with clashing names."""
    data = np.random.default_rng(3).normal(size=(300, 6)) @ np.diag([9, 5, 2, 1, 0.5, 0]) + 1e6
    rows = [(i, [float(x) for x in v], "own", 1) for i, v in enumerate(data)] + [(0, [float(x) for x in data[0]], None, None)]
    odd = [(400, None, "", 2), (401, [1.0, None, 3.0, 1.0, 1.0, 1.0], "", 2), (402, [float("nan")] * 6, "", 2), (403, [float("inf")] * 6, "", 2), (404, [1.0], "", 2), (405, [], "", 2)]
    return spark.createDataFrame(rows + odd, "vec_id long, v array<double>, whitened string, row int").repartition(4), np.vstack([data, data[:1]])


def test_whitened_vectors_equal_dense_ones(table):
    rows, data = table
    rows = whitening.usable_vectors(rows, "v")
    fitted = whitening.fit_whitening(rows, "v", 4)
    assert fitted.n == 301 and len(fitted.variances) == 4
    found = {r.vec_id: r.whitened for r in whitening.whiten(rows, "v", fitted).collect()}
    centred = data - data.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(data))
    expected = centred @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    for i in range(300):
        assert np.allclose(np.abs(found[i]), np.abs(expected[i]), atol=1e-6)
    covariance = whitening.moments(whitening.whiten(rows, "v", fitted), "whitened").covariance
    assert np.abs(covariance - np.eye(4)).max() < 1e-9
    assert len(whitening.fit_whitening(rows, "v").variances) == 5


def test_whitening_of_too_few_vectors(table):
    rows, _ = table
    for few in (rows.limit(0), rows.where("vec_id = 7"), rows.where("vec_id = 0")):
        few = whitening.usable_vectors(few, "v")
        fitted = whitening.fit_whitening(few, "v")
        assert len(fitted.variances) == 0
        assert all(r.whitened == [] for r in whitening.whiten(few, "v", fitted).collect())


def test_query_over_a_stored_table(spark, tmp_path):
    pick = np.random.default_rng(5)
    data = pick.normal(size=(200, 40)).astype(np.float32)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(data)] + [(900, None)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = whitening.whitened_embeddings(spark, str(tmp_path)).toPandas()
    x = np.floor(64 * data.astype(np.float64)).astype(np.int64) + 1_000_000
    deviation = ((200 * x - x.sum(axis=0)) ** 2).sum(axis=1)
    assert len(found) == 200 * 32 and set(found.n) == {200} and found.identity_error.max() < 1e-9
    assert (found.deviation == deviation[found.vec_id]).all()
    values = np.linalg.eigvalsh(np.cov(x.T, bias=True))[::-1]
    assert np.allclose(found.explained, (values / values.sum())[found.component - 1])
