"""Whitening against NumPy's own eigenvectors, with vectors that cannot be used."""

from __future__ import annotations

import numpy as np
import pytest

from sparkfolio.llm import whitening

SCHEMA = "vec_id bigint, embedding array<float>, n string"


@pytest.mark.parametrize("matrix", [
    np.eye(5), np.ones((6, 6)), np.array([[4.0]]), np.diag([3.0, 3, 3, 1, 1]), np.kron(np.eye(4), np.array([[2.0, 1], [1, 2]])),
    np.cov(np.random.default_rng(0).normal(size=(40, 90)))])
def test_components_of_a_matrix(matrix):
    values, vectors = whitening.leading_components(matrix, 32)
    np.testing.assert_allclose(values, np.linalg.eigvalsh(matrix)[::-1][:32], atol=1e-13)
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)
    np.testing.assert_allclose(matrix @ vectors, vectors * values, atol=1e-13)


def test_whitened_rows_match_numpy(spark):
    r = np.random.default_rng(1)
    good = (r.normal(size=(200, 6)) * [5, 4, 3, 2, 1, 0.5]).astype(np.float32).tolist()
    rows = [(k, v, "x") for k, v in enumerate(good)] + [(7, good[7], "x"), (None, good[3], None)]
    odd = [(900, None, "x"), (901, [], "x"), (902, [1.0, None, 0.0, 0.0, 0.0, 0.0], "x"), (903, [float("nan")] * 6, "x"),
           (904, [float("inf")] * 6, "x"), (905, [1.0, 2.0], "x")]
    out = whitening.whiten_vectors(spark.createDataFrame(rows + odd, SCHEMA)).toPandas()
    whole = np.floor(64 * np.array([v for _, v, _ in rows], dtype=np.float64)).astype(np.int64) + 1_000_000
    values, axes = np.linalg.eigh(np.cov(whole.T, bias=True))
    want = np.abs((whole - whole.mean(axis=0)) @ axes[:, ::-1] / np.sqrt(values[::-1]))
    assert len(out) == 202 * 6 and set(out["n"]) == {202} and out["vec_id"].isna().sum() == 6
    got = out[out["vec_id"] < 7].sort_values(["vec_id", "component"])
    np.testing.assert_allclose(np.abs(got["whitened"]).to_numpy().reshape(7, 6), want[:7], atol=1e-9)
    np.testing.assert_allclose(got["explained"][:6], values[::-1] / values.sum(), rtol=1e-9)
    exact = ((202 * whole.astype(object) - whole.sum(axis=0)) ** 2).sum(axis=1)
    assert got["deviation"][::6].tolist() == exact[:7].tolist()
    assert out["identity_error"].nunique() == 1 and out["identity_error"].max() < 1e-9


def test_nothing_to_whiten(spark):
    assert whitening.whiten_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    assert whitening.whiten_vectors(spark.createDataFrame([(1, None, "x")], SCHEMA)).count() == 0
    assert whitening.whiten_vectors(spark.createDataFrame([(k, [1.0, 2.0], "x") for k in range(3)], SCHEMA)).count() == 0


def test_too_large_a_deviation_is_null(spark):
    rows = [(1, [0.0], "x"), (2, [9e8], "x")]
    out = whitening.whiten_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [r["deviation"] for r in out] == [None, None] and abs(out[0]["whitened"]) == pytest.approx(1)
