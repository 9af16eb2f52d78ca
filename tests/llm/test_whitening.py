"""Whitening against a direct eigendecomposition of the covariance."""

from __future__ import annotations

import numpy as np
import pytest

from sluice.llm.whitening import complete_vectors, fit, identity_error, rank_one, whiten


def test_rank_one_updates_keep_the_spectrum():
    draw = np.random.default_rng(1)
    for size in (1, 2, 7, 20):
        values, basis, matrix = np.zeros(size), np.eye(size), np.zeros((size, size))
        for turn in range(60):
            # Unit vectors, repeats and tiny or huge steps make eigenvalues that are equal or don't move.
            vector = [draw.normal(size=size), np.eye(size)[turn % size], np.ones(size), np.zeros(size)][turn % 4] * 10.0 ** draw.integers(-6, 4)
            values, basis = rank_one(values, basis, vector)
            matrix += np.outer(vector, vector)
            scale = np.abs(matrix).max()
            assert np.abs(basis * values @ basis.T - matrix).max() < 1e-12 * scale
            assert np.abs(basis.T @ basis - np.eye(size)).max() < 1e-12


@pytest.fixture(scope="module")
def rows():
    draw = np.random.default_rng(2)
    vectors = draw.normal(size=(9000, 6)) * [9, 7, 5, 3, 2, 1] @ draw.normal(size=(6, 6)) + 1e5
    return [(i % 8000, v.tolist(), "clash") for i, v in enumerate(vectors)]


def test_whitened_vectors(spark, rows):
    odd = [(-1, None, ""), (-2, [], ""), (-3, [1.0, None, 1.0, 1.0, 1.0, 1.0], ""), (-4, [float("nan")] * 6, ""), (-5, [float("inf")] * 6, "")]
    table = spark.createDataFrame(rows + odd, "vec_id long, vector array<double>, mean string").repartition(40)
    assert complete_vectors(table).count() == len(rows)
    model = fit(table)
    x = np.array([r[1] for r in rows])
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    assert model.n == len(rows) and np.allclose(model.mean, x.mean(0), rtol=1e-14)
    assert np.allclose(model.variances, values[::-1], rtol=1e-9)
    assert np.allclose(np.abs(np.sum(model.directions * vectors.T[::-1], 1)), 1, atol=1e-12)
    found = whiten(table, model, 4)
    assert found.columns == ["vec_id", "vector", "mean", "whitened"] and found.count() == len(rows) + len(odd)
    assert found.where("vec_id < 0 AND whitened IS NOT NULL").isEmpty() and identity_error(found) < 1e-9


def test_tables_without_variance(spark, rows):
    table = spark.createDataFrame(rows[:1] * 3, "vec_id long, vector array<double>, other string")
    assert fit(table.where("false")) is None
    same = fit(table)
    assert same.n == 3 and not same.variances.any()
    assert [r.whitened for r in whiten(table, same).collect()] == [[], [], []] and identity_error(whiten(table, same)) == 0
