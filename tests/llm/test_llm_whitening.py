"""Whitening and its eigenpair solver, against a dense decomposition of small made-up data."""

from __future__ import annotations

import numpy as np
import pytest

from sluice.llm.eigen import leading_eigenpairs
from sluice.llm.whitening import fit_whitening, whiten

SCHEMA = "vec_id bigint, embedding array<double>, whitened string"


def vectors(spark, rows):
    return spark.createDataFrame([(i, None if r is None else [None if x is None else float(x) for x in r], "x")
                                  for i, r in enumerate(rows)], SCHEMA)


@pytest.mark.parametrize("spectrum, count", [
    (np.linspace(3, 0.1, 60), 32), (1 / np.arange(1, 301), 12), (np.repeat([2.0, 1.0], 20), 8),
    (np.r_[np.ones(5), np.zeros(35)], 20), (np.zeros(4), 2), (np.array([2.0]), 5)])
def test_leading_eigenpairs(spectrum, count):
    rng = np.random.default_rng(2)
    turn = np.linalg.qr(rng.standard_normal((len(spectrum), len(spectrum))))[0]
    matrix = turn * spectrum @ turn.T
    values, found = leading_eigenpairs(lambda v: matrix @ v, len(spectrum), count)
    assert np.allclose(values, spectrum[:count], atol=1e-13)
    assert np.allclose(found.T @ found, np.eye(len(values)), atol=1e-13)
    assert np.abs(matrix @ found - found * values).max() < 1e-12


def test_equals_a_dense_decomposition_far_from_zero(spark):
    rng = np.random.default_rng(4)
    rows = np.floor(rng.standard_normal((500, 12)) * np.linspace(60, 5, 12)) + 1_000_000
    odd = [None, [], [float("nan")] * 12, [float("inf"), *[1.0] * 11], [None, *[1.0] * 11]]
    table = vectors(spark, [*rows, *odd, rows[0], rows[0]])
    model = fit_whitening(table, components=5)
    rows = np.vstack([rows, rows[:1], rows[:1]])
    centred = (rows - 1_000_000) - (rows - 1_000_000).mean(axis=0)
    values, turn = np.linalg.eigh(centred.T @ centred / len(rows))
    expected = centred @ turn[:, :-6:-1] / np.sqrt(values[:-6:-1])
    found = whiten(table, model).orderBy("vec_id").collect()
    white = np.array([r.whitened for r in found])
    assert [r.vec_id for r in found] == [*range(500), 505, 506]
    assert np.allclose(white * np.sign((white * expected).sum(axis=0)), expected, atol=1e-11)
    assert np.allclose(model.variances, values[:-6:-1], rtol=1e-12) and np.isclose(model.total_variance, values.sum())
    assert np.abs(white.T @ white / len(white) - np.eye(5)).max() <= max(2 * model.identity_error, 1e-12)


def test_dimensions_without_variance_give_no_component(spark):
    rng = np.random.default_rng(4)
    flat = rng.standard_normal((50, 2)) @ rng.standard_normal((2, 6)) + 7
    assert len(fit_whitening(vectors(spark, flat)).variances) == 2
    same = vectors(spark, [[1.5, 2.5]] * 3)
    assert [r.whitened for r in whiten(same, fit_whitening(same)).collect()] == [[]] * 3


def test_no_usable_vector(spark):
    table = vectors(spark, [None, []])
    assert fit_whitening(table) is None and whiten(table, None).count() == 0
