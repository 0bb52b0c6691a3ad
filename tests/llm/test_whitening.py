"""Whitening against a dense eigensolver, on spectra that are easy to get wrong."""

import math

import numpy as np
import pytest

from paddock.llm import whitening

RNG = np.random.default_rng(2)
NOISE = RNG.standard_normal((300, 48))


@pytest.mark.parametrize("matrix", [
    np.cov(NOISE.T), np.cov((NOISE * np.logspace(0, -6, 48)).T), np.cov((NOISE * ([1000] + [1] * 47)).T),
    np.cov(NOISE[:8].T), np.eye(48) * 3, np.diag([5.0] * 8 + [5.000001] * 12 + [1.0] * 28), np.diag([7.0] + [0.0] * 47),
    np.zeros((4, 4)), np.array([[2.0]]), np.array([[2.0, 1.0], [1.0, 2.0]]),
], ids=["noise", "decay", "spike", "few rows", "equal", "clusters", "one", "zero", "1x1", "2x2"])
def test_strongest_eigenpairs(matrix):
    values, vectors = whitening.strongest(matrix, 16)
    exact = np.linalg.eigvalsh(matrix)[::-1]
    scale = max(exact[0], 1e-300)
    assert len(values) == min(16, int((exact > 1e-12 * scale).sum()))
    np.testing.assert_allclose(values, exact[:len(values)], rtol=1e-10)
    assert np.abs(matrix @ vectors - vectors * values).max(initial=0) <= 1e-13 * scale
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max(initial=0) <= 1e-12


def test_counts_by_inertia():
    matrix = np.cov(NOISE.T)
    exact = np.linalg.eigvalsh(matrix)
    spectrum = whitening.Spectrum(matrix)
    assert all(spectrum.above(shift) == (exact > shift).sum() for shift in np.linspace(-1, 4, 200))


def rows(spark, vectors):
    return spark.createDataFrame([(i, vector, "mine") for i, vector in enumerate(vectors)],
                                 "vec_id long, embedding array<float>, x string").drop("x")


def test_whitening_equals_direct_computation(spark):
    good = [[float(v) for v in np.float32(row[:20])] for row in NOISE]
    vectors = good + [good[0]] * 50 + [None, [], [1.0] * 3, [None] * 20, [math.nan] * 20, [math.inf] * 20]
    found = {r["vec_id"]: r for r in whitening.whiten(rows(spark, vectors), components=5).collect()}
    assert sorted(found) == list(range(350))
    codes = [[math.floor(64 * v) + 1_000_000 for v in vector] for vector in good]
    fit = sorted(set(map(tuple, codes)))
    n, sums = len(fit), [sum(column) for column in zip(*fit)]
    centred = np.array([[(n * v - s) / n for v, s in zip(row, sums)] for row in codes])
    of_fit = np.array([[(n * v - s) / n for v, s in zip(row, sums)] for row in fit])
    values, axes = np.linalg.eigh(of_fit.T @ of_fit / n)
    expected = np.abs(centred @ axes[:, :-6:-1] / np.sqrt(values[:-6:-1]))
    for i, row in enumerate(codes):
        assert found[i]["deviation"] == sum((n * v - s) ** 2 for v, s in zip(row, sums))
        np.testing.assert_allclose(np.abs(found[i]["whitened"]), expected[i], atol=1e-10)
    np.testing.assert_allclose(found[0]["explained"], values[:-6:-1] / values.sum())
    assert found[0]["fitted"] == n and found[0]["identity_error"] < 1e-10
    assert found[349]["whitened"] == found[0]["whitened"]


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]] * 3])
def test_nothing_to_whiten(spark, vectors):
    found = whitening.whiten(rows(spark, vectors)).collect()
    assert [(r["whitened"], r["deviation"]) for r in found] == [([], 0) for v in vectors if v]
