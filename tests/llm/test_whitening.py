"""Whitening against exact covariances and known eigenvectors."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventloom.llm import whitening

ROWS = "id long, embedding array<long>, components int"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, 1) for i, v in enumerate(vectors)], ROWS).repartition(4)


def whole_vectors(n, size, seed=1):
    rng = np.random.default_rng(seed)
    return (rng.normal(size=(n, size)) @ rng.normal(size=(size, size)) * 20 + 1_000_000).astype(int).tolist()


def test_covariance_equals_fractions(spark):
    vectors = whole_vectors(300, 7)
    rows = table(spark, vectors)
    middle = whitening.centre(rows, "embedding")
    assert middle == whitening.Centre(300, [sum(c) for c in zip(*vectors)])
    means = [Fraction(s, 300) for s in middle.sums]
    exact = [[float(sum((v[i] - means[i]) * (v[j] - means[j]) for v in vectors) / 300) for j in range(7)] for i in range(7)]
    assert np.allclose(whitening.covariance(rows, "embedding", middle), exact, rtol=1e-13, atol=1e-11)


@pytest.mark.parametrize("values", [
    np.arange(1.0, 61), [1.0] * 30 + [2.0] * 30, [1 + 1e-9 * i for i in range(60)], [1e-8, *[1 + 1e-12 * i for i in range(20)], *range(3, 42)],
    [0.0] * 60, [5.0] + [0.0] * 59,
])
def test_eigenvectors_of_close_and_equal_eigenvalues(values):
    turn = np.linalg.qr(np.random.default_rng(3).normal(size=(60, 60)))[0]
    matrix = (turn * np.array(values)) @ turn.T
    found, vectors = whitening.eigenvectors((matrix + matrix.T) / 2)
    assert np.allclose(found, sorted(values, reverse=True), atol=1e-13 * max(1, *values))
    assert np.abs(vectors.T @ vectors - np.eye(60)).max() < 1e-15
    assert np.abs(vectors.T @ matrix @ vectors - np.diag(found)).max() < 1e-13 * max(1, *values)


def test_eigenvectors_are_more_exact_than_single_precision():
    turn = np.linalg.qr(np.random.default_rng(5).normal(size=(40, 40)))[0]
    found = whitening.eigenvectors((turn * np.arange(40.0, 0, -1)) @ turn.T)[1]
    assert np.abs(np.abs((found * turn).sum(0)) - 1).max() < 1e-15


def test_whitened_components_are_uncorrelated_and_repeatable(spark):
    rows = table(spark, whole_vectors(500, 12))
    model = whitening.fit_whitening(rows, most=9)
    found = rows.select("id", whitening.whitened(F.col("embedding"), model).alias("w"))
    assert len(found.first().w) == 9 and sum(model.explained) < 1
    assert whitening.identity_error(found, "w") < 1e-12


def test_fewer_components_where_vectors_do_not_vary(spark):
    flat = [[v[0], v[1], v[0] + v[1], 5] for v in whole_vectors(50, 2)]
    model = whitening.fit_whitening(table(spark, flat))
    assert len(model.variances) == 2 and abs(sum(model.explained) - 1) < 1e-12
    for vectors in ([], [[1, 2]], [[3, 4]] * 5):
        rows = table(spark, vectors)
        model = whitening.fit_whitening(rows)
        assert not len(model.variances) and [r[0] for r in rows.select(whitening.whitened(F.col("embedding"), model)).collect()] == [[]] * len(vectors)


def test_unusable_vectors_are_left_out(spark):
    vectors = [None, [1.0, None], [float("nan"), 1.0], [1.0, float("-inf")], [1.0, 2.0], []]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "id long, embedding array<double>")
    assert [r.id for r in whitening.finite_vectors(rows, "embedding").collect()] == [4, 5]
