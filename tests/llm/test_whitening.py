"""Whitening against numpy's eigendecomposition of the whole matrix."""

import numpy as np
import pytest

from peerflow.llm.whitening import Spectrum, fit_whitening, whitened


def frame(spark, matrix, kind="double"):
    return spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(matrix)], f"vec_id long, embedding array<{kind}>")


def test_updates_follow_the_scatter():
    rng = np.random.default_rng(1)
    rows = rng.normal(size=(60, 7)) * [5, 5, 1, 1, 0.1, 0, 1e-7] + 1000
    rows[20:30] = rows[5]
    one, two = Spectrum.empty(7), Spectrum.empty(7)
    for row in rows[:25]:
        one.add(row)
    for row in rows[25:]:
        two.add(row)
    one.merge(two)
    centred = rows - rows.mean(0)
    assert one.n == 60 and np.allclose(one.mean, rows.mean(0))
    assert np.allclose(one.directions.T @ one.directions, np.eye(7), atol=1e-10)
    assert np.allclose(one.directions * one.values @ one.directions.T, centred.T @ centred, atol=1e-7)


@pytest.mark.parametrize("parts", [1, 5, 40])
def test_equals_a_decomposition_in_one_piece(spark, parts):
    rng = np.random.default_rng(2)
    rows = np.floor(rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) * 64).astype(int) + 1_000_000
    docs = frame(spark, np.vstack([rows, rows[:50]]), "long").repartition(parts)
    model = fit_whitening(docs, 4)
    values, vectors = np.linalg.eigh(np.cov(rows.T, bias=True))
    assert model.n == 300 and model.sums == rows.sum(0).tolist()
    assert np.allclose(model.variances, values[::-1][:4], rtol=1e-12)
    assert np.isclose(model.total_variance, values.sum(), rtol=1e-12)
    assert np.allclose(np.abs((vectors[:, ::-1][:, :4] * model.directions).sum(0)), 1, atol=1e-12)
    assert model.identity_error < 1e-10
    got = {r.vec_id: r.whitened for r in whitened(docs, model).collect()}
    result = np.array([got[i] for i in range(300)])
    assert len(got) == 350 and np.allclose(np.cov(result.T, bias=True), np.eye(4), atol=1e-10)


def test_odd_rows(spark):
    rows = [(1, [1.0, 2.0]), (2, None), (3, [1.0, None]), (4, [float("nan"), 1.0]), (5, [2.0, 2.0]), (5, [2.0, 2.0]), (6, [1.0]), (7, []), (8, [3.0, 2.0]), (None, [3.0, 2.0])]
    docs = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, whitened string")
    model = fit_whitening(docs)
    assert model.n == 3 and len(model.variances) == 1
    got = sorted((r.vec_id or 0, round(abs(r.out[0]), 6)) for r in whitened(docs, model, out_col="out").collect())
    assert got == [(0, 1.224745), (1, 1.224745), (5, 0.0), (5, 0.0), (8, 1.224745)]


@pytest.mark.parametrize("rows", [[], [[1.0, 2.0]]])
def test_too_few_vectors(spark, rows):
    docs = spark.createDataFrame([(1, r) for r in rows], "vec_id long, embedding array<double>")
    assert [r.whitened for r in whitened(docs, fit_whitening(docs)).collect()] == [[]] * len(rows)
