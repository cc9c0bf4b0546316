"""Whitening against the eigenvectors of the covariance matrix, on small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from sentinela.llm import whitening

NAN, INF = float("nan"), float("inf")


def table(spark, vectors):
    rows = [(i, v, "x") for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "vec_id long, vector array<long>, n string").repartition(5)


@pytest.mark.parametrize("shape", ["long", "wide", "flat", "equal", "single"])
def test_directions_equal_singular_vectors(shape):
    rng = np.random.default_rng(3)
    rows = {"long": rng.normal(size=(300, 20)) * 10.0 ** -np.linspace(0, 8, 20), "wide": rng.normal(size=(7, 12)),
            "flat": np.column_stack([rng.normal(size=(50, 3)) @ rng.normal(size=(3, 9)), np.zeros(50)]),
            "equal": np.vstack([np.eye(6), -np.eye(6)]) * 3, "single": rng.normal(size=(9, 1))}[shape]
    r = np.linalg.qr(rows, mode="r")
    r = np.vstack([r, np.zeros((rows.shape[1] - len(r), rows.shape[1]))])
    squares, directions = whitening.directions_of(r, 16)
    assert len(squares) == min(16, np.linalg.matrix_rank(rows))
    assert np.allclose(squares, np.linalg.svd(rows, compute_uv=False)[:len(squares)] ** 2, rtol=1e-12)
    assert np.allclose(directions.T @ directions, np.eye(len(squares)), atol=1e-10)
    assert np.allclose(rows.T @ (rows @ directions), directions * squares, atol=1e-10 * squares[0])


def test_whitened_vectors_equal_projections_on_eigenvectors(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(400, 6)) * [900, 500, 300, 100, 40, 9]).astype(int) + 1_000_000
    vectors = np.vstack([vectors, np.repeat(vectors[:1], 300, axis=0)])  # a vector that holds much of the table
    data = [v.tolist() for v in vectors] + [None, [1, 2]]
    model = whitening.fit(table(spark, data), components=4)
    fitted = np.unique(vectors, axis=0)
    centred = fitted - fitted.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(fitted))
    values, axes = values[::-1][:4], axes[:, ::-1][:, :4]
    assert model.n == len(fitted) and model.identity_error < 1e-9
    assert np.allclose(model.explained, values / (centred**2).sum() * len(fitted))
    got = {r.id: r for r in whitening.whiten(table(spark, data), model).collect()}
    assert len(got) == len(vectors)
    want = (vectors - fitted.mean(axis=0)) @ axes / np.sqrt(values)
    for i, v in enumerate(vectors):
        assert np.allclose(np.abs(got[i].whitened), np.abs(want[i]), atol=1e-9)
        assert got[i].deviation == sum((len(fitted) * int(x) - int(s)) ** 2 for x, s in zip(v, fitted.sum(axis=0)))


@pytest.mark.parametrize("vectors", [[], [None], [[5, 5]], [[5, 5]] * 3, [[1, 2], [3, 4]]])
def test_few_or_equal_vectors(spark, vectors):
    model = whitening.fit(table(spark, vectors))
    rows = whitening.whiten(table(spark, vectors), model).collect()
    assert len(rows) == sum(v is not None for v in vectors)
    directions = 1 if len({tuple(v) for v in vectors if v}) > 1 else 0
    assert all(len(r.whitened) == directions for r in rows)


def test_whole_numbers_of_odd_vectors(spark):
    data = [([0.5, -0.01],), ([1.0, None],), ([NAN, 1.0],), ([INF, 1.0],), ([1e38, 1.0],), (None,), ([],)]
    df = spark.createDataFrame(data, "e array<float>").select(whitening.whole_numbers(F.col("e")).alias("v"))
    assert [r.v for r in df.collect()] == [[1_000_032, 999_999], None, None, None, None, None, []]
