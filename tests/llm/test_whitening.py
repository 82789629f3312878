"""Whitening against numpy's dense eigenvectors, exact integer sums, and odd vectors."""

import os

import numpy as np
import pytest

from hemaflow.llm.whitening import minres, principal_components, whiten


def expected(vectors, count=16):
    """By plain numpy: number of distinct points, exact deviations, |whitened| and shares."""
    x = np.floor(np.array(vectors, np.float64) * 64).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, totals = len(fit), fit.sum(axis=0)
    centred = (n * fit - totals) / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    deviation = [sum(int(v) ** 2 for v in row) for row in n * x - totals]
    whitened = ((n * x - totals) / n) @ axes[:, :count] / np.sqrt(values[:count])
    return n, deviation, np.abs(whitened), values[:count] / values.sum()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stored_vectors(spark, data_dir, scale):
    table = spark.read.parquet(os.path.join(data_dir, scale, "embeddings.parquet"))
    kept = [(r.vec_id, r.embedding) for r in table.collect() if r.embedding and all(c is not None and np.isfinite(c) for c in r.embedding)]
    n, deviation, whitened, shares = expected([v for _, v in kept])
    found = whiten(table).collect()
    assert len(found) == 16 * len(kept)
    by_row = sorted((i, d, *np.round(w, 6)) for (i, _), d, w in zip(kept, deviation, whitened, strict=True))
    rows = [found[k : k + 16] for k in range(0, len(found), 16)]
    again = sorted((r[0].vec_id, r[0].deviation, *(abs(c.whitened) for c in r)) for r in rows)
    assert np.allclose(np.array(by_row, float), np.array(again, float), rtol=1e-9, atol=2e-6)
    assert all([c.component for c in r] == list(range(1, 17)) for r in rows)
    assert np.allclose([c.explained for c in rows[0]], shares, rtol=1e-9)
    assert {r.n for r in found} == {n} and found[0].identity_error < 1e-9
    assert len({r.identity_error for r in found}) == 1


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    vectors = [[1.0, 2.0], [1.0, 2.0], [3.0, -1.0], [0.5, 0.5], None, [], [nan, 1.0], [None, 1.0], [inf, 0.0], [7.0]]
    table = spark.createDataFrame([(i // 2, v, "x") for i, v in enumerate(vectors)], "vec_id int, embedding array<double>, x string")
    found = whiten(table).collect()
    n, deviation, whitened, _ = expected(vectors[:4])
    assert n == 3 and sorted(r.vec_id for r in found) == [0, 0, 0, 0, 1, 1, 1, 1]
    assert sorted(r.deviation for r in found) == sorted([*deviation, *deviation])
    assert np.allclose(sorted(abs(r.whitened) for r in found), sorted(whitened.ravel()))


def test_no_spread(spark):
    table = spark.createDataFrame([(1, [0.5, 1.0]), (2, [0.5, 1.0])], "vec_id int, embedding array<float>")
    assert whiten(table).collect() == [] and whiten(table.limit(0)).collect() == []
    line = spark.createDataFrame([(i, [i / 2, 1.0, -i / 2]) for i in range(9)], "vec_id int, embedding array<float>")
    found = whiten(line).collect()
    assert {r.component for r in found} == {1} and abs(found[0].explained - 1) < 1e-12


@pytest.mark.parametrize("size, flat", [(5, False), (64, True), (200, False), (200, True)])
def test_solver_equals_dense_eigenvectors(size, flat):
    points = np.random.default_rng(size).normal(size=(1000, size)) * (1 if flat else np.linspace(1, 3, size))
    matrix = np.cov(points.T, bias=True)
    values, vectors = principal_components(lambda columns: matrix @ columns, size, 16)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:16], rtol=1e-13)
    assert np.linalg.norm(matrix @ vectors - vectors * values, axis=0).max() < 1e-13 * values[0]


def test_inner_solver_solves_indefinite_systems():
    rnd = np.random.default_rng(3)
    matrix = np.diag(np.r_[-3:0, 1:6].astype(float)) + 0.01 * np.ones((8, 8))
    sides = rnd.normal(size=(8, 3))
    assert np.allclose(matrix @ minres(lambda columns: matrix @ columns, sides, 8), sides, atol=1e-8)
