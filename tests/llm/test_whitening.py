"""Whitening against a dense eigenvalue solver. All vectors are made up for the test."""

import numpy as np
import pytest

from shelfwise.llm import whitening


def dense(x):
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    y = (n * fit - sums) / n
    values, vectors = np.linalg.eigh(y.T @ y / n)
    return n, sums, values[::-1], vectors[:, ::-1]


@pytest.mark.parametrize("width, close", [(40, 0.001), (150, 0.02), (5, 0.1)])
def test_components_match_a_dense_solver(width, close):
    rng = np.random.default_rng(width)
    turn = np.linalg.qr(rng.standard_normal((width, width)))[0]
    values = np.sort(1 + close * np.arange(width))[::-1] * np.where(np.arange(width) < 2, 50, 1)
    table = turn * values @ turn.T
    products = []
    got, vectors = whitening.leading_components(lambda v: products.append(v.shape[1]) or table @ v, width, 16)
    assert np.allclose(got, values[:16], rtol=1e-13)
    assert np.abs(np.abs((vectors * turn[:, :16]).sum(axis=0)) - 1).max() < 1e-10
    assert len(products) < 150


def test_minres_solves_systems_side_by_side():
    rng = np.random.default_rng(1)
    table = np.diag(np.r_[-3.0, -1, np.arange(1, 9)])
    right = rng.standard_normal((10, 3))
    assert np.allclose(table @ whitening.minres(lambda v: table @ v, right, 12, 1e-13), right)


def test_whitened_rows(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.standard_normal((300, 24)) * np.linspace(2, 0.3, 24)).round(3)
    vectors[100:200] = vectors[0]  # many copies of one vector
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(vectors)]
    odd = [(1000, None, ""), (1001, [], ""), (1002, [None] * 24, ""), (1003, [float("nan")] * 24, ""), (1004, [float("-inf")] * 24, ""),
           (1005, [1e300] * 24, ""), (1006, [1.0], ""), (None, vectors[5].tolist(), ""), (3, vectors[3].tolist(), "")]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>, component string").repartition(4)
    got = whitening.whiten(whitening.grid_vectors(table), components=6).toPandas()
    x = np.floor(64 * vectors).astype(np.int64) + 1_000_000
    n, sums, values, directions = dense(x)
    assert len(got) == 302 * 6 and got.n.eq(n).all() and got.identity_error.max() < 1e-12
    first = got.dropna(subset="vec_id").drop_duplicates(["vec_id", "component"]).sort_values(["vec_id", "component"])
    z = first.whitened.to_numpy().reshape(300, 6)
    want = (n * x - sums) / n @ directions[:, :6] / np.sqrt(values[:6])
    assert np.allclose(z * np.sign((z * want).sum(axis=0)), want, atol=1e-9)
    assert (first.deviation.to_numpy().reshape(300, 6) == ((n * x - sums) ** 2).sum(axis=1)[:, None]).all()
    assert np.allclose(first.explained[:6], values[:6] / values.sum())


def test_tables_without_spread(spark):
    same = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(5)], "vec_id bigint, embedding array<double>")
    assert whitening.whiten(whitening.grid_vectors(same)).count() == 0
    assert whitening.whiten(whitening.grid_vectors(same.where("false"))).count() == 0
    two = same.unionByName(spark.createDataFrame([(9, [3.0, 2.0])], same.schema))
    assert whitening.whiten(whitening.grid_vectors(two)).count() == 6
