"""Whitened vectors against plain linear algebra on all rows at once."""

from __future__ import annotations

import numpy as np
import pytest

from clinlake.llm.singular import bidiagonal, leading_directions, squared_singular_values
from clinlake.llm.whitening import whitened

_draw = np.random.default_rng(3)
_turn = np.linalg.qr(_draw.normal(size=(30, 30)))[0]


@pytest.mark.parametrize("matrix", [
    np.zeros((1, 1)) + 2, _draw.normal(size=(2, 2)), _draw.normal(size=(64, 64)), np.eye(9), np.diag([3.0, 3, 3, 2, 2, 1, 0, 0]),
    _draw.normal(size=(20, 3)) @ _draw.normal(size=(3, 20)), _turn @ np.diag(np.logspace(0, -14, 30)) @ _turn.T, _turn @ np.diag([5.0] * 12 + [1e-9] * 18) @ _turn.T,
], ids=["one", "two", "random", "equal", "ties and zeros", "low rank", "graded", "clustered"])
def test_singular_values_and_directions(matrix):
    expected = np.linalg.svd(matrix, compute_uv=False) ** 2
    assert np.allclose(squared_singular_values(*bidiagonal(matrix)[:2]), expected, rtol=1e-12, atol=1e-14 * expected[0])
    values, directions = leading_directions(matrix, 8)
    assert np.allclose(values, expected[: len(values)], rtol=1e-12)
    assert np.allclose(directions.T @ directions, np.eye(len(values)), atol=1e-12)
    assert np.allclose(matrix.T @ (matrix @ directions), directions * values, atol=1e-12 * expected[0])


def test_whitened_values(spark):
    x = np.floor(_draw.normal(size=(300, 12)) * np.arange(1, 13) * 1000).astype(np.int64) + 100_000
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [1, None]), (902, [1, 2, 3]), (903, [])]
    found = whitened(spark.createDataFrame(rows, "vec_id int, embedding array<long>").repartition(7)).toPandas()
    assert len(found) == 300 * 8 and (found.n == 300).all() and found.identity_error.max() < 1e-10
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    w = found.pivot(index="id", columns="component", values="whitened").to_numpy()
    for k in range(8):
        expected = (x - x.mean(0)) @ directions[:, -1 - k] / np.sqrt(values[-1 - k])
        assert np.allclose(w[:, k], expected * np.sign(expected @ w[:, k]), atol=1e-9)
    assert np.allclose(found[found.id == 0].sort_values("component").explained, values[::-1][:8] / values.sum())
    exact = [sum((300 * int(c) - int(s)) ** 2 for c, s in zip(v, x.sum(0))) for v in x]
    assert found[found.component == 1].sort_values("id").deviation.astype(int).tolist() == exact


def test_tables_without_variance(spark):
    schema = "vec_id long, embedding array<long>, component string, n string"
    assert whitened(spark.createDataFrame([], schema)).count() == 0
    assert whitened(spark.createDataFrame([(1, [4, 5], "x", "y")] * 3, schema)).count() == 0
    one = whitened(spark.createDataFrame([(1, [4, 5], "x", "y"), (2, [4, 7], "x", "y"), (2, [4, 7], "x", "y")], schema)).collect()
    assert sorted((r["id"], r["component"], int(r["deviation"])) for r in one) == [(1, 1, 16), (2, 1, 4), (2, 1, 4)]
