"""Whitening against direct linear algebra on small matrices and tables."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pytest

from tessera.llm.whitening import precise_eigenvectors, whiten


def _symmetric(values, seed=0):
    basis = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values),) * 2))[0].astype(np.longdouble)
    for _ in range(3):  # orthonormal beyond double precision
        basis = basis @ (1.5 * np.eye(len(values)) - 0.5 * basis.T @ basis)
    return basis @ np.diag(np.array(values, np.longdouble)) @ basis.T


@pytest.mark.parametrize(
    "values",
    [
        [5, 4, 3, 2, 1],
        [9, 3 + 1e-9, 3, 3 - 1e-12, 1e-6],
        [7, 7, 7, 2, 2, 0, 0],
        [1, 1 - 1e-7, 1 - 2e-7, 1 - 3e-7, 0.5],
        [0, 0, 0],
        [4],
    ],
)
def test_eigenvectors_reach_double_precision(values):
    matrix = _symmetric(values)
    found, vectors = precise_eigenvectors(matrix)
    assert np.abs(found - np.array(sorted(values, reverse=True), np.longdouble)).max() < 1e-16 * max(1, *values)
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-16
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-16 * max(1, *values)


def _expected(kept: dict[int, list[float]]):
    """n, and per id the exact deviation and the whitened coordinates by a plain solver."""
    x = {i: [int(np.floor(256 * c)) for c in v] for i, v in kept.items()}
    fit = sorted({tuple(v) for v in x.values()})
    n, sums = len(fit), [sum(c) for c in zip(*fit, strict=True)]
    off = np.array([[float(Fraction(n * c - s, n)) for c, s in zip(v, sums, strict=True)] for v in fit])
    values, vectors = np.linalg.eigh(off.T @ off / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    deviation = {i: sum((n * c - s) ** 2 for c, s in zip(v, sums, strict=True)) for i, v in x.items()}
    whitened = {i: (np.array(v) - np.array(sums) / n) @ vectors / np.sqrt(values) for i, v in x.items()}
    return n, deviation, whitened, values / values.sum()


def test_rows_equal_a_plain_solver(spark):
    rng = np.random.default_rng(3)
    vectors = {i: (rng.normal(size=6) * [3, 2, 1, 0.5, 0.2, 0.1] + 7).astype(np.float32).tolist() for i in range(300)}
    vectors |= {i: vectors[0] for i in range(300, 500)}  # copies have no weight in the fit
    odd = [(900, None), (901, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (902, [float("nan")] * 6), (903, [float("-inf")] * 6), (904, [])]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<float>").selectExpr("*", "'x' as x", "1 as n")
    found = whiten(table).collect()
    n, deviation, whitened, explained = _expected(vectors)
    assert len(found) == 4 * len(vectors)
    signs = {}
    for row in found:
        k = row["component"] - 1
        want = whitened[row["vec_id"]][k]
        sign = signs.setdefault(k, np.sign(want * row["whitened"]))
        assert row["whitened"] == pytest.approx(sign * want, abs=1e-9)
        assert (row["n"], int(row["deviation"])) == (n, deviation[row["vec_id"]])
        assert row["explained"] == pytest.approx(explained[k], rel=1e-9)
        assert row["identity_error"] < 1e-12


def test_components_without_variance_and_other_lengths(spark):
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.0]), (2, [2.0, 0.0]), (None, [3.0, 0.0]), (4, [5.0])]
    found = whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert len(found) == 9
    assert all((r["whitened"] is None) == (r["component"] == 2 or r["vec_id"] == 4) for r in found)
    assert {r["n"] for r in found if r["vec_id"] != 4} == {3}
    assert whiten(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0
