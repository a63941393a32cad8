"""Whitened vectors against numpy's eigenvectors, on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from quire.llm.whitening import fit_whitening, sound_vectors, whiten


def _table(spark, rows, kind="double"):
    return spark.createDataFrame([(i, None if r is None else [None if x is None else x for x in r]) for i, r in enumerate(rows)],
                                 f"vec_id bigint, embedding array<{kind}>")


def _expected(rows, components):
    distinct = np.unique(rows, axis=0)
    centred = distinct - distinct.mean(axis=0)
    spread, turn = np.linalg.eigh(centred.T @ centred / len(distinct))
    order = np.argsort(-spread)[:components]
    return (rows - distinct.mean(axis=0)) @ turn[:, order] / np.sqrt(spread[order]), spread[order] / spread.sum()


def _found(spark, table, components):
    fit = fit_whitening(table, components)
    found = whiten(table, fit).orderBy("vec_id", "component").collect()
    return fit, np.array([r.whitened for r in found]).reshape(-1, len(fit.variances))


@pytest.mark.parametrize("kind", ["bigint", "double"])
def test_far_from_zero_with_wide_and_narrow_directions(spark, kind):
    rng = np.random.default_rng(3)
    rows = np.round(rng.normal(size=(400, 8)) * [3e5, 9e4, 3e4, 9e3, 900, 90, 40, 12] + 1_000_000)
    rows = np.concatenate([rows, rows[:50]])
    fit, got = _found(spark, _table(spark, rows.astype(int if kind == "bigint" else float).tolist(), kind), 8)
    want, explained = _expected(rows, 8)
    signs = np.sign((got * want).sum(axis=0))
    assert np.allclose(got * signs, want, atol=1e-6) and np.allclose(fit.explained, explained, rtol=1e-6)
    assert fit.n == 400 and fit.identity_error < 1e-9
    if kind == "bigint":
        assert fit.sums.tolist() == rows[:400].astype(int).sum(axis=0).tolist()


def test_directions_without_spread_are_left_out(spark):
    rng = np.random.default_rng(4)
    plane = rng.integers(-50, 50, (60, 2)) @ np.array([[1, 2, 0, 3], [0, 1, 0, 5]])
    fit, got = _found(spark, _table(spark, (plane + 7).tolist(), "bigint"), 4)
    want, _ = _expected(plane + 7, 2)
    assert got.shape == (60, 2) and np.allclose(np.abs(got), np.abs(want), atol=1e-9) and fit.identity_error < 1e-9


def test_unsound_vectors_are_left_out(spark):
    odd = [None, [], [1.0, None], [float("nan"), 1.0], [float("inf"), 1.0], [1.0, 2.0, 3.0]]
    table = _table(spark, [[0.0, 1.0], [2.0, 5.0], [1.0, -3.0]] + odd)
    assert sorted(r.vec_id for r in sound_vectors(table).collect()) == [0, 1, 2]


def test_nothing_to_learn(spark):
    assert fit_whitening(_table(spark, []), 4) is None
    assert sound_vectors(_table(spark, [None])).count() == 0
    assert fit_whitening(_table(spark, [[1.0, 2.0]] * 3), 4) is None


def test_long_vectors_and_clashing_columns(spark):
    rng = np.random.default_rng(6)
    rows = rng.normal(size=(40, 300))
    table = _table(spark, rows.tolist()).selectExpr("*", "1 AS component", "'x' AS whitened", "2 AS place")
    _, got = _found(spark, table, 5)
    assert np.allclose(np.abs(got), np.abs(_expected(rows, 5)[0]), atol=1e-8)
