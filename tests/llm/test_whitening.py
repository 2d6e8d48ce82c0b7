"""Whitening against a dense eigensolver, and its small singular value solver on hard matrices."""

from __future__ import annotations

import numpy as np
import pytest

from wickline.llm.bidiagonal import largest_directions
from wickline.llm.whitening import whiten

ROWS = "vec_id long, embedding array<float>, component string, n string"


def close_values() -> np.ndarray:
    """A matrix whose singular values agree in pairs to many digits."""
    t = np.diag(np.abs(np.arange(21) - 10.0) + 20) + np.diag(np.ones(20), 1) + np.diag(np.ones(20), -1)
    return np.linalg.cholesky(t).T


@pytest.mark.parametrize("name", ["random", "graded", "equal", "flat", "close", "one"])
def test_directions_of_hard_matrices(name):
    rng = np.random.default_rng(3)
    r = {"random": np.triu(rng.normal(size=(40, 40))), "graded": np.triu(rng.normal(size=(20, 20))) * 10.0 ** -np.arange(20),
         "equal": np.eye(12) * 3, "flat": np.triu(np.outer(np.eye(30)[0], rng.normal(size=30))), "close": close_values(),
         "one": np.array([[2.0]])}[name]
    values, v = largest_directions(r, 12)
    want = np.linalg.svd(r)[1]
    want = want[want > 1e-13 * want[0]][:12]
    assert np.allclose(values, want, rtol=1e-12, atol=0)
    assert np.abs(v.T @ v - np.eye(len(values))).max() < 1e-11
    assert np.abs(r.T @ (r @ v) - v * values ** 2).max() < 1e-12 * values[0] ** 2


def test_whitened_vectors_equal_those_of_a_dense_solver(spark):
    rng = np.random.default_rng(4)
    good = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6))).astype(np.float32)
    good[7] = good[8]
    rows = [(i, v.tolist(), "x", None) for i, v in enumerate(good)]
    odd = [None, [], [None] * 6, [1.0, 2.0], [float("nan")] * 6, [float("inf")] + [0.0] * 5, [0.5] * 5 + [None]]
    rows += [(1000 + i, v, "x", None) for i, v in enumerate(odd)]
    got = whiten(spark.createDataFrame(rows, ROWS).repartition(7), components=4).collect()
    assert len(got) == 4 * len(good) and {r["vec_id"] for r in got} == set(range(len(good)))

    x = np.floor(good.astype(float) * 1024).astype(int) + 100_000
    n, total = len(x), x.sum(axis=0)
    centred = x - total / n
    e, u = np.linalg.eigh(centred.T @ centred / n)
    want = (centred @ u[:, ::-1] / np.sqrt(e[::-1]))[:, :4]
    found = np.zeros((n, 4))
    for r in got:
        found[r["vec_id"], r["component"] - 1] = r["whitened"]
        assert int(r["deviation"]) == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[r["vec_id"]], total))
        assert r["n"] == n and abs(r["explained"] / (e[-r["component"]] / e.sum()) - 1) < 1e-9
        assert r["identity_error"] < 1e-9
    assert np.allclose(found * np.sign(found[0]), want * np.sign(want[0]), atol=1e-8)


def test_tables_without_variance_give_no_rows(spark):
    for rows in ([], [(1, None, "", "")], [(1, [1.0, 2.0], "", ""), (1, [1.0, 2.0], "", "")]):
        assert whiten(spark.createDataFrame(rows, ROWS)).count() == 0


def test_few_and_huge_vectors(spark):
    rows = [(1, [3e38, 0.0, 1.0], "", ""), (None, [-3e38, 1.0, 1.0], "", "")]
    got = whiten(spark.createDataFrame(rows, ROWS)).collect()
    assert [(r["component"], abs(round(r["whitened"], 6))) for r in got] == [(1, 1.0), (1, 1.0)]
