"""The largest singular value, against NumPy."""

from __future__ import annotations

import numpy as np
import pytest

from matrixframe.operators.spectral import largest_singular_value


def test_small_wide_large_and_odd_matrices(spark):
    rng = np.random.default_rng(5)
    low_rank = np.outer(rng.normal(size=30), rng.normal(size=12))
    matrices = {
        1: rng.normal(size=(4, 3)),
        2: rng.integers(-3, 4, (5, 400)).astype(float),
        3: np.where(rng.random((90, 70)) < 0.1, rng.normal(size=(90, 70)), 0),
        4: np.zeros((3, 3)),
        5: low_rank,
        6: np.eye(6),
        7: np.array([[1e-9]]),
        8: np.diag([1.0, -1.0, 0.999999, 0.5]),
    }
    cells = [(k, int(i), int(j), float(a[i, j])) for k, a in matrices.items() for i, j in zip(*np.nonzero(a))]
    shapes = [(k, *a.shape) for k, a in matrices.items()]
    found = largest_singular_value(
        spark.createDataFrame([*cells, (4, 0, 0, 0.0)], "k long, i long, j long, v double"),
        spark.createDataFrame(shapes, "k long, n_rows long, n_cols long"), ["k"],
    ).collect()
    assert {r.k: r.sigma for r in found} == {k: pytest.approx(np.linalg.norm(a, 2), rel=1e-6) for k, a in matrices.items()}


def test_no_cells_at_all(spark):
    none = spark.createDataFrame([], "k long, i long, j long, v double")
    found = largest_singular_value(none, spark.createDataFrame([(1, 2, 2)], "k long, n_rows long, n_cols long"), ["k"])
    assert [tuple(r) for r in found.collect()] == [(1, 0.0)]


def test_small_matrices_are_solved_in_one_task_and_agree_with_single_steps(spark):
    rng = np.random.default_rng(5)
    rows = [(m, int(i), int(j), float(rng.normal())) for m in (1, 2) for i, j in {tuple(rng.integers(0, 12, 2)) for _ in range(60)}]
    cells = spark.createDataFrame(rows, "m long, i long, j long, v double")
    shapes = spark.createDataFrame([(1,), (2,), (3,)], "m long")
    tasks = {r.m: r.sigma for r in largest_singular_value(cells, shapes, ["m"]).collect()}
    steps = {r.m: r.sigma for r in largest_singular_value(cells, shapes, ["m"], most_cells=0).collect()}
    for m in (1, 2):
        a = np.zeros((12, 12))
        for _, i, j, v in (r for r in rows if r[0] == m):
            a[i, j] = v
        assert np.isclose(tasks[m], np.linalg.norm(a, 2), rtol=1e-6) and np.isclose(steps[m], tasks[m], rtol=1e-6)
    assert tasks[3] == steps[3] == 0
