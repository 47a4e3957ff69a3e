"""Low-rank factors against NumPy's singular value decomposition."""

from __future__ import annotations

import numpy as np
import pytest

from matrixframe.operators.lowrank import low_rank_factors
from matrixframe.plans import matrices
from tests.conftest import duck_rows


def _matrices() -> dict[int, np.ndarray]:
    rng = np.random.default_rng(5)
    bases = lambda n, m, k: (np.linalg.qr(rng.normal(size=(n, k)))[0], np.linalg.qr(rng.normal(size=(m, k)))[0])
    u, v = bases(90, 60, 60)
    low, right = bases(50, 40, 10)
    return {
        1: rng.normal(size=(3, 200)),  # wide, fewer rows than factors
        2: rng.normal(size=(300, 25)),  # tall
        3: low * np.logspace(0, -5, 10) @ right.T,  # of rank 10, small directions included
        4: u * np.arange(1, 61) ** -0.5 @ v.T,  # slowly decaying
        5: u * np.ones(60) @ v.T,  # all directions alike
        6: rng.normal(size=(2500, 30)) * (rng.random((2500, 30)) < 0.05),  # sparse, rows in several blocks
        7: np.array([[0.0, 0.0], [0.0, -3.0]]),
    }


def _check(factors: list, wanted: dict[int, np.ndarray]) -> None:
    sides = {(k, s): {} for k in wanted for s in ("row", "col")}
    for r in factors:
        assert len(r.factors) == 10 and np.isfinite(r.factors).all() and r.idx not in sides[r[0], r.side]
        sides[r[0], r.side][r.idx] = r.factors
    for k, a in wanted.items():
        p, q = np.zeros((a.shape[0], 10)), np.zeros((a.shape[1], 10))
        for side, into, used in (("row", p, (a != 0).any(1)), ("col", q, (a != 0).any(0))):
            assert set(sides[k, side]) == set(np.flatnonzero(used).tolist())
            for i, f in sides[k, side].items():
                into[i] = f
        least = np.sqrt((np.linalg.svd(a, compute_uv=False)[10:] ** 2).sum())
        assert np.linalg.norm(a - p @ q.T) <= 1.01 * least + 1e-6 * np.linalg.norm(a), k


def test_error_is_near_the_least_possible(spark):
    wanted = _matrices()
    rows = [(k, i, j, float(a[i, j])) for k, a in wanted.items() for i, j in np.ndindex(a.shape)]
    m = spark.createDataFrame(rows, "dataset_id long, i long, j long, v double").repartition(4)
    _check(low_rank_factors(m, ["dataset_id"]).collect(), wanted)


def test_matrices_without_cells_have_no_factors(spark):
    m = spark.createDataFrame([(1, 0, 0, 0.0)], "dataset_id long, i long, j long, v double")
    assert low_rank_factors(m, ["dataset_id"]).collect() == []


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_typed_matrices(spark, request, tables):
    folder = request.getfixturevalue(tables)
    wanted = {}
    cells = duck_rows(folder, matrices.DROP_ZEROS_SQL)
    for k in {c[0] for c in cells}:
        own = [c for c in cells if c[0] == k]
        a = np.zeros((max(c[1] for c in own) + 1, max(c[2] for c in own) + 1))
        for _, i, j, v in own:
            a[i, j] = v
        wanted[k] = a
    _check(matrices.low_rank_factors(spark, folder).collect(), wanted)
