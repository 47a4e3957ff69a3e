"""Critical edges, ranks and components of random graphs, against removing each edge, a linear solve and a plain search."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from matrixframe.operators import graph
from matrixframe.operators.importance import page_ranks

KEYS = ["dataset_id"]


def _graphs() -> dict[int, np.ndarray]:
    rng = random.Random(7)
    found = {}
    for k in range(14):
        n = rng.randint(1, 9)
        found[k] = np.array([[rng.random() < 0.1 + 0.05 * k for _ in range(n)] for _ in range(n)])  # self-loops among them
    found[20] = np.zeros((4, 4), bool)
    found[21] = np.roll(np.eye(12, dtype=bool), 1, axis=1)  # a ring, in which ranks keep going round
    found[21][3, 3] = True
    found[22] = np.zeros((30, 30), bool)
    found[22][0, 1:] = found[22][1:, 0] = True  # a hub
    return found


@pytest.fixture(scope="module")
def frames(spark):
    rows = [(k, int(i), int(j), 1.0) for k, a in _graphs().items() for i, j in np.argwhere(a)]
    sizes = [(k, len(a)) for k, a in _graphs().items()]
    return spark.createDataFrame(rows, "dataset_id long, i long, j long, v double"), spark.createDataFrame(sizes, "dataset_id long, n long")


def _reached(a: np.ndarray) -> int:
    a = a.astype(int)
    return int(((a + a @ a > 0) & ~np.eye(len(a), dtype=bool)).sum())


@pytest.mark.parametrize("work_budget", [4, 4_000_000])
def test_critical_edges_match_removing_each_edge(frames, work_budget):
    got = {(r.dataset_id, r.i, r.j): r.lost_pairs for r in graph.critical_edges(frames[0], KEYS, work_budget).collect()}
    expected = {}
    for k, a in _graphs().items():
        for i, j in np.argwhere(a):
            without = a.copy()
            without[i, j] = False
            expected[k, i, j] = _reached(a) - _reached(without)
    assert got == expected


def test_ranks_solve_their_equation(frames):
    got = {(r.dataset_id, r.i): r.rank for r in page_ranks(*frames, KEYS).collect()}
    assert len(got) == sum(len(a) for a in _graphs().values())
    for k, a in _graphs().items():
        n, out = len(a), a.sum(1, keepdims=True)
        moves = np.where(out > 0, a / np.maximum(out, 1), 1 / n)
        expected = np.linalg.solve(np.eye(n) - 0.85 * moves.T, np.full(n, 0.15 / n))
        np.testing.assert_allclose([got[k, i] for i in range(n)], expected, rtol=1e-6)


def test_components_match_a_search(frames):
    got = {(r.dataset_id, r.i): r.component for r in graph.weak_components(*frames, KEYS).collect()}
    for k, a in _graphs().items():
        least = list(range(len(a)))
        for _, i, j in itertools.product(range(len(a)), *[range(len(a))] * 2):
            if a[i, j]:
                least[i] = least[j] = min(least[i], least[j])
        assert [got[k, i] for i in range(len(a))] == least


def test_small_graphs_take_all_passes_in_one_task(spark):
    edges = [(1, 0, 1), (1, 1, 2), (1, 2, 0), (1, 2, 3), (1, 4, 4), (2, 0, 1), (2, 1, 0), (9, 0, 1)]
    adj = spark.createDataFrame([(*e, 1.0) for e in edges], "m long, i long, j long, v double")
    vertices = spark.createDataFrame([(1, 6), (2, 2), (3, 3), (4, 0)], "m long, n long")
    ranks = page_ranks(adj, vertices, ["m"])
    assert "Aggregate" not in ranks._jdf.queryExecution().executedPlan().toString()
    found = {(r.m, r.i): r["rank"] for r in ranks.collect()}
    assert sorted(found) == [(m, i) for m, n in ((1, 6), (2, 2), (3, 3)) for i in range(n)]
    # Ranked by joins, they are the same.
    for r in page_ranks(adj, vertices, ["m"], task_size=5).collect():
        assert abs(found.pop((r.m, r.i)) / r["rank"] - 1) < 2e-6
    assert not found
