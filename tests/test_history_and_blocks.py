"""Daily states of write logs and independent blocks, against SQL, replayed logs and a plain search."""

from __future__ import annotations

import math
import random

import pytest

from matrixframe.operators import history
from matrixframe.plans import matrices
from tests.conftest import assert_same_rows, duck_rows

KEYS = ["dataset_id"]


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_typed_matrices_by_day(spark, request, tables):
    folder = request.getfixturevalue(tables)
    found = matrices.matrix_history(spark, folder).collect()
    assert_same_rows(found, duck_rows(folder, matrices.MATRIX_HISTORY_SQL))
    last = {r.dataset_id: r for r in sorted(found, key=lambda r: r.day)}
    norms = {r.dataset_id: r.norm for r in matrices.frobenius_norm(spark, folder).collect()}
    for r in matrices.matrix_stats(spark, folder).collect():
        if r.dataset_id in last:
            now = last[r.dataset_id]
            assert (now.entries, now.nonzero) == (r.entries, r.nonzero)
            assert now.norm == pytest.approx(norms[r.dataset_id], rel=1e-9, abs=1e-12)


def test_large_values_leave_no_trace(spark):
    rng = random.Random(1)
    rows, state, expected = [], {}, {}
    for seq in range(400):  # every value but the last few is huge, and all are replaced in the end
        day, cell = seq // 40, (rng.randrange(5), rng.randrange(4))
        v = rng.uniform(-1, 1) * (1e9 if day < 9 else 1e-3)
        rows += [(7, *cell, v, seq, day)] * rng.randint(1, 2)
    rows += [(7, i, j, 0.001 * (i + 1), 1000 + 10 * i + j, 9) for i in range(5) for j in range(4)]
    for _, i, j, v, _, day in sorted(rows, key=lambda r: r[4]):
        state[i, j] = v
        expected[day] = (len(state), math.sqrt(math.fsum(x * x for x in state.values())))
    log = spark.createDataFrame(rows, "dataset_id long, i long, j long, v double, seq long, day int")
    got = {r.day: r for r in history.daily_states(log, KEYS).collect()}
    assert {d: r.entries for d, r in got.items()} == {d: e[0] for d, e in expected.items()}
    for day, (_, norm) in expected.items():
        assert got[day].norm == pytest.approx(norm, rel=1e-9)


def test_late_writes_do_not_undo_newer_ones(spark):
    # The second write by number was made a day before the first one.
    rows = [(1, 0, 0, 5.0, 2, 1), (1, 0, 0, 3.0, 1, 2), (1, 0, 1, 0.0, 3, 2)]
    log = spark.createDataFrame(rows, "dataset_id long, i long, j long, v double, seq long, day int")
    got = sorted(tuple(r) for r in history.daily_states(log, KEYS).collect())
    assert got == [(1, 1, 1, 1, 1, 5.0), (1, 2, 2, 2, 1, 5.0)]


def _blocks(cells: dict) -> dict:
    """The expected block and places of each non-zero cell."""
    parent: dict = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for i, j in cells:
        a, b = sorted([root(("a row", i)), root(("column", j))])
        parent[b] = a
    rows, columns = {}, {}
    for i, j in cells:
        rows.setdefault(root(("a row", i)), set()).add(i)
        columns.setdefault(root(("a row", i)), set()).add(j)
    found = {}
    for i, j in cells:
        own = root(("a row", i))
        found[i, j] = (min(rows[own]), sorted(rows[own]).index(i), sorted(columns[own]).index(j))
    return found


def test_blocks_of_typed_matrices(spark, small):
    expected = {tuple(r) for r in duck_rows(small, matrices.DROP_ZEROS_SQL)}
    found = matrices.independent_blocks(spark, small).collect()
    assert len(found) == len(expected) and {(r.dataset_id, r.i, r.j, r.v) for r in found} == expected
    for side, index in ((0, "i"), (1, "j")):
        owners = {(r.dataset_id, side, r[index]): r.block for r in found}
        assert all(owners[r.dataset_id, side, r[index]] == r.block for r in found)
