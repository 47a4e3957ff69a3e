"""Similar columns against all cosines computed by NumPy."""

from __future__ import annotations

import numpy as np
import pytest
from matrixframe.plans import matrices

KEYS = ["dataset_id"]


def check(found, wanted: dict[int, dict[tuple[int, int], float]], most: int) -> None:
    """Each column has the best partners, or others that are as similar to within 1e-9."""
    lists: dict = {}
    for r in sorted(found, key=lambda r: (r.dataset_id, r.p, r.place)):
        lists.setdefault((r.dataset_id, r.p), []).append((r.place, r.q, r.similarity))
    columns = 0
    for key, cells in wanted.items():
        names, inverse = np.unique([j for _, j in cells], return_inverse=True)
        rows, row_of = np.unique([i for i, _ in cells], return_inverse=True)
        dense = np.zeros((len(rows), len(names)))
        dense[row_of, inverse] = list(cells.values())
        dense /= np.abs(dense).max(0)
        cosines = dense.T @ dense / np.outer(*[np.sqrt((dense**2).sum(0))] * 2)
        np.fill_diagonal(cosines, 0)
        for at, p in enumerate(names):
            got = lists.get((key, p), [])
            best = np.sort(cosines[at][cosines[at] > 1e-9])[::-1][:most]
            assert [g[0] for g in got] == list(range(1, len(got) + 1)) and len({g[1] for g in got}) == len(got)
            assert np.allclose([g[2] for g in got if g[2] > 1e-9], best, rtol=0, atol=1e-9)
            assert np.allclose([g[2] for g in got], cosines[at][np.searchsorted(names, [g[1] for g in got])], rtol=0, atol=1e-9)
            columns += bool(got)
    assert columns == len(lists)


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_typed_matrices(spark, request, tables):
    folder = request.getfixturevalue(tables)
    wanted: dict = {}
    for r in matrices.drop_zeros(spark, folder).collect():
        wanted.setdefault(r.dataset_id, {})[r.i, r.j] = r.v
    check(matrices.similar_columns(spark, folder).collect(), wanted, 10)
