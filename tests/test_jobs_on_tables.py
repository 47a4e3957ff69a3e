"""Jobs over whole table sets, compared with their reference SQL (run by DuckDB).

Runs on the smallest scale and on the odd table set (nulls, repeated rows
and repeated keys).
"""

from __future__ import annotations

import math

import pytest

from matrixframe.plans import stores, text
from tests.conftest import duck_rows


def test_random_matrices_are_reproducible_and_bounded(spark, small):
    first = sorted(tuple(r) for r in stores.random_sparse_matrix(spark, small).collect())
    second = sorted(tuple(r) for r in stores.random_sparse_matrix(spark, small).collect())
    assert first == second
    specs = {
        spec_id: {"n": n, "density": density, "elem_range": elem_range}
        for spec_id, n, density, elem_range in duck_rows(small, "SELECT spec_id, n, density, elem_range FROM random_specs")
    }
    counts = {}
    for spec_id, i, j, v in first:
        s = specs[spec_id]
        assert 0 <= i < s["n"] and 0 <= j < s["n"]
        assert v != 0 and -s["elem_range"] <= v <= s["elem_range"] - 1 and v == int(v)
        counts[spec_id] = counts.get(spec_id, 0) + 1
    assert len({(s, i, j) for s, i, j, _ in first}) == len(first)
    for spec_id, s in specs.items():
        n2 = s["n"] * s["n"]
        draws = math.floor(s["density"] * n2 + 0.5)
        p = 1 - 1 / (2 * s["elem_range"])
        mean = n2 * (1 - (1 - p / n2) ** draws)
        sd = math.sqrt(max(mean, 1.0))
        assert abs(counts.get(spec_id, 0) - mean) <= 4 * sd + 1
