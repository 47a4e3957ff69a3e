"""Nearest vectors against a comparison with all rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from matrixframe.llm import nearest
from matrixframe.llm.nearest import nearest_vectors


def _expected(ids: np.ndarray, vectors: np.ndarray, q: int, k: int) -> list[int]:
    scores = vectors @ vectors[q]
    order = np.lexsort((ids, -scores))
    return ids[order[ids[order] != ids[q]]][:k].tolist()


@pytest.mark.parametrize("spread", [0.1, 3.0])
def test_recall_and_scores(spark, monkeypatch, spread):
    monkeypatch.setattr(nearest, "LEAF_ROWS", 100)
    monkeypatch.setattr(nearest, "BLOCK_NUMBERS", 1000)  # leaves in several blocks
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(30, 16))[rng.integers(0, 30, 4000)] + spread * rng.normal(size=(4000, 16))
    rows = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got: dict[int, list] = {}
    for r in nearest_vectors(rows, F.col("vec_id") % 20 == 0, k=10).orderBy("query_id", "rank").collect():
        assert r.score == pytest.approx(float(vectors[r.query_id] @ vectors[r.vec_id]), rel=1e-12, abs=1e-12)
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert set(got) == set(range(0, 4000, 20)) and all(len(g) == 10 for g in got.values())
    ids = np.arange(4000)
    assert np.mean([len(set(g) & set(_expected(ids, vectors, q, 10))) / 10 for q, g in got.items()]) >= 0.9


def test_copies_ties_and_rows_that_take_no_part(spark):
    same = [1.0, 0.0]
    rows = [(k, same) for k in range(100)] + [(200, [0.5, 0.5]), (201, [0.5, -0.5]), (202, [2.0]), (203, None), (204, []), (205, [0.0, -0.0]),
                                              (206, [float("nan"), 1.0]), (207, [None, 1.0]), (208, [float("inf"), 1.0]), (None, same), (40, same)]
    found = nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 40 == 0, k=5).collect()
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in found}
    assert {q for q, _ in got} == {0, 40, 80, 200}
    assert [got[0, k] for k in range(1, 6)] == [(202, 2.0), (1, 1.0), (2, 1.0), (3, 1.0), (4, 1.0)]
    assert [got[80, k] for k in range(1, 6)] == [(202, 2.0), (0, 1.0), (1, 1.0), (2, 1.0), (3, 1.0)]
    assert got[200, 1] == (202, 1.0)


def test_few_rows_and_none(spark):
    two = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id long, embedding array<double>")
    assert [tuple(r) for r in nearest_vectors(two, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 2.0)]
    assert nearest_vectors(two.where("vec_id > 5"), F.lit(True)).collect() == []
