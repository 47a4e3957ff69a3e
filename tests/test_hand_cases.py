"""Small hand-computed cases for the keyed operators."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from matrixframe.operators import  products
from matrixframe.operators import cells as cell_ops
from matrixframe.operators import graph as graph_ops
from matrixframe.sources import documents as docs

K = ["m"]

A = [(0, 0, 1.0), (0, 1, 2.0), (1, 1, 3.0), (1, 2, 4.0), (0, 2, 0.0), (1, 0, 0.0)]
B = [(0, 0, 2.0), (0, 1, 1.0), (1, 0, -1.0), (2, 1, 5.0), (1, 1, 0.0), (2, 0, 0.0)]
X = [(0, 1.0), (1, 0.5), (2, -2.0)]


def cells(spark, rows, key=1):
    return spark.createDataFrame([(key, i, j, float(v)) for i, j, v in rows], "m int, i bigint, j bigint, v double")


def rows_of(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_sparse_product_drops_cancelled_cells(spark):
    c = products.matmul(cells(spark, A), cells(spark, B), K)
    assert rows_of(c, "i", "j", "v") == [(0, 1, 1.0), (1, 0, -3.0), (1, 1, 20.0)]


def test_hot_inner_index_split_gives_same_product(spark):
    # A tiny work budget forces every inner index through the salted path.
    a, b = cells(spark, A), cells(spark, B)
    plain = rows_of(products.matmul(a, b, K), "i", "j", "v")
    spread = rows_of(products.matmul(a, b, K, work_budget=0), "i", "j", "v")
    assert plain == spread


def test_matvec_lists_every_row(spark):
    x = spark.createDataFrame([(1, i, v) for i, v in X], "m int, i bigint, v double")
    rows = spark.createDataFrame([(1, 3)], "m int, n_rows bigint")
    y = products.matvec(cells(spark, A), x, rows, K)
    assert rows_of(y, "i", "v") == [(0, 2.0), (1, -6.5), (2, 0.0)]


def test_row_of_product_is_dense(spark):
    c = products.matmul(cells(spark, A), cells(spark, B), K)
    shapes = spark.createDataFrame([(1, 2, 2)], "m int, n_rows bigint, n_cols bigint")
    assert rows_of(cell_ops.matrix_row(c, shapes, K, 0), "j", "v") == [(0, 0.0), (1, 1.0)]


def test_documents_are_one_based_and_round_trip(spark):
    c = products.matmul(cells(spark, A), cells(spark, B), K)
    d = docs.to_documents(c)
    assert sorted(r.doc_id for r in d.collect()) == ["1-2", "2-1", "2-2"]
    stores = spark.createDataFrame([(1, 2)], "m int, n bigint")
    log = d.withColumn("write_seq", F.lit(1).cast("bigint"))
    back = docs.from_documents(docs.current_documents(log, "m"), stores, "m")
    assert rows_of(back, "i", "j", "v") == rows_of(c, "i", "j", "v")


def test_duplicates_last_and_sum(spark):
    writes = spark.createDataFrame(
        [(1, 0, 0, 1.0, 0), (1, 0, 0, 5.0, 1), (1, 0, 1, 2.0, 2), (1, 0, 1, 0.0, 3), (1, 0, 1, 0.0, 3)],
        "m int, i bigint, j bigint, v double, seq bigint",
    )
    assert rows_of(cell_ops.resolve_last(writes, K), "i", "j", "v") == [(0, 0, 5.0), (0, 1, 0.0)]
    # The repeated (seq 3) write is a re-delivery and counts once.
    assert rows_of(cell_ops.resolve_sum(writes, K), "i", "j", "v") == [(0, 0, 6.0), (0, 1, 2.0)]


def test_add_keeps_cells_that_sum_to_zero(spark):
    a = cells(spark, [(0, 0, 1.0), (0, 1, 2.0)])
    b = cells(spark, [(0, 0, -1.0), (1, 1, 3.0)])
    assert rows_of(cell_ops.add(a, b, K), "i", "j", "v") == [(0, 0, 0.0), (0, 1, 2.0), (1, 1, 3.0)]


GRAPHS = [
    # (edges, n, failing pairs, failing pairs with the anti-diagonal exempt)
    ([(0, 1), (1, 2), (2, 0)], 3, [], []),
    ([(0, 1), (1, 2), (2, 3), (3, 0)], 4, [(0, 3), (1, 0), (2, 1), (3, 2)], [(1, 0), (3, 2)]),
    ([(0, 1), (1, 0), (1, 2), (2, 1), (2, 3), (3, 2)], 4, [(0, 3), (3, 0)], []),
    ([(0, 1), (1, 0)], 3, [(0, 2), (1, 2), (2, 0), (2, 1)], [(1, 2), (2, 1)]),
]


@pytest.mark.parametrize("edges,n,failing,failing_exempt", GRAPHS)
def test_shallow_verdicts(spark, edges, n, failing, failing_exempt):
    e = spark.createDataFrame([(1, s, d) for s, d in edges], "m int, src bigint, dst bigint")
    vertices = spark.createDataFrame([(1, n)], "m int, n bigint")
    adj = graph_ops.adjacency(e, vertices, K)
    for exempt, expected in ((False, failing), (True, failing_exempt)):
        pairs = rows_of(graph_ops.unreachable_pairs(adj, vertices, K, exempt), "i", "j")
        assert pairs == expected
        verdict = graph_ops.shallow_verdict(adj, vertices, K, exempt).collect()[0]
        assert verdict.is_shallow == (not expected)
        assert verdict.failing_pairs == len(expected)
        assert (verdict.witness_i, verdict.witness_j) == (expected[0] if expected else (None, None))


def test_adjacency_ignores_weight_and_repeats(spark):
    e = spark.createDataFrame(
        [(1, 0, 1, 0.0), (1, 0, 1, 1.0), (1, 1, 1, None), (1, 2, 5, 1.0), (2, 0, 1, 1.0)],
        "m int, src bigint, dst bigint, weight double",
    )
    vertices = spark.createDataFrame([(1, 3)], "m int, n bigint")
    adj = graph_ops.adjacency(e, vertices, K)
    assert rows_of(adj, "m", "i", "j") == [(1, 0, 1), (1, 1, 1)]


def test_cells_are_numbered_across_strips_and_runs(spark, monkeypatch):
    monkeypatch.setattr(cell_ops, "STRIP_ROWS", 3)
    monkeypatch.setattr(cell_ops, "RUN_COLUMNS", 4)
    rows = [(k, i, j, v) for k in ("a", "b") for i in range(0, 11, 2) for j in range(i % 3, 13, 3) for v in (1.0, -2.0)]
    df = spark.createDataFrame(rows + rows[:5], "k string, i long, j long, v double")
    found = {tuple(r) for r in cell_ops.sorted_triples(df, ["k"]).collect()}
    expected = {(k, n, *r[1:]) for k in ("a", "b") for n, r in enumerate(sorted(r for r in rows if r[0] == k))}
    assert found == expected


def test_densify_fills_every_shape(spark):
    cells = spark.createDataFrame([(1, 0, 1, 2.5), (1, 1, 0, 0.0)], "m long, i long, j long, v double")
    shapes = spark.createDataFrame([(1, 2, 2), (2, 1, 2), (3, 0, 4), (4, 4, 0)], "m long, n_rows long, n_cols long")
    found = sorted(tuple(r) for r in cell_ops.densify(cells, shapes, ["m"]).collect())
    assert found == [(1, 0, 0, 0.0), (1, 0, 1, 2.5), (1, 1, 0, 0.0), (1, 1, 1, 0.0), (2, 0, 0, 0.0), (2, 0, 1, 0.0)]
