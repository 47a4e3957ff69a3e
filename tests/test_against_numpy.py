"""Products, statistics and graph operators against NumPy and brute force on random inputs."""

from __future__ import annotations

import collections

import numpy as np
import pytest

from matrixframe.operators import products
from matrixframe.operators import graph as graph_ops

K = ["m"]


def random_matrix(rng, rows, cols, density, integer=True):
    values = rng.integers(-5, 6, size=(rows, cols)).astype(float) if integer else rng.normal(size=(rows, cols))
    mask = rng.random((rows, cols)) < density
    return np.where(mask, values, 0.0), mask


def to_cells(spark, key, m, mask):
    rows = [(key, int(i), int(j), float(m[i, j])) for i, j in zip(*np.nonzero(mask))]
    return rows


def frame(spark, rows):
    return spark.createDataFrame(rows, "m int, i bigint, j bigint, v double")


def as_dict(df, value="v"):
    return {(r.m, r.i, r.j): r[value] for r in df.collect()}


@pytest.fixture(scope="module")
def cases():
    rng = np.random.default_rng(7)
    shapes = [(5, 7, 3), (12, 4, 9), (1, 30, 2), (20, 20, 20), (3, 3, 1)]
    out = []
    for key, (r, k, c) in enumerate(shapes):
        a, ma = random_matrix(rng, r, k, 0.4)
        b, mb = random_matrix(rng, k, c, 0.5)
        out.append((key, a, ma, b, mb))
    return out


def test_gram_power_and_join_size(spark, cases):
    rows = []
    for key, a, ma, _, _ in cases:
        rows += to_cells(spark, key, a, ma)
    df = frame(spark, rows)
    gram = {(r.m, r.p, r.q): r.v for r in products.gram(df, K).collect()}
    sizes = {r.m: r for r in products.join_size(df, df.select("m", "j", "i", "v").toDF("m", "i", "j", "v"), K).collect()}
    for key, a, ma, _, _ in cases:
        g = a.T @ a
        expected = {(key, p, q): g[p, q] for p, q in zip(*np.nonzero(g))}
        assert {c: v for c, v in gram.items() if c[0] == key} == expected
        # A times its transpose: term(k) = nnz(column k)^2.
        nz = (a != 0).sum(axis=0)
        assert sizes[key].join_rows == int((nz * nz).sum())
        assert sizes[key].max_term == int((nz * nz).max())
        assert sizes[key].k_of_max == int(np.argmax(nz * nz))
    square = [c for c in cases if c[1].shape[0] == c[1].shape[1]]
    sq_rows = []
    for key, a, ma, _, _ in square:
        sq_rows += to_cells(spark, key, a, ma)
    cube = as_dict(products.power(frame(spark, sq_rows), K, 3))
    for key, a, _, _, _ in square:
        p = a @ a @ a
        expected = {(key, i, j): p[i, j] for i, j in zip(*np.nonzero(p))}
        assert {c: v for c, v in cube.items() if c[0] == key} == expected


def test_product_size_estimate_and_norm(spark):
    rng = np.random.default_rng(11)
    a, ma = random_matrix(rng, 40, 300, 0.05)
    b, mb = random_matrix(rng, 300, 2000, 0.3)
    a_df = frame(spark, to_cells(spark, 0, a, ma))
    b_df = frame(spark, to_cells(spark, 0, b, mb))
    true_cells = int(((a != 0).astype(int) @ (b != 0).astype(int) > 0).sum())
    est = products.product_cells_estimate(a_df, b_df, K).collect()[0].est_cells
    assert est == pytest.approx(true_cells, rel=0.1)


@pytest.mark.parametrize("width", [845, 1140, 3000, 20000])
def test_product_size_estimate_of_full_rows(spark, width):
    a = spark.range(6).selectExpr("0L as dataset_id", "id div 3 as i", "id % 3 as j", "1.0D as v")
    b = spark.range(3 * width).selectExpr("0L as dataset_id", f"id div {width} as i", f"id % {width} as j", "2.0D as v")
    found = products.product_cells_estimate(a, b, ["dataset_id"]).first().est_cells
    assert found == pytest.approx(2 * width, rel=0.06)


def bfs_distances(n, edges):
    out = collections.defaultdict(set)
    for s, d in edges:
        out[s].add(d)
    dist = {}
    for s in range(n):
        seen = {s: 0}
        frontier = [s]
        while frontier:
            nxt = []
            for u in frontier:
                for w in out[u]:
                    if w not in seen:
                        seen[w] = seen[u] + 1
                        nxt.append(w)
            frontier = nxt
        for t, h in seen.items():
            if t != s:
                dist[(s, t)] = h
    return dist


def test_graph_operators_match_breadth_first_search(spark):
    rng = np.random.default_rng(3)
    graphs = []
    for key, (n, m) in enumerate([(6, 8), (15, 25), (30, 40), (1, 0), (9, 30)]):
        edges = {(int(rng.integers(n)), int(rng.integers(n))) for _ in range(m)}
        if key == 4:
            # A hub joined both ways to every vertex.
            edges |= {(0, v) for v in range(n)} | {(v, 0) for v in range(n)}
        graphs.append((key, n, sorted(edges)))
    e = spark.createDataFrame([(k, s, d) for k, _, es in graphs for s, d in es], "m int, src bigint, dst bigint")
    vertices = spark.createDataFrame([(k, n) for k, n, _ in graphs], "m int, n bigint")
    adj = graph_ops.adjacency(e, vertices, K)
    hops = {(r.m, r.i, r.j): r.hops for r in graph_ops.hop_distances(adj, K, work_budget=1).collect()}
    unreachable = {(r.m, r.i, r.j) for r in graph_ops.unreachable_pairs(adj, vertices, K).collect()}
    coverage = {(r.m, r.i): (r.reached, r.missing) for r in graph_ops.reach_coverage(adj, vertices, K).collect()}
    diameters = {r.m: (r.unreachable, r.diameter) for r in graph_ops.diameter(graph_ops.hop_distances(adj, K), vertices, K).collect()}
    walks = {(r.m, r.i, r.j): r.walks for r in graph_ops.two_hop_counts(adj, K).collect()}
    for key, n, edges in graphs:
        dist = bfs_distances(n, edges)
        assert {c[1:]: h for c, h in hops.items() if c[0] == key} == dist
        expected_failing = {(key, i, j) for i in range(n) for j in range(n) if i != j and dist.get((i, j), 99) > 2}
        assert {c for c in unreachable if c[0] == key} == expected_failing
        for i in range(n):
            reached = sum(1 for j in range(n) if j != i and dist.get((i, j), 99) <= 2)
            assert coverage[(key, i)] == (reached, n - 1 - reached)
        missing = n * (n - 1) - len(dist)
        assert diameters[key] == (missing, (max(dist.values()) if dist else 0) if missing == 0 else None)
        a = np.zeros((n, n), dtype=int)
        for s, d in edges:
            a[s, d] = 1
        two = a @ a
        assert {c[1:]: w for c, w in walks.items() if c[0] == key} == {
            (i, j): int(two[i, j]) for i, j in zip(*np.nonzero(two))
        }
