"""Products and path searches finish their sums inside tasks, so that only operands cross the network."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matrixframe.operators import graph, products

K = ["m"]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def banded(spark, n: int = 40, width: int = 9):
    cells = spark.range(n).select(F.lit(1).alias("m"), F.col("id").alias("i"), F.explode(F.sequence(F.lit(0), F.lit(width))).alias("d"))
    return cells.select("m", "i", ((F.col("i") * 3 + F.col("d")) % n).alias("j"), (F.col("d") - 4).cast("double").alias("v"))


def same_cells(a, b) -> bool:
    return sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_gram_cells_leave_their_task_finished(spark):
    m = banded(spark)
    gram = products.gram(m, K)
    assert "Aggregate" not in plan(gram)
    # One part or many, the cells are the same.
    assert same_cells(gram, products.gram(m, K, work_budget=100))


def test_last_factor_of_a_power_leaves_its_task_finished(spark):
    m = banded(spark)
    cube = products.power(m, K, 3)
    assert "Aggregate" not in plan(cube)
    assert same_cells(cube, products.power(m, K, 3, work_budget=100))


def test_closure_is_searched_without_passing_pairs_on(spark):
    edges = banded(spark).where("d < 2")
    found = graph.hop_distances(edges, K)
    # Level by level, the pairs known so far were joined again and again.
    assert "Join" not in plan(found).replace("BroadcastHashJoin", "")
    assert same_cells(found, graph.hop_distances(edges, K, work_budget=1))


def test_short_distances_leave_their_task_finished(spark):
    edges = banded(spark).where("d < 2")
    near = graph.hop_distances(edges, K, max_hops=3)
    assert "Aggregate" not in plan(near)
    assert same_cells(near, graph.hop_distances(edges, K, max_hops=3, work_budget=1))


def test_diameter_needs_one_sum_over_finished_distances(spark):
    edges, vertices = banded(spark).where("d < 2"), spark.sql("SELECT 1 AS m, 40L AS n")
    far = graph.diameter(graph.hop_distances(edges, K), vertices, K)
    assert "anti" not in plan(far).lower()
    assert same_cells(far, graph.diameter(graph.hop_distances(edges, K, work_budget=1), vertices, K))


def test_norm_of_a_wide_product_is_estimated_from_few_places(spark):
    m = banded(spark, 600)
    exact = products.matmul(m, m, K).agg(F.sqrt(F.sum(F.col("v") * F.col("v")))).first()[0]
    small = products.product_norm_estimate(m, m, K)
    assert abs(small.first().est_norm - exact) <= 1e-9 * exact
    folded = products.product_norm_estimate(m, m, K, places=256)
    assert abs(folded.first().est_norm - exact) < 0.25 * exact
    # One product and one sum of squares; no second product over the inner index.
    assert plan(small).count("CoGroups") == 1


def test_cells_go_only_to_parts_where_they_meet_others(spark):
    # A diagonal matrix times itself: each cell meets a single other one, however many parts there are.
    m = spark.range(64).select(F.lit(1).alias("m"), F.col("id").alias("i"), F.col("id").alias("k"))
    received = products.by_parts(
        m, m.withColumnRenamed("i", "j"), K, lambda a, b: {"cells": [a.num_rows + b.num_rows]}, StructType().add("cells", "long"), work_budget=1
    )
    assert received.agg(F.sum("cells")).first()[0] == 128


def test_gaps_between_targets_are_found_where_the_targets_are(spark):
    # Vertices 40 to 44 have no edges.
    edges, vertices = banded(spark).where("d < 2"), spark.sql("SELECT 1 AS m, 45L AS n")
    for exempt in (False, True):
        missed = graph.unreachable_pairs(edges, vertices, K, exempt)
        assert "Window" not in plan(missed)
        reached = {(r.i, r.j) for r in graph.two_hop_reach(edges, K).collect()}
        expected = [(1, i, j) for i in range(45) for j in range(45) if i != j and (i, j) not in reached and not (exempt and i + j == 44)]
        assert sorted(map(tuple, missed.collect())) == expected
        assert same_cells(missed, graph.unreachable_pairs(edges, vertices, K, exempt, work_budget=100))


def test_exempt_pairs_need_no_sort_of_reached_pairs(spark):
    # 0 reaches 1; 2 and 3 have no edges, and i + j = 3 is exempt.
    edges, vertices = spark.sql("SELECT 1 AS m, 0L AS i, 1L AS j"), spark.sql("SELECT 1 AS m, 4L AS n")
    missed = graph.unreachable_pairs(edges, vertices, K, True)
    assert "Window" not in plan(missed)
    assert sorted((r.i, r.j) for r in missed.collect()) == [(0, 2), (1, 0), (1, 3), (2, 0), (2, 3), (3, 1), (3, 2)]
