"""Directed-graph operators on keyed adjacency matrices.

A graph is an adjacency DataFrame ``(keys..., i, j, v = 1.0)`` with one row
per distinct directed edge, and a vertex table ``(keys..., n)``. Vertices
without edges exist only through ``n``.

Quadratic answers (unreachable pairs) are produced output-sensitively: per
source vertex, the targets it reaches are sorted where they are found and only the gaps between
them are expanded, so no task ever lists all ``n * n`` candidate pairs.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType
from pyspark.sql.window import Window

from matrixframe.functions.paths import distances, gaps
from matrixframe.operators.components import connected_components
from matrixframe.operators.grid import index_range
from matrixframe.operators.products import DEFAULT_WORK_BUDGET, by_parts, inner_join_spread, matmul, part_sums
from matrixframe.session import stage_table

# Levels of a path search that go one edge further each; then the length doubles.
SINGLE_STEPS = 16
# Tasks that one graph's edges are copied to for a path search.
MOST_SEARCHES = 64
# Above any vertex number, and exact as a double with one added.
ROUTE = float(1 << 50)


def adjacency(edges: DataFrame, vertices: DataFrame, keys: list[str]) -> DataFrame:
    """0/1 adjacency from an edge list ``(keys, src, dst, ...)``.

    Edges with an end outside ``[0, n)`` or of an unknown graph are dropped;
    weights are ignored (a weight of 0 or null is still an edge); repeated
    edges collapse; self-loops stay.
    """
    return (
        edges.select(*keys, "src", "dst")
        .join(vertices.select(*keys, "n"), keys)
        .where((F.col("src") >= 0) & (F.col("src") < F.col("n")) & (F.col("dst") >= 0) & (F.col("dst") < F.col("n")))
        .select(*keys, F.col("src").alias("i"), F.col("dst").alias("j"))
        .distinct()
        .withColumn("v", F.lit(1.0))
    )


def _and_staying(m: DataFrame, keys: list[str], weight: float = 1.0) -> DataFrame:
    """The edges of ``m`` and a step of weight ``weight`` from each target to itself, as ``(keys, i, j, v)``."""
    edges = m.select(*keys, "i", "j", F.lit(1.0).alias("v"))
    return edges.unionByName(m.select(*keys, F.col("j").alias("i"), "j").distinct().withColumn("v", F.lit(weight)))


def two_hop_counts(adj: DataFrame, keys: list[str], work_budget: int = DEFAULT_WORK_BUDGET) -> DataFrame:
    """Number of two-edge walks ``i -> k -> j`` per pair that has one."""
    edges = adj.select(*keys, "i", "j", F.lit(1.0).alias("v"))
    return matmul(edges, edges, keys, work_budget).select(*keys, "i", "j", F.col("v").cast("bigint").alias("walks"))


def two_hop_reach(adj: DataFrame, keys: list[str], work_budget: int = DEFAULT_WORK_BUDGET) -> DataFrame:
    """Walks of one or two edges per pair: ``A + A.A = A.(A + I)``; every listed pair is reachable."""
    edges = adj.select(*keys, "i", "j", F.lit(1.0).alias("v"))
    return matmul(edges, _and_staying(adj, keys), keys, work_budget).select(*keys, "i", "j", F.col("v").cast("bigint").alias("walks"))


def reached_pairs(adj: DataFrame, keys: list[str], work_budget: int = DEFAULT_WORK_BUDGET) -> DataFrame:
    """Distinct ``(keys, i, j)``, ``i != j``, joined by a walk of one or two edges."""
    return two_hop_reach(adj, keys, work_budget).where(F.col("i") != F.col("j")).select(*keys, "i", "j")


def failing_gaps(
    adj: DataFrame,
    vertices: DataFrame,
    keys: list[str],
    exempt_antidiagonal: bool = False,
    work_budget: int = DEFAULT_WORK_BUDGET,
) -> DataFrame:
    """Runs of failing targets per source: ``(keys, i, lo, hi)`` with ``lo <= hi``.

    A pair fails when ``i != j``, there is no walk of one or two edges, and
    (with the exemption) ``i + j != n - 1``. The task that finds all targets of a source also finds the gaps between
    them, so reached pairs are never passed on.
    """
    sizes = vertices.select(*keys, F.col("n").cast("bigint").alias("n")).distinct()
    edges = adj.select(*keys, "i", F.col("j").alias("k"), F.lit(1.0).alias("v")).join(sizes, keys)
    onward = _and_staying(adj, keys).withColumnRenamed("i", "k")

    def missed(a: pa.Table, b: pa.Table) -> dict:
        source, target, _ = part_sums(a, b)
        return dict(zip(("i", "lo", "hi"), gaps(source, target, a["n"][0].as_py(), exempt_antidiagonal)))

    found = by_parts(edges, onward, keys, missed, StructType().add("i", "long").add("lo", "long").add("hi", "long"), work_budget, whole_rows=True)
    # Sources without edges miss every target.
    idle = index_range(sizes, "n", "i").join(adj.select(*keys, "i").distinct(), [*keys, "i"], "left_anti")
    fixed = [F.lit(-1).cast("bigint"), F.col("i"), F.col("n")] + ([F.col("n") - 1 - F.col("i")] if exempt_antidiagonal else [])
    ends = F.array_sort(F.array(*fixed))
    between = F.arrays_zip((F.slice(ends, 1, len(fixed) - 1)).alias("before"), (F.slice(ends, 2, len(fixed) - 1)).alias("after"))
    alone = idle.select(*keys, "i", F.inline(between).alias("before", "after")).where("after - before > 1")
    return found.unionByName(alone.select(*keys, "i", (F.col("before") + 1).alias("lo"), (F.col("after") - 1).alias("hi")))


def unreachable_pairs(
    adj: DataFrame,
    vertices: DataFrame,
    keys: list[str],
    exempt_antidiagonal: bool = False,
    work_budget: int = DEFAULT_WORK_BUDGET,
) -> DataFrame:
    """Ordered pairs of distinct vertices with no walk of one or two edges."""
    runs = failing_gaps(adj, vertices, keys, exempt_antidiagonal, work_budget)
    return runs.select(*keys, "i", F.explode(F.sequence("lo", "hi")).alias("j"))


def shallow_verdict(
    adj: DataFrame,
    vertices: DataFrame,
    keys: list[str],
    exempt_antidiagonal: bool = False,
    work_budget: int = DEFAULT_WORK_BUDGET,
) -> DataFrame:
    """Whether every vertex reaches every other within two edges.

    One row per graph of ``vertices``: ``n, is_shallow, failing_pairs,
    witness_i, witness_j`` (the smallest failing pair, null when shallow).
    Reached targets are only counted for each source. Gaps between them are sought
    for one source of each graph, the smallest that misses any.
    """
    exempt = F.lit(exempt_antidiagonal)
    opposite = F.col("n") - 1 - F.col("i")
    reached = reached_pairs(adj, keys, work_budget).join(vertices.select(*keys, "n"), keys)
    counts = reached.where(~(exempt & (F.col("j") == opposite))).groupBy(*keys, "i").agg(F.count(F.lit(1)).alias("__reached"))
    sources = index_range(vertices.select(*keys, "n"), "n", "i").join(counts, [*keys, "i"], "left")
    never_fails = F.when(exempt & (F.col("i") != opposite), 1).otherwise(0)
    missing = F.col("n") - 1 - never_fails - F.coalesce(F.col("__reached"), F.lit(0))
    per_graph = stage_table(
        sources.select(*keys, "i", missing.alias("__missing")).where("__missing > 0")
        .groupBy(*keys).agg(F.sum("__missing").cast("bigint").alias("__failing"), F.min("i").alias("i")),
        "failing-sources",
    )
    onward = adj.select(*keys, "i", "j")
    one = onward.join(per_graph.select(*keys, "i"), [*keys, "i"])
    two = one.withColumnRenamed("j", "__k").join(onward.withColumnRenamed("i", "__k"), [*keys, "__k"]).select(*keys, "i", "j")
    source = per_graph.join(vertices.select(*keys, "n"), keys)
    fixed = [F.col("i"), F.lit(-1).cast("bigint")] + ([opposite] if exempt_antidiagonal else [])
    blocked = source.select(*keys, F.explode(F.array(*fixed)).alias("j")).unionByName(one.unionByName(two).select(*keys, "j")).distinct()
    following = F.lead("j").over(Window.partitionBy(*keys).orderBy("j"))
    first_gap = (
        blocked.withColumn("__next", following).where(F.col("__next").isNull() | (F.col("__next") > F.col("j") + 1))
        .groupBy(*keys).agg((F.min("j") + 1).alias("__target"))
    )
    per_graph = per_graph.join(first_gap, keys)
    return (
        vertices.select(*keys, F.col("n").cast("bigint").alias("n"))
        .join(per_graph, keys, "left")
        .select(
            *keys,
            "n",
            (F.coalesce(F.col("__failing"), F.lit(0)) == 0).alias("is_shallow"),
            F.coalesce(F.col("__failing"), F.lit(0)).cast("bigint").alias("failing_pairs"),
            F.col("i").cast("bigint").alias("witness_i"),
            F.col("__target").cast("bigint").alias("witness_j"),
        )
    )


def critical_edges(adj: DataFrame, keys: list[str], work_budget: int = DEFAULT_WORK_BUDGET) -> DataFrame:
    """``(keys, i, j, lost_pairs)``: for each edge, how many pairs have no walk of one or two edges without it.

    A pair's routes are its direct edge and the walks over a third vertex; no two of them have an edge in common. (A walk
    that stays at either end for one step needs the direct edge as well.) So a pair depends on an edge only if it has a single route, and then on each
    edge of that route. Routes are counted for all pairs at once instead of leaving out one edge after the other.
    """
    edges = stage_table(adj.select(*keys, "i", "j"), "graph-edges")
    plain = edges.where("i <> j")
    # A route adds ROUTE and the vertex it goes over, which is its target for the direct edge. Below twice ROUTE there is one route.
    over = plain.select(*keys, "i", "j", (F.col("j") + F.lit(ROUTE)).alias("v"))
    routes = matmul(over, _and_staying(plain, keys), keys, work_budget).where("i <> j")
    single = routes.where(F.col("v") < 2 * ROUTE).select(*keys, "i", "j", (F.col("v") - ROUTE).cast("bigint").alias("k"))
    edge = lambda i, j: F.struct(F.col(i).alias("i"), F.col(j).alias("j"))
    used = F.when(F.col("k") == F.col("j"), F.array(edge("i", "j"))).otherwise(F.array(edge("i", "k"), edge("k", "j")))
    lost = single.select(*keys, F.explode(used).alias("e")).groupBy(*keys, "e.i", "e.j").agg(F.count(F.lit(1)).alias("lost_pairs"))
    return edges.join(lost, [*keys, "i", "j"], "left").select(*keys, "i", "j", F.coalesce("lost_pairs", F.lit(0)).cast("bigint").alias("lost_pairs"))


def weak_components(adj: DataFrame, vertices: DataFrame, keys: list[str]) -> DataFrame:
    """``(keys, i, component)``: the smallest vertex that each vertex is joined to, edges taken either way.

    Vertices without edges, or with only a self-loop, are their own component.
    """
    vertex = lambda end: F.struct(*keys, F.col(end).cast("bigint").alias("i"))
    found = connected_components(adj.select(vertex("i").alias("a"), vertex("j").alias("b"))).select(
        "vertex.*", F.col("component.i").alias("component")
    )
    return index_range(vertices.select(*keys, "n"), "n", "i").join(found, [*keys, "i"], "left").select(
        *keys, "i", F.coalesce("component", "i").alias("component")
    )


def reach_coverage(
    adj: DataFrame, vertices: DataFrame, keys: list[str], work_budget: int = DEFAULT_WORK_BUDGET
) -> DataFrame:
    """Per vertex: other vertices reached within two edges, and how many are missed."""
    reached = reached_pairs(adj, keys, work_budget).groupBy(*keys, "i").agg(F.count(F.lit(1)).alias("reached"))
    sources = index_range(vertices.select(*keys, "n"), "n", "i")
    return sources.join(reached, [*keys, "i"], "left").select(
        *keys,
        "i",
        F.coalesce(F.col("reached"), F.lit(0)).cast("bigint").alias("reached"),
        (F.col("n") - 1 - F.coalesce(F.col("reached"), F.lit(0))).cast("bigint").alias("missing"),
    )


def hop_distances(
    adj: DataFrame,
    keys: list[str],
    max_hops: int | None = None,
    work_budget: int = DEFAULT_WORK_BUDGET,
) -> DataFrame:
    """Shortest directed distance of every pair ``i != j`` joined by a path of up to ``max_hops`` edges.

    Graphs are searched breadth-first from many sources at once: a task has some of a graph's sources, with up to
    ``work_budget`` pairs, and its edges. Only edges cross the network, and finished distances come out. A graph that would take more than
    ``MOST_SEARCHES`` such tasks is searched level by level with all its edges dealt out, see ``_distances_by_level``.
    """
    edges = stage_table(adj.where(F.col("i") != F.col("j")).select(*keys, "i", "j").distinct(), "graph-edges")
    ends = F.greatest(F.max("i"), F.max("j")) - F.least(F.min("i"), F.min("j")) + 1
    edge_count = F.count(F.lit(1))
    # No more sources than edges, and no more targets.
    pairs = F.least(edge_count, ends).cast("double") * F.least(edge_count, ends)
    searches = stage_table(edges.groupBy(*keys).agg(F.ceil(pairs / max(1, work_budget)).alias("__searches")), "graph-searches")
    small = edges.join(searches.where(F.col("__searches") <= MOST_SEARCHES), keys)
    parts = small.select(*keys, F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("__searches") - 1)).alias("__part"), "__searches", "i", "j")

    def search(table: pa.Table) -> pa.Table:
        part, of, i, j = (table[c].to_numpy() for c in ("__part", "__searches", "i", "j"))
        source, target, hops = distances(i, j, int(part[0]), int(of[0]), max_hops)
        return pa.table({**{k: pa.repeat(table[k][0], len(hops)) for k in keys}, "i": source, "j": target, "hops": hops})

    schema = StructType(
        [f for f in edges.schema.fields if f.name in keys] + [StructField("i", LongType()), StructField("j", LongType()), StructField("hops", IntegerType())]
    )
    found = parts.groupBy(*keys, "__part").applyInArrow(search, schema)
    large = searches.where(F.col("__searches") > MOST_SEARCHES)
    if large.isEmpty():
        return found
    rest = stage_table(edges.join(large.select(*keys), keys), "graph-edges")
    return found.unionByName(_distances_by_level(rest, keys, max_hops, work_budget))


def _distances_by_level(edges: DataFrame, keys: list[str], max_hops: int | None, work_budget: int) -> DataFrame:
    """Distances in graphs too large to be searched in single tasks.

    Each level
    joins the newest frontier with the edges and keeps the targets not seen
    before. After ``SINGLE_STEPS`` levels only long paths are left, and the
    known length L doubles instead: a path of up to 2 L edges is one of exactly
    L edges followed by a known one. Each level is written to the shared
    folder, so a lost executor recomputes at most one level.
    Stops when no new pair appears, or after ``max_hops`` levels.
    """
    pair = [*keys, "src", "dst"]
    known = edges.select(*keys, F.col("i").alias("src"), F.col("j").alias("dst"), F.lit(1).alias("hops"))
    frontier, hops = known, 1
    while (max_hops is None or hops < max_hops) and not frontier.isEmpty():
        if hops < SINGLE_STEPS or max_hops is not None:
            onward, reach = edges.select(*keys, F.col("i").alias("k"), F.col("j").alias("dst"), F.lit(1).alias("more")), hops + 1
        else:
            onward, reach = known.select(*keys, F.col("src").alias("k"), "dst", F.col("hops").alias("more")), 2 * hops
        step = inner_join_spread(
            frontier.select(*keys, "src", F.col("dst").alias("k")), onward, keys, ["src"], ["dst", "more"], work_budget
        )
        found = step.where(F.col("src") != F.col("dst")).groupBy(*pair).agg((F.min("more") + hops).cast("int").alias("hops"))
        found = stage_table(found.join(known.select(*pair), pair, "left_anti"), "graph-level")
        known, hops = known.unionByName(found), reach
        frontier = found.where(F.col("hops") == hops)
    return known.select(*keys, F.col("src").alias("i"), F.col("dst").alias("j"), F.col("hops").cast("int"))


def diameter(
    distances: DataFrame, vertices: DataFrame, keys: list[str]
) -> DataFrame:
    """Unreachable ordered pairs and, when there are none, the longest shortest path."""
    per_graph = distances.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("__reached"), F.max("hops").alias("__longest")
    )
    n = F.col("n").cast("bigint")
    unreachable = n * (n - 1) - F.coalesce(F.col("__reached"), F.lit(0))
    return vertices.select(*keys, "n").join(per_graph, keys, "left").select(
        *keys,
        n.alias("n"),
        unreachable.cast("bigint").alias("unreachable"),
        F.when(n <= 1, F.lit(0))
        .when(unreachable == 0, F.col("__longest"))
        .cast("int")
        .alias("diameter"),
    )
