"""How much importance the directed edges of keyed graphs pass on to each vertex.

The ranks solve ``rank = (1 - damping) / n + damping * (what comes in along edges, and an equal share of what vertices without
a way out hold)``. Up to a factor for each graph, that is ``y = 1 / n + damping * P y`` with P for the edges alone, so
vertices without a way out need no care until the end, when ranks are scaled to sum to 1.

The iteration carries what is still missing: it goes once more along the edges, is added to ``y``, and shrinks. If it is
below ``e / n`` everywhere, all that can still follow is below ``e * y`` everywhere, since it spreads like the ``1 / n`` that ``y`` itself is made
of. So each graph stops on a proven relative error.

A graph that fits one task takes all its passes there, so its edges cross the network once. Larger ones take them as joins and sums.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matrixframe.operators.grid import index_range
from matrixframe.session import stage_table

# Passes along the edges before the error is checked, and for each table written.
PASSES = 5


# Vertices and edges of a graph that is ranked in one task.
TASK_SIZE = 4_000_000


def _ranked(i: np.ndarray, j: np.ndarray, n: int, damping: float, error: float) -> np.ndarray:
    """The ranks of all ``n`` vertices of one graph."""
    out = np.bincount(i, minlength=n)
    share = damping / out[i]
    onward = lambda missing: np.bincount(j, share * missing[i], n)
    y = np.full(n, 1 / (n - damping * np.count_nonzero(out)))
    missing = 1 / n + onward(y) - y
    y += missing
    # Scaling the ranks doubles the error at most.
    while np.abs(missing).max() * n > error / 2:
        for _ in range(PASSES):
            missing = onward(missing)
            y += missing
    return y / y.sum()


def page_ranks(
    adj: DataFrame, vertices: DataFrame, keys: list[str], damping: float = 0.85, error: float = 1e-6, task_size: int = TASK_SIZE
) -> DataFrame:
    """``(keys, i, rank)`` for every vertex in ``[0, n)``, each within a relative ``error``."""
    edges = adj.groupBy(*keys).agg(F.count(F.lit(1)).alias("__edges"))
    fits = F.col("n") + F.coalesce("__edges", F.lit(0)) <= task_size
    graphs = stage_table(
        vertices.select(*keys, F.col("n").cast("bigint").alias("n")).where("n > 0").join(edges, keys, "left").select(*keys, "n", fits.alias("__fits")),
        "graph-sizes",
    )
    small = graphs.where("__fits").select(*keys, "n")

    def rank(graph: pa.Table, links: pa.Table) -> pa.Table:
        n = graph["n"][0].as_py() if graph.num_rows else 0
        ranks = _ranked(links["i"].to_numpy(), links["j"].to_numpy(), n, damping, error) if n else np.empty(0)
        key = graph if n else links
        return pa.table({**{k: pa.repeat(key[k][0], n) for k in keys}, "i": np.arange(n), "rank": ranks})

    schema = ", ".join(f"{k} {vertices.schema[k].dataType.simpleString()}" for k in keys)
    links = adj.select(*keys, F.col("i").cast("bigint").alias("i"), F.col("j").cast("bigint").alias("j")).join(small.select(*keys), keys, "left_semi")
    found = small.groupBy(*keys).cogroup(links.groupBy(*keys)).applyInArrow(rank, f"{schema}, i long, rank double")
    large = graphs.where("NOT __fits").select(*keys, "n")
    if large.isEmpty():
        return found
    return found.unionByName(_ranks_by_joins(adj.join(large.select(*keys), keys, "left_semi"), large, keys, damping, error))


def _ranks_by_joins(adj: DataFrame, vertices: DataFrame, keys: list[str], damping: float, error: float) -> DataFrame:
    """Ranks of graphs too large for one task."""
    node = [*keys, "i"]
    out = adj.groupBy(*node).agg(F.count(F.lit(1)).alias("out"))
    links = stage_table(adj.select(*node, "j").join(out, node).select(*node, "j", (damping / F.col("out")).alias("share")), "rank-links")
    onward = lambda missing: (
        links.join(missing.select(*node, "missing"), node).groupBy(*keys, F.col("j").alias("i"))
        .agg(F.sum(F.col("share") * F.col("missing")).alias("missing"))
    )

    # The start sums to what the solution is likely to sum to, so what is missing sums to 0 and fades sooner.
    leaving = links.select(*node).distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias("leaving"))
    start = vertices.select(*keys, "n").join(leaving, keys, "left").select(
        *keys, "n", (1 / (F.col("n") - damping * F.coalesce("leaving", F.lit(0)))).alias("y")
    )
    every = index_range(start, "n", "i")
    along = onward(every.withColumnRenamed("y", "missing"))
    first = every.join(along, node, "left").select(
        *node, "n", "y", (1 / F.col("n") + F.coalesce("missing", F.lit(0.0)) - F.col("y")).alias("missing")
    )
    total = stage_table(first.withColumn("y", F.col("y") + F.col("missing")), "ranks")
    settled = []
    while True:
        # Scaling the ranks doubles the error at most.
        widest = total.groupBy(*keys).agg((F.max(F.abs("missing") * F.col("n")) <= error / 2).alias("done"))
        marked = total.join(widest, keys)
        settled.append(marked.where("done").select(*node, "y"))
        open_ = marked.where("not done").drop("done")
        if open_.isEmpty():
            break
        parts = [open_]
        for _ in range(PASSES):
            parts.append(onward(parts[-1]))
        rows = open_.select(*node, "n", "y", F.lit(0.0).alias("missing"))
        for k, part in enumerate(parts[1:], 1):
            last = F.col("missing") if k == PASSES else F.lit(0.0)
            rows = rows.unionByName(part.select(*node, F.lit(None).cast("long").alias("n"), F.col("missing").alias("y"), last.alias("missing")))
        total = stage_table(rows.groupBy(*node).agg(F.max("n").alias("n"), F.sum("y").alias("y"), F.sum("missing").alias("missing")), "ranks")
    found = settled[0]
    for more in settled[1:]:
        found = found.unionByName(more)
    return found.join(found.groupBy(*keys).agg(F.sum("y").alias("sum")), keys).select(*node, (F.col("y") / F.col("sum")).alias("rank"))
