"""Connected components of undirected graphs of any size.

Alternates two contractions until the edges form stars: every vertex hands its
larger neighbours to its smallest neighbour, then its smaller neighbours to
their minimum. Each pass is a grouped minimum and a join, so a vertex with
very many edges is aggregated before it is shuffled and Spark can split it in
the join. The number of passes grows with the logarithm of the graph's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matrixframe.session import stage_table


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
    return (
        both.where("b > a").join(least, "a")
        .select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    # Every edge points from its larger vertex a to its smaller vertex b.
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    joined = edges.join(least, "a")
    return (
        joined.select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        .select("e.*").where("a <> b").distinct()
    )


def connected_components(edges: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """``(vertex, component)`` for every vertex that has an edge to another one.

    ``component`` is the smallest vertex that can be reached. Edges with a null
    end and self-loops are ignored; repeated edges count once.
    """
    a, b = F.col(left), F.col(right)
    current = stage_table(
        edges.where(a.isNotNull() & b.isNotNull() & (a != b))
        .select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(),
        "components",
    )
    figures = F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    before = current.agg(*figures).first()
    while before[0]:
        current = stage_table(_small_star(_large_star(current)), "components")
        after = current.agg(*figures).first()
        if after == before:
            break
        before = after
    roots = current.select(F.col("b").alias("vertex")).distinct()
    return current.select(F.col("a").alias("vertex"), F.col("b").alias("component")).unionByName(
        roots.select("vertex", F.col("vertex").alias("component"))
    )
