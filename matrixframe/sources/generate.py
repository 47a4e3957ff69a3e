"""Seeded random sparse matrices, generated in parallel and reproducibly.

Each draw ``d`` of a spec picks a cell and an integer value from 64-bit
hashes of ``(draw_key, d, field)``, so the result depends only on the spec,
never on partitioning or task order. Draws with value 0 are skipped; when a
cell is drawn again, the later draw wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matrixframe.operators.grid import index_range


def _uniform(draw_key, draw, field: str, modulus) -> F.Column:
    return F.pmod(F.xxhash64(draw_key, draw, F.lit(field)), modulus)


def random_sparse_cells(specs: DataFrame, key: str = "spec_id") -> DataFrame:
    """Cells ``(key, i, j, v)`` (0-based) of every spec ``(key, n, density, elem_range, draw_key)``.

    The number of draws is ``floor(density * n * n + 0.5)`` (halves round up).
    Rows and columns are uniform in ``1..n``; values are uniform integers in
    ``[-elem_range, elem_range - 1]``.
    """
    with_draws = specs.select(
        key,
        F.col("n").cast("bigint").alias("n"),
        F.col("elem_range").cast("bigint").alias("elem_range"),
        F.col("draw_key").cast("bigint").alias("draw_key"),
        F.floor(F.col("density") * F.col("n") * F.col("n") + F.lit(0.5)).cast("bigint").alias("draws"),
    )
    draws = index_range(with_draws, "draws", "d")
    n, r, k, d = F.col("n"), F.col("elem_range"), F.col("draw_key"), F.col("d")
    drawn = draws.select(
        key,
        "d",
        (_uniform(k, d, "row", n) + 1).alias("row"),
        (_uniform(k, d, "col", n) + 1).alias("col"),
        (_uniform(k, d, "val", 2 * r) - r).cast("double").alias("v"),
    ).where(F.col("v") != 0)
    return drawn.groupBy(key, "row", "col").agg(F.max_by("v", "d").alias("v")).select(
        key, (F.col("row") - 1).alias("i"), (F.col("col") - 1).alias("j"), "v"
    )
