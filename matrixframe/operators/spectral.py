"""Largest singular value of keyed matrices, by a Lanczos iteration.

``sigma(A)`` is the square root of the largest eigenvalue of ``G = A-transpose . A``,
which is never formed: each step multiplies a vector by A and then by its transpose, both as joins and
sums. Matrices of up to ``MOST_CELLS`` cells take all their steps in one task each. Larger ones take them together as Spark jobs,
and one that has settled leaves the joins.

A step leaves two numbers for each matrix. They extend a small tridiagonal matrix whose
largest eigenvalue approaches that of G from below. Its eigenvector also tells how far off that value can be, and a matrix has
settled once this is below the tolerance, however many steps that takes.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matrixframe.operators.cells import drop_zeros
from matrixframe.session import stage_table

# Greatest relative error of the eigenvalue by the estimate, which can be far too low while the next eigenvalue is still unclear.
TOLERANCE = 1e-8
# Cells of a matrix that one task holds.
MOST_CELLS = 4_000_000


def top_eigenvalue(alphas: np.ndarray, betas: np.ndarray) -> tuple[float, float]:
    """The largest eigenvalue of a tridiagonal matrix, and how far one of G can be from it.

    ``alphas`` is the diagonal and ``betas`` lies beside it; the last of ``betas`` is the length of what the steps have not
    covered yet. The error is at most the residual, and about its square over the gap to the next eigenvalue.
    """
    values, vectors = np.linalg.eigh(np.diag(alphas) + np.diag(betas[:-1], 1) + np.diag(betas[:-1], -1))
    residual = float(betas[-1] * abs(vectors[-1, -1]))
    gap = float(values[-1] - values[-2]) if len(values) > 1 else 0.0
    return float(values[-1]), min(residual, residual**2 / (gap - residual)) if gap > residual else residual


@F.pandas_udf(StructType().add("top", "double").add("error", "double"))
def _top(alphas: pd.Series, betas: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([top_eigenvalue(a, b) for a, b in zip(alphas, betas)], columns=["top", "error"])


def singular_value(i: np.ndarray, j: np.ndarray, v: np.ndarray, x: np.ndarray, tolerance: float) -> float:
    """The largest singular value of the cells ``(i, j, v)``; ``x`` is each cell's column in the first vector."""
    i = np.unique(i, return_inverse=True)[1]
    _, first, j = np.unique(j, return_index=True, return_inverse=True)
    x = x[first] / np.linalg.norm(x[first])
    before, alphas, betas = np.zeros_like(x), [], [0.0]
    while True:
        w = np.bincount(j, v * np.bincount(i, v * x[j])[i])
        alphas.append(float(x @ w))
        rest = w - alphas[-1] * x - betas[-1] * before
        betas.append(float(np.linalg.norm(rest)))
        top, error = top_eigenvalue(np.array(alphas), np.array(betas[1:]))
        if error <= tolerance * top:
            return top**0.5
        x, before = rest / betas[-1], x


def largest_singular_value(
    m: DataFrame, shapes: DataFrame, keys: list[str], tolerance: float = TOLERANCE, most_cells: int = MOST_CELLS
) -> DataFrame:
    """``(keys, sigma)`` for every key of ``shapes``; 0 when a matrix has no non-zero cell."""
    cells = stage_table(drop_zeros(m.select(*keys, "i", "j", "v")), "matrix-cells")
    sizes = stage_table(cells.groupBy(*keys).agg((F.count(F.lit(1)) > most_cells).alias("large")), "matrix-sizes")

    def solve(table: pa.Table) -> pa.Table:
        sigma = singular_value(*(table[c].to_numpy() for c in ("i", "j", "v", "x")), tolerance)
        return pa.table({**{k: table[k][:1] for k in keys}, "sigma": [sigma]})

    small = cells.join(sizes.where("not large"), keys).select(*keys, "i", "j", F.col("v").cast("double").alias("v"), _start("j").alias("x"))
    schema = StructType([f for f in cells.schema.fields if f.name in keys]).add("sigma", "double")
    found = stage_table(small.groupBy(*keys).applyInArrow(solve, schema), "singular-values")
    large = sizes.where("large").select(*keys)
    if not large.isEmpty():
        found = found.unionByName(_in_steps(stage_table(cells.join(large, keys), "matrix-cells"), keys, tolerance))
    return shapes.select(*keys).join(found, keys, "left").select(*keys, F.coalesce("sigma", F.lit(0.0)).alias("sigma"))


def _start(column: str) -> Column:
    """The pseudorandom start, which is not orthogonal to the vector sought."""
    return 0.5 + F.pmod(F.xxhash64(column), F.lit(1_000_003)) / 1_000_003


def _in_steps(cells: DataFrame, keys: list[str], tolerance: float) -> DataFrame:
    """``(keys, sigma)`` of matrices of any size, one step of all at a time."""
    start = cells.select(*keys, "j").distinct().withColumn("x", _start("j"))
    lengths = start.groupBy(*keys).agg(F.sqrt(F.sum(F.col("x") * F.col("x"))).alias("length"))
    vectors = start.join(lengths, keys).select(*keys, "j", (F.col("x") / F.col("length")).alias("x"), F.lit(0.0).alias("before"))
    none = F.array().cast("array<double>")
    open_ = lengths.select(*keys, none.alias("alphas"), none.alias("betas"))
    settled = []
    while True:
        rows = cells.join(vectors, [*keys, "j"]).groupBy(*keys, "i").agg(F.sum(F.col("v") * F.col("x")).alias("y"))
        image = cells.join(rows, [*keys, "i"]).groupBy(*keys, "j").agg(F.sum(F.col("v") * F.col("y")).alias("w"))
        step = stage_table(vectors.join(image, [*keys, "j"]), "lanczos-vectors")
        sums = step.groupBy(*keys).agg(
            F.sum(F.col("x") * F.col("w")).alias("alpha"), F.sum(F.col("w") * F.col("w")).alias("square")
        )
        beta_before = F.coalesce(F.try_element_at("betas", F.lit(-1)), F.lit(0.0))
        # The vectors of the last two steps are orthogonal and of length 1.
        beta = F.sqrt(F.greatest(F.col("square") - F.col("alpha") ** 2 - beta_before**2, F.lit(0.0)))
        extended = open_.join(sums, keys).select(
            *keys, F.array_append("alphas", F.col("alpha")).alias("alphas"), F.array_append("betas", beta).alias("betas")
        )
        figures = stage_table(extended.withColumn("found", _top("alphas", "betas")), "lanczos-figures")
        done = F.col("found.error") <= tolerance * F.col("found.top")
        settled.append(figures.where(done).select(*keys, F.sqrt("found.top").alias("sigma")))
        open_ = figures.where(~done).drop("found")
        if open_.isEmpty():
            break
        scalars = open_.select(
            *keys, F.element_at("alphas", -1).alias("alpha"), F.element_at("betas", -1).alias("beta"),
            F.coalesce(F.try_element_at("betas", F.lit(-2)), F.lit(0.0)).alias("beta_before"),
        )
        rest = F.col("w") - F.col("alpha") * F.col("x") - F.col("beta_before") * F.col("before")
        vectors = step.join(scalars, keys).select(*keys, "j", (rest / F.col("beta")).alias("x"), F.col("x").alias("before"))
    found = settled[0]
    for more in settled[1:]:
        found = found.unionByName(more)
    return found
