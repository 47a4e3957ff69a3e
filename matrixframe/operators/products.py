"""Matrix products by parts of the result.

The sparse product ``C = A.B`` is cut into parts by row and column of C. A part gets the rows of A
and the columns of B that it needs, sums all partial products of its cells in one task, and returns finished cells. So the
network carries cells of A and B, never partial products, of which there can be hundreds for each cell. Most
matrices are one part; the product of a larger one has as many as its size asks for, and a
cell of A or B is copied only to parts where it meets a cell of the other.

``inner_join_spread`` is the plain join on the inner index, for sums that are not products. It can be
skewed: an inner index ``k`` with ``na`` cells in A's column
and ``nb`` cells in B's row makes ``na * nb`` pairs in one task.
It measures ``na`` and ``nb`` per inner index and splits
every index whose work exceeds a budget into an ``sa x sb`` grid of sub-keys:
A's cells are spread over ``sa`` salts by their row, and B's over ``sb``
salts by their column, each copied to the other side's salts. Every
pair is still formed exactly once.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matrixframe.functions.sums import summed_products
from matrixframe.operators.cells import drop_zeros, transpose
from matrixframe.session import stage_table

# Cells of a product that one part may have, or pairs that one task may form for a single inner index, before it is split.
DEFAULT_WORK_BUDGET = 4_000_000
# Partial products that a part may sum for each cell of that budget.
TERMS_PER_CELL = 64
# Ways to cut a product are compared for up to two to this power parts.
MOST_HALVINGS = 16


def inner_join_spread(
    a: DataFrame,
    b: DataFrame,
    keys: list[str],
    a_cols: list[str],
    b_cols: list[str],
    work_budget: int = DEFAULT_WORK_BUDGET,
) -> DataFrame:
    """Join ``a (keys, k, a_cols)`` with ``b (keys, k, b_cols)`` on ``(keys, k)``.

    Hot inner indices are split as described in the module docstring. Their table holds at
    most ``(|a| + |b|) / sqrt(work_budget)`` rows. It is written first, so Spark knows its size and
    broadcasts it if small; without hot indices the join is a plain one. Both inputs are read
    twice: write them before if they are costly to compute.
    """
    side = max(1, int(work_budget**0.5))
    on = [*keys, "k"]
    deg_a = a.groupBy(*on).agg(F.count(F.lit(1)).alias("__na"))
    deg_b = b.groupBy(*on).agg(F.count(F.lit(1)).alias("__nb"))
    hot = stage_table(
        deg_a.join(deg_b, on)
        .where(F.col("__na") * F.col("__nb") > F.lit(work_budget))
        .select(*on, F.ceil(F.col("__na") / side).cast("int").alias("__sa"), F.ceil(F.col("__nb") / side).cast("int").alias("__sb")),
        "hot-indices",
    )
    if hot.isEmpty():
        return a.join(b, on)

    def salted(df: DataFrame, cols: list[str], own: str, other: str) -> DataFrame:
        parts = lambda side: F.coalesce(F.col(f"__s{side}"), F.lit(1))
        return (
            df.join(hot, on, "left")
            .withColumn(f"__salt_{own}", F.pmod(F.xxhash64(*cols), parts(own)).cast("int"))
            .withColumn(f"__salt_{other}", F.explode(F.sequence(F.lit(0), parts(other) - 1)))
            .drop("__sa", "__sb")
        )

    salts = ["__salt_a", "__salt_b"]
    return salted(a, a_cols, "a", "b").join(salted(b, b_cols, "b", "a"), [*on, *salts]).drop(*salts)


def _part_counts(a: DataFrame, b: DataFrame, keys: list[str], work_budget: int, whole_rows: bool) -> DataFrame:
    """``(keys, __across, __down)``: into how many parts the rows and columns of each product are cut.

    Of the ways to cut a product into as many parts as it needs, the one that copies the fewest cells is taken. A column of A with ``na`` cells
    meets a row of B with ``nb`` cells, so each of the first goes to at most ``nb`` parts, and each of the others to at most ``na``.
    """
    span = lambda c, to: [F.min(c).alias(f"__{to}_min"), F.max(c).alias(f"__{to}_max")]
    in_a = a.groupBy(*keys, "k").agg(F.count(F.lit(1)).alias("__na"), *span("i", "i"))
    in_b = b.groupBy(*keys, "k").agg(F.count(F.lit(1)).alias("__nb"), *span("j", "j"))
    length = lambda c: (F.max(f"__{c}_max") - F.min(f"__{c}_min") + 1).cast("double").alias(f"__{c}s")
    # A side that is not copied needs no join with the other one, which costs as much as a copy.
    copies = lambda own, other, name: F.array(
        *[F.sum(F.col(own) * (F.least(F.lit(1 << s), F.col(other)) + F.lit(min(s, 1))).cast("double")) for s in range(MOST_HALVINGS + 1)]
    ).alias(name)
    sizes = in_a.join(in_b, [*keys, "k"]).groupBy(*keys).agg(
        F.sum(F.col("__na").cast("double") * F.col("__nb")).alias("__terms"), length("i"), length("j"),
        copies("__na", "__nb", "__copies_a"), copies("__nb", "__na", "__copies_b"),
    )
    most = max(1, work_budget)
    cells = F.least(F.col("__terms"), F.col("__is") * F.col("__js"))
    parts = F.greatest(F.ceil(cells / most), F.ceil(F.col("__terms") / (most * TERMS_PER_CELL)))
    halvings = F.least(F.ceil(F.log2(parts)), F.lit(MOST_HALVINGS)).cast("int")

    def way(s: Column) -> Column:
        across, down = F.pow(F.lit(2.0), s), F.pow(F.lit(2.0), halvings - s)
        # No more parts come of rows and columns than there are.
        filled = F.least(across, F.col("__js")) * F.least(down, F.col("__is"))
        return F.struct((-filled).alias("filled"), (F.get("__copies_a", s) + F.get("__copies_b", halvings - s)).alias("copies"), across.alias("across"))

    best = F.array_min(F.transform(F.sequence(F.lit(0), F.lit(0) if whole_rows else halvings), way))
    cut = sizes.select(*keys, parts.alias("__parts"), best["across"].cast("int").alias("__across"))
    return stage_table(cut.select(*keys, F.ceil(F.col("__parts") / F.col("__across")).cast("int").alias("__down"), "__across"), "product-parts")


def by_parts(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    multiply: Callable[[pa.Table, pa.Table], dict],
    fields: StructType,
    work_budget: int = DEFAULT_WORK_BUDGET,
    whole_rows: bool = False,
) -> DataFrame:
    """What ``multiply`` makes of the rows of ``left (keys, i, k, ...)`` and columns of ``right (keys, k, j, ...)`` of each part.

    A part of a product that is cut gets only cells that can meet one of the other side there. ``multiply`` returns the columns ``fields``; the
    keys are added. With ``whole_rows``, no row of the product is cut. Both inputs are read several times.
    """
    counts = _part_counts(left, right, keys, work_budget, whole_rows)
    place = lambda side, c, n, into: side.join(counts, keys).withColumn(into, F.pmod(F.xxhash64(c), F.col(n)).cast("int"))
    a, b = place(left, "i", "__down", "__row"), place(right, "j", "__across", "__column")

    def sent(side: DataFrame, columns: list[str], other: DataFrame, to: str, n: str) -> DataFrame:
        """``side`` with its parts: one, or those in which a cell of ``other`` has the same inner index."""
        part = [*columns, "__row", "__column"]
        found = side.where(F.col(n) == 1).withColumn(to, F.lit(0)).select(*part)
        if counts.where(F.col(n) > 1).isEmpty():
            return found
        met = other.where(F.col(n) > 1).select(*keys, "k", to).distinct()
        return found.unionByName(side.join(met, [*keys, "k"]).select(*part))

    part = [*keys, "__row", "__column"]
    to_a, to_b = sent(a, left.columns, b, "__column", "__across"), sent(b, right.columns, a, "__row", "__down")
    # Both sides can come from one table; new names tell their columns apart.
    to_b = to_b.select([F.col(c).alias(c) for c in to_b.columns])

    def keyed(a: pa.Table, b: pa.Table) -> pa.Table:
        if not (a.num_rows and b.num_rows):
            return out.empty_table()
        made = multiply(a, b)
        return pa.table({**{k: pa.repeat(a[k][0], len(made[fields.names[0]])) for k in keys}, **made})

    schema = StructType([f for f in left.schema.fields if f.name in keys] + fields.fields)
    out = to_arrow_schema(schema)
    return to_a.groupBy(*part).cogroup(to_b.groupBy(*part)).applyInArrow(keyed, schema)


def part_sums(a: pa.Table, b: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The product's cells ``(i, j, v)`` in one part."""
    return summed_products(*(a[c].to_numpy() for c in ("i", "k", "v")), *(b[c].to_numpy() for c in ("k", "j", "v")))


def matmul(a: DataFrame, b: DataFrame, keys: list[str], work_budget: int = DEFAULT_WORK_BUDGET) -> DataFrame:
    """Sparse product per key; cells that are 0, also by cancellation, are absent.

    Both inputs are read twice: write them before if they are costly to compute.
    """
    named = lambda m, i, j: drop_zeros(m).select(*keys, F.col("i").cast("bigint").alias(i), F.col("j").cast("bigint").alias(j), F.col("v").cast("double").alias("v"))
    cells = StructType().add("i", "long").add("j", "long").add("v", "double")
    return by_parts(named(a, "i", "k"), named(b, "k", "j"), keys, lambda a, b: dict(zip("ijv", part_sums(a, b))), cells, work_budget)


def gram(m: DataFrame, keys: list[str], work_budget: int = DEFAULT_WORK_BUDGET) -> DataFrame:
    """``A-transpose . A`` per key as ``(keys, p, q, v)``, non-zero cells only."""
    m = stage_table(drop_zeros(m.select(*keys, "i", "j", "v")), "gram-operand")
    g = matmul(transpose(m), m, keys, work_budget)
    return g.select(*keys, F.col("i").alias("p"), F.col("j").alias("q"), "v")


def power(m: DataFrame, keys: list[str], exponent: int, work_budget: int = DEFAULT_WORK_BUDGET) -> DataFrame:
    """``A ** exponent`` per key by repeated products (exponent >= 1)."""
    if exponent < 1:
        raise ValueError("exponent must be at least 1")
    result = base = stage_table(drop_zeros(m.select(*keys, "i", "j", "v")), "power")
    for left in range(exponent - 1, 0, -1):
        result = matmul(result, base, keys, work_budget)
        if left > 1:
            result = stage_table(result, "power")
    return result


def matvec(a: DataFrame, x: DataFrame, rows: DataFrame, keys: list[str]) -> DataFrame:
    """``y = A.x`` per key for every row index in ``rows (keys, n_rows)``; empty rows give 0.

    ``x`` is ``(keys, i, v)``. The join is on ``(keys, column)``; when ``x``
    is small Spark broadcasts it, otherwise both sides shuffle on the index.
    """
    from matrixframe.operators.grid import index_range

    terms = (
        drop_zeros(a)
        .select(*keys, "i", F.col("j").alias("__k"), F.col("v").alias("__va"))
        .join(x.select(*keys, F.col("i").alias("__k"), F.col("v").alias("__vx")), [*keys, "__k"])
        .groupBy(*keys, "i")
        .agg(F.sum(F.col("__va") * F.col("__vx")).alias("v"))
    )
    all_rows = index_range(rows.select(*keys, "n_rows"), "n_rows", "i")
    return all_rows.join(terms, [*keys, "i"], "left").select(
        *keys, "i", F.coalesce(F.col("v"), F.lit(0.0)).alias("v")
    )


def join_size(a: DataFrame, b: DataFrame, keys: list[str]) -> DataFrame:
    """Partial products a sparse product forms, and its largest inner index.

    ``term(k) = nnz(A[:, k]) * nnz(B[k, :])``. Returns ``(keys, join_rows,
    max_term, k_of_max)`` for every key present on either side's input with
    non-zero cells; keys without terms get 0, 0, null.
    """
    deg_a = drop_zeros(a).groupBy(*keys, F.col("j").alias("k")).agg(F.count(F.lit(1)).alias("na"))
    deg_b = drop_zeros(b).groupBy(*keys, F.col("i").alias("k")).agg(F.count(F.lit(1)).alias("nb"))
    terms = deg_a.join(deg_b, [*keys, "k"]).select(*keys, "k", (F.col("na") * F.col("nb")).alias("term"))
    # The smallest k among the largest terms: order by (term desc, k asc).
    best = F.max(F.struct(F.col("term"), (-F.col("k")).alias("neg_k")))
    return terms.groupBy(*keys).agg(
        F.sum("term").cast("bigint").alias("join_rows"),
        best.alias("__best"),
    ).select(
        *keys,
        "join_rows",
        F.col("__best.term").cast("bigint").alias("max_term"),
        (-F.col("__best.neg_k")).cast("bigint").alias("k_of_max"),
    )


# Sketches of 2 ** SKETCH_BITS counters miss by 1.6 % on average, so 10 % is over six times that.
SKETCH_BITS = 12


def product_cells_estimate(a: DataFrame, b: DataFrame, keys: list[str], bits: int = SKETCH_BITS) -> DataFrame:
    """Estimated number of cells of ``A.B`` per key, without forming the product.

    Each row of B becomes a sketch of its columns, of a few kilobytes at most however long it is. A row of the
    product has the columns of all B rows that its cells select, so its size comes from their merged sketches. Work
    is one merge for each cell of A. All rows share the hashes of columns, so their errors do not
    cancel out; short rows are counted almost exactly. Cancellation to exact zero is not modelled.
    """
    b_rows = drop_zeros(b).groupBy(*keys, F.col("i").alias("k")).agg(F.hll_sketch_agg("j", bits).alias("columns"))
    a_cells = drop_zeros(a).select(*keys, "i", F.col("j").alias("k"))
    rows = a_cells.join(b_rows, [*keys, "k"]).groupBy(*keys, "i").agg(F.hll_union_agg("columns").alias("columns"))
    return rows.groupBy(*keys).agg(F.sum(F.hll_sketch_estimate("columns")).cast("double").alias("est_cells"))


# Rows and columns beyond so many share places. Then the squared norm misses by 1.6 % on average, the norm by half of that.
NORM_PLACES = 1 << 14


def product_norm_estimate(a: DataFrame, b: DataFrame, keys: list[str], places: int = NORM_PLACES) -> DataFrame:
    """Estimated Frobenius norm of ``A.B`` per key, ``(keys, est_norm)``, without forming a large product.

    Rows of A and columns of B are first added up in ``places`` places, each with a random sign, so terms of different
    cells cancel out on average. The small product that is left has at most ``places`` rows and columns. Indices
    below ``places`` keep their own, so smaller products are not estimated but exact.
    """

    def folded(m: DataFrame, index: str, seed: int) -> DataFrame:
        hashed = F.xxhash64(F.lit(seed), index)
        place = F.when(F.col(index) < places, F.col(index)).otherwise(F.pmod(hashed, F.lit(places)))
        sign = F.when(F.shiftright(hashed, 40) % 2 == 0, 1.0).otherwise(-1.0)
        return drop_zeros(m).withColumns({"v": F.col("v") * sign, index: place})

    small = matmul(folded(a, "i", 1), folded(b, "j", 2), keys)
    return small.groupBy(*keys).agg(F.sqrt(F.sum(F.col("v") * F.col("v"))).alias("est_norm"))
