"""Cell-level operators on keyed matrices.

A keyed matrix is a DataFrame ``(keys..., i, j, v)`` with 0-based indices;
shapes are a DataFrame ``(keys..., n_rows, n_cols)``. All operators are lazy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matrixframe.operators.grid import index_range

# Reasons a write in a cell load log cannot be applied, in the order they are checked.
UNKNOWN_DATASET = "unknown_dataset"
NULL_VALUE = "null_value"
OUT_OF_SHAPE = "out_of_shape"

# Cells are numbered in runs of so many columns, and runs in strips of so many rows.
RUN_COLUMNS = 1 << 16
STRIP_ROWS = 1 << 12
# Places of a matrix that are filled with zeros together.
STRETCH = 1 << 16


def classify_writes(writes: DataFrame, matrices: DataFrame) -> DataFrame:
    """Attach 0-based indices and the reason a write cannot be applied.

    ``writes`` has ``dataset_id, i, j, v`` (raw indices); ``matrices`` has
    ``dataset_id, n_rows, n_cols, index_base``. The result keeps every write
    and adds ``i0``, ``j0`` and ``reason`` (null for a valid write).
    The catalog side is small and is broadcast by Spark when its measured
    size is under the broadcast threshold.
    """
    shapes = matrices.select(
        "dataset_id",
        F.col("n_rows").alias("__n_rows"),
        F.col("n_cols").alias("__n_cols"),
        F.col("index_base").alias("__base"),
        F.lit(True).alias("__known"),
    )
    joined = writes.join(shapes, "dataset_id", "left")
    i0 = F.col("i") - F.col("__base")
    j0 = F.col("j") - F.col("__base")
    inside = (i0 >= 0) & (i0 < F.col("__n_rows")) & (j0 >= 0) & (j0 < F.col("__n_cols"))
    reason = (
        F.when(F.col("__known").isNull(), F.lit(UNKNOWN_DATASET))
        .when(F.col("v").isNull(), F.lit(NULL_VALUE))
        .when(~F.coalesce(inside, F.lit(False)), F.lit(OUT_OF_SHAPE))
    )
    return (
        joined.withColumn("i0", i0)
        .withColumn("j0", j0)
        .withColumn("reason", reason)
        .drop("__n_rows", "__n_cols", "__base", "__known")
    )


def valid_writes(writes: DataFrame, matrices: DataFrame) -> DataFrame:
    """Valid writes with 0-based indices: ``dataset_id, i, j, v`` plus the other log columns."""
    classified = classify_writes(writes, matrices)
    return (
        classified.where(F.col("reason").isNull())
        .drop("i", "j", "reason")
        .withColumnRenamed("i0", "i")
        .withColumnRenamed("j0", "j")
    )


def resolve_last(writes: DataFrame, keys: list[str], order: str = "seq", keep_order: bool = False) -> DataFrame:
    """One value per cell: the write with the largest ``order`` wins.

    Re-delivered copies share their order value and value, so they need no
    separate pass. ``max_by`` is a declarative aggregate, so Spark combines it
    map-side before the shuffle on the cell key.
    """
    aggs = [F.max_by("v", order).alias("v")]
    if keep_order:
        aggs.append(F.max(order).alias(order))
    return writes.groupBy(*keys, "i", "j").agg(*aggs)


def resolve_sum(writes: DataFrame, keys: list[str], write_id: str = "seq") -> DataFrame:
    """One value per cell: the sum over its distinct writes.

    Copies of a write share ``(keys, write_id)`` and the same cell, so the
    data is partitioned once by cell; both the de-duplication and the sum then
    run on that partitioning without a second shuffle. Both keep a partition's cells in memory, so
    partitions are not merged into fewer large ones.
    """
    partitions = int(writes.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    by_cell = writes.repartition(partitions, *keys, "i", "j")
    distinct_writes = by_cell.groupBy(*keys, "i", "j", write_id).agg(F.first("v").alias("v"))
    return distinct_writes.groupBy(*keys, "i", "j").agg(F.sum("v").alias("v"))


def drop_zeros(m: DataFrame) -> DataFrame:
    """Cells whose value is not exactly 0 (-0.0 is 0)."""
    return m.where(F.col("v") != 0)


def densify(m: DataFrame, shapes: DataFrame, keys: list[str]) -> DataFrame:
    """Every cell of each shape, with 0 for cells that hold no value.

    Places are counted row by row and cut into stretches. Only stored cells and the start of each stretch are dealt out and
    sorted; each of them then lists the zeros up to the next one, so zeros never cross the network.
    """
    rows, columns = F.col("n_rows").cast("bigint"), F.col("n_cols").cast("bigint")
    sizes = shapes.where((rows > 0) & (columns > 0)).select(*keys, columns.alias("__width"), (rows * columns).alias("__area"))
    starts = index_range(sizes, F.ceil(F.col("__area") / STRETCH), "__stretch").withColumns(
        {"__at": F.col("__stretch") * STRETCH, "v": F.lit(None).cast("double"), "__stored": F.lit(False)}
    )
    i, j = F.col("i").cast("bigint"), F.col("j").cast("bigint")
    stored = (
        m.select(*keys, "i", "j", F.col("v").cast("double").alias("v")).join(sizes, keys)
        .where((j >= 0) & (j < F.col("__width")) & (i >= 0) & (i * F.col("__width") < F.col("__area")))
        .withColumns({"__at": i * F.col("__width") + j, "__stored": F.lit(True)})
        .withColumn("__stretch", F.floor(F.col("__at") / STRETCH)).drop("i", "j")
    )
    stretch = [*keys, "__stretch"]
    partitions = int(m.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    known = starts.unionByName(stored).repartition(partitions, *stretch)
    following = F.lead("__at").over(Window.partitionBy(*stretch).orderBy("__at", "__stored"))
    end = F.coalesce(following, F.least(F.col("__area"), (F.col("__stretch") + 1) * STRETCH))
    return (
        known.withColumn("__end", end).where("__stored OR __end > __at")
        .select(*keys, "__width", "__at", "v", F.explode(F.sequence("__at", F.greatest(F.col("__end") - 1, "__at"))).alias("__place"))
        .select(
            *keys, F.expr("__place div __width").alias("i"), (F.col("__place") % F.col("__width")).alias("j"),
            F.when(F.col("__place") == F.col("__at"), F.coalesce("v", F.lit(0.0))).otherwise(0.0).alias("v"),
        )
    )


def matrix_row(m: DataFrame, shapes: DataFrame, keys: list[str], row: int) -> DataFrame:
    """Row ``row`` of each matrix that has it, as ``(keys, j, v)`` with zeros filled."""
    columns = index_range(shapes.where(F.col("n_rows") > row).select(*keys, "n_cols"), "n_cols", "j")
    cells = m.where(F.col("i") == row).select(*keys, "j", "v")
    return (
        columns.join(cells, [*keys, "j"], "left")
        .select(*keys, "j", F.coalesce(F.col("v"), F.lit(0.0)).alias("v"))
    )


def row_sums(m: DataFrame, shapes: DataFrame, keys: list[str]) -> DataFrame:
    """Sum of every row, rows without cells included (0)."""
    rows = index_range(shapes.select(*keys, "n_rows"), "n_rows", "i")
    sums = m.groupBy(*keys, "i").agg(F.sum("v").alias("v"))
    return rows.join(sums, [*keys, "i"], "left").select(
        *keys, "i", F.coalesce(F.col("v"), F.lit(0.0)).alias("v")
    )


def add(a: DataFrame, b: DataFrame, keys: list[str]) -> DataFrame:
    """Element-wise sum; a cell stored on either side is kept, even when the sum is 0."""
    cols = [*keys, "i", "j", "v"]
    return a.select(*cols).unionByName(b.select(*cols)).groupBy(*keys, "i", "j").agg(F.sum("v").alias("v"))


def transpose(m: DataFrame) -> DataFrame:
    return m.withColumnRenamed("i", "__t").withColumnRenamed("j", "i").withColumnRenamed("__t", "j")


def sorted_triples(m: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct ``(i, j, v)`` per key, numbered in ascending order as ``pos``."""
    triples = m.select(*keys, "i", "j", (F.col("v") + F.lit(0.0)).alias("v")).distinct()
    return number_cells(triples, keys, "pos").select(*keys, "pos", "i", "j", "v")


def number_cells(m: DataFrame, keys: list[str], into: str) -> DataFrame:
    """Add ``into``: each cell's place from 0 in the order of ``i``, ``j``, ``v`` within its key.

    No task sorts a whole matrix or a whole wide row. Cells are numbered within runs of
    ``RUN_COLUMNS`` columns of a row, runs are added up within strips of ``STRIP_ROWS`` rows, and strips within the key.
    """
    cells = m.withColumn("__run", F.floor(F.col("j") / RUN_COLUMNS)).withColumn("__strip", F.floor(F.col("i") / STRIP_ROWS))
    run, strip = [*keys, "__strip", "i", "__run"], [*keys, "__strip"]
    runs = cells.groupBy(*run).agg(F.count(F.lit(1)).alias("__n"))
    strips = runs.groupBy(*strip).agg(F.sum("__n").alias("__n"))

    def earlier(group: list[str], *order: str) -> Column:
        rows = Window.partitionBy(*group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("__n").over(rows), F.lit(0))

    starts = runs.select(*run, earlier(strip, "i", "__run").alias("__in_strip")).join(
        strips.select(*strip, earlier(keys, "__strip").alias("__before")), strip
    )
    place = F.row_number().over(Window.partitionBy(*run).orderBy("j", "v")) - 1
    return (
        cells.withColumn("__place", place).join(starts, run)
        .withColumn(into, (F.col("__before") + F.col("__in_strip") + F.col("__place")).cast("bigint"))
        .select(*m.columns, into)
    )
