"""Index ranges and full cell grids, generated in parallel.

Dense results (every cell of a shape, every vertex of a graph) must be listed
by definition. Generating a range with one ``explode(sequence(0, n - 1))``
would make the task holding the row emit all ``n`` values, so ranges are
produced in two steps: chunk numbers first, spread over the cluster by a
repartition, then the indices inside each chunk. No task emits more than
``chunk`` indices per input row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_CHUNK = 4096


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def index_range(df: DataFrame, size: str | Column, name: str, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Each row of ``df`` repeated for every index ``name`` in ``[0, size)``.

    Rows whose size is null or not positive give no output.
    """
    size_col = F.col(size) if isinstance(size, str) else size
    chunk_name = f"__{name}_chunk"
    size_name = f"__{name}_size"
    with_chunks = (
        df.withColumn(size_name, size_col.cast("bigint"))
        .where(F.col(size_name) > 0)
        .withColumn(
            chunk_name,
            F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col(size_name) - 1) / chunk).cast("bigint"))),
        )
    )
    spread = with_chunks.repartition(_partitions(df), *[F.col(c) for c in df.columns], F.col(chunk_name))
    start = F.col(chunk_name) * chunk
    stop = F.least(F.col(size_name), start + chunk) - 1
    return spread.withColumn(name, F.explode(F.sequence(start, stop))).drop(chunk_name, size_name)


def cell_grid(shapes: DataFrame, keys: list[str], chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Every ``(keys, i, j)`` of each shape ``(keys, n_rows, n_cols)``."""
    rows = index_range(shapes.select(*keys, "n_rows", "n_cols"), "n_rows", "i", chunk)
    return index_range(rows, "n_cols", "j", chunk).select(*keys, "i", "j")
