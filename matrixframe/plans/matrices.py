"""Jobs over the typed cell load log (``cells``) and the catalog (``datasets``).

The current cells of a matrix are its valid writes (value not null, index
inside the declared shape after removing the index base), resolved so the
write with the largest ``seq`` wins. Most jobs here start from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matrixframe.operators import blocks, history, lowrank, products, similarity, stats
from matrixframe.operators import cells as cell_ops
from matrixframe.sources.tables import matrix_catalog, read_table

KEYS = ["dataset_id"]
# Row the local check of a square looks at (0-based).
INSPECTED_ROW = 38
# Tile side of the tiling jobs.
TILE = 50


def cell_matrices(spark: SparkSession, folder: str) -> DataFrame:
    """Matrices stored in the cell log, with declared shape and index base."""
    return matrix_catalog(spark, folder, location="cells")


def matrix_shapes(spark: SparkSession, folder: str) -> DataFrame:
    return cell_matrices(spark, folder).select("dataset_id", "n_rows", "n_cols")


def valid_cell_writes(spark: SparkSession, folder: str, only: DataFrame | None = None) -> DataFrame:
    """Valid writes of typed matrices with 0-based indices, of all or of those whose ``dataset_id`` is in ``only``."""
    writes = read_table(spark, folder, "cells").select("dataset_id", "i", "j", "v", "seq", "loaded_at")
    known = matrix_catalog(spark, folder)
    if only is not None:
        writes, known = writes.join(only, KEYS, "left_semi"), known.join(only, KEYS, "left_semi")
    return cell_ops.valid_writes(writes, known)


def current_cells(spark: SparkSession, folder: str, keep_seq: bool = False, only: DataFrame | None = None) -> DataFrame:
    """Each cell's last valid write: ``dataset_id, i, j, v`` (and ``seq``)."""
    return cell_ops.resolve_last(valid_cell_writes(spark, folder, only), KEYS, "seq", keep_order=keep_seq)


def resolve_duplicates_last(spark: SparkSession, folder: str) -> DataFrame:
    """Current cells of every typed matrix: the last valid write per cell."""
    return current_cells(spark, folder)


RESOLVE_DUPLICATES_LAST_SQL = """
WITH valid AS (
  SELECT c.dataset_id, c.i - d.index_base AS i, c.j - d.index_base AS j, c.v, c.seq
  FROM cells c JOIN datasets d ON c.dataset_id = d.dataset_id AND d.kind = 'matrix'
  WHERE c.v IS NOT NULL AND c.i - d.index_base >= 0 AND c.i - d.index_base < d.n_rows
    AND c.j - d.index_base >= 0 AND c.j - d.index_base < d.n_cols)
SELECT dataset_id, CAST(i AS BIGINT) AS i, CAST(j AS BIGINT) AS j, arg_max(v, seq) AS v
FROM valid GROUP BY 1, 2, 3
"""


def resolve_duplicates_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of each cell's distinct valid writes; a re-delivered write counts once."""
    return cell_ops.resolve_sum(valid_cell_writes(spark, folder), KEYS, "seq")


RESOLVE_DUPLICATES_SUM_SQL = """
WITH valid AS (
  SELECT DISTINCT c.dataset_id, c.seq, c.i - d.index_base AS i, c.j - d.index_base AS j, c.v
  FROM cells c JOIN datasets d ON c.dataset_id = d.dataset_id AND d.kind = 'matrix'
  WHERE c.v IS NOT NULL AND c.i - d.index_base >= 0 AND c.i - d.index_base < d.n_rows
    AND c.j - d.index_base >= 0 AND c.j - d.index_base < d.n_cols)
SELECT dataset_id, CAST(i AS BIGINT) AS i, CAST(j AS BIGINT) AS j, sum(v) AS v
FROM valid GROUP BY 1, 2, 3
"""


def drop_zeros(spark: SparkSession, folder: str) -> DataFrame:
    """Non-zero current cells of every typed matrix."""
    return cell_ops.drop_zeros(current_cells(spark, folder))


def matrix_row(spark: SparkSession, folder: str) -> DataFrame:
    """Row 38 of every typed matrix that has one, as a dense vector."""
    shapes = cell_matrices(spark, folder).select("dataset_id", "n_rows", "n_cols")
    return cell_ops.matrix_row(current_cells(spark, folder), shapes, KEYS, INSPECTED_ROW)


def densify(spark: SparkSession, folder: str) -> DataFrame:
    """Every cell of every typed matrix's declared shape, zeros filled."""
    return cell_ops.densify(current_cells(spark, folder), matrix_shapes(spark, folder), KEYS)


def matrix_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Stored, non-zero and zero counts and density of every typed matrix."""
    return stats.matrix_stats(current_cells(spark, folder), matrix_shapes(spark, folder), KEYS)


def frobenius_norm(spark: SparkSession, folder: str) -> DataFrame:
    """Frobenius norm of every typed matrix (0 without cells)."""
    return stats.frobenius_norm(current_cells(spark, folder), matrix_shapes(spark, folder), KEYS)


def sorted_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct written triples per matrix in ascending order, with their position."""
    writes = read_table(spark, folder, "cells").where(F.col("v").isNotNull())
    matrices = matrix_catalog(spark, folder).select("dataset_id", "index_base")
    triples = writes.join(matrices, "dataset_id").select(
        "dataset_id",
        (F.col("i") - F.col("index_base")).alias("i"),
        (F.col("j") - F.col("index_base")).alias("j"),
        "v",
    )
    return cell_ops.sorted_triples(triples, KEYS)


def row_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of every row of every typed matrix, empty rows included."""
    return cell_ops.row_sums(current_cells(spark, folder), matrix_shapes(spark, folder), KEYS)


def gram_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Column co-occurrence ``A-transpose . A`` of every typed matrix."""
    return products.gram(current_cells(spark, folder), KEYS)


def similar_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The ten columns most similar to each column of every typed matrix, as for lists of related items."""
    return similarity.similar_columns(current_cells(spark, folder), KEYS)


def square_matrices(spark: SparkSession, folder: str) -> DataFrame:
    return cell_matrices(spark, folder).where(F.col("n_rows") == F.col("n_cols")).select("dataset_id", "n_rows", "n_cols")


def matrix_power(spark: SparkSession, folder: str) -> DataFrame:
    """Cube of every square typed matrix by repeated products."""
    square = square_matrices(spark, folder).select("dataset_id")
    m = current_cells(spark, folder).join(square, KEYS, "left_semi")
    return products.power(m, KEYS, 3)


def square_row(spark: SparkSession, folder: str) -> DataFrame:
    """Row 38 of the square of every square typed matrix with at least 39 rows, dense.

    Only row 38 of ``A . A`` is formed: A's row 38 is joined with A, so the
    work is proportional to that row's cells times the rows they select.
    """
    square = square_matrices(spark, folder).where(F.col("n_rows") > INSPECTED_ROW)
    m = current_cells(spark, folder).join(square.select("dataset_id"), KEYS, "left_semi")
    row = m.where(F.col("i") == INSPECTED_ROW)
    product = products.matmul(row, m, KEYS)
    return cell_ops.matrix_row(product, square, KEYS, INSPECTED_ROW)


def matrix_to_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Non-zero current cells as keyed 1-based cell documents."""
    from matrixframe.sources.documents import to_documents

    docs = to_documents(cell_ops.drop_zeros(current_cells(spark, folder)))
    return docs.select("dataset_id", "doc_id", "doc.row", "doc.col", "doc.val")


def to_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """50x50 zero-padded tiles of every typed matrix, one per occupied tile."""
    return blocks.to_blocks(current_cells(spark, folder), KEYS, TILE)


def from_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Tiles expanded back to cells inside each matrix's declared shape."""
    tiles = blocks.to_blocks(current_cells(spark, folder), KEYS, TILE)
    return blocks.from_blocks(tiles, matrix_shapes(spark, folder), KEYS, TILE)


def block_fullness(spark: SparkSession, folder: str) -> DataFrame:
    """Non-zero count and fullness of every occupied 50x50 tile."""
    return blocks.block_fullness(current_cells(spark, folder), KEYS, TILE)


def block_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Occupied 50x50 tiles and mean cells per tile of every typed matrix."""
    return blocks.block_profile(current_cells(spark, folder), matrix_shapes(spark, folder), KEYS, TILE)


def approx_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of every typed matrix's current values."""
    q = stats.value_quantiles(current_cells(spark, folder), KEYS)
    return matrix_shapes(spark, folder).select("dataset_id").join(q, KEYS, "left").select(
        "dataset_id", F.coalesce(F.col("cells"), F.lit(0)).cast("bigint").alias("cells"), "q50", "q90", "q99"
    )


def approx_distinct_indices(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct rows and columns holding a current cell, per typed matrix."""
    est = stats.distinct_indices(current_cells(spark, folder), KEYS)
    return matrix_shapes(spark, folder).select("dataset_id").join(est, KEYS, "left").select(
        "dataset_id",
        F.coalesce(F.col("est_rows"), F.lit(0.0)).alias("est_rows"),
        F.coalesce(F.col("est_cols"), F.lit(0.0)).alias("est_cols"),
    )


def low_rank_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Ten factors for each row and column of every typed matrix, whose products come close to its cells."""
    return lowrank.low_rank_factors(current_cells(spark, folder), KEYS)


def independent_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """The blocks into which each typed matrix falls apart, renumbered so that each can be solved alone."""
    return blocks.independent_blocks(current_cells(spark, folder), KEYS)


def matrix_history(spark: SparkSession, folder: str) -> DataFrame:
    """Writes, cells and norm of every typed matrix at the end of each day, by the time of writing at the source."""
    log = read_table(spark, folder, "cells")
    day = F.date_from_unix_date(F.floor(F.unix_seconds("written_at") / 86_400).cast("int"))  # in UTC, whatever the session's time zone
    writes = cell_ops.valid_writes(log.select("dataset_id", "i", "j", "v", "seq", day.alias("day")), matrix_catalog(spark, folder))
    return history.daily_states(writes, KEYS)


# Reference SQL (DuckDB dialect) over the raw tables, used to test the jobs above.
CURRENT_CELLS_CTE = """
current AS (
  SELECT c.dataset_id, CAST(c.i - d.index_base AS BIGINT) AS i, CAST(c.j - d.index_base AS BIGINT) AS j,
         arg_max(c.v, c.seq) AS v, max(c.seq) AS seq
  FROM cells c JOIN datasets d ON c.dataset_id = d.dataset_id AND d.kind = 'matrix'
  WHERE c.v IS NOT NULL AND c.i - d.index_base >= 0 AND c.i - d.index_base < d.n_rows
    AND c.j - d.index_base >= 0 AND c.j - d.index_base < d.n_cols
  GROUP BY 1, 2, 3),
shapes AS (
  SELECT dataset_id, n_rows, n_cols FROM datasets WHERE kind = 'matrix' AND location = 'cells')
"""

MATRIX_HISTORY_SQL = """
WITH w AS (
  SELECT DISTINCT c.dataset_id, c.i, c.j, c.v, c.seq, CAST(c.written_at AT TIME ZONE 'UTC' AS DATE) AS day
  FROM cells c JOIN datasets d ON c.dataset_id = d.dataset_id AND d.kind = 'matrix'
  WHERE c.v IS NOT NULL AND c.i - d.index_base >= 0 AND c.i - d.index_base < d.n_rows
    AND c.j - d.index_base >= 0 AND c.j - d.index_base < d.n_cols),
days AS (SELECT dataset_id, day, count(DISTINCT seq) AS writes FROM w GROUP BY 1, 2),
state AS (
  SELECT d.dataset_id, d.day, d.writes, arg_max(w.v, w.seq) AS v
  FROM days d JOIN w ON d.dataset_id = w.dataset_id AND w.day <= d.day GROUP BY 1, 2, 3, w.i, w.j)
SELECT dataset_id, day, CAST(writes AS BIGINT) AS writes, CAST(count(*) AS BIGINT) AS entries,
       CAST(count(*) FILTER (WHERE v <> 0) AS BIGINT) AS nonzero, sqrt(sum(v * v)) AS norm
FROM state GROUP BY 1, 2, 3"""

DROP_ZEROS_SQL = f"WITH {CURRENT_CELLS_CTE} SELECT dataset_id, i, j, v FROM current WHERE v <> 0"

MATRIX_ROW_SQL = f"""WITH {CURRENT_CELLS_CTE}
SELECT s.dataset_id, CAST(g.j AS BIGINT) AS j, coalesce(c.v, 0.0) AS v
FROM shapes s, LATERAL (SELECT unnest(range(s.n_cols)) AS j) g
LEFT JOIN current c ON c.dataset_id = s.dataset_id AND c.i = 38 AND c.j = g.j
WHERE s.n_rows >= 39"""

MATRIX_STATS_SQL = f"""WITH {CURRENT_CELLS_CTE}
SELECT s.dataset_id, s.n_rows, s.n_cols, CAST(count(c.v) AS BIGINT) AS entries,
       CAST(count(c.v) FILTER (WHERE c.v <> 0) AS BIGINT) AS nonzero,
       CAST(s.n_rows * s.n_cols - count(c.v) FILTER (WHERE c.v <> 0) AS BIGINT) AS zeros,
       CASE WHEN s.n_rows * s.n_cols = 0 THEN NULL
            ELSE count(c.v) FILTER (WHERE c.v <> 0) / (s.n_rows * s.n_cols) END AS density
FROM shapes s LEFT JOIN current c USING (dataset_id)
GROUP BY s.dataset_id, s.n_rows, s.n_cols"""

FROBENIUS_NORM_SQL = f"""WITH {CURRENT_CELLS_CTE}
SELECT s.dataset_id, sqrt(coalesce(sum(c.v * c.v), 0)) AS norm
FROM shapes s LEFT JOIN current c USING (dataset_id) GROUP BY s.dataset_id"""

SORTED_CELLS_SQL = """
WITH t AS (
  SELECT DISTINCT c.dataset_id, CAST(c.i - d.index_base AS BIGINT) AS i, CAST(c.j - d.index_base AS BIGINT) AS j,
         c.v + 0.0 AS v
  FROM cells c JOIN datasets d ON c.dataset_id = d.dataset_id AND d.kind = 'matrix'
  WHERE c.v IS NOT NULL)
SELECT dataset_id, CAST(row_number() OVER (PARTITION BY dataset_id ORDER BY i, j, v) - 1 AS BIGINT) AS pos, i, j, v
FROM t"""

ROW_SUMS_SQL = f"""WITH {CURRENT_CELLS_CTE}
SELECT s.dataset_id, CAST(g.i AS BIGINT) AS i, coalesce(sum(c.v), 0.0) AS v
FROM shapes s, LATERAL (SELECT unnest(range(s.n_rows)) AS i) g
LEFT JOIN current c ON c.dataset_id = s.dataset_id AND c.i = g.i
GROUP BY 1, 2"""

GRAM_MATRIX_SQL = f"""WITH {CURRENT_CELLS_CTE}
SELECT a.dataset_id, a.j AS p, b.j AS q, sum(a.v * b.v) AS v
FROM current a JOIN current b ON a.dataset_id = b.dataset_id AND a.i = b.i
WHERE a.v <> 0 AND b.v <> 0
GROUP BY 1, 2, 3 HAVING sum(a.v * b.v) <> 0"""

MATRIX_POWER_SQL = f"""WITH {CURRENT_CELLS_CTE},
sq AS (SELECT dataset_id FROM shapes WHERE n_rows = n_cols),
m AS (SELECT * FROM current WHERE v <> 0 AND dataset_id IN (SELECT dataset_id FROM sq)),
m2 AS (
  SELECT a.dataset_id, a.i, b.j, sum(a.v * b.v) AS v
  FROM m a JOIN m b ON a.dataset_id = b.dataset_id AND a.j = b.i GROUP BY 1, 2, 3 HAVING sum(a.v * b.v) <> 0)
SELECT a.dataset_id, a.i, b.j, sum(a.v * b.v) AS v
FROM m2 a JOIN m b ON a.dataset_id = b.dataset_id AND a.j = b.i
GROUP BY 1, 2, 3 HAVING sum(a.v * b.v) <> 0"""

SQUARE_ROW_SQL = f"""WITH {CURRENT_CELLS_CTE},
sq AS (SELECT dataset_id, n_rows AS n FROM shapes WHERE n_rows = n_cols AND n_rows >= 39),
prod AS (
  SELECT a.dataset_id, b.j, sum(a.v * b.v) AS v
  FROM current a JOIN current b ON a.dataset_id = b.dataset_id AND a.j = b.i
  WHERE a.i = 38 GROUP BY 1, 2)
SELECT s.dataset_id, CAST(g.j AS BIGINT) AS j, coalesce(p.v, 0.0) AS v
FROM sq s, LATERAL (SELECT unnest(range(s.n)) AS j) g
LEFT JOIN prod p ON p.dataset_id = s.dataset_id AND p.j = g.j"""

MATRIX_TO_DOCUMENTS_SQL = f"""WITH {CURRENT_CELLS_CTE}
SELECT dataset_id, CAST(i + 1 AS VARCHAR) || '-' || CAST(j + 1 AS VARCHAR) AS doc_id,
       i + 1 AS row, j + 1 AS col, v AS val
FROM current WHERE v <> 0"""

BLOCK_FULLNESS_SQL = f"""WITH {CURRENT_CELLS_CTE}
SELECT dataset_id, i // 50 AS bi, j // 50 AS bj, CAST(count(*) FILTER (WHERE v <> 0) AS BIGINT) AS nonzero,
       count(*) FILTER (WHERE v <> 0) = 2500 AS full
FROM current GROUP BY 1, 2, 3"""

BLOCK_PROFILE_SQL = f"""WITH {CURRENT_CELLS_CTE},
t AS (SELECT dataset_id, i // 50 AS bi, j // 50 AS bj, count(*) AS n FROM current GROUP BY 1, 2, 3)
SELECT s.dataset_id, CAST(count(t.n) AS BIGINT) AS tiles, CAST(coalesce(sum(t.n), 0) AS BIGINT) AS entries,
       sum(t.n) / count(t.n) AS mean_entries
FROM shapes s LEFT JOIN t USING (dataset_id) GROUP BY s.dataset_id"""

DENSIFY_SQL = f"""WITH {CURRENT_CELLS_CTE}
SELECT s.dataset_id, CAST(r.i AS BIGINT) AS i, CAST(g.j AS BIGINT) AS j, coalesce(c.v, 0.0) AS v
FROM shapes s, LATERAL (SELECT unnest(range(s.n_rows)) AS i) r, LATERAL (SELECT unnest(range(s.n_cols)) AS j) g
LEFT JOIN current c ON c.dataset_id = s.dataset_id AND c.i = r.i AND c.j = g.j"""


def spectral_norm(spark: SparkSession, folder: str) -> DataFrame:
    """Largest singular value of every typed matrix (0 without non-zero cells)."""
    from matrixframe.operators.spectral import largest_singular_value

    return largest_singular_value(current_cells(spark, folder), matrix_shapes(spark, folder), KEYS)
