"""Jobs over the raw text files: matrices, edge lists and vectors.

``matrix_lines`` holds matrix files and edge-list files, ``vector_lines``
vector files, one row per line. The ingest jobs parse them with the rules of
``matrixframe.sources.text``, publish the typed result and the rejected lines
as Parquet tables, and return the typed result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matrixframe.operators import blocks
from matrixframe.operators import graph as graph_ops
from matrixframe.session import job_folder
from matrixframe.sources import sinks
from matrixframe.sources import text as text_src
from matrixframe.sources.tables import catalog, read_table

TILE = 50


def matrix_files(spark: SparkSession, folder: str) -> DataFrame:
    """Matrix text files of the catalog with declared shape (maybe null) and index base."""
    return (
        catalog(spark, folder)
        .where((F.col("kind") == "matrix") & (F.col("location") == "matrix_lines"))
        .select("dataset_id", "n_rows", "n_cols", "index_base")
    )


def graph_files(spark: SparkSession, folder: str) -> DataFrame:
    """Edge-list text files: square shape ``n x n``, 0-based."""
    return (
        catalog(spark, folder)
        .where((F.col("kind") == "graph") & (F.col("location") == "matrix_lines"))
        .select("dataset_id", "n_rows", F.col("n_rows").alias("n_cols"), "index_base")
    )


def text_lines(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of raw lines, read with its declared schema."""
    return read_table(spark, folder, name, text_src.LINE_SCHEMA)


def shaped_matrix_lines(spark: SparkSession, folder: str) -> DataFrame:
    return text_src.shaped_lines(text_lines(spark, folder, "matrix_lines"), matrix_files(spark, folder))


def shaped_graph_lines(spark: SparkSession, folder: str) -> DataFrame:
    return text_src.shaped_lines(text_lines(spark, folder, "matrix_lines"), graph_files(spark, folder))


def text_matrix_cells(spark: SparkSession, folder: str, only: DataFrame | None = None) -> DataFrame:
    """Current cells of text matrices ``(dataset_id, i, j, v)``, of all or of those whose ``dataset_id`` is in ``only``; not published."""
    lines, files = text_lines(spark, folder, "matrix_lines"), matrix_files(spark, folder)
    if only is not None:
        lines, files = lines.join(only, "dataset_id", "left_semi"), files.join(only, "dataset_id", "left_semi")
    return text_src.text_cells(text_src.shaped_lines(lines, files))


def text_matrix_shapes(spark: SparkSession, folder: str) -> DataFrame:
    return text_src.text_shapes(shaped_matrix_lines(spark, folder), matrix_files(spark, folder))


def _rejected(shaped: DataFrame) -> DataFrame:
    return shaped.where(F.col("reason").isNotNull()).select("dataset_id", "line_no", "line", "reason")


def quarantined_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Non-blank matrix and edge-list lines that cannot be loaded, with the first reason."""
    return _rejected(shaped_matrix_lines(spark, folder)).unionByName(_rejected(shaped_graph_lines(spark, folder)))


def ingest_matrix_text(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Parse matrix text files into typed 0-based cells; publish cells and rejected lines."""
    out = out or job_folder(spark, "ingest_matrix_text", folder)
    shaped = shaped_matrix_lines(spark, folder)
    sinks.write_table(_rejected(shaped), f"{out}/quarantine")
    return sinks.write_table(text_src.text_cells(shaped), f"{out}/cells").select("dataset_id", "i", "j", "v")


def quarantine_matrix_lines(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Publish every non-blank matrix or edge-list line that cannot be loaded, with its reason."""
    out = out or job_folder(spark, "quarantine_matrix_lines", folder)
    return sinks.write_table(quarantined_lines(spark, folder), f"{out}/quarantine").select(
        "dataset_id", "line_no", "line", "reason"
    )


def ingest_edge_text(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Parse edge-list text files into typed edges (repeats and self-loops kept); quarantine the rest."""
    out = out or job_folder(spark, "ingest_edge_text", folder)
    shaped = shaped_graph_lines(spark, folder)
    sinks.write_table(_rejected(shaped), f"{out}/quarantine")
    edges = shaped.where(F.col("reason").isNull()).select(
        "dataset_id", "line_no", F.col("i").alias("src"), F.col("j").alias("dst"), F.col("value").alias("weight")
    )
    return sinks.write_table(edges, f"{out}/edges").select("dataset_id", "line_no", "src", "dst", "weight")


def vector_files(spark: SparkSession, folder: str) -> DataFrame:
    return catalog(spark, folder).where(F.col("kind") == "vector").select("dataset_id")


def vector_elements(spark: SparkSession, folder: str) -> DataFrame:
    """Elements of every vector file ``(dataset_id, i, v, valid)``, not published."""
    lines = text_lines(spark, folder, "vector_lines").join(vector_files(spark, folder), "dataset_id", "left_semi")
    return text_src.parse_vector_lines(lines)


def ingest_vector_text(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Parse vector text files (index = line position); publish them with a validity flag."""
    out = out or job_folder(spark, "ingest_vector_text", folder)
    elements = vector_elements(spark, folder)
    written = sinks.write_table(elements, f"{out}/vectors")
    sinks.write_table(written.where(~F.col("valid")), f"{out}/invalid_elements")
    return written.select("dataset_id", "i", "v", "valid")


def vector_norms(spark: SparkSession, folder: str) -> DataFrame:
    """Length, invalid elements, non-zero count and 2-norm of every vector of the catalog, to check operands of products."""
    found = vector_elements(spark, folder).groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("length"),
        F.count_if(~F.col("valid")).alias("invalid"),
        F.count_if(F.col("v") != 0).alias("nonzero"),
        F.sqrt(F.sum(F.col("v") * F.col("v"))).alias("norm"),
    )
    return vector_files(spark, folder).join(found, "dataset_id", "left").na.fill(0, ["length", "invalid", "nonzero", "norm"])


def matrix_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Shape implied by each matrix's largest indices, against its declared shape."""
    matrices = catalog(spark, folder).where(F.col("kind") == "matrix").select(
        "dataset_id", "location", "n_rows", "n_cols", "index_base"
    )
    typed = (
        read_table(spark, folder, "cells")
        .where(F.col("v").isNotNull())
        .join(matrices.where(F.col("location") == "cells").select("dataset_id", "index_base"), "dataset_id")
        .select("dataset_id", (F.col("i") - F.col("index_base")).alias("i"), (F.col("j") - F.col("index_base")).alias("j"))
    )
    parsed = text_src.parse_coordinate_lines(
        text_lines(spark, folder, "matrix_lines").join(
            matrices.where(F.col("location") == "matrix_lines").select("dataset_id", "index_base"), "dataset_id"
        )
    )
    from_text = parsed.where(F.col("reason").isNull()).select(
        "dataset_id", F.try_subtract("a", "index_base").alias("i"), F.try_subtract("b", "index_base").alias("j")
    )
    entries = typed.unionByName(from_text).where((F.col("i") >= 0) & (F.col("j") >= 0))
    largest = entries.groupBy("dataset_id").agg(F.max("i").alias("max_i"), F.max("j").alias("max_j"))
    implied_rows = F.coalesce(F.try_add("max_i", F.lit(1)), F.lit(0)).cast("bigint")
    implied_cols = F.coalesce(F.try_add("max_j", F.lit(1)), F.lit(0)).cast("bigint")
    declared = F.col("n_rows").isNotNull() & F.col("n_cols").isNotNull()
    return matrices.join(largest, "dataset_id", "left").select(
        "dataset_id",
        F.col("max_i").cast("bigint").alias("max_i"),
        F.col("max_j").cast("bigint").alias("max_j"),
        implied_rows.alias("implied_rows"),
        implied_cols.alias("implied_cols"),
        F.col("n_rows").cast("bigint").alias("declared_rows"),
        F.col("n_cols").cast("bigint").alias("declared_cols"),
        F.when(declared, (implied_rows <= F.col("n_rows")) & (implied_cols <= F.col("n_cols"))).alias("fits"),
    )


def tile_scan_report(spark: SparkSession, folder: str) -> DataFrame:
    """Largest indices, occupied and full 50x50 tiles, and mean entries per tile of each text matrix."""
    shaped = shaped_matrix_lines(spark, folder)
    cells = text_src.text_cells(shaped)
    shapes = text_src.text_shapes(shaped, matrix_files(spark, folder))
    fullness = blocks.block_fullness(cells, ["dataset_id"], TILE).groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("tiles"), F.count_if("full").alias("full_tiles")
    )
    counts = cells.groupBy("dataset_id").agg(
        F.max("i").alias("max_i"), F.max("j").alias("max_j"), F.count(F.lit(1)).alias("__cells")
    )
    zero = F.lit(0)
    tiles = F.coalesce(F.col("tiles"), zero)
    full_tiles = F.coalesce(F.col("full_tiles"), zero)
    return (
        shapes.join(counts, "dataset_id", "left")
        .join(fullness, "dataset_id", "left")
        .select(
            "dataset_id",
            F.col("max_i").cast("bigint").alias("max_i"),
            F.col("max_j").cast("bigint").alias("max_j"),
            "n_rows",
            "n_cols",
            tiles.cast("bigint").alias("tiles"),
            full_tiles.cast("bigint").alias("full_tiles"),
            (tiles == full_tiles).alias("all_full"),
            F.when(tiles > 0, F.col("__cells") / tiles).cast("double").alias("mean_entries"),
        )
    )


def shallow_graph_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Two-step reachability verdict of every edge-list text file, anti-diagonal exempt.

    Publishes the two-step walk counts ``A.A`` as sorted integer text lines
    ``i j count`` (one folder per graph) and the unparsable lines.
    """
    out = out or job_folder(spark, "shallow_graph_job", folder)
    shaped = shaped_graph_lines(spark, folder)
    sinks.write_table(_rejected(shaped), f"{out}/quarantine")
    edges = shaped.where(F.col("reason").isNull()).select("dataset_id", F.col("i").alias("src"), F.col("j").alias("dst"))
    vertices = graph_files(spark, folder).select("dataset_id", F.col("n_rows").alias("n"))
    adj = graph_ops.adjacency(edges, vertices, ["dataset_id"])
    walks = graph_ops.two_hop_counts(adj, ["dataset_id"]).withColumnRenamed("walks", "v")
    sinks.write_matrix_text(walks, f"{out}/two_hop_counts", ["dataset_id"], integer=True)
    return graph_ops.shallow_verdict(adj, vertices, ["dataset_id"], exempt_antidiagonal=True)


# Reference SQL (DuckDB dialect) over the raw tables, used to test the jobs above.
_INT = "'[+-]?[0-9]+'"
_DEC = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"


def _lines_cte(files: str) -> str:
    """Parsed, shape-checked lines of the files selected by ``files`` (dataset_id, n_rows, n_cols, index_base)."""
    return f"""
files AS ({files}),
l AS (
  SELECT m.dataset_id, m.line_no, m.line, f.n_rows, f.n_cols, f.index_base,
         regexp_replace(m.line, '^\\s+|\\s+$', '', 'g') AS body
  FROM matrix_lines m JOIN files f USING (dataset_id)),
t AS (SELECT *, string_split_regex(body, '\\s+') AS tok FROM l WHERE body <> ''),
p AS (
  SELECT *,
    CASE WHEN len(tok) < 3 THEN 'too_few_tokens'
         WHEN NOT (regexp_full_match(tok[1], {_INT}) AND try_cast(tok[1] AS BIGINT) IS NOT NULL
                   AND regexp_full_match(tok[2], {_INT}) AND try_cast(tok[2] AS BIGINT) IS NOT NULL) THEN 'bad_index'
         WHEN NOT coalesce(regexp_full_match(tok[3], {_DEC}) AND isfinite(try_cast(tok[3] AS DOUBLE)), false)
              THEN 'bad_value' END AS reason0
  FROM t),
q AS (
  SELECT dataset_id, line_no, line, n_rows, n_cols, reason0,
         CASE WHEN reason0 IS NULL THEN try_cast(tok[1] AS BIGINT) - index_base END AS i,
         CASE WHEN reason0 IS NULL THEN try_cast(tok[2] AS BIGINT) - index_base END AS j,
         CASE WHEN reason0 IS NULL THEN try_cast(tok[3] AS DOUBLE) END AS v
  FROM p),
imp AS (SELECT dataset_id, max(i) + 1 AS r, max(j) + 1 AS c FROM q WHERE reason0 IS NULL GROUP BY 1),
s AS (
  SELECT q.*, coalesce(q.n_rows, imp.r, 0) AS rows, coalesce(q.n_cols, imp.c, 0) AS cols
  FROM q LEFT JOIN imp USING (dataset_id)),
r AS (
  SELECT *, coalesce(reason0, CASE WHEN i < 0 OR i >= rows OR j < 0 OR j >= cols THEN 'out_of_shape' END) AS reason
  FROM s)
"""


_MATRIX_FILES = "SELECT dataset_id, n_rows, n_cols, index_base FROM datasets WHERE kind = 'matrix' AND location = 'matrix_lines'"
_GRAPH_FILES = (
    "SELECT dataset_id, n_rows, n_rows AS n_cols, index_base FROM datasets WHERE kind = 'graph' AND location = 'matrix_lines'"
)

INGEST_MATRIX_TEXT_SQL = f"""WITH {_lines_cte(_MATRIX_FILES)}
SELECT dataset_id, CAST(i AS BIGINT) AS i, CAST(j AS BIGINT) AS j, arg_max(v, line_no) AS v
FROM r WHERE reason IS NULL GROUP BY 1, 2, 3"""

QUARANTINE_MATRIX_LINES_SQL = f"""WITH {_lines_cte(_MATRIX_FILES.replace("kind = 'matrix' AND ", "kind IN ('matrix', 'graph') AND ").replace("n_cols, index_base", "CASE WHEN kind = 'graph' THEN n_rows ELSE n_cols END AS n_cols, index_base"))}
SELECT dataset_id, line_no, line, reason FROM r WHERE reason IS NOT NULL"""

INGEST_EDGE_TEXT_SQL = f"""WITH {_lines_cte(_GRAPH_FILES)}
SELECT dataset_id, line_no, CAST(i AS BIGINT) AS src, CAST(j AS BIGINT) AS dst, v AS weight
FROM r WHERE reason IS NULL"""

INGEST_VECTOR_TEXT_SQL = f"""
WITH e AS (
  SELECT v.dataset_id, v.line_no AS i,
         rtrim(string_split(regexp_replace(v.line, '\\r$', ''), ' ')[2], '])') AS tok
  FROM vector_lines v JOIN datasets d ON v.dataset_id = d.dataset_id AND d.kind = 'vector'),
x AS (SELECT dataset_id, i,
             CASE WHEN coalesce(regexp_full_match(tok, {_DEC}) AND isfinite(try_cast(tok AS DOUBLE)), false)
                  THEN try_cast(tok AS DOUBLE) END AS v FROM e)
SELECT dataset_id, i, v, v IS NOT NULL AS valid FROM x"""

VECTOR_NORMS_SQL = f"""WITH elements AS ({INGEST_VECTOR_TEXT_SQL})
SELECT d.dataset_id, count(e.i) AS length, count(*) FILTER (WHERE NOT e.valid) AS invalid,
       count(*) FILTER (WHERE e.v <> 0) AS nonzero, coalesce(sqrt(sum(e.v * e.v)), 0) AS norm
FROM datasets d LEFT JOIN elements e USING (dataset_id) WHERE d.kind = 'vector' GROUP BY 1"""

MATRIX_SHAPE_SQL = f"""WITH {_lines_cte(_MATRIX_FILES)},
m AS (SELECT dataset_id, location, n_rows, n_cols, index_base FROM datasets WHERE kind = 'matrix'),
entries AS (
  SELECT c.dataset_id, c.i - m.index_base AS i, c.j - m.index_base AS j
  FROM cells c JOIN m ON c.dataset_id = m.dataset_id AND m.location = 'cells' WHERE c.v IS NOT NULL
  UNION ALL SELECT dataset_id, i, j FROM q WHERE reason0 IS NULL),
big AS (SELECT dataset_id, max(i) AS max_i, max(j) AS max_j FROM entries WHERE i >= 0 AND j >= 0 GROUP BY 1)
SELECT m.dataset_id, CAST(max_i AS BIGINT) AS max_i, CAST(max_j AS BIGINT) AS max_j,
       CAST(coalesce(max_i + 1, 0) AS BIGINT) AS implied_rows, CAST(coalesce(max_j + 1, 0) AS BIGINT) AS implied_cols,
       m.n_rows AS declared_rows, m.n_cols AS declared_cols,
       CASE WHEN m.n_rows IS NOT NULL AND m.n_cols IS NOT NULL
            THEN coalesce(max_i + 1, 0) <= m.n_rows AND coalesce(max_j + 1, 0) <= m.n_cols END AS fits
FROM m LEFT JOIN big USING (dataset_id)"""

TILE_SCAN_REPORT_SQL = f"""WITH {_lines_cte(_MATRIX_FILES)},
cells_ AS (SELECT dataset_id, i, j, arg_max(v, line_no) AS v FROM r WHERE reason IS NULL GROUP BY 1, 2, 3),
shape AS (
  SELECT f.dataset_id, coalesce(f.n_rows, imp.r, 0) AS n_rows, coalesce(f.n_cols, imp.c, 0) AS n_cols
  FROM files f LEFT JOIN imp USING (dataset_id)),
tiles AS (SELECT dataset_id, i // 50, j // 50, count(*) FILTER (WHERE v <> 0) = 2500 AS is_full
          FROM cells_ GROUP BY 1, 2, 3),
tt AS (SELECT dataset_id, count(*) AS tiles, count(*) FILTER (WHERE is_full) AS full_tiles FROM tiles GROUP BY 1),
c AS (SELECT dataset_id, max(i) AS max_i, max(j) AS max_j, count(*) AS n FROM cells_ GROUP BY 1)
SELECT s.dataset_id, CAST(c.max_i AS BIGINT) AS max_i, CAST(c.max_j AS BIGINT) AS max_j,
       CAST(s.n_rows AS BIGINT) AS n_rows, CAST(s.n_cols AS BIGINT) AS n_cols,
       CAST(coalesce(tt.tiles, 0) AS BIGINT) AS tiles, CAST(coalesce(tt.full_tiles, 0) AS BIGINT) AS full_tiles,
       coalesce(tt.tiles, 0) = coalesce(tt.full_tiles, 0) AS all_full,
       CASE WHEN coalesce(tt.tiles, 0) > 0 THEN c.n / tt.tiles END AS mean_entries
FROM shape s LEFT JOIN c USING (dataset_id) LEFT JOIN tt USING (dataset_id)"""

SHALLOW_GRAPH_JOB_SQL = f"""WITH {_lines_cte(_GRAPH_FILES)},
g AS (SELECT dataset_id, n_rows AS n FROM files),
adj AS (SELECT DISTINCT dataset_id, i, j FROM r WHERE reason IS NULL),
two AS (SELECT a.dataset_id, a.i, b.j FROM adj a JOIN adj b ON a.dataset_id = b.dataset_id AND a.j = b.i),
reach AS (SELECT DISTINCT * FROM (SELECT * FROM adj UNION ALL SELECT * FROM two)),
pairs AS (
  SELECT g.dataset_id, g.n, a.i, b.j
  FROM g, LATERAL (SELECT unnest(range(g.n)) AS i) a, LATERAL (SELECT unnest(range(g.n)) AS j) b
  WHERE a.i <> b.j AND a.i + b.j <> g.n - 1),
f AS (SELECT p.* FROM pairs p ANTI JOIN reach r ON p.dataset_id = r.dataset_id AND p.i = r.i AND p.j = r.j),
w AS (SELECT dataset_id, count(*) AS failing_pairs, min(i * 1000000 + j) AS code FROM f GROUP BY 1)
SELECT g.dataset_id, CAST(g.n AS BIGINT) AS n, coalesce(w.failing_pairs, 0) = 0 AS is_shallow,
       CAST(coalesce(w.failing_pairs, 0) AS BIGINT) AS failing_pairs,
       CAST(w.code // 1000000 AS BIGINT) AS witness_i, CAST(w.code % 1000000 AS BIGINT) AS witness_j
FROM g LEFT JOIN w USING (dataset_id)"""
