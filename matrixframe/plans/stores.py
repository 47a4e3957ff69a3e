"""Jobs over document stores of matrix cells, and random matrices written into stores.

``cell_docs`` is the write log of the stores: per store and exact document
id, the write with the largest ``write_seq`` is the current document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matrixframe.operators import stats
from matrixframe.session import job_folder, list_names, stage_table
from matrixframe.sources import documents as docs
from matrixframe.sources.generate import random_sparse_cells
from matrixframe.sources.tables import read_table, store_catalog

KEYS = ["store_id"]


def current_store_documents(spark: SparkSession, folder: str) -> DataFrame:
    return docs.current_documents(read_table(spark, folder, "cell_docs"), "store_id")


def load_docs_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Each store's current documents as a 0-based matrix, the cell taken from the body."""
    return docs.from_documents(current_store_documents(spark, folder), store_catalog(spark, folder), "store_id")


def validate_cell_docs(spark: SparkSession, folder: str) -> DataFrame:
    """Current documents whose fields, id or coordinates are unusable, with the first reason."""
    return docs.document_problems(current_store_documents(spark, folder), store_catalog(spark, folder), "store_id")


def store_matrix_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Entries, non-zero count, density and norm of each store's current matrix."""
    stores = store_catalog(spark, folder)
    m = docs.from_documents(current_store_documents(spark, folder), stores, "store_id")
    shapes = stores.select("store_id", F.col("n").alias("n_rows"), F.col("n").alias("n_cols"))
    return stats.matrix_report(m, shapes, KEYS).select(
        "store_id", F.col("n_rows").alias("n"), "entries", "nonzero", "density", "norm"
    )


def random_specs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "random_specs")


def random_sparse_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """A seeded sparse integer matrix for every random spec, as 0-based cells."""
    return random_sparse_cells(random_specs(spark, folder))


def random_matrix_to_store(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Draw every spec's matrix and replace its named store with the cell documents.

    Each store is one folder ``target_name=<name>`` under the output, written
    in exactly ``shards`` parts (``shard=<k>``, some of them maybe empty) by a hash of the
    document id. A store is replaced as a whole; stores that no spec names stay.
    """
    out = out or job_folder(spark, "random_matrix_to_store", folder)
    specs = random_specs(spark, folder)
    cells = random_sparse_cells(specs)
    documents = docs.to_documents(cells).select(
        "spec_id", "doc_id", F.col("doc.row").alias("row"), F.col("doc.col").alias("col"), F.col("doc.val").alias("val")
    )
    documents = stage_table(documents, "random-documents")
    for spec in specs.select("spec_id", "target_name", "shards").collect():
        store = f"{out}/stores/target_name={spec.target_name}"
        own = documents.where(F.col("spec_id") == spec.spec_id)
        shard = F.pmod(F.xxhash64("doc_id"), F.lit(spec.shards)).cast("int")
        own.withColumn("shard", shard).repartition("shard").write.mode("overwrite").partitionBy("shard").parquet(store)
        written = set(list_names(spark, store))
        for k in range(spec.shards):
            if f"shard={k}" not in written:
                own.limit(0).write.parquet(f"{store}/shard={k}")
    return documents


# Reference SQL (DuckDB dialect) over the raw tables, used to test the jobs above.
CURRENT_DOCUMENTS_CTE = """
st AS (SELECT dataset_id AS store_id, n_rows AS n FROM datasets WHERE kind = 'store'),
cur AS (
  SELECT store_id, doc_id, arg_max(doc, write_seq) AS doc, max(write_seq) AS write_seq
  FROM cell_docs GROUP BY 1, 2)
"""

LOAD_DOCS_MATRIX_SQL = f"""WITH {CURRENT_DOCUMENTS_CTE},
b AS (SELECT c.store_id, c.doc.row - 1 AS i, c.doc.col - 1 AS j, c.doc.val AS v, c.write_seq, s.n
      FROM cur c JOIN st s USING (store_id))
SELECT store_id, i, j, arg_max(v, write_seq) AS v FROM b
WHERE i IS NOT NULL AND j IS NOT NULL AND v IS NOT NULL AND i >= 0 AND i < n AND j >= 0 AND j < n
GROUP BY 1, 2, 3"""

VALIDATE_CELL_DOCS_SQL = f"""WITH {CURRENT_DOCUMENTS_CTE},
x AS (
  SELECT c.store_id, c.doc_id, c.write_seq,
    CASE WHEN c.doc.row IS NULL OR c.doc.col IS NULL OR c.doc.val IS NULL THEN 'null_field'
         WHEN c.doc_id <> CAST(c.doc.row AS VARCHAR) || '-' || CAST(c.doc.col AS VARCHAR) THEN 'id_mismatch'
         WHEN NOT coalesce(c.doc.row BETWEEN 1 AND s.n AND c.doc.col BETWEEN 1 AND s.n, false) THEN 'out_of_shape'
    END AS reason
  FROM cur c LEFT JOIN st s USING (store_id))
SELECT * FROM x WHERE reason IS NOT NULL"""

STORE_MATRIX_STATS_SQL = f"""WITH {CURRENT_DOCUMENTS_CTE},
b AS (SELECT c.store_id, c.doc.row - 1 AS i, c.doc.col - 1 AS j, c.doc.val AS v, c.write_seq, s.n
      FROM cur c JOIN st s USING (store_id)),
m AS (SELECT store_id, i, j, arg_max(v, write_seq) AS v FROM b
      WHERE i IS NOT NULL AND j IS NOT NULL AND v IS NOT NULL AND i >= 0 AND i < n AND j >= 0 AND j < n GROUP BY 1, 2, 3)
SELECT s.store_id, CAST(s.n AS BIGINT) AS n, CAST(count(m.v) AS BIGINT) AS entries,
       CAST(count(m.v) FILTER (WHERE m.v <> 0) AS BIGINT) AS nonzero,
       CASE WHEN s.n <> 0 THEN count(m.v) FILTER (WHERE m.v <> 0) / (s.n * s.n) END AS density,
       sqrt(coalesce(sum(m.v * m.v), 0)) AS norm
FROM st s LEFT JOIN m USING (store_id) GROUP BY s.store_id, s.n"""

STREAM_DOC_STORE_SQL = f"""WITH {CURRENT_DOCUMENTS_CTE}
SELECT store_id, doc_id, doc.row AS row, doc.col AS col, doc.val AS val, write_seq FROM cur"""
