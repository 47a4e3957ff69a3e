"""Structured Streaming jobs over the write logs.

Each job reads its log as a file stream (new files of the table folder
arrive as new micro-batches), and each micro-batch is merged into a
versioned keyed table (``VersionedTable``) named by the batch id. Progress
lives in the stream's checkpoint folder, so a stopped job resumes with the
first uncommitted batch, and a replayed batch rewrites the same version.
Late rows are applied by their write order (``seq``/``write_seq``), never
dropped, so the final tables do not depend on how the log was cut into
batches.

The jobs run with ``Trigger.AvailableNow``: they process everything that has
arrived and stop, and return the current table. Run them on a schedule, or
with a processing-time trigger, to keep the tables current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matrixframe.operators import cells as cell_ops
from matrixframe.operators import graph as graph_ops
from matrixframe.operators import stats
from matrixframe.session import job_folder
from matrixframe.sources import documents as docs
from matrixframe.sources.tables import graph_catalog, matrix_catalog, read_table
from matrixframe.streaming.versioned import VersionedTable


def log_stream(spark: SparkSession, folder: str, table: str, max_files: int | None = None) -> DataFrame:
    """The log table of ``folder`` as a file stream with its declared schema.

    A table stored as a folder streams its part files as they arrive; a table
    stored as one file is read as a single batch.
    """
    from matrixframe.session import is_folder

    schema = read_table(spark, folder, table).schema
    path = f"{folder.rstrip('/')}/{table}.parquet"
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(folder.rstrip("/"))


def _run(stream: DataFrame, handle, checkpoint: str) -> None:
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _latest_cells_tables(spark: SparkSession, folder: str, out: str, with_stats: bool):
    matrices = matrix_catalog(spark, folder)
    cells = VersionedTable(spark, f"{out}/cells", ["dataset_id", "i", "j"], "seq")
    figures = VersionedTable(spark, f"{out}/stats", ["dataset_id"], "__version")
    shapes = matrices.where(F.col("location") == "cells").select("dataset_id", "n_rows", "n_cols")

    def handle(batch: DataFrame, batch_id: int) -> None:
        valid = cell_ops.valid_writes(batch.select("dataset_id", "i", "j", "v", "seq"), matrices)
        changes = cell_ops.resolve_last(valid, ["dataset_id"], "seq", keep_order=True)
        current = cells.merge(changes.select("dataset_id", "i", "j", "v", "seq"), batch_id)
        if with_stats:
            touched = changes.select("dataset_id").distinct()
            fresh = stats.matrix_stats(
                current.join(touched, "dataset_id", "left_semi"), shapes.join(touched, "dataset_id", "left_semi"), ["dataset_id"]
            )
            figures.merge(fresh.withColumn("__version", F.lit(batch_id)), batch_id)

    return cells, figures, shapes, handle


def stream_latest_cells(spark: SparkSession, folder: str, out: str | None = None, max_files: int | None = None) -> DataFrame:
    """Keep each matrix's current cells from the cell log stream; returns the table."""
    out = out or job_folder(spark, "stream_latest_cells", folder)
    cells, _, _, handle = _latest_cells_tables(spark, folder, out, with_stats=False)
    _run(log_stream(spark, folder, "cells", max_files), handle, f"{out}/checkpoint")
    current = cells.read()
    if current is None:
        return spark.createDataFrame([], "dataset_id bigint, i bigint, j bigint, v double")
    return current.select("dataset_id", "i", "j", "v")


def stream_matrix_stats(spark: SparkSession, folder: str, out: str | None = None, max_files: int | None = None) -> DataFrame:
    """Keep per-matrix entry, non-zero and density figures current from the cell log stream."""
    out = out or job_folder(spark, "stream_matrix_stats", folder)
    _, figures, shapes, handle = _latest_cells_tables(spark, folder, out, with_stats=True)
    _run(log_stream(spark, folder, "cells", max_files), handle, f"{out}/checkpoint")
    current = figures.read()
    empty = stats.matrix_stats(
        spark.createDataFrame([], "dataset_id bigint, i bigint, j bigint, v double"), shapes, ["dataset_id"]
    )
    if current is None:
        return empty
    # Matrices that never received a valid write keep their all-zero figures.
    missing = empty.join(current.select("dataset_id"), "dataset_id", "left_anti")
    return current.select(*empty.columns).unionByName(missing)


def stream_doc_store(spark: SparkSession, folder: str, out: str | None = None, max_files: int | None = None) -> DataFrame:
    """Keep each store's current documents from the document write log stream."""
    out = out or job_folder(spark, "stream_doc_store", folder)
    table = VersionedTable(spark, f"{out}/documents", ["store_id", "doc_id"], "write_seq")

    def handle(batch: DataFrame, batch_id: int) -> None:
        current = docs.current_documents(batch, "store_id")
        table.merge(
            current.select(
                "store_id",
                "doc_id",
                F.col("doc.row").alias("row"),
                F.col("doc.col").alias("col"),
                F.col("doc.val").alias("val"),
                "write_seq",
            ),
            batch_id,
        )

    _run(log_stream(spark, folder, "cell_docs", max_files), handle, f"{out}/checkpoint")
    current = table.read()
    if current is None:
        return spark.createDataFrame(
            [], "store_id bigint, doc_id string, row bigint, col bigint, val double, write_seq bigint"
        )
    return current.select("store_id", "doc_id", "row", "col", "val", "write_seq")


def stream_graph_shallow(spark: SparkSession, folder: str, out: str | None = None, max_files: int | None = None) -> DataFrame:
    """Keep each graph's two-step reachability verdict current as edges arrive.

    The adjacency is the stream's state table; after each batch, only the
    graphs that received edges are re-tested.
    """
    out = out or job_folder(spark, "stream_graph_shallow", folder)
    vertices = graph_catalog(spark, folder, location="edges")
    adjacency = VersionedTable(spark, f"{out}/adjacency", ["dataset_id", "i", "j"], "v")
    verdicts = VersionedTable(spark, f"{out}/verdicts", ["dataset_id"], "__version")

    def handle(batch: DataFrame, batch_id: int) -> None:
        new_edges = graph_ops.adjacency(batch.select("dataset_id", "src", "dst"), vertices, ["dataset_id"])
        adj = adjacency.merge(new_edges, batch_id)
        touched = new_edges.select("dataset_id").distinct()
        fresh = graph_ops.shallow_verdict(
            adj.join(touched, "dataset_id", "left_semi"), vertices.join(touched, "dataset_id", "left_semi"), ["dataset_id"]
        )
        verdicts.merge(fresh.withColumn("__version", F.lit(batch_id)), batch_id)

    _run(log_stream(spark, folder, "edges", max_files), handle, f"{out}/checkpoint")
    no_edges = spark.createDataFrame([], "dataset_id bigint, i bigint, j bigint, v double")
    baseline = graph_ops.shallow_verdict(no_edges, vertices, ["dataset_id"])
    current = verdicts.read()
    if current is None:
        return baseline
    columns = baseline.columns
    return current.select(*columns).unionByName(baseline.join(current.select("dataset_id"), "dataset_id", "left_anti"))
