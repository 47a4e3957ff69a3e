"""Loading the catalog and the raw logs from a folder of Parquet tables.

Each table is one Parquet dataset ``<folder>/<name>.parquet``. Reads are lazy;
Catalyst prunes columns and pushes filters into the scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, folder: str, name: str, schema: StructType | None = None) -> DataFrame:
    """A table of the folder, with ``schema`` or the one in its files."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The dataset catalog: one row per matrix, vector, graph or document store."""
    return read_table(spark, folder, "datasets")


def matrix_catalog(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Matrices of the catalog with their declared shape and index base."""
    df = catalog(spark, folder).where(F.col("kind") == "matrix")
    if location is not None:
        df = df.where(F.col("location") == location)
    return df.select("dataset_id", "location", "n_rows", "n_cols", "index_base")


def graph_catalog(spark: SparkSession, folder: str, location: str | None = "edges") -> DataFrame:
    """Graphs of the catalog with their vertex count ``n``."""
    df = catalog(spark, folder).where(F.col("kind") == "graph")
    if location is not None:
        df = df.where(F.col("location") == location)
    return df.select("dataset_id", F.col("n_rows").alias("n"))


def store_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Document stores with their (square, 1-based) side ``n``."""
    return (
        catalog(spark, folder)
        .where(F.col("kind") == "store")
        .select(F.col("dataset_id").alias("store_id"), F.col("n_rows").alias("n"))
    )
