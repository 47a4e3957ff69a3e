"""Loading a folder of raw text files into typed tables, again and again as files arrive or change.

Each file is named by its dataset's id; the catalog says whether it holds a matrix, an edge list or a
vector. The target folder keeps one part ``load=<n>`` of each table for every load, and a list of files with
what became of their lines. A file's rows are those of the last load that took it in, so a changed file
replaces its own earlier rows without rewriting those of others. A load counts once it is marked as
complete; one that was stopped before leaves nothing that readers see.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matrixframe.session import list_files, list_names, stage_table, touch
from matrixframe.sources import text as text_src

#: The tables that a load writes, beside the list of files.
TABLES = {
    "cells": "dataset_id bigint, i bigint, j bigint, v double",
    "edges": "dataset_id bigint, line_no bigint, src bigint, dst bigint, weight double",
    "elements": "dataset_id bigint, i bigint, v double",
    "quarantine": "dataset_id bigint, line_no bigint, line string, reason string",
}
COUNTS = ["lines", "blank", "rejected", "superseded", "loaded"]
FILES = "dataset_id bigint, size bigint, changed bigint, " + ", ".join(f"{c} bigint" for c in COUNTS) + ", norm double"
BAD_ELEMENT = "bad_element"


def _loads(spark: SparkSession, folder: str) -> list[int]:
    return sorted(int(n[5:]) for n in list_names(spark, folder) if re.fullmatch(r"load=\d+", n))


def _parts(spark: SparkSession, target: str, name: str, schema: str) -> DataFrame:
    """All rows of complete loads, with the number of their ``load``."""
    loads = _loads(spark, f"{target}/complete")
    if not loads:
        return spark.createDataFrame([], f"{schema}, load bigint")
    paths = [f"{target}/{name}/load={n}" for n in loads]
    return spark.read.schema(f"{schema}, load bigint").option("basePath", f"{target}/{name}").parquet(*paths)


def loaded_files(spark: SparkSession, target: str) -> DataFrame:
    """The files taken in so far, as they were when last loaded: size, time of change, line counts, norm and ``load``."""
    rows = _parts(spark, target, "files", FILES)
    columns = [c for c in rows.columns if c != "dataset_id"]
    return rows.groupBy("dataset_id").agg(F.max_by(F.struct(*columns), "load").alias("__last")).select("dataset_id", "__last.*")


def loaded_table(spark: SparkSession, target: str, name: str) -> DataFrame:
    """The current rows of one of ``TABLES``: those that each file's last load gave."""
    last = loaded_files(spark, target).select("dataset_id", "load")
    return _parts(spark, target, name, TABLES[name]).join(last, ["dataset_id", "load"], "left_semi").drop("load")


def load_text_folder(spark: SparkSession, source: str, datasets: DataFrame, target: str) -> DataFrame:
    """Load the new and changed files of ``source`` and return the report on all files taken in so far.

    ``datasets`` is the catalog ``(dataset_id, kind, n_rows, n_cols, index_base)``. A file is changed when its size
    or time of change differs. Files whose name is no id of a matrix, graph or vector are left alone; the rows of a
    file that has gone stay. For each file, ``lines`` is the sum of ``blank``, ``rejected``, ``superseded`` (by a later
    line of the same cell) and ``loaded``; ``norm`` is the root of the sum of squares of what was loaded.
    One load may write to a target at a time.
    """
    listed = [(int(name), path, size, changed) for name, path, size, changed in list_files(spark, source) if re.fullmatch(r"\d{1,18}", name)]
    files = spark.createDataFrame(listed, "dataset_id bigint, path string, size bigint, changed bigint")
    known = datasets.where(F.col("kind").isin("matrix", "graph", "vector"))
    taken = loaded_files(spark, target).select("dataset_id", "size", "changed")
    due = files.join(taken, ["dataset_id", "size", "changed"], "left_anti").join(known, "dataset_id").select(
        *files.columns, "kind", "n_rows", F.when(F.col("kind") == "graph", F.col("n_rows")).otherwise(F.col("n_cols")).alias("n_cols"), "index_base"
    )
    due = stage_table(due, "files-due")
    paths = [row.path for row in due.select("path").collect()]  # of the files listed above
    if paths:
        _load(spark, paths, due.drop("path"), target)
    return loaded_files(spark, target).select("dataset_id", *COUNTS, "norm")


def _load(spark: SparkSession, paths: list[str], due: DataFrame, target: str) -> None:
    """Write one load's part of each table, and mark it as complete at the end."""
    number = max((n for name in [*TABLES, "files"] for n in _loads(spark, f"{target}/{name}")), default=0) + 1

    def write(df: DataFrame, name: str) -> DataFrame:
        path = f"{target}/{name}/load={number}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    name = F.regexp_extract("file", r"([0-9]+)$", 1).cast("bigint")
    lines = text_src.read_numbered_lines(spark, paths).select(name.alias("dataset_id"), "line_no", "line")
    lines = stage_table(lines, "file-lines")
    shaped = stage_table(text_src.shaped_lines(lines, due.where("kind != 'vector'")).join(due.select("dataset_id", "kind"), "dataset_id"), "file-cells")
    elements = text_src.parse_vector_lines(lines.join(due.where("kind = 'vector'"), "dataset_id", "left_semi"), keep_line=True)
    elements = stage_table(elements, "file-elements")

    good = shaped.where("reason is null")
    cells = write(text_src.text_cells(good.where("kind = 'matrix'")), "cells")
    edges = write(good.where("kind = 'graph'").select("dataset_id", "line_no", F.col("i").alias("src"), F.col("j").alias("dst"), F.col("value").alias("weight")), "edges")
    vectors = write(elements.where("valid").select("dataset_id", "i", "v"), "elements")
    bad = elements.where("not valid").select("dataset_id", F.col("i").alias("line_no"), "line", F.lit(BAD_ELEMENT).alias("reason"))
    rejected = write(shaped.where("reason is not null").select(*bad.columns).unionByName(bad), "quarantine")

    values = cells.select("dataset_id", "v").unionByName(edges.select("dataset_id", F.col("weight").alias("v"))).unionByName(vectors.select("dataset_id", "v"))
    n = F.count(F.lit(1))
    report = (
        due.select("dataset_id", "size", "changed")
        .join(lines.groupBy("dataset_id").agg(n.alias("lines")), "dataset_id", "left")
        .join(shaped.groupBy("dataset_id").agg(n.alias("coordinates")), "dataset_id", "left")
        .join(elements.groupBy("dataset_id").agg(n.alias("elements")), "dataset_id", "left")
        .join(rejected.groupBy("dataset_id").agg(n.alias("rejected")), "dataset_id", "left")
        .join(values.groupBy("dataset_id").agg(n.alias("loaded"), F.sqrt(F.sum(F.col("v") * F.col("v"))).alias("norm")), "dataset_id", "left")
        .na.fill(0)
    )
    parsed = F.col("coordinates") + F.col("elements")
    report = report.withColumn("blank", F.col("lines") - parsed).withColumn("superseded", parsed - F.col("rejected") - F.col("loaded"))
    write(report.select("dataset_id", "size", "changed", *COUNTS, "norm"), "files")
    touch(spark, f"{target}/complete/load={number}")
