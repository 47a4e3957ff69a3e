"""Long paths, logs that grow, stores that shrink, and single bad lines."""

from __future__ import annotations

import os
import time

from pyspark.sql import functions as F

from matrixframe.operators.components import connected_components
from matrixframe.operators.graph import hop_distances
from matrixframe.plans import stores, text
from matrixframe.session import job_folder


def test_a_long_chain_is_searched_in_few_levels(spark):
    n, began = 300, time.time()
    chain = spark.range(n - 1).select(F.lit(1).alias("g"), F.col("id").alias("i"), (F.col("id") + 1).alias("j"))
    found = hop_distances(chain, ["g"])
    assert found.where("hops <> j - i").isEmpty() and found.count() == n * (n - 1) // 2
    assert time.time() - began < 240


def test_components(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 50), (70, 50), (5, 5), (None, 4), (90, 50)], "a long, b long")
    found = {r.vertex: r.component for r in connected_components(edges).collect()}
    assert found == {i: 0 for i in range(41)} | {50: 50, 70: 50, 90: 50}
    assert connected_components(edges.limit(0)).count() == 0


def test_a_store_is_replaced_whole_in_all_its_parts(spark, tmp_path):
    kinds = "spec_id long, target_name string, n long, density double, elem_range long, shards int, draw_key long"
    for density in (0.5, 0.0):
        folder = f"{tmp_path}/{density}"
        spark.createDataFrame([(1, "made_up", 5, density, 9, 14, 3)], kinds).write.parquet(f"{folder}/random_specs.parquet")
        documents = stores.random_matrix_to_store(spark, folder, f"{tmp_path}/out")
        store = f"{tmp_path}/out/stores/target_name=made_up"
        assert sorted(x for x in os.listdir(store) if x.startswith("shard=")) == sorted(f"shard={k}" for k in range(14))
        assert spark.read.parquet(store).count() == documents.count() and (density > 0) == (documents.count() > 0)


def test_single_bad_lines_do_not_stop_a_file(spark, tmp_path):
    lines = ["9223372036854775807 0 1", "99999999999999999999 0 1", "0 1 2.5\r", "x 1 1"]
    spark.createDataFrame([(1, k, line) for k, line in enumerate(lines)], "dataset_id long, line_no long, line string").write.parquet(f"{tmp_path}/matrix_lines.parquet")
    kinds = "dataset_id long, name string, kind string, location string, n_rows long, n_cols long, index_base int"
    spark.createDataFrame([(1, "m", "matrix", "matrix_lines", 3, 3, 1)], kinds).write.parquet(f"{tmp_path}/datasets.parquet")
    found = {r.line_no: r.reason for r in text.quarantine_matrix_lines(spark, str(tmp_path), f"{tmp_path}/out").collect()}
    assert found == {0: "out_of_shape", 1: "out_of_shape", 2: "out_of_shape", 3: "bad_index"}


def test_job_folders_outlive_the_session(spark):
    assert job_folder(spark, "job", "x").startswith(spark.conf.get("spark.checkpoint.dir") + "/matrixframe/")
