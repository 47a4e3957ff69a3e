"""Cells are packed and summed in partitions of bounded size."""

from __future__ import annotations

from pyspark.sql import functions as F

from matrixframe.operators import cells

K = ["m"]


def test_writes_are_summed_in_as_many_partitions_as_configured(spark):
    writes = spark.range(40).select(F.lit(1).alias("m"), (F.col("id") % 10).alias("i"), F.lit(0).alias("j"), F.lit(1.0).alias("v"), F.col("id").alias("seq"))
    summed = cells.resolve_sum(writes.unionByName(writes), K)
    assert summed.rdd.getNumPartitions() == 4
    assert {r.v for r in summed.collect()} == {4.0}


def test_zeros_are_listed_where_their_neighbours_are(spark, monkeypatch):
    stored = [(1, 0, 0, 1.5), (1, 2, 3, -2.0), (1, 2, 4, 0.0), (1, 6, 4, 4.0), (2, 1, 0, 3.0), (1, 7, 0, 9.0), (1, 0, 5, 9.0)]
    m = spark.createDataFrame(stored, "m long, i long, j long, v double")
    shapes = spark.createDataFrame([(1, 7, 5), (2, 2, 1)], "m long, n_rows long, n_cols long")
    values = {r[:3]: r[3] for r in stored}
    expected = [(k, i, j, values.get((k, i, j), 0.0)) for k, rows, columns in ((1, 7, 5), (2, 2, 1)) for i in range(rows) for j in range(columns)]
    for stretch in (1, 4, 1 << 16):
        monkeypatch.setattr(cells, "STRETCH", stretch)
        full = cells.densify(m, shapes, ["m"])
        assert sorted(map(tuple, full.collect())) == expected
        # Nothing is dealt out after the zeros are made.
        assert "sequence(" in full._jdf.queryExecution().executedPlan().toString().split("Exchange")[0]
