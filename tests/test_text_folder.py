"""Loads of a folder of text files: counts of lines, reruns, changed files and stopped loads."""

from __future__ import annotations

import math
import os

import pytest

from matrixframe.plans import folders

COLUMNS = "dataset_id long, kind string, n_rows long, n_cols long, index_base int"
CATALOG = [(1, "matrix", None, None, 1), (2, "graph", 3, None, 0), (3, "vector", 9, None, 0), (4, "store", 5, 5, 1), (5, "matrix", 2, 2, 0)]
# Made-up file contents.
FILES = {
    "1": "% a header\n1 1 2\r\n\n 1\t1  3.0\n2 5 4\n1 1\n0 1 7\n",
    "2": "0 1 1\n0 1 1\n\n1 7 1\n2 2 0.5",
    "3": "0 0.5\n(1, 2)\nx\n\narray([ -1])\n",
    "4": "1 1 1\n",
    "5": "",
    "notes.txt": "not a dataset\n",
    "77": "0 0 1\n",
}
REPORT = {
    1: (7, 1, 3, 1, 2, 5.0),
    2: (5, 1, 1, 0, 3, 1.5),
    3: (5, 0, 2, 0, 3, round(math.sqrt(5.25), 9)),
    5: (0, 0, 0, 0, 0, 0.0),
}


@pytest.fixture
def load(spark, tmp_path):
    source, target = tmp_path / "raw", str(tmp_path / "tables")
    source.mkdir()
    for name, content in FILES.items():
        (source / name).write_bytes(content.encode())
    datasets = spark.createDataFrame(CATALOG, COLUMNS)

    def run():
        report = folders.load_text_folder(spark, str(source), datasets, target)
        return {r.dataset_id: (*tuple(r)[1:-1], round(r.norm, 9)) for r in report.collect()}

    return run, source, target


def rows(spark, target, name):
    return sorted(tuple(r) for r in folders.loaded_table(spark, target, name).collect())


def test_every_line_is_accounted_for(spark, load):
    run, _, target = load
    assert run() == REPORT
    assert rows(spark, target, "cells") == [(1, 0, 0, 3.0), (1, 1, 4, 4.0)]
    assert rows(spark, target, "edges") == [(2, 0, 0, 1, 1.0), (2, 1, 0, 1, 1.0), (2, 4, 2, 2, 0.5)]
    assert rows(spark, target, "elements") == [(3, 0, 0.5), (3, 1, 2.0), (3, 4, -1.0)]
    assert [r[:2] + r[3:] for r in rows(spark, target, "quarantine")] == [
        (1, 0, "bad_index"), (1, 5, "too_few_tokens"), (1, 6, "out_of_shape"), (2, 3, "out_of_shape"), (3, 2, "bad_element"), (3, 3, "bad_element"),
    ]


def test_a_rerun_takes_only_new_and_changed_files(spark, load):
    run, source, target = load
    first = run()
    assert run() == first and os.listdir(f"{target}/cells") == ["load=1"]  # nothing to do
    (source / "1").write_text("1 1 6\n1 2 8\n")
    (source / "2").unlink()
    (source / "5").write_text("1 1 9\n")
    assert run() == {**REPORT, 1: (2, 0, 0, 0, 2, 10.0), 5: (1, 0, 0, 0, 1, 9.0)}
    assert rows(spark, target, "cells") == [(1, 0, 0, 6.0), (1, 0, 1, 8.0), (5, 1, 1, 9.0)]
    assert len(rows(spark, target, "edges")) == 3
    taken = {r.dataset_id: r.load for r in folders.loaded_files(spark, target).collect()}
    assert taken == {1: 2, 2: 1, 3: 1, 5: 2}


def test_a_stopped_load_leaves_no_rows(spark, load, monkeypatch):
    run, source, target = load
    with monkeypatch.context() as stopped:
        stopped.setattr(folders, "touch", lambda *_: (_ for _ in ()).throw(InterruptedError))
        with pytest.raises(InterruptedError):
            run()
    assert rows(spark, target, "cells") == []
    assert run() == REPORT
    assert len(rows(spark, target, "cells")) == 2


def test_line_numbers_across_splits(spark, load):
    run, source, target = load
    (source / "5").write_text("".join(f"{n % 2} {n // 2 % 2} {n}\n" for n in range(5000)))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        assert run()[5][:5] == (5000, 0, 0, 4996, 4)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert [r for r in rows(spark, target, "cells") if r[0] == 5] == [(5, 0, 0, 4996.0), (5, 0, 1, 4998.0), (5, 1, 0, 4997.0), (5, 1, 1, 4999.0)]
