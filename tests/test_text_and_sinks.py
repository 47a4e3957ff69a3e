"""Coordinate-text parsing, vector parsing, line numbering and text round trips."""

from __future__ import annotations

import os
import tempfile
from matrixframe.sources import text as text_src

# Made-up file contents covering the odd lines the parser must handle.
MATRIX_LINES = [
    "% 3 3",
    "0 0 1",
    "  0\t1   2.5  ",
    "1 1 1.5e+01\r",
    "",
    "   ",
    "1 2",
    "x 1 2",
    "1 2 nan",
    "1 2 1,5",
    "1 2 inf",
    "1.0 2 3",
    "2 2 -0.25 extra tokens",
    "5 0 1",
    "-1 0 1",
    "0 0 7",
    "#" + "z" * 3000,
    "2 0 1e999",
]


def line_frame(spark, lines, dataset_id=1):
    return spark.createDataFrame(
        [(dataset_id, n, line) for n, line in enumerate(lines)], "dataset_id bigint, line_no bigint, line string"
    )


def test_coordinate_lines_reasons_and_cells(spark):
    files = spark.createDataFrame([(1, 3, 3, 0)], "dataset_id bigint, n_rows bigint, n_cols bigint, index_base int")
    shaped = text_src.shaped_lines(line_frame(spark, MATRIX_LINES), files)
    reasons = {r.line_no: r.reason for r in shaped.collect()}
    assert 4 not in reasons and 5 not in reasons  # blank lines are skipped
    assert reasons[0] == "bad_index"  # a "% rows cols" header has three tokens, the first not an integer
    assert reasons[6] == "too_few_tokens"
    assert reasons[7] == "bad_index"
    assert reasons[11] == "bad_index"
    assert reasons[8] == reasons[9] == reasons[10] == reasons[17] == "bad_value"
    assert reasons[13] == reasons[14] == "out_of_shape"
    assert reasons[16] == "too_few_tokens"
    assert {n for n, r in reasons.items() if r is None} == {1, 2, 3, 12, 15}
    cells = sorted(tuple(r) for r in text_src.text_cells(shaped).collect())
    # The later line 15 replaces line 1 for cell (0, 0).
    assert cells == [(1, 0, 0, 7.0), (1, 0, 1, 2.5), (1, 1, 1, 15.0), (1, 2, 2, -0.25)]


def test_implied_shape_and_one_based_files(spark):
    files = spark.createDataFrame([(1, None, None, 1)], "dataset_id bigint, n_rows bigint, n_cols bigint, index_base int")
    shaped = text_src.shaped_lines(line_frame(spark, ["1 1 2", "4 2 3", "0 1 9"]), files)
    got = {r.line_no: (r.i, r.j, r.reason) for r in shaped.collect()}
    assert got[0] == (0, 0, None) and got[1] == (3, 1, None)
    assert got[2][2] == "out_of_shape"  # row 0 is below a 1-based file's first index
    shape = text_src.text_shapes(shaped, files).collect()[0]
    assert (shape.n_rows, shape.n_cols) == (4, 2)


def test_vector_layouts(spark):
    # Made-up vector lines in the three layouts, plus invalid ones.
    lines = ["0 0.25", "(1, -2.5)", "array([ 3.0])", "array([ 1.5e+00])\r", "7 x", "8", "(9, nan)", "ignored 4)])"]
    got = {r.i: (r.v, r.valid) for r in text_src.parse_vector_lines(line_frame(spark, lines)).collect()}
    assert got == {
        0: (0.25, True),
        1: (-2.5, True),
        2: (3.0, True),
        3: (1.5, True),
        4: (None, False),
        5: (None, False),
        6: (None, False),
        7: (4.0, True),
    }


def test_line_numbers_across_files_and_splits(spark):
    folder = tempfile.mkdtemp(prefix="lines-")
    expected = []
    for part in range(3):
        lines = [f"{part} {k} {k * 0.5}" for k in range(4000)]
        expected += lines
        with open(os.path.join(folder, f"part-{part:05d}.txt"), "w") as fh:
            fh.write("\n".join(lines) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        numbered = text_src.read_text_lines(spark, folder, 7)
        got = sorted((r.line_no, r.line) for r in numbered.collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == list(enumerate(expected))
