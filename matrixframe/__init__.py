"""matrixframe: matrix and graph analytics as Spark DataFrame plans.

A matrix is a DataFrame of ``(key..., i, j, v)`` cells, where the key columns
(``dataset_id``, ``request_id``, ...) name the matrix a cell belongs to, plus a
shape table ``(key..., n_rows, n_cols)``. Every operator works on all matrices
of a DataFrame at once, so one Spark job serves a whole catalog of matrices and
the work is partitioned by Spark rather than looped over on the driver.

Sub-packages:

* ``functions``  -- column expressions (token parsing, index arithmetic).
* ``sources``    -- table loading, text parsing, documents, random matrices, sinks.
* ``operators``  -- cell-level operators, products, tiles, statistics, graphs.
* ``plans``      -- named jobs that read a folder of tables and return a result.
* ``streaming``  -- Structured Streaming jobs over the write logs.
"""

__version__ = "0.1.0"
