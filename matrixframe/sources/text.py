"""Coordinate text: matrices and edge lists as ``row col value`` lines, and vectors.

Raw files arrive as tables of lines ``(dataset_id, line_no, line)``; plain
text files are read the same way with :func:`read_text_lines`. Parsing is
JVM-side (regular expressions and casts), so it stays inside whole-stage
code generation.

Line rules: one trailing carriage return is dropped, the line is split on
runs of white space, and a line left empty is blank and skipped. A loadable
line has at least three tokens, integer first and second tokens, and a
finite decimal third token; further tokens are ignored. The first failing
rule names the line's reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from matrixframe.functions.parsing import decimal_value, integer_value, is_integer_token, strip_one_cr

TOO_FEW_TOKENS = "too_few_tokens"
BAD_INDEX = "bad_index"
BAD_VALUE = "bad_value"
OUT_OF_SHAPE = "out_of_shape"

LINE_SCHEMA = StructType(
    [
        StructField("dataset_id", LongType(), False),
        StructField("line_no", LongType(), False),
        StructField("line", StringType(), False),
    ]
)


def read_numbered_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Lines of text files as ``(file, line_no, line)``, numbered from 0 in each file; only a newline ends a line.

    Line numbers are exact across splits: each line is numbered inside its split by its position,
    and each split is offset by the number of lines in the file's splits before it.
    """
    raw = (
        spark.read.text(paths, lineSep="\n")
        .select(
            F.col("value").alias("line"),
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("__start"),
        )
        .withColumn("__id", F.monotonically_increasing_id())
    )
    in_split = raw.withColumn("__pos", F.row_number().over(Window.partitionBy("file", "__start").orderBy("__id")) - 1)
    counts = raw.groupBy("file", "__start").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy("file").orderBy("__start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("file", "__start", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    return in_split.join(offsets, ["file", "__start"]).select(
        "file", (F.col("__offset") + F.col("__pos")).cast("bigint").alias("line_no"), "line"
    )


def read_text_lines(spark: SparkSession, path: str, dataset_id: int) -> DataFrame:
    """Lines of one dataset's text files as ``(dataset_id, line_no, line)``, numbered from 0 through all files in name order."""
    lines = read_numbered_lines(spark, path)
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    counts = lines.groupBy("file").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select("file", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    return lines.join(offsets, "file").select(
        F.lit(dataset_id).cast("bigint").alias("dataset_id"), (F.col("__offset") + F.col("line_no")).alias("line_no"), "line"
    )


def parse_coordinate_lines(lines: DataFrame) -> DataFrame:
    """Tokenise non-blank lines: adds ``a``, ``b`` (raw indices), ``value`` and ``reason``.

    ``reason`` is null for a loadable line (before any shape check).
    """
    # Outer white space (a trailing carriage return included) is not part of any token.
    body = F.regexp_replace(F.col("line"), r"^\s+|\s+$", "")
    parts = F.split(body, r"\s+", 4)
    # The first three tokens go through a one-row generator, so later filters
    # refer to these columns instead of repeating the split in each expression.
    tokens = F.struct(
        F.size(parts).alias("__n"),
        F.get(parts, 0).alias("__t0"),
        F.get(parts, 1).alias("__t1"),
        F.get(parts, 2).alias("__t2"),
    )
    parsed = lines.where(body != "").select("*", F.inline(F.array(tokens)))
    t0, t1, t2 = F.col("__t0"), F.col("__t1"), F.col("__t2")
    reason = (
        F.when(F.col("__n") < 3, F.lit(TOO_FEW_TOKENS))
        .when(~(is_integer_token(t0) & is_integer_token(t1)), F.lit(BAD_INDEX))
        .when(decimal_value(t2).isNull(), F.lit(BAD_VALUE))
    )
    valid = is_integer_token(t0) & is_integer_token(t1) & (F.col("__n") >= 3)
    return (
        parsed.withColumn("reason", reason)
        .withColumn("a", F.when(valid, integer_value(t0)))
        .withColumn("b", F.when(valid, integer_value(t1)))
        .withColumn("value", F.when(valid, decimal_value(t2)))
        .drop("__n", "__t0", "__t1", "__t2")
    )


def shaped_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Parse the lines of ``files (dataset_id, n_rows, n_cols, index_base)`` and check shapes.

    A file with a null declared side gets one more than the largest valid
    0-based index on that side. Adds ``i``, ``j`` (0-based), ``rows``,
    ``cols`` (the shape used) and the final ``reason``.
    """
    parsed = parse_coordinate_lines(lines.join(files.select("dataset_id", "n_rows", "n_cols", "index_base"), "dataset_id"))
    parsed = parsed.withColumn("i", F.try_subtract("a", "index_base")).withColumn("j", F.try_subtract("b", "index_base"))
    implied = (
        parsed.where(F.col("reason").isNull() & (F.col("n_rows").isNull() | F.col("n_cols").isNull()))
        .groupBy("dataset_id")
        .agg(F.try_add(F.max("i"), F.lit(1)).alias("__rows"), F.try_add(F.max("j"), F.lit(1)).alias("__cols"))
    )
    with_shape = (
        parsed.join(implied, "dataset_id", "left")
        .withColumn("rows", F.coalesce(F.col("n_rows"), F.col("__rows"), F.lit(0)).cast("bigint"))
        .withColumn("cols", F.coalesce(F.col("n_cols"), F.col("__cols"), F.lit(0)).cast("bigint"))
        .drop("__rows", "__cols")
    )
    inside = (F.col("i") >= 0) & (F.col("i") < F.col("rows")) & (F.col("j") >= 0) & (F.col("j") < F.col("cols"))
    return with_shape.withColumn(
        "reason", F.when(F.col("reason").isNull() & ~F.coalesce(inside, F.lit(False)), F.lit(OUT_OF_SHAPE)).otherwise(F.col("reason"))
    )


def text_cells(shaped: DataFrame) -> DataFrame:
    """Loadable lines resolved per cell: the largest ``line_no`` wins. ``(dataset_id, i, j, v)``."""
    return (
        shaped.where(F.col("reason").isNull())
        .groupBy("dataset_id", "i", "j")
        .agg(F.max_by("value", "line_no").alias("v"))
    )


def text_shapes(shaped: DataFrame, files: DataFrame) -> DataFrame:
    """The shape each file is read with: declared, or implied by its valid lines (0 when none)."""
    used = shaped.select("dataset_id", "rows", "cols").distinct()
    return files.select("dataset_id", "n_rows", "n_cols").join(used, "dataset_id", "left").select(
        "dataset_id",
        F.coalesce("n_rows", "rows", F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce("n_cols", "cols", F.lit(0)).cast("bigint").alias("n_cols"),
    )


def parse_vector_lines(lines: DataFrame, keep_line: bool = False) -> DataFrame:
    """Vector elements: index = line position, value = the second single-space token.

    Trailing ``]`` and ``)`` characters are removed from the token; the first
    token is ignored. ``v`` is null and ``valid`` false when the rest is not a
    finite decimal number, also for lines with fewer than two tokens. ``keep_line`` adds the line itself.
    """
    token = F.get(F.split(strip_one_cr(F.col("line")), " "), 1)
    value = decimal_value(F.regexp_replace(token, r"[\])]+$", ""))
    return lines.select(
        "dataset_id",
        F.col("line_no").alias("i"),
        value.alias("v"),
        F.coalesce(value.isNotNull(), F.lit(False)).alias("valid"),
        *(["line"] if keep_line else []),
    )
