"""Cell documents: keyed, 1-based records ``"<row>-<col>" -> {row, col, val}``.

Document stores are kept as a write log (``cell_docs``): a later write of the
same id in the same store replaces the earlier one, and bulk chunks may be
re-sent, repeating rows exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NULL_FIELD = "null_field"
ID_MISMATCH = "id_mismatch"
OUT_OF_SHAPE = "out_of_shape"


def to_documents(m: DataFrame, index_base: int = 1) -> DataFrame:
    """One document per cell: ``doc_id`` and ``doc = {row, col, val}`` with 1-based indices."""
    row = (F.col("i") + index_base).cast("bigint")
    col = (F.col("j") + index_base).cast("bigint")
    keys = [c for c in m.columns if c not in ("i", "j", "v")]
    return m.select(
        *keys,
        F.concat_ws("-", row.cast("string"), col.cast("string")).alias("doc_id"),
        F.struct(row.alias("row"), col.alias("col"), F.col("v").cast("double").alias("val")).alias("doc"),
    )


def current_documents(log: DataFrame, store: str = "store_id") -> DataFrame:
    """Per store and exact ``doc_id``, the write with the largest ``write_seq``."""
    return log.groupBy(store, "doc_id").agg(
        F.max_by("doc", "write_seq").alias("doc"), F.max("write_seq").alias("write_seq")
    )


def from_documents(docs: DataFrame, stores: DataFrame, store: str = "store_id", index_base: int = 1) -> DataFrame:
    """Current documents read back as 0-based cells ``(store, i, j, v)``.

    The cell comes from the body. Documents with a null field or a cell
    outside ``[0, n)`` are dropped; when two documents name the same cell,
    the later write wins.
    """
    body = docs.join(stores.select(store, "n"), store).select(
        store,
        (F.col("doc.row") - index_base).alias("i"),
        (F.col("doc.col") - index_base).alias("j"),
        F.col("doc.val").alias("v"),
        "write_seq",
        "n",
    )
    usable = body.where(
        F.col("i").isNotNull()
        & F.col("j").isNotNull()
        & F.col("v").isNotNull()
        & (F.col("i") >= 0)
        & (F.col("i") < F.col("n"))
        & (F.col("j") >= 0)
        & (F.col("j") < F.col("n"))
    )
    return usable.groupBy(store, "i", "j").agg(F.max_by("v", "write_seq").alias("v"))


def document_problems(docs: DataFrame, stores: DataFrame, store: str = "store_id") -> DataFrame:
    """Current documents that cannot be used, with the first reason.

    ``null_field``: row, col or val is null. ``id_mismatch``: the id is not
    exactly ``row-col`` in plain decimal. ``out_of_shape``: row or col is
    outside ``1..n``.
    """
    row, col, val = F.col("doc.row"), F.col("doc.col"), F.col("doc.val")
    expected_id = F.concat_ws("-", row.cast("string"), col.cast("string"))
    joined = docs.join(stores.select(store, "n"), store, "left")
    reason = (
        F.when(row.isNull() | col.isNull() | val.isNull(), F.lit(NULL_FIELD))
        .when(F.col("doc_id") != expected_id, F.lit(ID_MISMATCH))
        .when(
            ~F.coalesce((row >= 1) & (row <= F.col("n")) & (col >= 1) & (col <= F.col("n")), F.lit(False)),
            F.lit(OUT_OF_SHAPE),
        )
    )
    return joined.select(store, "doc_id", "write_seq", reason.alias("reason")).where(F.col("reason").isNotNull())
