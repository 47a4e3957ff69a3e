"""Fingerprints of texts that tell how much of one text is in another, however unequal their lengths.

A fingerprint holds every hash of a text's five-word runs that lies below a fixed share of all
hashes, so common runs show in both. A text whose runs all lie above keeps its least hash.
``merged`` gives the fingerprint of several texts together from theirs.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matrixframe.llm.text import words
from matrixframe.sources.tables import read_table

RUN_WORDS = 5
#: The share of all hashes that fingerprints keep.
SHARE = 0.25
#: Rows are dealt into ranges of about this many, but into no more ranges than this.
ROWS_PER_RANGE, MOST_RANGES = 1_000, 20_000


def with_sketch(df: DataFrame, text: Column, into: str) -> DataFrame:
    """Add the sorted hashes that a text's fingerprint keeps.

    A text with fewer than five words is one run; null texts and texts without words have none.
    """
    held = f"{into}_words"
    w = F.col(held)
    runs = F.when(
        F.size(w) >= RUN_WORDS,
        F.transform(F.sequence(F.lit(0), F.greatest(F.size(w) - RUN_WORDS, F.lit(0))), lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(RUN_WORDS)))),
    ).when(F.size(w) > 0, F.array(F.xxhash64(w)))
    df = df.withColumn(held, words(text)).withColumn(into, F.coalesce(runs, F.array().cast("array<long>"))).drop(held)
    return df.withColumn(into, _kept(F.col(into)))


def _kept(hashes: Column) -> Column:
    """The hashes below the fixed share, or else the least one."""
    limit = int(-(2**63) + SHARE * 2**64)
    low = F.filter(hashes, lambda h: h < limit)
    least = F.when(F.size(hashes) > 0, F.array(F.array_min(hashes))).otherwise(F.array().cast("array<long>"))
    return F.sort_array(F.array_distinct(F.when(F.exists(hashes, lambda h: h < limit), low).otherwise(least)))


def merged(a: Column, b: Column) -> Column:
    """The sketch of all runs of two texts, from their sketches."""
    return _kept(F.array_union(a, b))


def fingerprint(sketch: Column) -> Column:
    """The sketch as text: 16 hexadecimal digits a hash, in order."""
    return F.array_join(F.transform(sketch, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """The estimated share of common runs among all runs of two texts; 1 for equal sketches."""
    shared = F.size(F.array_intersect(a, b))
    return F.when(a == b, 1.0).otherwise(shared / (F.size(a) + F.size(b) - shared))


def containment(a: Column, b: Column) -> Column:
    """The estimated share of the first text's runs that the second has; null for a text without words."""
    return F.when(F.size(a) > 0, F.size(F.array_intersect(a, b)) / F.size(a))


def in_ranges(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Deal rows into ranges of ids, for ``with_next``.

    The first row of each range is also put behind the range before, and the very first one behind the last range,
    so no range needs another. There are so few ranges that their first rows can be broadcast.
    """
    rows = df.select(F.col(id_col).cast("double").alias("id"))
    parts = min(max(2, -(-rows.count() // ROWS_PER_RANGE)), MOST_RANGES)
    cuts = rows.where("id is not null").approxQuantile("id", [k / parts for k in range(1, parts)], 1 / (4 * parts))
    splits = [-float("inf"), *sorted(set(cuts) or {0.0}), float("inf")]
    ranged = Bucketizer(splits=splits, inputCol="__at", outputCol="__range").transform(
        df.withColumn("__at", F.coalesce(F.col(id_col).cast("double"), F.lit(-float("inf"))))
    ).withColumn("__hash", F.xxhash64(text_col)).drop("__at")

    first = F.max(F.struct(F.col(id_col).isNotNull().alias("named"), F.col(id_col).alias("id"), F.col("__hash").alias("hash")))
    above = Window.orderBy("__range")
    whole = above.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    heads = ranged.groupBy("__range").agg(first.alias("head")).select(
        "head.id", "head.hash", F.coalesce(F.lead("__range").over(above), F.first("__range").over(whole)).alias("__behind")
    )
    again = (
        ranged.join(F.broadcast(heads), F.col(id_col).eqNullSafe(F.col("id")) & F.col("__hash").eqNullSafe(F.col("hash")))
        .withColumn("__range", F.col("__behind")).select(*ranged.columns, F.lit(1).alias("__copy"))
    )
    return ranged.withColumn("__copy", F.lit(0)).unionByName(again)


def with_next(ranged: DataFrame, id_col: str, columns: list[str]) -> DataFrame:
    """Add ``next``: ``columns`` of the row with the next smaller id; the last row gets those of the first.

    Rows with equal ids follow each other by the hashes of their texts; rows without an id come last.
    """
    order = Window.partitionBy("__range").orderBy("__copy", F.desc_nulls_last(id_col), F.desc("__hash"))
    return ranged.withColumn("next", F.lead(F.struct(*columns)).over(order)).where("__copy = 0").drop("__copy", "__range", "__hash")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of an edited text of each.

    The edited text ends in the start of the next document instead of its own last third.
    """
    text = F.coalesce("text", F.lit(""))
    docs = in_ranges(read_table(spark, folder, "documents").select("doc_id", text.alias("text")), "doc_id", "text")
    docs = with_sketch(docs, F.col("text"), "sketch")
    cut = F.floor(F.length("text") / 3).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), F.length("text") - cut), F.substring(F.col("next.text"), F.lit(1), cut))
    found = with_next(docs, "doc_id", ["text", "sketch"]).select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), "sketch", F.col("next.sketch").alias("next_sketch"), edited.alias("edited")
    )
    found = with_sketch(found, F.col("edited"), "edited_sketch")
    return found.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint(F.col("sketch")).alias("fingerprint"), fingerprint(F.col("edited_sketch")).alias("edited_fingerprint"),
        likeness(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        likeness(F.col("sketch"), F.col("next_sketch")).alias("near_next"),
    )
