"""License phrases and notices in texts, found by voting on diagonals.

The hashes of all pairs of neighbouring words are joined to the places where the templates have
them. Each hit votes for the place where the template would start. A phrase is there
if all its pairs vote for one start. A notice may have changed words, which shift the rest of it:
votes for neighbouring starts are merged, and it counts if they cover enough of it
within little more than its length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matrixframe.session import stage_table
from matrixframe.sources.tables import read_table

#: Phrases that count word for word, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Opening words of common notices, and their labels.
NOTICES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "this work is licensed under the gnu general public license version 3": "gpl-3.0",
    "licensed under cc by nc 4 0": "cc-by-nc-4.0",
    "released under the mit license": "mit-notice",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit-text",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl-2.0",
    "this is free and unencumbered software released into the public domain": "unlicense",
}
#: Starts this close together belong to one place.
SHIFT = 2
#: The share of a notice's word pairs that must be there.
COVERED = 0.7


def scan_words(text: Column) -> Column:
    """The words of a text: letters, digits and characters beyond ASCII, with A to Z in lower case."""
    found = F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"), lambda w: w != "")
    # Only pure ASCII words can be template words, and lower() may turn others into ASCII ones.
    return F.transform(found, lambda w: F.when(F.octet_length(w) == F.length(w), F.lower(w)).otherwise(w))


def _pairs(df: DataFrame, *keep: str) -> DataFrame:
    """Each pair of neighbouring words of ``words``, by the position of the first."""
    hashes = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size("words") - 1, F.lit(1))),
        lambda i: F.xxhash64(F.get("words", i - 1), F.get("words", i)),
    )
    return df.where("size(words) > 1").select(*keep, F.posexplode(hashes).alias("at", "pair"))


def _templates(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    rows = [F.struct(F.lit(text).alias("template"), F.lit(label).alias("label"), F.lit(exact).alias("exact"))
            for exact, of in ((True, phrases), (False, notices)) for text, label in of.items()]
    listed = spark.range(1, numPartitions=1).select(F.explode(F.array(*rows)).alias("t")).select("t.*")
    listed = listed.withColumn("words", F.split("template", " "))
    return _pairs(listed.withColumn("pairs", F.size("words") - 1), "template", "label", "exact", "pairs").withColumnRenamed("at", "place")


def find_licenses(
    docs: DataFrame, key: list[str], text_col: str = "text", phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES
) -> DataFrame:
    """``(key..., label, exact, first_word, last_word, covered)`` of every phrase and notice in each text.

    Words count from 0. Templates are words in lower case with single blanks, two at least. Rows with equal keys must have equal
    texts and give one result; texts with fewer than two words and null texts give none. Key columns may not be null.
    """
    scanned = docs.select(*key, scan_words(F.col(text_col)).alias("words"))
    hits = _pairs(scanned, *key).join(_templates(docs.sparkSession, phrases, notices), "pair")
    starts = hits.withColumn("start", F.col("at") - F.col("place")).groupBy(*key, "template", "label", "exact", "pairs", "start").agg(
        F.collect_set("place").alias("places"), F.min("at").alias("first_word"), (F.max("at") + 1).alias("last_word")
    )
    starts = stage_table(starts, "license-votes")
    whole = starts.where("exact and size(places) = pairs").withColumn("covered", F.lit(1.0))
    same = ", ".join([*(f"`{k}`" for k in key), "template"])
    merged = (
        starts.where("not exact")
        .selectExpr("*", f"int(start > {SHIFT} + lag(start, 1, -1000) over (partition by {same} order by start)) is_new")
        .selectExpr("*", f"sum(is_new) over (partition by {same} order by start) place_no")
        .groupBy(*key, "template", "label", "exact", "pairs", "place_no")
        .agg(F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("found"), F.min("first_word").alias("first_word"), F.max("last_word").alias("last_word"))
        .withColumn("covered", F.col("found") / F.col("pairs"))
        .where((F.col("covered") >= COVERED) & (F.col("last_word") - F.col("first_word") <= 1.5 * (F.col("pairs") + 1)))
    )
    columns = [*key, "label", "exact", "first_word", "last_word", "covered"]
    return whole.select(columns).unionByName(merged.select(columns))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """What licenses each document names, one row a document."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "text", F.coalesce("doc_id", F.lit(0)).alias("id"), F.xxhash64("text").alias("hash")
    )
    found = find_licenses(docs, ["id", "hash"]).groupBy("id", "hash").agg(
        F.count_if("exact").alias("n_base"),
        F.min(F.when(F.col("exact"), F.col("first_word"))).alias("first_word"),
        F.max(F.when(F.col("exact"), F.col("first_word"))).alias("last_word"),
        F.collect_set(F.when(F.col("exact"), F.col("label"))).alias("base_labels"),
        F.collect_set("label").alias("labels"),
        F.max("covered").alias("score"),
    )
    listed = lambda c: F.coalesce(F.array_join(F.sort_array(c), ","), F.lit("")).alias(c)
    return docs.select("doc_id", "id", "hash", F.size(scan_words(F.col("text"))).cast("long").alias("n_words")).join(found, ["id", "hash"], "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
        F.col("first_word").cast("long").alias("first_word"), F.col("last_word").cast("long").alias("last_word"),
        listed("base_labels"), listed("labels"), F.coalesce("score", F.lit(0.0)).alias("score"),
    )
