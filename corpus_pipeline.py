"""A training corpus from raw documents: filtered, without duplicates, mixed and packed.

``STAGES`` holds the steps in order. Each takes the session, the documents that the step before
left, and the folder of the input tables. All but the last return documents with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matrixframe.llm.length_buckets import pack
from matrixframe.llm.ngram_join import keep_one_of_similar
from matrixframe.llm.passages import cut_repeated_passages
from matrixframe.llm.source_mix import mixed_documents
from matrixframe.llm.toxicity import drop_toxic
from matrixframe.session import stage_table
from matrixframe.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that a model fitted on the table ``labels`` calls toxic."""
    return drop_toxic(docs, read_table(spark, folder, "labels"))


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group whose five-word runs overlap by four fifths or more."""
    return keep_one_of_similar(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document has."""
    return cut_repeated_passages(docs).withColumn("n_chars", F.length("text").cast("long"))


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take pieces of documents so that each source gives its share of words."""
    return mixed_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put the pieces into padded batches."""
    return pack(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("near copies", without_near_copies),
    ("repeated passages", without_repeated_passages),
    ("source mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is written before the next stage reads it."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stage_table(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, folder)
