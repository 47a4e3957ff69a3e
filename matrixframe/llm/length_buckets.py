"""Packing texts into padded batches with as little padding as can be.

Texts longer than the model's context are cut into whole contexts and a rest. The lengths of all
pieces are counted, and dynamic programming over that histogram finds the bucket lengths
with the least padding. In each bucket, every batch has as many rows as fit the token budget.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matrixframe.llm.text import words_with_gaps
from matrixframe.operators.offsets import running_start
from matrixframe.session import stage_table
from matrixframe.sources.tables import read_table

CONTEXT_WORDS = 2048
BUCKETS = 16
BATCH_WORDS = 65_536


def best_buckets(lengths: np.ndarray, counts: np.ndarray, buckets: int = BUCKETS) -> list[int]:
    """The ``buckets`` lengths (or fewer) that rows are padded to with the least padding overall.

    ``lengths`` rise. With rows ``i`` to ``j`` in one bucket, all are padded to the length of ``j``. The best end of the
    bucket before never moves back as ``j`` rises, so halves of the range bound each other's search.
    """
    n = len(lengths)
    if n <= buckets:
        return [int(v) for v in lengths]
    rows = np.append(0, np.cumsum(counts, dtype=np.float64))
    best = np.append(0.0, lengths * rows[1:])  # padded words up to here, in one bucket
    choices = []
    for _ in range(buckets - 1):
        after, choice = np.full(n + 1, np.inf), np.zeros(n + 1, np.int64)
        after[0] = 0
        spans = [(1, n, 0, n - 1)]
        while spans:
            low, high, first, last = spans.pop()
            j = (low + high) // 2
            i = np.arange(first, min(last, j - 1) + 1)
            cost = best[i] + lengths[j - 1] * (rows[j] - rows[i])
            k = int(cost.argmin())
            after[j], choice[j] = cost[k], i[k]
            if low < j:
                spans.append((low, j - 1, first, int(i[k])))
            if j < high:
                spans.append((j + 1, high, int(i[k]), last))
        best = after
        choices.append(choice)
    ends, j = [], n
    for choice in [*reversed(choices), np.zeros(n + 1, np.int64)]:
        if j:
            ends.append(int(lengths[j - 1]))
            j = int(choice[j])
    return ends[::-1]


def pack(
    docs: DataFrame, context: int = CONTEXT_WORDS, buckets: int = BUCKETS, batch_words: int = BATCH_WORDS, with_text: bool = True
) -> DataFrame:
    """``(doc_id, piece, n_words, bucket, batch, text)``: where each piece of each text goes.

    ``piece`` counts from 0. A piece is padded to ``bucket`` words. Batches are numbered within their bucket
    and hold ``batch_words // bucket`` rows, one at least; only the last one may hold fewer. Texts without words
    and null texts have no pieces. Rows are told apart by id and text; equal rows are all packed.
    """
    tokens = docs.select("doc_id", words_with_gaps(F.col("text")).alias("tokens"))
    size = F.size("tokens")

    def piece(k):
        words = F.slice("tokens", k * context + 1, F.lit(context))
        fields = [k.alias("piece"), F.least(F.lit(context), size - k * context).alias("n_words")]
        return F.struct(*fields, *([F.array_join(words, "").alias("text")] if with_text else []))

    pieces = tokens.where(size > 0).select("doc_id", F.explode(F.transform(F.sequence(F.lit(0), F.floor((size - 1) / context).cast("int")), piece)).alias("p"))
    pieces = stage_table(pieces.select("doc_id", "p.*"), "text-pieces")
    histogram = sorted(tuple(r) for r in pieces.groupBy("n_words").count().collect())  # a row for each length up to the context
    lengths, counts = np.array(histogram, np.int64).reshape(-1, 2).T
    chosen = best_buckets(lengths, counts, buckets)
    bucket = F.element_at(F.filter(F.array(*map(F.lit, chosen or [context])), lambda b: b >= F.col("n_words")), 1)
    numbered = running_start(
        pieces.withColumn("bucket", bucket), ["bucket"], [F.xxhash64("doc_id", "piece"), F.col("doc_id"), F.col("piece")], F.lit(1), "row", int(counts.sum())
    )
    rows = F.greatest(F.floor(F.lit(batch_words) / F.col("bucket")), F.lit(1))
    columns = ["doc_id", "piece", "n_words", "bucket", F.floor(F.col("row") / rows).alias("batch")]
    return numbered.select(*columns, *(["text"] if with_text else []))


def document_batches(spark: SparkSession, folder: str) -> DataFrame:
    """The bucket and batch of every piece of every document."""
    return pack(read_table(spark, folder, "documents"), with_text=False)
