"""Spelling variants in a corpus: words one edit apart, and the common word that each stands for.

Words are counted over all texts. Two words one edit apart have the same first half or the same
last half, so each word joins the words that begin like it and, read backwards, those that end like it.
Spark deals these groups to tasks and sorts them. A task then runs through each sorted list
with a banded edit matrix: the next word keeps the matrix rows of the prefix it shares with the one before,
and words whose shared prefix is more than one edit away already are skipped together.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matrixframe.session import stage_table

#: A word is a longest run of these characters.
LETTERS = r"[A-Za-zÀ-ÿ]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_LAST = chr(0x10FFFF)


def word_counts(docs: DataFrame, min_chars: int = 6, min_count: int = 5, text_col: str = "text") -> DataFrame:
    """``(word, n)`` of all words with ``min_chars`` code points and ``min_count`` occurrences or more; only A to Z are lower-cased."""
    words = F.regexp_extract_all(F.translate(F.col(text_col), _UPPER, _LOWER), F.lit(LETTERS), F.lit(0))
    return (
        docs.select(F.explode(words).alias("word")).where(F.length("word") >= min_chars)
        .groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)
    )


def _shared(a: str, b: str) -> int:
    """How many characters two words have in common at their start."""
    n = 0
    for x, y in zip(a, b):
        if x != y:
            break
        n += 1
    return n


def _next_rows() -> list[int]:
    """What follows a row of the edit matrix, by the row and by which of three characters equal the new one.

    Row d holds how far the first d characters of one word are from the d - 1, d and d + 1 first ones of the
    other, 2 standing for more than one edit. It is kept as a number with these three digits, base 3.
    """
    rows = []
    for low, same, high in product(range(3), repeat=3):
        for equal_high, equal_same, equal_low in product((0, 1), repeat=3):
            new_low = min(low + 1 - equal_low, same + 1, 2)
            new_same = min(same + 1 - equal_same, high + 1, new_low + 1, 2)
            new_high = min(high + 1 - equal_high, new_same + 1, 2)
            rows.append(9 * new_low + 3 * new_same + new_high)
    return rows


_NEXT_ROW = _next_rows()
_START, _EQUAL, _FAR = 2 * 9 + 0 * 3 + 1, 1 * 9 + 0 * 3 + 1, 2 * 9 + 2 * 3 + 2


def one_edit_apart(words: list[str]) -> Iterator[tuple[int, int]]:
    """All pairs of a sorted list of distinct words that differ by one inserted, deleted or replaced character."""
    shared = [0, *(_shared(a, b) for a, b in zip(words, words[1:]))]
    count, longest = len(words), max(map(len, words), default=0)
    for at, word in enumerate(words):
        size, k = len(word), at + 1
        padded = "\0" + word + "\0" * (longest - size + 2)
        rows = [_START, *[_EQUAL] * size, *[_FAR] * (longest - size)]  # those of the word itself
        depth = size
        while k < count:
            other = words[k]
            if shared[k] < depth:
                depth = shared[k]
            row = rows[depth]
            for c in other[depth:]:
                row = _NEXT_ROW[8 * row + (padded[depth] == c) + 2 * (padded[depth + 1] == c) + 4 * (padded[depth + 2] == c)]
                depth += 1
                rows[depth] = row
                if row == _FAR:
                    break
            k += 1
            if row == _FAR:
                if k < count and shared[k] >= depth:
                    k = bisect_left(words, other[:depth] + _LAST, k)
            elif -2 < depth - size < 2 and row // (1, 3, 9)[depth - size + 1] % 3 == 1:
                yield at, k - 1


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``(word, near, near_n)`` for all ordered pairs of words of ``vocabulary (word, n)`` one edit apart."""
    length = F.length("word")
    # Pairs are sought by the length of the shorter word, so a word is listed under its own and the one below.
    listed = (
        vocabulary.select("word", "n", F.explode(F.array(F.lit(False), F.lit(True))).alias("backwards"))
        .select("n", "backwards", F.when(F.col("backwards"), F.reverse("word")).otherwise(F.col("word")).alias("word"))
        .select("*", F.explode(F.array(length, length - 1)).alias("shorter")).where("shorter > 0")
        .withColumn("half", F.expr("substring(word, 1, shorter div 2)"))
    )
    keys = ["backwards", "shorter", "half"]

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(key: tuple, words: list[str], counts: list[int]) -> pa.RecordBatch:
            backwards, shorter, half = key
            out: list[tuple[str, str, int]] = []
            for a, b in one_edit_apart(words):
                one, other = words[a], words[b]
                if min(len(one), len(other)) != shorter:
                    continue
                if backwards:
                    one, other = one[::-1], other[::-1]
                    if one[: len(half)] == other[: len(half)]:  # found forwards as well
                        continue
                out += [(one, other, counts[b]), (other, one, counts[a])]
            return pa.record_batch([pa.array([r[c] for r in out], t) for c, t in enumerate((pa.string(), pa.string(), pa.int64()))],
                                   ["word", "near", "near_n"])

        group, words, counts = None, [], []
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in (*keys, "word", "n")]
            for *key, word, n in zip(*columns):
                if key != group:
                    if len(words) > 1:
                        yield found(group, words, counts)
                    group, words, counts = key, [], []
                words.append(word)
                counts.append(n)
        if len(words) > 1:
            yield found(group, words, counts)

    dealt = listed.repartition(*keys).sortWithinPartitions(*keys, "word").select(*keys, "word", "n")
    return dealt.mapInArrow(pairs, "word string, near string, near_n long")


def spelling_variants(
    docs: DataFrame, min_chars: int = 6, min_count: int = 5, times_as_common: int = 5, text_col: str = "text"
) -> DataFrame:
    """One row ``(word, n, n_near, form, form_n, root)`` for each word of the texts that is long and common enough.

    ``n_near`` counts the words one edit away. The most common of them (of equally common ones the first in code-point order) is
    the word's ``form`` if it occurs at least ``times_as_common`` times as often (2 or more); else ``form`` is null. ``root`` is where the forms
    lead to, the word itself if it has none. Null and empty texts have no words; repeated rows count each time.
    """
    if times_as_common < 2:
        raise ValueError("times_as_common must be at least 2")
    vocabulary = stage_table(word_counts(docs, min_chars, min_count, text_col), "vocabulary")
    near = near_words(vocabulary).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("best")
    )
    words = stage_table(
        vocabulary.join(near, "word", "left").withColumn("form_n", -F.col("best.less"))
        .withColumn("follows", F.coalesce(F.col("form_n") >= times_as_common * F.col("n"), F.lit(False)))
        .select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                F.when(F.col("follows"), F.col("best.form")).alias("form"), F.when(F.col("follows"), F.col("form_n")).alias("form_n")),
        "near-words",
    )
    # Each pass doubles how far words have followed the forms. These get more common at every step, so the chains are short.
    leads, moved = words.where("form is not null").select("word", F.col("form").alias("root")), True
    while moved:
        onward = leads.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = leads.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        further = stage_table(further, "word-roots")
        leads, moved = further.drop("moved"), not further.where("moved").isEmpty()
    return words.join(leads, "word", "left").withColumn("root", F.coalesce("root", "word"))
