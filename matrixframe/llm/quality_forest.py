"""Quality rules: counts of each text, and an isolation forest over them that finds odd texts.

The counts are those that common quality rules use. For each measure made of them, an isolation
forest splits a sample of texts at random until each is alone; a text that few random
splits set apart is unlike the rest. How unlike is too much is calibrated on labelled
texts, for each measure by itself: a measure in which bad texts do not stand out rejects none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matrixframe.llm.batches import Texts, list_column, text_chunks
from matrixframe.llm.samples import about
from matrixframe.session import stage_table
from matrixframe.sources.tables import read_table

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[[ord(c) for c in "#*$%&|<>"]] = True
_MARKS = np.array([33 <= b < 127 and not chr(b).isalnum() for b in range(256)])

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_distinct_words", "n_lines", "n_marks", "n_digits", "n_capitals"]
#: The forests learn from about this many pseudorandom rows. Trees in each forest, and rows in each tree.
SAMPLE_ROWS, TREES, TREE_ROWS = 20_000, 60, 256
#: Losing a share of the good texts must save so many times that share of the bad ones.
GOOD_WEIGHT = 10
#: A limit must find this share of the bad texts at least, that cost taken off.
LEAST_GAIN = 0.05
#: Anomalies are counted in steps of one such part.
STEPS = 1000


def _repeats(values: np.ndarray) -> np.ndarray:
    """Whether each value stands more than once."""
    order = np.argsort(values, kind="stable")
    same = values[order][1:] == values[order][:-1]
    out = np.zeros(len(values), bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


def text_counts(texts: Texts) -> np.ndarray:
    """The ``COUNTS`` of each text."""
    n, size = len(texts.offsets) - 1, len(texts.data)
    hashes, bounds = texts.word_hashes(), texts.word_bounds()

    def of_bytes(mask: np.ndarray) -> np.ndarray:
        sums = np.append(0, np.cumsum(mask))
        return sums[texts.offsets[1:]] - sums[texts.offsets[:-1]]

    chars = np.append(0, np.cumsum((texts.data & 0xC0) != 0x80))
    word_chars = np.bincount(texts.row, chars[texts.end] - chars[texts.start], n)
    # Lines: from the start of a text or behind a line feed, up to the next one or the end.
    feeds = np.flatnonzero(texts.data == 10)
    starts = np.sort(np.concatenate([texts.offsets[:-1], feeds + 1]))
    line_row = np.searchsorted(np.append(feeds, size + 1), texts.offsets[:-1], side="left")
    line_bounds = np.append(line_row + np.arange(n), len(starts))
    ends = np.empty_like(starts)
    is_last = np.zeros(len(starts), bool)
    is_last[line_bounds[1:] - 1] = True
    ends[is_last], ends[~is_last] = texts.offsets[1:], feeds
    has_word = np.searchsorted(texts.start, ends) > np.searchsorted(texts.start, starts)
    lines = texts.hashes(starts, ends)

    out = np.zeros((n, len(COUNTS)), np.int64)
    for k in range(n):
        own = hashes[bounds[k] : bounds[k + 1]]
        kept = lines[line_bounds[k] : line_bounds[k + 1]][has_word[line_bounds[k] : line_bounds[k + 1]]]
        repeated = 0
        if len(own) > 3:
            _, ids = np.unique(own, return_inverse=True)
            ids = ids.astype(np.int64)
            _, pairs = np.unique(ids[:-1] * len(own) + ids[1:], return_inverse=True)
            twice = _repeats(pairs[:-1] * len(own) + ids[2:])
            covered = np.zeros(len(own), bool)
            for shift in range(3):
                covered[shift : shift + len(twice)] |= twice
            repeated = int(covered.sum())
        out[k] = (len(own), word_chars[k], 0, len(kept) - len(np.unique(kept)), repeated, len(np.unique(own)), len(kept), 0, 0, 0)
    out[:, 2] = of_bytes(_SYMBOLS[texts.data])
    out[:, 7] = of_bytes(_MARKS[texts.data])
    out[:, 8] = of_bytes((texts.data >= 48) & (texts.data < 58))
    out[:, 9] = of_bytes((texts.data >= 65) & (texts.data < 91))
    return out


def measures(counts: np.ndarray) -> np.ndarray:
    """What the forest looks at: shares that do not depend on the length of a text."""
    words, chars, symbols, dup_lines, repeats, distinct, lines, marks, digits, capitals = counts.astype(np.float64).T
    n = np.maximum(words, 1)
    return np.stack([
        chars / n, symbols / n, dup_lines / np.maximum(lines, 1), repeats / n, distinct / n**0.9,
        np.log1p(n / np.maximum(lines, 1)), (marks - symbols) / n, digits / n, capitals / n,
    ], 1)


def grow_forest(x: np.ndarray, seed: int = 0, trees: int = TREES, rows: int = TREE_ROWS) -> dict[str, np.ndarray]:
    """Trees of random splits, one row of arrays each; node k has the children 2k + 1 and 2k + 2."""
    rng = np.random.default_rng(seed)
    depth = max(1, int(np.ceil(np.log2(max(2, min(rows, len(x)))))))
    nodes = 2 ** (depth + 1) - 1
    feature, split, path = np.zeros((trees, nodes), np.int32), np.full((trees, nodes), np.inf), np.zeros((trees, nodes))
    for t in range(trees):
        held = {0: x[rng.choice(len(x), min(rows, len(x)), replace=False)]}
        for k in range(nodes):
            own, level = held.pop(k, x[:0]), (k + 1).bit_length() - 1
            low, high = (own.min(0), own.max(0)) if len(own) else (np.zeros(x.shape[1]),) * 2
            varied = np.flatnonzero(high > low)
            path[t, k] = level + _mean_path(len(own))
            if level < depth and len(own) > 1 and len(varied):
                f = feature[t, k] = rng.choice(varied)
                v = split[t, k] = rng.uniform(low[f], high[f])
                held[2 * k + 1], held[2 * k + 2] = own[own[:, f] <= v], own[own[:, f] > v]
            elif level < depth:  # a leaf hands its path length down to where every row ends
                path[t, k] = level + _mean_path(len(own))
                feature[t, k] = -1
    return {"feature": feature, "split": split, "path": path, "unit": np.array(_mean_path(min(rows, len(x))))}


def _mean_path(n: int) -> float:
    """Mean depth at which a search in a random binary tree of ``n`` rows ends."""
    return 0.0 if n < 2 else 1.0 if n == 2 else 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n


def anomaly(forest: dict[str, np.ndarray], x: np.ndarray) -> np.ndarray:
    """Between 0 and 1; the higher, the fewer random splits set the row apart."""
    total, rows = np.zeros(len(x)), np.arange(len(x))
    depth = (forest["feature"].shape[1] + 1).bit_length() - 2
    for feature, split, path in zip(forest["feature"], forest["split"], forest["path"]):
        node = np.zeros(len(x), np.int64)
        for _ in range(depth):
            f = feature[node]
            node = np.where(f < 0, node, 2 * node + 1 + (x[rows, f] > split[node]))
        total += path[node]
    return 2.0 ** (-total / (len(forest["feature"]) * max(float(forest["unit"]), 1e-9)))


def count_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, counts)`` of each row; null texts count as empty."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in text_chunks(batch.column("text")):
                counts = text_counts(texts)
                yield pa.record_batch([batch.column("id").slice(at, len(counts)), list_column(list(counts), pa.int64())], ["id", "counts"])

    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = found.schema["id"].dataType.simpleString()
    return found.mapInArrow(rows, f"id {kind}, counts array<long>").withColumnRenamed("id", id_col)


def _rows(counts: pa.Array) -> np.ndarray:
    return counts.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(COUNTS))


def grow(counts: DataFrame, id_col: str) -> list[dict[str, np.ndarray]]:
    """A forest for each measure, from a sample of rows ``(id, counts)``."""
    sample = about(counts, F.col(id_col), SAMPLE_ROWS, counts.count()).select("counts").orderBy("counts").toArrow()
    x = measures(_rows(sample.column("counts").combine_chunks())) if sample.num_rows else measures(np.zeros((1, len(COUNTS)), np.int64))
    return [grow_forest(x[:, [j]], seed=j) for j in range(x.shape[1])]


def anomalies(counts: DataFrame, forests: list[dict[str, np.ndarray]]) -> DataFrame:
    """Add ``anomaly``: for each measure, the text's anomaly in steps of 1 / ``STEPS``."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = measures(_rows(batch.column("counts")))
            steps = np.stack([(STEPS * anomaly(f, x[:, [j]])).astype(np.int32) for j, f in enumerate(forests)], 1)
            yield pa.RecordBatch.from_arrays([*batch.columns, list_column(list(steps), pa.int32())], names=[*batch.schema.names, "anomaly"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in counts.schema.fields)
    return counts.mapInArrow(rows, f"{kinds}, anomaly array<int>")


def _over(limits: list[int]) -> Column:
    """Whether a text reaches the limit of any measure."""
    return F.exists(F.arrays_zip("anomaly", F.lit(limits).alias("limit")), lambda m: m["anomaly"] >= m["limit"])


def calibrate(marked: DataFrame) -> list[int]:
    """For each measure, the least anomaly to reject, from rows ``(anomaly, quality)`` with quality 0 or 1.

    The measure that tells bad from good best gets its limit first. Each further one must
    find bad texts that the limits so far have missed. Without rows of both kinds nothing is rejected.
    """
    limits = [STEPS + 1] * measures(np.zeros((1, len(COUNTS)), np.int64)).shape[1]
    total = {row.quality: row["count"] for row in marked.groupBy("quality").count().collect()}
    if len(total) < 2:
        return limits
    while True:
        seen = np.zeros((2, len(limits), STEPS + 2))
        left = marked.where(~_over(limits)).select("quality", F.posexplode("anomaly"))
        for row in left.groupBy("quality", "pos", "col").count().collect():
            seen[row.quality, row.pos, row.col] = row["count"] / total[row.quality]
        bad, good = np.flip(np.cumsum(np.flip(seen, 2), 2), 2)  # shares at or above each step
        gain = bad - GOOD_WEIGHT * good
        if gain.max() < LEAST_GAIN:
            return limits
        measure, step = np.unravel_index(gain.argmax(), gain.shape)
        limits[measure] = int(step)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of all documents and whether each is kept.

    A document fails at once with fewer than 50 words, or with over half of them in three-word runs that it repeats.
    The others are judged by the forests.
    """
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    count = {name: F.col("counts")[k] for k, name in enumerate(COUNTS)}
    failed = (count["n_words"] < 50) | (100 * count["n_repeat_words"] > 50 * count["n_words"])
    counted = stage_table(count_texts(docs), "text-counts")
    judged = anomalies(counted, grow(counted.where(~failed), "doc_id"))
    marked = judged.where(~failed).join(labels.where("quality in (0, 1)").select("doc_id", "quality"), "doc_id")
    odd = _over(calibrate(stage_table(marked.select("anomaly", "quality"), "marked-counts")))
    return judged.select("doc_id", *(count[name].alias(name) for name in COUNTS[:5]), failed.alias("base_failed"), (~failed & ~odd).alias("kept"))
