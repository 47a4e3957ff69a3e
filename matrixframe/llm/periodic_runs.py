"""Stretches of text that repeat a few words over and over, found at any period.

A run is a stretch of words in which every word equals the one a period further on, at least twice
the period long. Each text is cut into overlapping tiles, anew for every octave of periods: tiles for long
periods are long, and each tile overlaps the next one by two periods. So whatever the period, two
whole periods of a run lie in some tile, and tiles can be solved one by one.

In a tile, words are compared only from boundaries half a period apart: how far the
text from a boundary agrees with the text a period later, forwards (the Z-function at that boundary) and backwards, gives
the run around it. Spark then brings the pieces of runs together by text and period, and pieces that overlap by a
period are one run.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matrixframe.llm.batches import mix, powers, text_chunks

#: A run has this many words at least.
LEAST_WORDS = 12
#: One set of tiles serves all periods below this; then each octave has its own.
FIRST_OCTAVES = 128
#: Tiles are solved together up to about so many words.
WORDS_AT_ONCE = 1 << 17


def _scales(words: int) -> Iterator[tuple[int, int]]:
    """Ranges of periods, from low up to high, that a text of so many words can have."""
    low, high = 1, FIRST_OCTAVES
    while 2 * low <= words:
        yield low, high
        low, high = high, 2 * high


def _tiles(batch: pa.RecordBatch) -> Iterator[tuple[int, int, list[tuple[int, int, np.ndarray]]]]:
    """The texts as tiles ``(row, start, words)``, some of one scale at a time; ``words`` are numbers, equal for equal words."""
    for at, texts in text_chunks(batch.column("text")):
        numbers = np.unique(texts.word_hashes(), return_inverse=True)[1].astype(np.int32)
        bounds = texts.word_bounds()
        sizes = np.diff(bounds)
        for low, high in _scales(int(sizes.max())):
            tiles, words = [], 0
            for k in np.flatnonzero(sizes >= max(LEAST_WORDS, 2 * low)).tolist():
                for start in range(0, int(sizes[k]) - 2 * low + 1, 4 * high):
                    tiles.append((at + k, start, numbers[bounds[k] + start : min(bounds[k + 1], bounds[k] + start + 6 * high)]))
                    words += len(tiles[-1][2])
                    if words >= WORDS_AT_ONCE:
                        yield low, high, tiles
                        tiles, words = [], 0
            if tiles:
                yield low, high, tiles


@lru_cache(maxsize=1 << 16)
def _prime_factors(n: int) -> tuple[int, ...]:
    found, d = [], 2
    while d * d <= n:
        if n % d == 0:
            found.append(d)
            while n % d == 0:
                n //= d
        d += 1
    return (*found, n) if n > 1 else tuple(found)


class _Ranges:
    """Words of several tiles in a row, of which any two ranges can be compared at once by hashes."""

    def __init__(self, words: np.ndarray):
        up, self.down = powers(len(words) + 1)
        self.values = mix(words.astype(np.uint64) + np.uint64(1))
        self.sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(self.values * up[: len(words)], out=self.sums[1:])

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.down[start]

    def agree(self, x: np.ndarray, y: np.ndarray, most: np.ndarray, step: int = 1) -> np.ndarray:
        """For how many words, up to ``most``, the texts from ``x`` and from ``y`` agree; backwards if ``step`` is -1."""
        least = np.zeros_like(most)
        while (least < most).any():
            middle = (least + most + 1) // 2
            ends = (x, x + middle, y, y + middle) if step > 0 else (x - middle, x, y - middle, y)
            same = self.hashes(*ends[:2]) == self.hashes(*ends[2:])
            least, most = np.where(same, middle, least), np.where(same, most, middle - 1)
        return least


def runs_in_tiles(words: np.ndarray, bounds: np.ndarray, low: int, high: int) -> tuple[np.ndarray, ...]:
    """All runs with a smallest period from ``low`` up to ``high`` (exclusive) inside each tile: ``(tile, start, end, period)``.

    Tile k has the words from ``bounds[k]`` to ``bounds[k + 1]``; ``start`` and ``end`` count from the first word of all.
    """
    ranges, n = _Ranges(words), len(words)
    tile = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    parts, window, width = [], ranges.values, 1
    while low < high:
        # The words equal to those a period on number half of twelve or a whole period, so two whole steps of this width fit in.
        top = min(high, 8 if low < 8 else 2 * low)
        while 2 * width <= (2 if low < 8 else low // 2):
            window = mix(window[:-width] + mix(window[width:])) if len(window) > width else window[:0]
            width *= 2
        if len(window) <= low:
            break
        shifts = np.lib.stride_tricks.sliding_window_view(np.append(window, np.zeros(top, np.uint64)), top - low)
        base = np.arange(0, len(window) - low, width)
        equal = shifts[base + low] == window[base][:, None]
        equal[1:] &= ~(equal[:-1] & (tile[base[1:]] == tile[base[:-1]])[:, None]) if len(base) > 1 else True
        at, shift = np.nonzero(equal)
        at, period = base[at], shift + low
        inside = at + period + width <= bounds[tile[at] + 1]
        parts.append((at[inside], period[inside]))
        low = top
    at, period = (np.concatenate(p) for p in zip(*parts)) if parts else (np.zeros(0, np.int64),) * 2
    own = tile[at]
    start = at - ranges.agree(at, at + period, at - bounds[own], -1)
    end = at + period + ranges.agree(at, at + period, bounds[own + 1] - at - period)
    whole = np.flatnonzero(end - start >= np.maximum(LEAST_WORDS, 2 * period))
    own, start, end, period = own[whole], start[whole], end[whole], period[whole]
    # A run that also has a fraction of the period belongs to the smaller period.
    factors = [(k, p // f) for k, p in enumerate(period.tolist()) for f in _prime_factors(p)]
    smallest = np.ones(len(period), bool)
    if factors:
        k, shorter = np.array(factors).T
        rest = end[k] - start[k] - shorter
        smallest[k[ranges.hashes(start[k], start[k] + rest) == ranges.hashes(start[k] + shorter, end[k])]] = False
    return own[smallest], start[smallest], end[smallest], period[smallest]


def _pieces(docs: DataFrame) -> DataFrame:
    """Pieces of runs ``(text_key, period, start, end)``, each tile for itself."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, tiles in _tiles(batch):
                row, first, words = zip(*tiles)
                bounds = np.append(0, np.cumsum([len(w) for w in words]))
                tile, start, end, period = runs_in_tiles(np.concatenate(words), bounds, low, high)
                shift = np.array(first)[tile] - bounds[tile]
                yield pa.record_batch(
                    [batch.column("text_key").take(pa.array(np.array(row)[tile], pa.int32())), *(pa.array(c, pa.int64()) for c in (period, start + shift, end + shift))],
                    ["text_key", "period", "start", "end"],
                )

    return docs.select("text_key", "text").mapInArrow(rows, "text_key binary, period long, start long, end long")


def _stitched(pieces: DataFrame) -> DataFrame:
    """Whole runs of each text, in order: ``(text_key, runs)``."""
    along = Window.partitionBy("text_key", "period").orderBy("start", "end")
    reach = F.max("end").over(along.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("start") + F.col("period") > F.col("reach"), F.lit(True))
    return (
        pieces.withColumn("reach", reach).withColumn("run", F.sum(apart.cast("int")).over(along))
        .groupBy("text_key", "period", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("text_key").agg(F.sort_array(F.collect_list(F.struct("start", (F.col("end") - F.col("start")).alias("length"), "period"))).alias("runs"))
    )


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, runs, collapsed)`` for each row of ``docs``.

    ``runs`` are structs ``start, length, period`` in words from 0, by start: the longest possible stretches of at least
    12 words and two periods in which words a period apart are equal; ``period`` is the smallest such one. ``collapsed`` is the text
    with only the first period of each run left, its words joined by single blanks. Null and empty texts have no runs and collapse
    to an empty text. Each of several equal rows, or rows with one id, gets its own result; ids may be null.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    # Copies have keys of their own, so that thousands of them do not meet in one task.
    key = F.unhex(F.md5(F.concat_ws(" ", F.col(id_col).cast("string"), text)))
    docs = docs.select(F.col(id_col).alias("id"), text.alias("text"), key.alias("text_key"))
    runs = _stitched(_pieces(docs).distinct())

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, found in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("runs").to_pylist()):
                words = text.split()
                if found:
                    kept = np.ones(len(words), bool)
                    for r in found:
                        kept[r["start"] + r["period"] : r["start"] + r["length"]] = False
                    words = [words[k] for k in np.flatnonzero(kept)]
                texts.append(b" ".join(words))
            yield pa.record_batch([batch.column("id"), batch.column("runs"), pa.array(texts, pa.binary()).cast(pa.string())], ["id", "runs", "collapsed"])

    kind = docs.schema["id"].dataType.simpleString()
    none = F.array().cast("array<struct<start:bigint,length:bigint,period:bigint>>")
    return (
        docs.join(runs, "text_key", "left").select("id", "text", F.coalesce("runs", none).alias("runs"))
        .mapInArrow(collapse, f"id {kind}, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")
        .withColumnRenamed("id", id_col)
    )
