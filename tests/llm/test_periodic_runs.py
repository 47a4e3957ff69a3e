"""Periodic runs against a comparison of all words at all distances."""

from __future__ import annotations

import random

import numpy as np

from matrixframe.llm.periodic_runs import periodic_runs, runs_in_tiles


def _runs(words: list) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        k = 0
        while k + period < len(words):
            start = k
            while k + period < len(words) and words[k] == words[k + period]:
                k += 1
            if k + period - start >= max(12, 2 * period):
                found.setdefault((start, k + period - start), period)
            k += k == start
    return sorted((start, length, period) for (start, length), period in found.items())


def _text(rng: random.Random, most: int, kinds: int) -> list[str]:
    words = [str(rng.randrange(kinds)) for _ in range(rng.randint(0, most))]
    for _ in range(rng.randint(0, 3)):
        if words:
            start, period = rng.randrange(len(words)), rng.randint(1, most // 3)
            end = min(len(words), start + rng.randint(1, 5) * period + rng.randint(0, 9))
            for k in range(start + period, end):
                words[k] = words[k - period]
    return words


def test_runs_in_single_tiles():
    rng = random.Random(3)
    for _ in range(400):
        tiles = [_text(rng, 90, rng.choice([1, 2, 3, 50])) for _ in range(rng.randint(1, 5))]
        bounds = np.append(0, np.cumsum([len(t) for t in tiles])).astype(np.int64)
        tile, start, end, period = runs_in_tiles(np.array(sum(tiles, []), np.int32), bounds, 1, 128)
        got = sorted(zip(tile.tolist(), (start - bounds[tile]).tolist(), (end - start).tolist(), period.tolist()))
        assert got == sorted((k, *r) for k, t in enumerate(tiles) for r in _runs(t))


def test_whole_texts_across_tiles(spark):
    rng = random.Random(4)
    texts = [_text(rng, most, kinds) for most in (40, 900, 3000) for kinds in (1, 2, 3000) for _ in range(4)]
    rows = [(k, " ".join(t)) for k, t in enumerate(texts)]
    for r in periodic_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        words = texts[r.doc_id]
        expected = _runs(words)
        assert [tuple(x) for x in r.runs] == expected
        dropped = {k for start, length, period in expected for k in range(start + period, start + length)}
        assert r.collapsed == " ".join(w for k, w in enumerate(words) if k not in dropped)


def test_odd_rows(spark):
    again = "\tla  la\n" * 6
    rows = [(1, None, "x"), (2, "", "x"), (None, again, "x"), (4, again, None), (4, again, None), (5, "one word", "x")]
    got = periodic_runs(spark.createDataFrame(rows, "id long, text string, runs string"), id_col="id").collect()
    by_id = sorted(((r.id, [tuple(x) for x in r.runs], r.collapsed) for r in got), key=str)
    assert by_id == sorted([(1, [], ""), (2, [], ""), (None, [(0, 12, 1)], "la"), (4, [(0, 12, 1)], "la"), (4, [(0, 12, 1)], "la"), (5, [], "one word")], key=str)
    assert periodic_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
