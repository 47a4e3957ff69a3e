"""Targets against resharing step by step, and mixed words against the targets."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from matrixframe.llm import source_mix


def reshared(sizes):
    """Share by weight and pass on what is over, until nothing is."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(names)}
    total, full = sum(sizes.values()), set()
    while True:
        left = total - sum(3 * sizes[s] for s in full)
        open_ = [s for s in names if s not in full]
        found = {s: left * weight[s] / sum(weight[t] for t in open_) for s in open_}
        over = {s for s in open_ if found[s] > 3 * sizes[s]}
        if not over:
            return found | {s: 3.0 * sizes[s] for s in full}
        full |= over


@pytest.mark.parametrize("block", [7, 512])
def test_sources_give_their_targets(spark, tmp_path, monkeypatch, block):
    monkeypatch.setattr(source_mix, "BLOCK_WORDS", block)
    rng = random.Random(block)
    rows = [(i, "w " * rng.randrange(60), rng.choice(["a", "b", "c", "é", "Z", None])) for i in range(150)]
    rows += [(500, "x " * 5000, "c"), (501, None, "a"), (502, "", "none"), (503, "y", "tiny"), (503, "y", "tiny"), (None, "z z", "tiny")]
    path = f"{tmp_path}/documents.parquet"
    spark.createDataFrame([(i, t, s, 1) for i, t, s in rows], "doc_id long, text string, source string, size int").write.parquet(path)
    sizes = defaultdict(int)
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    expected = reshared(sizes)
    found = source_mix.document_mix(spark, str(tmp_path)).collect()
    assert len(found) == len(rows) and sorted(found, key=str) == sorted(source_mix.document_mix(spark, str(tmp_path)).collect(), key=str)
    by_id = {i: s for i, _, s in rows}
    taken = defaultdict(int)
    for r in found:
        source = by_id[r.doc_id]
        taken[source] += r.taken
        assert r.source_size == sizes[source] and r.target == pytest.approx(expected[source]) and r.taken <= 3 * r.size
    assert {s: n for s, n in taken.items()} == {s: int(expected[s] + 0.5) for s in sizes}

    docs = spark.read.parquet(path)
    pieces = source_mix.mix_sources(docs, block_words=block).collect()
    words = defaultdict(int)
    for r in pieces:
        words[r.source] += len(r.text.split())
    assert all(words[s] == taken[s] for s in sizes)
    assert source_mix.mixed_documents(docs).columns == docs.columns


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    assert source_mix.document_mix(spark, str(tmp_path)).count() == 0
    assert source_mix.mix_sources(spark.read.parquet(f"{tmp_path}/documents.parquet")).count() == 0
