"""Buckets against a search of all boundaries, and batches against their rules."""

from __future__ import annotations

import itertools
from collections import defaultdict

import numpy as np

from matrixframe.llm import length_buckets


def padded(lengths, counts, ends):
    return sum(c * min(e for e in ends if e >= n) for n, c in zip(lengths, counts))


def test_no_boundaries_pad_less():
    rng = np.random.default_rng(0)
    for _ in range(40):
        n, k = int(rng.integers(1, 10)), int(rng.integers(1, 5))
        lengths, counts = np.sort(rng.choice(50, n, replace=False)) + 1, rng.integers(1, 30, n)
        least = min(padded(lengths, counts, (*c, lengths[-1])) for m in range(k) for c in itertools.combinations(lengths, m))
        found = length_buckets.best_buckets(lengths, counts, k)
        assert len(found) <= k and padded(lengths, counts, found) == least


def test_batches(spark):
    texts = [None, "", " \n", "a", *(f" w{i}\n" + "b  c\t" * (i % 37) for i in range(300)), "a", "a"]
    docs = spark.createDataFrame([(i % 302, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, bucket int")
    rows = length_buckets.pack(docs, context=30, buckets=4, batch_words=100).collect()
    whole, batches = defaultdict(list), defaultdict(int)
    for r in sorted(rows, key=lambda r: r.piece):
        assert len(r.text.split()) == r.n_words <= r.bucket <= 30
        whole[r.doc_id].append(r.text)
        batches[r.bucket, r.batch] += 1
    assert len({r.bucket for r in rows}) == 4
    assert all("".join(whole[i]) == texts[i].strip() for i in range(4, 302))
    for (bucket, batch), n in batches.items():
        last = (bucket, batch + 1) not in batches
        assert n == 100 // bucket or last and n < 100 // bucket
    assert sum(r.n_words for r in rows) == sum(len((t or "").split()) for t in texts)
    assert length_buckets.pack(docs.limit(0)).count() == 0
