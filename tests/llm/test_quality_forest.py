"""Text counts against a plain count, and forests that find odd rows."""

from __future__ import annotations

import random
import re

import numpy as np

from matrixframe.llm import quality_forest


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    seen, again = set(), 0
    for line in (text or "").split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            again += line in seen
            seen.add(line)
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), again, len(repeated)]


def test_counts_match_a_plain_count(spark):
    rng = random.Random(1)
    pieces = ["a", "bé", "#x", "ß|", "\n", " ", "\n\n", "\t", "a b c", "\r\n", "\x0b", " ", "€<>"]
    texts = [None, "", " ", "\n", "a", "a\n", "\na", "a\na", "x y z x y z", "a\n\n a\na "] + ["".join(rng.choices(pieces, k=rng.randrange(60))) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: list(r.counts)[:5] for r in quality_forest.count_texts(docs).collect()}
    assert found == {i: plain_counts(t) for i, t in enumerate(texts)}


def test_a_lone_value_is_the_most_anomalous():
    x = np.random.default_rng(0).normal(size=(500, 2))
    x[7] = (9, -9)
    found = quality_forest.anomaly(quality_forest.grow_forest(x), x)
    assert found.argmax() == 7 and 0 < found.min() and found.max() < 1
    same = np.ones((4, 1))
    assert len(set(quality_forest.anomaly(quality_forest.grow_forest(same), same))) == 1


def test_query_rejects_what_labels_call_bad(spark, tmp_path):
    # Made-up texts: a tenth of them is full of symbols, half of these are labelled bad, and half are not labelled.
    rng = random.Random(2)
    rows = [(i, " ".join((f"w{rng.randrange(999)}" + "#$%" * (i % 10 == 0)) for _ in range(80)), "x") for i in range(400)]
    rows += [(1000, None, "x"), (1001, "", None), (1002, "a b c " * 60, None)]
    spark.createDataFrame(rows, "doc_id long, text string, kept string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 10 > 0)) for i in range(200)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    found = {r.doc_id: r for r in quality_forest.document_quality(spark, str(tmp_path)).collect()}
    assert len(found) == len(rows)
    assert all(found[i].base_failed and not found[i].kept for i in (1000, 1001, 1002))
    assert [found[i].kept for i in range(400)] == [i % 10 > 0 for i in range(400)]


def test_labels_of_one_kind_reject_nothing(spark):
    for quality in (0, 1):
        marked = spark.createDataFrame([([k, 1, 2, 3],) for k in range(50)], "anomaly array<int>").selectExpr("anomaly", f"{quality} as quality")
        assert set(quality_forest.calibrate(marked)) == {quality_forest.STEPS + 1}
