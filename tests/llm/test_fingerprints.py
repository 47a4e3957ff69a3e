"""Fingerprints: neighbours and edited texts against plain Python, and likeness against the true overlap."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from matrixframe.llm import fingerprints


def write(spark, folder, rows):
    spark.createDataFrame(rows, "doc_id long, text string, next string").repartition(3).write.parquet(f"{folder}/documents.parquet")


def test_edited_texts_and_neighbours(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(fingerprints, "ROWS_PER_RANGE", 7)
    rng = random.Random(1)
    texts = {3 * i + 1: "".join(rng.choices("aé🙂 b\n", k=rng.randrange(40))) for i in range(60)} | {2: None, 9000: "", 10**12: "last of all " * 9}
    write(spark, tmp_path, [(i, t, "x") for i, t in texts.items()])
    found = {r.doc_id: r for r in fingerprints.document_fingerprints(spark, str(tmp_path)).collect()}
    order = sorted(texts, reverse=True)
    assert sorted(found) == sorted(texts)
    for i, following in zip(order, order[1:] + order[:1]):
        own, after = texts[i] or "", texts[following] or ""
        cut = len(own) // 3
        edited = own[: len(own) - cut] + after[:cut]
        assert (found[i].n_chars, found[i].edited_sha256) == (len(own), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= found[i].near_edited <= 1 and 0 <= found[i].near_next <= 1


def test_likeness_is_near_the_true_overlap(spark):
    rng = random.Random(2)
    words = [f"w{rng.randrange(10**6)}" for _ in range(4000)]
    df = spark.createDataFrame([(" ".join(words[:3000]), " ".join(words[1000:])), ("a b", "a b"), (None, " "), ("a b c", "")], "a string, b string")
    df = fingerprints.with_sketch(fingerprints.with_sketch(df, df.a, "x"), df.b, "y")
    found = df.select(fingerprints.likeness(df.x, df.y), fingerprints.containment(df.x, df.y), fingerprints.fingerprint(df.x)).collect()
    assert abs(found[0][0] - 0.5) < 0.06 and abs(found[0][1] - 2 / 3) < 0.06
    assert [tuple(r)[:2] for r in found[1:]] == [(1.0, 1.0), (1.0, None), (0.0, 0.0)]
    assert found[1][2] and found[2][2] == ""


def test_odd_tables(spark, tmp_path):
    write(spark, f"{tmp_path}/none", [])
    assert fingerprints.document_fingerprints(spark, f"{tmp_path}/none").count() == 0
    write(spark, f"{tmp_path}/one", [(5, "abc def", None)])
    one = fingerprints.document_fingerprints(spark, f"{tmp_path}/one").first()
    assert one.edited_sha256 == hashlib.sha256(b"abc dab").hexdigest() and one.near_next == 1
    write(spark, f"{tmp_path}/same", [(5, "abc def", None), (5, "abc def", None), (5, "x", None), (None, "y", None), (None, None, None)])
    assert fingerprints.document_fingerprints(spark, f"{tmp_path}/same").count() == 5


def test_sketches_merge_into_that_of_all_runs(spark):
    # Four-word texts are one run each, so many have only a hash above the fixed share.
    texts = ["", None, *(f"w{k} a b c" for k in range(20)), *(" ".join(f"x{k}y{n}" for n in range(40)) for k in range(3))]
    rows = fingerprints.with_sketch(spark.createDataFrame([(t,) for t in texts], "text string"), F.col("text"), "sketch").collect()
    limit = -(2**63) + fingerprints.SHARE * 2**64
    sketches = [r.sketch for r in rows]
    pairs = [(a, b) for a in sketches for b in sketches]
    found = spark.createDataFrame(pairs, "a array<long>, b array<long>").select("a", "b", fingerprints.merged(F.col("a"), F.col("b")).alias("m"))
    for r in found.collect():
        together = sorted({*r.a, *r.b})
        assert r.m == ([h for h in together if h < limit] or together[:1])
    assert any(s and s[0] >= limit for s in sketches) and any(s and s[0] < limit for s in sketches)
