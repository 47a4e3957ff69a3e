"""License phrases against a plain search, and notices with changed words."""

from __future__ import annotations

import random
import re

from matrixframe.llm import license_scan


def plain(text):
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = [(i, label) for phrase, label in license_scan.PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
    at = [i for i, _ in found]
    return len(words), len(found), min(at, default=None), max(at, default=None), ",".join(sorted({label for _, label in found}))


def test_phrases_match_a_plain_search(spark, tmp_path):
    rng = random.Random(3)
    pieces = ["GNU", "general", "Public", "license", "Apache", "License,", "CC", "BY", "by-nc", "MIT", "x", "é", "\n", "\u212a", "gnu general public license"]
    texts = [None, "", "-", "cc", "CC BY", "apache\nlicense license", "M\u0130T license"] + [" ".join(rng.choices(pieces, k=rng.randrange(30))) for _ in range(300)]
    rows = [*enumerate(texts), (4, "CC BY"), (None, "CC BY"), (None, None)]
    spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, n_words int").write.parquet(f"{tmp_path}/documents.parquet")
    found = license_scan.document_licenses(spark, str(tmp_path)).collect()
    key = lambda r: str(r)
    assert sorted([(r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in found], key=key) == sorted([(i, *plain(t)) for i, t in rows], key=key)
    assert all(set(r.base_labels.split(",")) <= set(r.labels.split(",")) | {""} and 0 <= r.score <= 1 for r in found)


def test_notices_with_changed_words(spark):
    notice = "Redistribution and use in source and binary forms, with or without modification, are permitted"
    texts = [f"a b c {notice}.", notice.replace("binary", "compiled or binary"), notice[:40], "of the " * 500]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    found = {(r.id, r.label, r.first_word) for r in license_scan.find_licenses(docs, ["id"]).collect()}
    assert found == {(0, "bsd", 3), (1, "bsd", 0)}
    assert license_scan.find_licenses(docs.limit(0), ["id"]).count() == 0
