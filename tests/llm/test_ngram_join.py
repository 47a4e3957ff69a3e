"""The similarity join against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from matrixframe.llm import ngram_join


def all_pairs(rows, k, percent):
    sets = {}
    for i, text in rows:
        fold = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        w = re.findall(r"[^\x20\x09-\x0D]+", fold)
        sets[i] = {tuple(w[j : j + k]) for j in range(max(1, len(w) - k + 1))} if w else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in sets:
        for j in sets:
            if i < j and sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {(i, len(s), find(i)) for i, s in sets.items()}


def made_up_texts(seed: int):
    """Invented texts: copies, chains of small edits, common lines, and short and empty ones."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)] + ["É", "Ä"]
    line = " ".join(rng.choices(vocabulary, k=14))
    texts = []
    for _ in range(12):
        text = rng.choices(vocabulary, k=rng.choice([4, 9, 25, 60, 300, 420]))
        for _ in range(rng.choice([1, 2, 9])):
            texts.append(" ".join(text))
            text = list(text)
            for _ in range(rng.choice([0, 1, 2])):
                text[rng.randrange(len(text))] = rng.choice(vocabulary)
    texts += [line + " " + " ".join(rng.choices(vocabulary, k=3)) for _ in range(25)]
    texts += [line.upper(), line, "", None, " \n", "a", "A", "a b", "b a", "É", "é"]
    rng.shuffle(texts)
    return list(enumerate(texts, 5))


@pytest.mark.parametrize("seed,k,percent,frequent_from", [(1, 3, 90, 3), (2, 5, 80, 3), (3, 3, 60, 99)])
def test_finds_what_comparing_all_pairs_finds(spark, monkeypatch, seed, k, percent, frequent_from):
    monkeypatch.setattr(ngram_join, "FREQUENT_FROM", frequent_from)
    rows = made_up_texts(seed)
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, n string")
    found = {tuple(r) for r in ngram_join.similar_texts(docs, k, percent).collect()}
    assert found == all_pairs(rows, k, percent)


def test_odd_rows(spark):
    schema = "doc_id long, text string, component string"
    assert ngram_join.similar_texts(spark.createDataFrame([], schema)).count() == 0
    text = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(7, text, None), (7, text, None), (None, text, None), (None, "other words", None), (9, None, None)], schema)
    found = sorted(map(str, (tuple(r) for r in ngram_join.similar_texts(docs).collect())))
    assert found == sorted(["(7, 26, 7)", "(7, 26, 7)", "(None, 26, 7)", "(None, 1, None)", "(9, 0, 9)"])
    kept = ngram_join.keep_one_of_similar(docs)
    assert kept.columns == docs.columns
    assert kept.where("doc_id = 7").count() == 1 and kept.where("doc_id = 9").count() == 1


def test_one_shingle_links_to_two_at_half(spark):
    rows = [(1, "a b c"), (2, "a b c d"), (3, "x y z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {tuple(r) for r in ngram_join.similar_texts(docs, 3, 50).collect()} == all_pairs(rows, 3, 50) == {(1, 1, 1), (2, 2, 1), (3, 1, 3)}


def test_links_to_an_id_with_two_texts(spark):
    rows = []
    for group in range(20):
        base = [f"w{group}x{k}" for k in range(60)]
        one, other = base.copy(), base.copy()
        one[group], other[group + 1] = "changed", "altered"
        rows += [(100 * group + 5, " ".join(base)), (100 * group + 7, " ".join(one)), (100 * group + 7, " ".join(other))]
    found = ngram_join.similar_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.component_id) for r in found} == {(100 * g + k, 100 * g + 5) for g in range(20) for k in (5, 7)}
