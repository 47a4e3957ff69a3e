"""Words one edit apart and the forms they stand for, against comparisons of all pairs."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from matrixframe.llm.spelling import near_words, one_edit_apart, spelling_variants


def _one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def test_scan_finds_exactly_the_pairs_one_edit_apart():
    rng = random.Random(1)
    for _ in range(1500):
        letters = "abé"[: rng.randint(1, 3)]
        words = sorted({"".join(rng.choices(letters, k=rng.randint(1, 7))) for _ in range(rng.randint(0, 25))})
        pairs = [(i, j) for j in range(len(words)) for i in range(j) if _one_edit(words[i], words[j])]
        assert sorted(one_edit_apart(words)) == sorted(pairs)


def test_near_words_are_found_across_groups(spark):
    rng = random.Random(2)
    words = sorted({"".join(rng.choices("ab", k=rng.randint(1, 9))) for _ in range(250)})
    vocabulary = spark.createDataFrame([(w, k) for k, w in enumerate(words)], "word string, n long")
    found = [tuple(r) for r in near_words(vocabulary).collect()]
    assert len(found) == len(set(found))
    assert set(found) == {(a, b, k) for a in words for k, b in enumerate(words) if a != b and _one_edit(a, b)}


def test_forms_and_roots(spark):
    counts = Counter({"aaaaaaaa": 150, "aaaaaaab": 30, "aaaaaabb": 6, "aaaaaaa": 149, "zzzzzz": 5, "rarely": 4, "short": 99, "élégant": 7, "Élégant": 7})
    rows = [(" ".join([w] * n),) for w, n in counts.items()] + [(None,), ("",), ("1 2, 3",)]
    got = {r.word: r for r in spelling_variants(spark.createDataFrame(rows, "text string")).collect()}
    assert set(got) == {"aaaaaaaa", "aaaaaaab", "aaaaaabb", "aaaaaaa", "zzzzzz", "élégant", "Élégant"}  # only A to Z are lower-cased
    assert (got["aaaaaabb"].form, got["aaaaaabb"].form_n, got["aaaaaabb"].root) == ("aaaaaaab", 30, "aaaaaaaa")
    # The most common near word counts, and it must be five times as common.
    assert (got["aaaaaaab"].form, got["aaaaaaab"].n_near, got["aaaaaaab"].root) == ("aaaaaaaa", 3, "aaaaaaaa")
    assert (got["aaaaaaaa"].form, got["aaaaaaaa"].form_n, got["aaaaaaaa"].root) == (None, None, "aaaaaaaa")
    assert (got["zzzzzz"].n_near, got["zzzzzz"].root) == (0, "zzzzzz")


def test_empty_table_has_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "text string")).collect() == []


def test_chains_of_forms_must_end(spark):
    with pytest.raises(ValueError):
        spelling_variants(spark.createDataFrame([], "text string"), times_as_common=1)
