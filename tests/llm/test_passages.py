"""Repeated passages: planted ones are found with their places, and nothing else is."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from matrixframe.llm import passages

SCHEMA = "doc_id long, text string, passage string"


def words(rng, n):
    return [f"v{rng.randrange(10**6)}" for _ in range(n)]


def best_chain_by_trying_all(x, y):
    """The best chain score over all subsets of matches."""
    best = 0
    for n in range(1, len(x) + 1):
        for c in itertools.combinations(range(len(x)), n):
            c = sorted(c, key=lambda i: x[i])
            steps = [(x[j] - x[i], y[j] - y[i]) for i, j in zip(c, c[1:])]
            if all(a > 0 and b > 0 for a, b in steps):
                best = max(best, passages.MATCH_GAIN * n - passages.GAP_COST * sum(a + b for a, b in steps) / 2)
    return best


def test_chains_are_the_best_ones():
    rng = np.random.default_rng(3)
    for _ in range(60):
        n = rng.integers(1, 9)
        x, y = rng.integers(0, 25, n), rng.integers(0, 25, n)
        chains = passages.chain(x, y)
        assert sorted(np.concatenate(chains)) == list(range(n))
        scores = []
        for c in chains:
            a, b = np.diff(x[c]), np.diff(y[c])
            assert (a > 0).all() and (b > 0).all()
            scores.append(passages.MATCH_GAIN * len(c) - passages.GAP_COST * (a + b).sum() / 2)
        assert max(scores) == best_chain_by_trying_all(x, y)


def test_finds_planted_passages_with_their_places(spark):
    rng = random.Random(5)
    shared, edited = words(rng, 60), words(rng, 80)
    changed = list(edited)
    changed[20] = "other"
    changed[50:52] = []
    short = words(rng, 30)
    texts = {
        1: words(rng, 40) + shared + words(rng, 50),
        2: words(rng, 200),
        3: shared + words(rng, 10) + edited,
        4: words(rng, 33) + changed + words(rng, 9) + short,
        5: [w.upper() for w in words(rng, 7) + shared],
        6: words(rng, 90) + short,
    }
    docs = spark.createDataFrame([(i, "\n ".join(t), None) for i, t in texts.items()], SCHEMA)
    found = {(r.doc_id, r.first_word, r.last_word, tuple(r.match_doc_ids)) for r in passages.repeated_passages(docs).collect()}
    assert found == {(3, 0, 59, (1,)), (4, 33, 110, (3,)), (5, 7, 66, (1,))}
    cut = {r.doc_id: r.text for r in passages.cut_repeated_passages(docs).collect()}
    assert cut[2] == "\n ".join(texts[2]) and cut[1] == "\n ".join(texts[1])
    assert cut[3].split() == texts[3][60:] and cut[5].split() == texts[5][:7]


def test_odd_rows(spark):
    assert passages.repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0
    rng = random.Random(6)
    text = " ".join(words(rng, 70))
    same = "so " * 500  # one word over and over
    rows = [(1, text, "a"), (1, text, "a"), (4, text, None), (None, text, "b"), (7, None, "c"), (8, "", "d"), (9, same, ""), (10, same, ""), (11, "a b", "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = {(r.doc_id, r.first_word, r.last_word) for r in passages.repeated_passages(docs).collect()}
    assert (4, 0, 69) in found and {r[0] for r in found} <= {4, 10}
    kept = passages.cut_repeated_passages(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} >= {1, None, 7, 8, 9, 11} and kept.where("doc_id = 4").count() == 0


def edited(rng, passage, share):
    """The passage with this share of its words changed, dropped or doubled at random."""
    out = []
    for w in passage:
        out += rng.choice([["changed"], ["other"], [f"e{rng.randrange(10**6)}"], [], [w, "more"]]) if rng.random() < share else [w]
    return out


def test_finds_edited_passages(spark):
    rng = random.Random(8)
    texts, evenly, at_random = {}, [], []
    for i in range(100):
        passage = words(rng, 60)
        texts[i] = words(rng, 30) + passage + words(rng, 30)
        texts[1000 + i] = words(rng, 20) + ["changed" if k % 10 == 9 else w for k, w in enumerate(passage)] + words(rng, 20)
        evenly.append(1000 + i)
        passage = words(rng, 100)
        texts[2000 + i] = words(rng, 30) + passage + words(rng, 30)
        texts[3000 + i] = words(rng, 20) + edited(rng, passage, 0.05) + words(rng, 20)
        at_random.append(3000 + i)
    docs = spark.createDataFrame([(i, " ".join(t), None) for i, t in texts.items()], SCHEMA)
    found = {r.doc_id: r for r in passages.repeated_passages(docs).collect()}
    assert set(evenly) <= set(found) <= {*evenly, *at_random}
    assert all(found[i].match_doc_ids == [i - 1000] and found[i].first_word == 20 and found[i].n_words >= 59 for i in evenly)
    assert len(set(at_random) & set(found)) >= 98


@pytest.mark.parametrize("earlier", [1, 2, 49])
def test_looks_beyond_the_first_texts_with_the_same_words(spark, earlier):
    rng = random.Random(9)
    texts, expected = {}, {}
    for case in range(20):
        at, line, passage = 1000 * case, words(rng, passages.SEED_WORDS), words(rng, 60)
        other = ["changed" if k % 7 == 6 else w for k, w in enumerate(passage)]
        passage[28:36] = other[28:36] = line  # the only seed that both have, and all earlier texts have it
        other[27] = other[36] = "changed"
        runs = lambda t: {tuple(t[k : k + passages.SEED_WORDS]) for k in range(len(t) - passages.SEED_WORDS + 1)}
        assert runs(passage) & runs(other) == {tuple(line)}
        texts |= {at + k: words(rng, 40) + line + words(rng, 40) for k in range(earlier)}
        texts |= {at + 900: words(rng, 30) + passage, at + 901: other + words(rng, 30)}
        expected[at + 901] = [at + 900]
    docs = spark.createDataFrame([(i, " ".join(t), None) for i, t in texts.items()], SCHEMA)
    found = {r.doc_id: r.match_doc_ids for r in passages.repeated_passages(docs).collect()}
    assert found.items() <= expected.items() and len(found) >= 18


def test_surroundings_stay_inside_the_text():
    rng = np.random.default_rng(2)
    pairs = rng.integers(0, 2**63, 300).astype(np.uint64)
    at, start, end = np.array([0, 50, 130, 292]), np.array([0, 45, 100, 290]), np.array([8, 90, 290, 300])
    found = passages.surroundings(pairs, at, start, end)
    for k, (p, a, b) in enumerate(zip(at, start, end)):
        near = [q for q in range(a, b - 1) if p - passages.AROUND <= q <= p - 2 or p + 8 <= q < p + 8 + passages.AROUND - 1]
        for c, salt in enumerate(passages.ORDERS):
            assert found[k, c] == min((int(pairs[q]) ^ salt for q in near), default=2**64 - 1)


def test_words_under_several_matches_count_once():
    a = np.arange(40)
    b = np.concatenate([np.arange(100, 110), a[10:19], np.arange(200, 221)])
    assert passages.align(a, b, np.array([10, 11]), np.array([10, 11])) == (10, 19, 9)
