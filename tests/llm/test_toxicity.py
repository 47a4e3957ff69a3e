"""The field's probabilities against all labelings, and scores of held-out texts."""

from __future__ import annotations

import itertools
import random

import numpy as np

from matrixframe.llm import toxicity


def test_marginals_match_a_sum_over_all_labelings():
    rng = np.random.default_rng(0)
    lengths = [1, 5, 2, 7, 1]
    evidence, steps = rng.normal(size=sum(lengths)) * 2, rng.normal(size=(2, 2))
    first = np.zeros(len(evidence), bool)
    first[np.cumsum([0, *lengths[:-1]])] = True
    found, pairs = toxicity.marginals(evidence, first, steps)
    at = 0
    for n in lengths:
        p, both, total = np.zeros(n), np.zeros((n, 2, 2)), 0.0
        for states in itertools.product((0, 1), repeat=n):
            weight = np.exp(evidence[at : at + n] @ np.array(states) + sum(steps[i, j] for i, j in zip(states, states[1:])))
            total += weight
            p += weight * np.array(states)
            for k in range(1, n):
                both[k, states[k - 1], states[k]] += weight
        np.testing.assert_allclose(found[at : at + n], p / total)
        np.testing.assert_allclose(pairs[at : at + n], both / total, atol=1e-12)
        at += n


def made_up(rng, n, toxic):
    """Invented words; in toxic texts one in eight is a made-up slur or starts with one."""
    words = [f"{rng.choice(['sol', 'mar', 'ten', 'vid'])}{rng.choice(['ano', 'ela', 'is'])}{rng.randrange(50)}" for _ in range(n)]
    return " ".join(rng.choice(["grobb", "Snarf!", "grobbish"]) if toxic and rng.random() < 0.12 else w for w in words)


def test_held_out_texts_are_told_apart(spark):
    rng = random.Random(4)
    rows = [(i, made_up(rng, rng.randrange(30, 200), i % 5 == 0), None) for i in range(600)]
    rows += [(None, None, "x"), (9001, "", "x"), (9002, "\n", "x"), (9003, "Grobb é grobb", "x"), (9003, "Grobb é grobb", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400)], "doc_id long, toxic int")
    model = toxicity.fit_documents(docs, labels)
    found = toxicity.tag(docs, model).collect()
    assert len(found) == len(rows)
    scores = {r.doc_id: r for r in found}
    right = sum((scores[i].score >= 0.5) == (i % 5 == 0) for i in range(400, 600))
    assert right >= 196
    assert scores[9001].spans == [] and 0 <= scores[9001].score < 0.5 and scores[None].score < 0.5
    assert [(s.start, s.end) for s in scores[9003].spans] in ([(0, 5), (8, 13)], [(0, 13)])
    kept = toxicity.drop_toxic(docs, labels)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} >= {None, 9001, 9002}


def test_without_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.drop_toxic(docs, labels).count() == 1
    assert toxicity.tag(docs.limit(0), toxicity.fit_documents(docs.limit(0), labels)).count() == 0
