"""Toxic spans and document scores from a linear-chain conditional random field.

The field has two states for each word, clean and toxic. What speaks for a state are the
word and its beginnings, hashed into one weight table, and the state of the word before. It is
trained on labelled words. Where only whole documents are labelled, the words of toxic documents that
clean ones hold significantly less often are taken as the toxic ones.

Forward and backward passes give each word's probability of being toxic. A document's score
comes from the number, share and greatest of these by logistic regression; words over one half
are reported with their places in the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matrixframe.llm.batches import PUNCTUATION, Texts, text_chunks, window_hashes
from matrixframe.llm.samples import about
from matrixframe.sources.tables import read_table

SLOTS = 1 << 18
#: Beginnings of a word that count as features, in bytes.
PREFIXES = (4, 5, 6, 7, 8)
#: The model is fitted on about as many documents of each label, none longer than this.
TRAINING_DOCUMENTS, TRAINING_CHARS = 1500, 20_000
#: Of these, as many as have this many characters in total, and about so many words of them at a time.
TRAINING_TOTAL, PART_WORDS = 12_000_000, 1 << 17
#: Bytes of text parsed at once to fit the model, on the driver.
TRAINING_CHUNK = 1 << 18
#: Texts are alike if they share the least of their three-word runs in one of several orders.
LEAST_RUN_SALTS = (0x1F83D9ABFB41BD6B, 0x5BE0CD19137E2179, 0x3C6EF372FE94F82B)


@dataclass
class Tagger:
    weights: np.ndarray  # of features, for the toxic state
    steps: np.ndarray  # weights of going from state i to state j
    summary: np.ndarray  # of a document's figures, the constant last


def features(texts: Texts) -> np.ndarray:
    """The weight slots of each word's features, one row a word."""
    ends = [texts.end, *(np.minimum(texts.end, texts.start + n) for n in PREFIXES)]
    salted = [texts.hashes(texts.start, e) + np.uint64(k and 1) for k, e in enumerate(ends)]
    return np.stack([(h % np.uint64(SLOTS)).astype(np.int32) for h in salted], 1)


def _scan(p: np.ndarray, q: np.ndarray, r: np.ndarray, s: np.ndarray) -> np.ndarray:
    """All results of ``o = (p * o + q) / (r * o + s)``, step after step.

    The steps are laid out in columns. The maps of each column are combined for all columns at once,
    which tells where each column starts; then all columns run side by side.
    """
    n = len(p)
    length = int(n**0.5) + 1
    lay = lambda v, fill: np.append(v, np.full(-n % length, fill)).reshape(-1, length).T.copy()
    p, q, r, s = lay(p, 1.0), lay(q, 0.0), lay(r, 0.0), lay(s, 1.0)
    a, b, c, d = np.ones_like(p[0]), np.zeros_like(p[0]), np.zeros_like(p[0]), np.ones_like(p[0])
    for t in range(length):
        a, b, c, d = p[t] * a + q[t] * c, p[t] * b + q[t] * d, r[t] * a + s[t] * c, r[t] * b + s[t] * d
        scale = 1 / (a + b + c + d)
        a, b, c, d = a * scale, b * scale, c * scale, d * scale
    odds, start = 0.0, np.empty_like(a)
    for k in range(len(a)):
        start[k] = odds
        odds = (a[k] * odds + b[k]) / (c[k] * odds + d[k])
    out = np.empty_like(p)
    for t in range(length):
        start = out[t] = (p[t] * start + q[t]) / (r[t] * start + s[t])
    return out.T.reshape(-1)[:n]


def marginals(evidence: np.ndarray, first: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's probability of being toxic, and of each pair of states with the word before.

    ``evidence`` is the weight for the toxic state; ``first`` marks the first word of each text.
    """
    n = len(evidence)
    if not n:
        return np.zeros(0), np.zeros((0, 2, 2))
    w, t = np.exp(np.clip(evidence, -30, 30)), np.exp(steps)
    forward = _scan(np.where(first, 0, w * t[1, 1]), np.where(first, w, w * t[0, 1]), np.where(first, 0, t[1, 0]), np.where(first, 1, t[0, 0]))
    last, after = np.append(first[1:], True), np.append(w[1:], 1.0)
    flip = lambda v: v[::-1]
    backward = flip(_scan(flip(np.where(last, 0, after * t[1, 1])), flip(np.where(last, 1, t[1, 0])),
                          flip(np.where(last, 0, after * t[0, 1])), flip(np.where(last, 1, t[0, 0]))))
    odds = forward * backward
    pairs = np.zeros((n, 2, 2))
    f = np.append(0.0, forward[:-1])
    for i in (0, 1):
        for j in (0, 1):
            pairs[:, i, j] = (f if i else 1) * t[i, j] * (w * backward if j else 1)
    pairs[first] = 0
    total = pairs.sum((1, 2), keepdims=True)
    return odds / (1 + odds), np.divide(pairs, total, out=pairs, where=total > 0)


def _parts(first: np.ndarray) -> list[slice]:
    """Whole texts, some at a time, about ``PART_WORDS`` words each; ``first`` marks the first word of each text."""
    starts = np.flatnonzero(first)
    starts = starts[np.diff(starts // PART_WORDS, prepend=-1) != 0]
    return [slice(a, b) for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(first)])]


def fit_words(slots: np.ndarray, first: np.ndarray, toxic: np.ndarray, rounds: int = 40) -> tuple[np.ndarray, np.ndarray]:
    """Weights and steps that make the labels of the words likeliest, by adaptive gradient steps.

    Each step adds up the slopes of some texts at a time, so memory does not follow the number of words.
    """
    weights, steps = np.zeros(SLOTS), np.zeros((2, 2))
    first = first.copy()
    first[:1] = True
    seen = np.zeros((2, 2))
    follows = ~first
    np.add.at(seen, (toxic[:-1][follows[1:]].astype(int), toxic[1:][follows[1:]].astype(int)), 1)
    sums = [np.full_like(weights, 1e-8), np.full_like(steps, 1e-8)]
    parts = _parts(first)
    for _ in range(rounds):
        slopes = [-0.01 * weights, seen - 0.01 * steps]
        for part in parts:
            p, pairs = marginals(sum(weights[s] for s in slots[part].T), first[part], steps)
            slopes[0] += np.bincount(slots[part].ravel(), np.repeat(toxic[part] - p, slots.shape[1]), SLOTS)
            slopes[1] -= pairs.sum(0)
        for value, slope, total in zip((weights, steps), slopes, sums):
            total += slope**2
            value += 0.5 * slope / np.sqrt(total)
    return weights, steps


def _label_words(slots: np.ndarray, row: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Words of toxic documents with a feature that these have clearly more often than clean ones."""
    counts = np.zeros((2, SLOTS))
    for part in _parts(np.diff(row, prepend=-1) != 0):
        for column in slots[part].T:
            own = np.unique(row[part] * np.int64(SLOTS) + column)
            for label in (0, 1):
                counts[label] += np.bincount(own[toxic[own // SLOTS] == label] % SLOTS, minlength=SLOTS)
    total = np.bincount(toxic, minlength=2)
    clean, bad = (np.minimum(c, t) / t for c, t in zip(counts, total))
    both = (counts.sum(0) + 1) / total.sum()
    z = (bad - clean) / np.sqrt(both * np.maximum(1 - both, 0.05) * (1 / total).sum())
    return (((z > 5) & (bad > 3 * clean))[slots].any(1)) & (toxic[row] == 1)


def _figures(p: np.ndarray, row: np.ndarray, texts: int) -> np.ndarray:
    """What the words' probabilities say of each text."""
    n, total, most = np.bincount(row, minlength=texts), np.bincount(row, p, texts), np.zeros(texts)
    np.maximum.at(most, row, p)
    share = total / np.maximum(n, 1)
    return np.stack([np.log1p(total), np.log1p(1000 * share), most, np.log1p(n) / 5, np.ones(texts)], 1)


def _unlike(texts: list[str]) -> np.ndarray:
    """The first of each group of similar texts: hundreds of copies would make any word of theirs look telling."""
    seen: set[int] = set()
    kept = []
    for at, chunk in text_chunks(pa.array(texts, pa.large_string()), PUNCTUATION, fold_case=True, size=TRAINING_CHUNK):
        runs, bounds = window_hashes(chunk.word_hashes(), 3), chunk.word_bounds()
        for k, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
            own = runs[a : max(a + 1, b - 2)]
            least = {int((own ^ np.uint64(salt)).min()) ^ salt for salt in (0, *LEAST_RUN_SALTS)} if len(own) else set()
            if not least & seen:
                kept.append(at + k)
            seen |= least
    return np.array(kept, np.int64)


def fit(texts: list[str], toxic: np.ndarray, toxic_share: float) -> Tagger:
    """Fit on whole labelled texts; ``toxic_share`` is how common toxic ones are outside the sample."""
    kept = _unlike(texts)
    texts, toxic = [texts[k] for k in kept], toxic[kept]
    prior = np.log(toxic_share / (1 - toxic_share))
    if not len(toxic) or toxic.min() == toxic.max():
        # Nothing to tell them apart by, so nothing is called toxic.
        return Tagger(np.zeros(SLOTS), np.zeros((2, 2)), np.array([0, 0, 0, 0, min(prior, -1.0)]))
    # Only the slots stay; a parsed text takes many times as much memory.
    words = [(features(t), at + t.row) for at, t in text_chunks(pa.array(texts, pa.large_string()), PUNCTUATION, fold_case=True, size=TRAINING_CHUNK)]
    slots, row = (np.concatenate(c) for c in zip(*words))
    del words
    first = np.diff(row, prepend=-1) != 0
    weights, steps = fit_words(slots, first, _label_words(slots, row, toxic))
    p = [marginals(weights[slots[part]].sum(1), first[part], steps)[0] for part in _parts(first)]
    x = _figures(np.concatenate(p) if p else np.zeros(0), row, len(texts))
    summary = np.zeros(x.shape[1])
    for _ in range(50):  # Newton's method
        p = 1 / (1 + np.exp(-np.clip(x @ summary, -30, 30)))
        slope = x.T @ (toxic - p) - 0.1 * summary
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(summary)), slope)
        summary += step
        if np.abs(step).max() < 1e-6:
            break
    summary[-1] += prior - np.log(toxic.mean() / (1 - toxic.mean()))
    return Tagger(weights, steps, summary)


def _spans(texts: Texts, p: np.ndarray) -> list[list[dict]]:
    """Runs of toxic words of each text, as code point ranges."""
    out: list[list[dict]] = [[] for _ in range(len(texts.offsets) - 1)]
    hits = np.flatnonzero(p > 0.5)
    if len(hits):
        chars = np.append(0, np.cumsum((texts.data & 0xC0) != 0x80))
        begins = np.append(True, (np.diff(hits) > 1) | (np.diff(texts.row[hits]) > 0))
        for a, b in zip(hits[begins], hits[np.append(begins[1:], True)]):
            row, at = texts.row[a], chars[texts.offsets[texts.row[a]]]
            out[row].append({"start": int(chars[texts.start[a]] - at), "end": int(chars[texts.end[b]] - at)})
    return out


def tag(docs: DataFrame, model: Tagger, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, score, spans)`` of each row: how likely it is toxic, and the places that say so.

    ``spans`` are code point ranges ``start`` to ``end`` (exclusive). Null and empty texts have no
    spans and the score of a text without toxic words.
    """
    weights = model.weights.astype(np.float32)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            for at, texts in text_chunks(batch.column("text"), PUNCTUATION, fold_case=True):
                first = np.diff(texts.row, prepend=-1) != 0
                p, _ = marginals(weights[features(texts)].sum(1), first, model.steps)
                n = len(texts.offsets) - 1
                score = 1 / (1 + np.exp(-np.clip(_figures(p, texts.row, n) @ model.summary, -30, 30)))
                yield pa.record_batch([batch.column("id").slice(at, n), pa.array(score), pa.array(_spans(texts, p), kind)], ["id", "score", "spans"])

    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = found.schema["id"].dataType.simpleString()
    return found.mapInArrow(rows, f"id {kind}, score double, spans array<struct<start:int,end:int>>").withColumnRenamed("id", id_col)


def fit_documents(docs: DataFrame, labels: DataFrame) -> Tagger:
    """Fit on documents with labels ``(doc_id, toxic)``.

    Of each label, about ``TRAINING_DOCUMENTS`` pseudorandom documents are used, up to ``TRAINING_TOTAL``
    characters in all. The share of toxic ones comes from all labels.
    """
    labels = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", "toxic")
    counts = {row.toxic: row["count"] for row in labels.groupBy("toxic").count().collect()}
    n, toxic = sum(counts.values()), counts.get(1, 0)
    chosen = [
        row.doc_id for label, rows in counts.items()
        for row in about(labels.where(F.col("toxic") == label), F.col("doc_id"), TRAINING_DOCUMENTS, rows).collect()
    ]
    sample = (
        docs.where(F.col("doc_id").isin(chosen) & (F.length("text") <= TRAINING_CHARS))
        .join(labels, "doc_id").select("doc_id", "text", "toxic").toArrow().sort_by([("doc_id", "ascending"), ("text", "ascending")])
        if chosen else None
    )
    if sample:
        order = np.random.default_rng(0).permutation(len(sample))
        sizes = pc.utf8_length(sample.column("text")).to_numpy()
        sample = sample.take(np.sort(order[np.cumsum(sizes[order]) <= TRAINING_TOTAL]))
    texts = sample.column("text").to_pylist() if sample else []
    marks = sample.column("toxic").to_numpy().astype(np.int64) if sample else np.zeros(0, np.int64)
    return fit(texts, marks, (toxic + 0.5) / (n + 1))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents; a fifth of them, chosen by a checksum of the id, is held out of the training."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_documents(docs, labels.where(~held_out))
    return tag(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans"
    )


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``docs`` without the texts that score ``threshold`` or more by a model fitted on their labels."""
    model = fit_documents(docs, labels)
    columns = docs.columns
    marked = docs.select(F.struct(*columns).alias("id"), "text")
    return tag(marked, model, "id").where(F.col("score") < threshold).select("id.*")
