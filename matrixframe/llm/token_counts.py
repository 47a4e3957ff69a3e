"""Token counts of texts.

A sentencepiece file, whether it merges pairs or is a unigram model, counts by its own rules (``count_model_tokens``).
For a unigram vocabulary alone, ``count_tokens`` counts without making the tokens.

A unigram tokenizer cuts a text into the vocabulary's pieces with the highest sum of scores. An
Aho-Corasick automaton lists all pieces in a word in one pass; for each place the best score so far and its number of
tokens are kept. Ties go as in the tokenizer: among equal sums, the piece that starts first stays.
Words are cut one by one, as the tokenizer does behind each blank, so each different word is counted once.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matrixframe.sources.tables import read_table

BLANK = "▁"
#: How much worse than the worst piece a character outside the vocabulary is.
UNKNOWN_PENALTY = 10.0
#: A worker remembers the counts of so many words.
REMEMBERED = 500_000


def read_vocabulary(path: str) -> list[tuple[str, float]]:
    """The pieces and scores of a sentencepiece model file."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())]


class Counter:
    """Counts tokens of single words; unknown characters count as one token a byte if the vocabulary has all bytes."""

    def __init__(self, vocabulary: list[tuple[str, float]]):
        self.automaton = ahocorasick.Automaton()
        scores: dict[str, float] = {}
        for piece, score in vocabulary:
            if piece:
                scores[piece] = score
        for piece, score in scores.items():
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min((s for _, s in vocabulary), default=0.0) - UNKNOWN_PENALTY
        self.letters = {piece for piece in scores if len(piece) == 1}
        self.bytes = all(f"<0x{b:02X}>" in scores for b in range(256))
        self.known: dict[str, int] = {}

    def count(self, word: str) -> int:
        found = self.known.get(word)
        if found is None:
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            found = self._count_known(word) if self.letters.issuperset(word) else self._count(word)
            if len(word) < 64:
                self.known[word] = found
        return found

    def _count_known(self, word: str) -> int:
        """For words whose characters are all pieces. Of the pieces that end at a place, the longest comes first."""
        best, tokens = [0.0] + [-np.inf] * len(word), [0] * (len(word) + 1)
        for last, (length, score) in self.automaton.iter(word):
            start = last + 1 - length
            score += best[start]
            if score > best[last + 1]:
                best[last + 1], tokens[last + 1] = score, tokens[start] + 1
        return tokens[-1]

    def _count(self, word: str) -> int:
        """For words with characters outside the vocabulary."""
        # best[i]: score of the best cut of the first i characters, its tokens, and whether it ends in an unknown one
        best: list[tuple[float, int, bool]] = [(0.0, 0, False)]
        matches = self.automaton.iter(word) if len(self.automaton) else iter(())
        end, pieces = next(matches, (-1, None))
        for i, character in enumerate(word):
            here = []
            while end == i:
                here.append(pieces)
                end, pieces = next(matches, (-1, None))
            top = None
            for length, score in sorted(here, reverse=True):  # the longest starts first
                before = best[i + 1 - length]
                if top is None or before[0] + score > top[0]:
                    top = (before[0] + score, before[1] + 1, False)
            if not here or min(here)[0] > 1:
                before = best[i]
                if top is None or before[0] + self.unknown > top[0]:
                    # Unknown characters in a row are one token, unless they are spelt in bytes.
                    tokens = len(character.encode()) if self.bytes else int(not before[2])
                    top = (before[0] + self.unknown, before[1] + tokens, True)
            best.append(top)
        return best[-1][1]


def count_tokens(docs: DataFrame, vocabulary: list[tuple[str, float]], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_tokens)`` of each row. Null and empty texts have no tokens."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)  # as large as the tokenizer's file

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = Counter(shared.value)
        lead, none = pa.scalar(BLANK, pa.large_string()), pa.scalar("", pa.large_string())
        for batch in batches:
            for at in range(0, len(batch), 256):  # few enough texts for all their words to fit in memory
                part = batch.slice(at, 256)
                text = pc.replace_substring(pc.fill_null(part.column("text").cast(pa.large_string()), ""), " ", BLANK)
                led = pc.if_else(pc.or_(pc.starts_with(text, BLANK), pc.equal(text, "")), text, pc.binary_join_element_wise(lead, text, none))
                words = pc.split_pattern(led, BLANK)
                coded = pc.dictionary_encode(words.values)
                counts = np.array([counter.count(BLANK + w) for w in coded.dictionary.to_pylist()], np.int64)
                sums = np.append(0, np.cumsum(counts[coded.indices.to_numpy()]))
                # What stands before the first blank is empty, not a word.
                offsets = words.offsets.to_numpy() - words.offsets[0].as_py()
                total = sums[offsets[1:]] - sums[np.minimum(offsets[:-1] + 1, offsets[1:])]
                yield pa.record_batch([part.column("id"), pa.array(total, pa.int64())], ["id", "n_tokens"])

    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = found.schema["id"].dataType.simpleString()
    return found.mapInArrow(rows, f"id {kind}, n_tokens long").withColumnRenamed("id", id_col)


def count_model_tokens(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_tokens)`` of each row, as the tokenizer in the sentencepiece file ``path`` cuts it. Null and empty texts have no tokens."""
    model = sentencepiece.SentencePieceProcessor(model_file=path).serialized_model_proto()
    shared = docs.sparkSession.sparkContext.broadcast(model)  # as large as the tokenizer's file

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = sentencepiece.SentencePieceProcessor(model_proto=shared.value)
        for batch in batches:
            counts: list[int] = []
            for at in range(0, len(batch), 64):  # few enough texts for all their tokens to fit in memory
                texts = pc.fill_null(batch.column("text").slice(at, 64), "").to_pylist()
                counts += map(len, tokenizer.encode(texts, num_threads=1))
            yield pa.record_batch([batch.column("id"), pa.array(counts, pa.int64())], ["id", "n_tokens"])

    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = found.schema["id"].dataType.simpleString()
    return found.mapInArrow(rows, f"id {kind}, n_tokens long").withColumnRenamed("id", id_col)


def document_tokens(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Token counts of all documents; ``model`` is a sentencepiece file, by default the 32k one in ``TOKENIZER_DIR``."""
    path = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_model_tokens(read_table(spark, folder, "documents"), path)
