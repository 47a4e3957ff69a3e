"""Token counts against the tokenizer itself."""

from __future__ import annotations

import os
import random

import pytest
import sentencepiece
from tokenizers import Tokenizer, models, pre_tokenizers

from matrixframe.llm import token_counts


def tokenizer(vocabulary, unk_id, byte_fallback):
    made = Tokenizer(models.Unigram(vocabulary, unk_id, byte_fallback))
    made.pre_tokenizer = pre_tokenizers.Metaspace(token_counts.BLANK, "always", True)
    return made


def check(spark, vocabulary, texts, unk_id=0, byte_fallback=False):
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    found = [r.n_tokens for r in sorted(token_counts.count_tokens(docs, vocabulary).collect())]
    made = tokenizer(vocabulary, unk_id, byte_fallback)
    assert found == [len(e.ids) for e in made.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_small_vocabulary_with_ties(spark):
    rng = random.Random(1)
    pieces = ["▁", "a", "b", "ab", "ba", "aba", "bab", "▁a", "▁ab", "é", "aé", "abab"]
    vocabulary = [("<unk>", 0.0)] + [(p, -float(rng.randrange(1, 5))) for p in pieces]
    texts = ["", None, " ", "  ", "a", " a", "a ", "▁a ▁", "xyz", "x a yy"] + ["".join(rng.choices("aabbé xñ\n", k=rng.randrange(40))) for _ in range(500)]
    check(spark, vocabulary, texts)


def test_public_vocabulary(spark, small):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizers")
    vocabulary = token_counts.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = [r.text for r in spark.read.parquet(f"{small}/documents.parquet").select("text").collect()]
    check(spark, vocabulary, texts + ["🙂 x\t\ty", "<s> a </s>", "x" * 3000, "é" * 500], 0, True)


def test_documents_are_counted_as_the_tokenizer_file_cuts_them(spark, small):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizers")
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    found = {r.doc_id: r.n_tokens for r in token_counts.document_tokens(spark, small).collect()}
    assert found == {i: len(tokenizer.encode(t or "")) for i, t in texts.items()}
