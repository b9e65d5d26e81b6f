"""Encoding by shared chunks against the tokenizers library, and the way back."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from riverbend.llm import jobs, shared_chunks

FOLDER = os.environ["TOKENIZER_DIR"]
VOCABULARY = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def rank_lines():
    with open(VOCABULARY, "rb") as file:
        return file.read().splitlines()


@pytest.fixture(scope="module")
def encoder(rank_lines):
    return shared_chunks.ChunkEncoder(rank_lines)


def made_up_texts():
    rng = random.Random(12)
    pieces = ["word", " word", "  ", "\n", "\n\n ", "\t", "'re", "'", " '", "<|endoftext|>", " <|endoftext|>", "<|endo", "Über", " 世界", "。", " ",
              "　", " 　x", "\u0085", "123", " 45", "...", " -", "\U0001f600", " \U0001f600", " ", "don't", "é", "\x00", "\x1c"]
    for size in (0, 1, 5, 200, 3000):
        for _ in range(30):
            some = rng.sample(pieces, rng.randrange(1, len(pieces)))
            yield "".join(rng.choice(some) for _ in range(size))
    yield "世界" * 5000
    yield "a" * 20_000
    yield " " * 5000 + "x"


def test_same_ids_as_the_tokenizers_library(tokenizer, encoder, rank_lines):
    tokens = shared_chunks.token_texts(rank_lines)
    for text in made_up_texts():
        ids = encoder.encode(text)
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text[:80]
        assert shared_chunks.decode(ids, tokens) == text == tokenizer.decode(ids.tolist(), skip_special_tokens=False)


def test_shared_text_is_encoded_once(encoder, rank_lines):
    rng = random.Random(3)
    passages = [" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(4000)) for _ in range(3)]
    encoder.encode(passages[0])
    before = encoder.encoded_bytes
    ids = encoder.encode(f"A new beginning. {passages[0]} And a new end.")
    assert encoder.encoded_bytes - before < 0.2 * len(passages[0])
    assert shared_chunks.decode(ids, shared_chunks.token_texts(rank_lines)).endswith("a new end.")


def test_odd_documents(spark, odd_documents, no_documents, tokenizer):
    clashing = odd_documents.selectExpr("*", "1 AS place", "'x' AS ids")
    found = shared_chunks.encode_documents(clashing, VOCABULARY)
    decoded = shared_chunks.decode_documents(found, VOCABULARY).collect()
    expected = [(r.doc_id, r.text or "") for r in odd_documents.collect()]
    assert sorted(((r.doc_id, r.text) for r in decoded), key=str) == sorted(expected, key=str)
    assert all(np.frombuffer(r.ids, "<u4").tolist() == tokenizer.encode(r.text, add_special_tokens=False).ids for r in decoded)
    assert shared_chunks.encode_documents(no_documents, VOCABULARY).count() == 0


def test_encoded_documents(spark, sf_small, tokenizer):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()}
    found = jobs.encoded_documents(spark, sf_small).collect()
    assert len(found) == len(texts)
    for r in found:
        ids = np.array(tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids, "<u4")
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()
