"""Packing: exact ids, gapless sequences, and how full they get."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from riverbend.llm import packing, safe_splits

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
SAME_VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def check_layout(placed, capacity):
    """Sequences hold (offset, length) without gaps or overlap; returns their number."""
    by_sequence = defaultdict(list)
    for sequence, offset, length in placed:
        by_sequence[sequence].append((offset, length))
    for parts in by_sequence.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity
    return len(by_sequence)


def first_fit(sizes, capacity):
    """Sequences that plain first-fit takes, longest piece first."""
    gaps = []
    for size in sorted(sizes, reverse=True):
        at = next((i for i, gap in enumerate(gaps) if gap >= size), None)
        if at is None:
            gaps.append(capacity - size)
        else:
            gaps[at] -= size
    return len(gaps)


def test_best_two_fit():
    rng = random.Random(5)
    for sizes in ([], [10], [10] * 7, [6, 4, 4, 2], [rng.randrange(1, 11) for _ in range(300)]):
        sequence, offset = packing.best_two_fit(np.array(sizes, np.int64), 10)
        used = check_layout(zip(sequence.tolist(), offset.tolist(), sizes), 10)
        assert used <= first_fit(sizes, 10)
    # greedy filling takes 7 and 2; giving up the 2 for 2 of the middling pieces fills the sequence
    sequence, _ = packing.best_two_fit(np.array([12, 5, 4, 4, 5]), 20)
    assert sorted(np.bincount(sequence, weights=[12, 5, 4, 4, 5]).tolist()) == [10, 20]


def test_packed_documents(spark, odd_documents):
    tokenizer = Tokenizer.from_file(SAME_VOCABULARY)
    expected = []
    for row in odd_documents.collect():
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids + [2]
        first = (len(ids) - 1) % 1024 + 1
        for piece, end in enumerate(range(first, len(ids) + 1, 1024)):
            own = np.array(ids[max(0, end - 1024):end], "<u4")
            expected.append((row.doc_id, piece, end - len(own), len(own), zlib.crc32(own.tobytes())))
    found = packing.pack_documents(spark, odd_documents, RANKS).collect()
    assert sorted((tuple(r)[:5] for r in found), key=str) == sorted(expected, key=str)
    assert check_layout([(r.sequence_id, r.offset, r.length) for r in found], 1024) == -(-sum(r.length for r in found) // 1024)


def test_same_ids_as_the_tokenizers_library(sf_small, spark):
    with open(RANKS, "rb") as file:
        encoding = packing.load_encoding(file.read().splitlines())
    tokenizer = Tokenizer.from_file(SAME_VOCABULARY)
    texts = [r.text or "" for r in spark.read.parquet(f"{sf_small}/documents.parquet").select("text").collect()]
    texts += [f"a{chr(c)}b {chr(c)} {chr(c)}1\n{chr(c)}" for c in range(0, 0x3000)] + ["a <|endoftext|> b\n\n<|endoftext|>"]
    for text, whole in zip(texts, tokenizer.encode_batch(texts, add_special_tokens=False)):
        parts = list(safe_splits.word_starts(text, 50))
        assert "".join(parts) == text
        assert [i for p in parts for i in encoding.encode(p, allowed_special="all")] == whole.ids


def test_no_documents(spark, no_documents):
    assert packing.pack_documents(spark, no_documents, RANKS).count() == 0
