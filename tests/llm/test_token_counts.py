"""Token counts against the tokenizer's own, text by text."""

from __future__ import annotations

import os

from tokenizers import Tokenizer

from riverbend.llm import token_counts

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_matches_whole_texts(spark, odd_documents, no_documents, sf_small):
    whole = Tokenizer.from_file(FILE)
    docs = odd_documents.union(spark.read.parquet(f"{sf_small}/documents.parquet"))
    expected = []
    for row in docs.collect():
        n = len(whole.encode(row.text or "", add_special_tokens=False).ids)
        expected.append((row.doc_id, len((row.text or "").encode()), n, n > 2048))
    found = [tuple(r) for r in token_counts.count_tokens(docs, FILE).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert token_counts.count_tokens(no_documents, FILE).count() == 0


def test_groups_and_forgotten_words(monkeypatch):
    monkeypatch.setattr(token_counts, "WORDS_KEPT", 3)
    with open(FILE, encoding="utf-8") as file:
        counter = token_counts.WordCounter(file.read())
    whole = Tokenizer.from_file(FILE)
    texts = ["".join(f"x{chr(c)}y {chr(c)} z\n{chr(c)}" for c in range(start, start + 64)) for start in range(0, 0x3000, 64)]
    totals = [0] * len(texts)
    for rows, parts in token_counts.groups(texts, 100):
        for row, n in zip(rows, counter.count(parts)):
            totals[row] += n
    assert totals == [len(whole.encode(t, add_special_tokens=False).ids) for t in texts]
