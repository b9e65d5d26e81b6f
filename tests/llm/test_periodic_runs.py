"""Periodic runs against a search over all periods."""

from __future__ import annotations

import random

import numpy as np

from riverbend.llm import periodic_runs


def plain_runs(words):
    """Every maximal stretch of at least four periods and six words, with its smallest period."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(period, len(words) + 1):
            if i == len(words) or words[i] != words[i - period]:
                if i - start >= max(6, 4 * period):
                    found.setdefault((start, i - start), period)
                start = i - period + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def made_up_words():
    rng = random.Random(13)
    for _ in range(600):
        words = []
        while len(words) < rng.choice((3, 20, 150)):
            part = rng.choices("abc"[:rng.randrange(1, 4)], k=rng.randrange(1, 9))
            words += (part * rng.randrange(1, 9))[:rng.randrange(1, 60)]
        yield [w.encode() for w in words]
    yield []
    yield [b"the"] * 3000
    yield [b"the", b"a", b"the", b"b"] * 500 + [b"the", b"c"] * 100


def test_same_runs_as_a_search_over_all_periods():
    texts = list(made_up_words())
    for words, runs in zip(texts, periodic_runs.runs_of_texts(texts)):
        assert [tuple(r) for r in runs.tolist()] == plain_runs(words)
    for words in texts[:50]:
        assert [tuple(r) for r in periodic_runs.runs_of_texts([words])[0].tolist()] == plain_runs(words)


def test_extensions_of_all_places():
    rng = np.random.default_rng(2)
    for symbols in (1, 2, 5):
        sequence = np.r_[np.tile(rng.integers(0, symbols, 7), 5), rng.integers(0, symbols, 30), 99]
        one, other = (a.ravel() for a in np.meshgrid(np.arange(len(sequence)), np.arange(len(sequence))))
        one, other = one[one != other], other[one != other]
        found = periodic_runs.RunLengthGrammar(sequence).extension(one, other)
        for a, b, length in zip(one, other, found):
            same = sequence[a:a + length].tolist() == sequence[b:b + length].tolist()
            assert same and sequence[a + length] != sequence[b + length]


def test_odd_documents(spark, odd_documents, no_documents):
    found = periodic_runs.repeated_stretches(odd_documents.selectExpr("*", "1 AS runs", "'x' AS collapsed")).collect()
    expected = []
    for r in odd_documents.collect():
        words = (r.text or "").encode().split()
        runs = plain_runs(words)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        expected.append((r.doc_id, runs, b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    assert sorted(((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in found), key=str) == sorted(expected, key=str)
    assert any(runs for _, runs, _ in expected)
    assert periodic_runs.repeated_stretches(no_documents).count() == 0
