"""Repeated lines against a count over all documents at once."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from riverbend.llm import line_runs


def plain(rows, min_chars=20, min_docs=3):
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), re.sub(r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$", "", line))

    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(-(1 << 63) if doc_id is None else doc_id)
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        own = -(1 << 63) if doc_id is None else doc_id
        kept = [x for x in lines if len(k := key(x)) < min_chars or len(holders[k]) < min_docs or own == max(holders[k])]
        out.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=str)


def found(df):
    return sorted(((r.doc_id, r.text, r.n_lines, r.n_dropped) for r in df.collect()), key=str)


@pytest.mark.parametrize("batches", [1, 4, 7])
def test_matches_plain_count(spark, batches):
    rng = random.Random(batches)
    lines = [f"A made-up line number {i} of the test" + " " * (i % 3) for i in range(30)] + ["short", "", "\tTab led line, made up here  "]
    rows = [(i * 7 - 300, "\n".join(rng.choice(lines) for _ in range(rng.randrange(8)))) for i in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert found(line_runs.drop_repeated_lines(spark, docs, batches=batches)) == plain(rows)


def test_odd_documents_keep_their_columns(spark, odd_documents):
    clashing = odd_documents.selectExpr("*", "1 AS band", "'x' AS high", "2 AS n_lines")
    cleaned = line_runs.drop_repeated_lines(spark, clashing)
    assert cleaned.columns == [*odd_documents.columns, "band", "high", "n_lines", "n_dropped"]
    assert found(cleaned) == plain([(r.doc_id, r.text) for r in odd_documents.collect()])


def test_no_documents(spark, no_documents):
    assert line_runs.drop_repeated_lines(spark, no_documents).count() == 0


@pytest.mark.parametrize("rows", [
    [(i, f"Short {i}") for i in range(50)],
    [(1, "The made-up line that all of them hold"), (2, "The made-up line that all of them hold\nx"), (3, "the made-up line that all of them hold"),
     (1 << 50, "short")],
])
def test_documents_without_long_lines_and_a_far_off_id(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert found(line_runs.drop_repeated_lines(spark, docs)) == plain(rows)
    assert not [t.name for t in spark.catalog.listTables() if t.name.startswith("line_run_")]


def test_runs_are_merged_by_level(spark):
    runs = line_runs.LineRuns(spark, min_docs=2, fan_out=2)
    for doc_id in range(5, 0, -1):
        runs.add(spark.createDataFrame([(doc_id, 1, 1), (doc_id, doc_id, 0)], "doc_id long, high long, low long"))
    assert [len(level) for level in runs.levels] == [1, 0, 1]
    assert [tuple(r) for r in runs.repeated().collect()] == [(1, 1, 5)]
    runs.close()
