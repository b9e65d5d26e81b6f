"""Small made-up documents with the cases every operator must take."""

from __future__ import annotations

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Nulls in every column, empty and long texts, repeated rows and ids (all made up for the test)."""
    line = "This made-up line stands in many documents."
    texts = ["One short text of a few words here.", "", None, "word " * 3000 + "end.", f"{line}\nIts own line, number one.",
             f"  {line.upper()}\t\nIts own line, number two.", f"{line}\n\nIts own line, number three.", "Über 世界 café \U0001f600 <|endoftext|> x"]
    rows = [(i, text, "en", f"s{i % 3}", len(text or "")) for i, text in enumerate(texts)]
    rows += [rows[4], rows[0], (None, "A text without an id, and more words.", None, None, None), (99, texts[0], None, None, None),
             (None, None, None, None, None), (4, "Another text with a used id.", "en", "s1", 1)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], DOCS)
