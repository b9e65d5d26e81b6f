"""Text statistics against plain Python, and the line rules on made-up lines."""

from __future__ import annotations

import random
import re

from riverbend.llm import quality


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    places = {}
    for i in range(len(words) - 4):
        places.setdefault(tuple(words[i:i + 5]), []).append(i)
    covered = {i + k for found in places.values() if len(found) > 1 for i in found for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_statistics(spark, odd_documents):
    rng = random.Random(1)
    texts = [r.text for r in odd_documents.collect()]
    texts += ["".join(rng.choice(["ab ", "c ", "d\n", "é# ", "\x0b", " "]) for _ in range(rng.randrange(80))) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 AS n_words", "2 AS words_x")
    found = quality.text_statistics(docs)
    assert found.columns == ["doc_id", "text", "words_x", *quality.STATISTICS]
    for row in found.collect():
        assert tuple(row[c] for c in quality.STATISTICS) == plain(texts[row.doc_id]), repr(texts[row.doc_id])


GOOD = ["A made-up sentence that ends well.", "He asked: “Is this made up?”", "Price was $5 for it, he said. And then more words"]
BAD = ["Home | News | Sport | Contact | About.", "BUY!! THIS!! MADE!! UP!! THING!! NOW.", "word### more*** of$$$ this&&& junk.",
       "Licensed under the Apache License, Version 2.0.", "no end to this line",
       "Diese Seite verwendet Cookies.", "© Made up. Tous droits réservés.", "Lea nuestro aviso legal."]


def test_line_rules(spark):
    lines = spark.createDataFrame([(x,) for x in GOOD + BAD], "line string")
    assert [r[0] for r in lines.select(quality.line_is_clean(quality.measured(lines.line))).collect()] == [True] * len(GOOD) + [False] * len(BAD)


def test_documents_that_lose_too_much(spark, odd_documents, no_documents):
    texts = ["\n".join(GOOD + BAD[:1]), "\n".join(GOOD[:1] + BAD), "", None, "\n \n"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    cleaned = quality.clean_lines(docs).orderBy("doc_id").collect()
    assert [r.enough_left for r in cleaned] == [True, False, False, False, False]
    assert cleaned[0].clean_text == "\n".join(GOOD)
    assert quality.clean_lines(odd_documents).count() == odd_documents.count()
    assert quality.text_statistics(quality.clean_lines(no_documents)).count() == 0
