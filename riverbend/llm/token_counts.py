"""Token counts of whole texts."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riverbend.llm.safe_splits import word_starts

#: Texts are encoded in groups of about this many characters.
GROUP_CHARS = 1 << 20
#: Distinct words whose counts a task keeps.
WORDS_KEPT = 400_000


class WordCounter:
    """Token counts with a tokenizer whose tokens never go over white space.

    Each distinct word is encoded once while its count is kept.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.counts: dict[str, int] = {}

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text, without added special tokens."""
        words = [text.replace("\n", " ").split(" ") for text in texts]
        if len(self.counts) > WORDS_KEPT:
            self.counts.clear()
        new = list({word for own in words for word in own if word not in self.counts})
        encoded = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
        self.counts.update(zip(new, map(len, encoded)))
        return [sum(map(self.counts.__getitem__, own)) for own in words]


def groups(texts: list[str], most: int = GROUP_CHARS) -> Iterator[tuple[list[int], list[str]]]:
    """Rows and parts of texts in groups of about ``most`` characters; long texts go over several groups."""
    rows, parts, held = [], [], 0
    for row, text in enumerate(texts):
        for part in word_starts(text, most):
            rows.append(row)
            parts.append(part)
            held += len(part)
            if held >= most:
                yield rows, parts
                rows, parts, held = [], [], 0
    if rows:
        yield rows, parts


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 2048) -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than ``limit`` tokens) for each row of ``docs``.

    ``tokenizer_file`` is a file of the tokenizers library that drops white
    space.  Special strings inside a text count as their tokens.  A null text
    is empty.  Repeated rows are counted each; an empty table gives no rows.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = docs.sparkSession.sparkContext.broadcast(file.read())

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark has a task for each core
        counter = WordCounter(tokenizer_json.value)
        for batch in batches:
            totals = [0] * len(batch)
            for rows, parts in groups([t or "" for t in batch["text"].to_pylist()]):
                for row, n in zip(rows, counter.count(parts)):
                    totals[row] += n
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_bytes"], pa.array(totals, "int64")],
                                             ["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce("text", F.lit(""))
    return (
        docs.select(F.col("doc_id").cast("long"), F.octet_length(text).cast("long").alias("n_bytes"), "text")
        .mapInArrow(counted, "doc_id long, n_bytes long, n_tokens long")
        .withColumn("over_limit", F.col("n_tokens") > limit)
    )
