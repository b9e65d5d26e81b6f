"""Per-partition user code: setup once per partition, then vectorised batches.

``mapInPandas`` hands a task an iterator over Arrow batches of its partition,
so anything costly (compiling a pattern, loading a model, opening a client)
runs once per partition rather than once per row.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

# Delimiter of the per-partition tokenizer: runs of anything but ASCII letters, digits, underscore.
NON_WORD_RUN_PATTERN = r"[^A-Za-z0-9_]+"


def jdk_split(line: str, pattern: re.Pattern) -> list[str]:
    """Split like ``String.split`` of the JDK: trailing empty tokens are removed."""
    if line == "":
        return [""]
    parts = pattern.split(line)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def make_tokenizer(pattern: str = NON_WORD_RUN_PATTERN) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Build the partition function; the pattern is compiled once per partition."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        compiled = re.compile(pattern)  # setup: once per partition
        for pdf in batches:
            tokens = pd.Series([jdk_split(s, compiled) if s is not None else [] for s in pdf["line"]],
                               index=pdf.index, dtype=object)
            out = pd.DataFrame({"line_id": pdf["line_id"], "word": tokens}).explode("word")
            out = out[out["word"].notna()]
            yield out.astype({"line_id": "int64", "word": object})

    return run


def tokenize_per_partition(lines: DataFrame, pattern: str = NON_WORD_RUN_PATTERN) -> DataFrame:
    """(line_id, word) for every token occurrence, tokenized by per-partition code."""
    return lines.select("line_id", "line").mapInPandas(make_tokenizer(pattern), "line_id bigint, word string")
