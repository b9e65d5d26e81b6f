"""Packing tokenized documents into sequences of a fixed length.

Pieces are packed in even shares, one per task.  A share is packed best-two-fit:
a sequence is filled greedily with the longest piece that fits; then its
shortest piece gives way to two unpacked pieces that fill the gap better.
"""

from __future__ import annotations

import base64
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from riverbend.llm.safe_splits import word_starts
from riverbend.session import work_dir

#: The pre-tokenizer of the byte-level vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
#: Pieces packed by one task; each share can leave one sequence part empty.
PIECES_PER_SHARE = 20_000
PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


def load_encoding(rank_lines: list[bytes]) -> tiktoken.Encoding:
    """The byte-level encoding of a rank file's lines, with the end-of-text string as the id after the last."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_lines)}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens={END_OF_TEXT: len(ranks)})


def cut_pieces(docs: DataFrame, rank_file: str, end_id: int = 2, length: int = 1024) -> DataFrame:
    """Tokenize whole texts, end each with ``end_id``, and cut those over ``length`` tokens.

    Pieces of a cut document have ``length`` tokens but for the first, which
    has the rest.  Returns doc_id, piece (from 0), start, length and ids_crc32
    (of the ids as little-endian 32-bit numbers).  A null text is empty: it
    gives one piece with ``end_id`` alone.
    """
    with open(rank_file, "rb") as file:
        lines = docs.sparkSession.sparkContext.broadcast(file.read().splitlines())

    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), *((c, pa.int64()) for c in ("start", "length", "ids_crc32"))])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(lines.value)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                parts = [encoding.encode_to_numpy(p, allowed_special="all") for p in word_starts(text.as_py() or "")]
                ids = np.concatenate([*parts, [end_id]]).astype("<u4")
                ends = range((len(ids) - 1) % length + 1, len(ids) + 1, length)
                for piece, end in enumerate(ends):
                    start = max(0, end - length)
                    rows.append({"doc_id": doc_id, "piece": piece, "start": start, "length": end - start,
                                 "ids_crc32": zlib.crc32(ids[start:end])})
            yield pa.RecordBatch.from_pylist(rows, schema)

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(cut, PIECE)


def best_two_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset for each of ``lengths``, all from 1 to ``capacity``.

    Which lengths are still unpacked is held as the bits of one integer, so
    the longest piece that fits, or the best two, are found without a scan.
    """
    waiting = [[] for _ in range(capacity + 1)]
    for index, size in enumerate(lengths.tolist()):
        waiting[size].append(index)
    sizes = sum(1 << size for size, found in enumerate(waiting) if found)
    mirrored = sum(1 << (capacity - size) for size, found in enumerate(waiting) if found)
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)

    def take(size: int) -> int:
        nonlocal sizes, mirrored
        index = waiting[size].pop()
        if not waiting[size]:
            sizes ^= 1 << size
            mirrored ^= 1 << (capacity - size)
        return index

    def give_back(index: int) -> None:
        nonlocal sizes, mirrored
        size = int(lengths[index])
        waiting[size].append(index)
        sizes |= 1 << size
        mirrored |= 1 << (capacity - size)

    def best_two(least: int, most: int) -> tuple[int, int] | None:
        """Two waiting lengths with the largest sum over ``least``, up to ``most``."""
        for total in range(most, least, -1):
            # bit a is set if both a and total - a are waiting
            both = sizes & (mirrored >> (capacity - total))
            while both:
                one = both.bit_length() - 1
                if 2 * one != total or len(waiting[one]) > 1:
                    return one, total - one
                both ^= 1 << one
        return None

    number = 0
    while sizes:
        bin_, gap = [], capacity
        while fitting := sizes & ((2 << gap) - 1):
            size = fitting.bit_length() - 1
            bin_.append(take(size))
            gap -= size
        if gap and sizes:
            shortest = int(lengths[bin_[-1]])
            if two := best_two(shortest, gap + shortest):
                give_back(bin_.pop())
                bin_ += [take(size) for size in two]
        at = 0
        for index in bin_:
            sequence[index], offset[index] = number, at
            at += int(lengths[index])
        number += 1
    return sequence, offset


def pack_documents(spark: SparkSession, docs: DataFrame, rank_file: str, end_id: int = 2, length: int = 1024) -> DataFrame:
    """Pack all ``docs`` (doc_id, text) into as few sequences of at most ``length`` tokens as best-two-fit finds.

    Returns the pieces of ``cut_pieces`` with sequence_id and offset, the
    place in the sequence; places have no gaps.  Repeated rows are packed each.
    An empty table gives no rows.
    """
    path = f"{work_dir(spark, 'pieces')}/pieces"
    cut_pieces(docs, rank_file, end_id, length).write.parquet(path)
    pieces = spark.read.parquet(path)
    shares = math.ceil(pieces.count() / PIECES_PER_SHARE)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = list(batches)
        if held:
            share = pd.concat(held, ignore_index=True)
            number, offset = best_two_fit(share["length"].to_numpy(), length)
            first = TaskContext.get().partitionId() << 32
            yield share.assign(sequence_id=first + number, offset=offset)

    return pieces.repartition(max(1, shares)).mapInPandas(pack, f"{PIECE}, sequence_id long, offset long")
