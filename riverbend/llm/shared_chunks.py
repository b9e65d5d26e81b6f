"""Byte-level BPE that encodes text shared by documents once.

A rolling hash cuts texts into chunks where their content says so, so copies
and near copies are cut alike.  Documents are placed so that those with a line
in common tend to meet in one task, which encodes each distinct chunk once
while it is kept.  Tokens near a join of two chunks can differ from those of
the whole text.  A join is therefore encoded again, from the last place before
it to the first place after it where a token begins in any context; there the
chunks agree with the whole text.  Where a chunk has no such place, the next
chunks are taken in until one has.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbend.llm.packing import END_OF_TEXT, load_encoding

#: A chunk ends where this many low bits of the hash are zero, but has at least LEAST_BYTES.
CUT_BITS, LEAST_BYTES = 10, 256
#: The hash covers 16 bytes; each byte value has a number of its own in it.
BYTE_NUMBERS = np.random.default_rng(16).integers(0, 1 << 32, 256, dtype=np.uint32)
#: Bytes of chunks that a task keeps, with their tokens, and rows that it returns at once.
BYTES_KEPT, ROWS_AT_ONCE = 8 << 20, 512
#: Second bytes of tokens that begin with a space and, in any context, with a word: none that may begin white space
#: or the text of a special token.
WORD_BYTES = frozenset({*range(0x21, 0x7F), *range(0xC3, 0xE0)} - {ord("<")})


def chunk_ends(data: bytes) -> list[int]:
    """Where the chunks of UTF-8 ``data`` end, never inside a character."""
    values = np.frombuffer(data, np.uint8)
    rolling = BYTE_NUMBERS[values]
    for reach in (1, 2, 4, 8):  # each step doubles how many bytes the hash covers
        rolling[reach:] = rolling[reach:] + (rolling[:-reach] << np.uint32(reach))
    begins_character = (values[1:] & 0xC0) != 0x80
    # the lowest bits depend on the last few bytes only, the highest on all
    cuts = np.flatnonzero((rolling[:-1] >> np.uint32(32 - CUT_BITS) == 0) & begins_character) + 1
    ends, last = [], 0
    for cut in cuts.tolist():
        if cut - last >= LEAST_BYTES:
            ends.append(cut)
            last = cut
    return [*ends, len(data)]


def token_texts(rank_lines: list[bytes]) -> list[bytes]:
    """The bytes of each token, by id; that of the end-of-text string comes last."""
    ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, rank_lines))
    return [*(token for _, token in ranked), END_OF_TEXT.encode()]


def decode(ids: np.ndarray, tokens: list[bytes]) -> str:
    """The text of ``ids`` with ``token_texts``; bytes that aren't UTF-8 are replaced."""
    return b"".join(map(tokens.__getitem__, ids.tolist())).decode(errors="replace")


class ChunkEncoder:
    """Encodes whole texts with a byte-level vocabulary, reusing the tokens of known chunks."""

    def __init__(self, rank_lines: list[bytes]):
        self.encoding = load_encoding(rank_lines)
        tokens = token_texts(rank_lines)
        self.sizes = np.array([len(token) for token in tokens])
        self.begins_word = np.array([len(t) > 1 and t[0] == 0x20 and t[1] in WORD_BYTES for t in tokens])
        self.known: dict[bytes, tuple[int, int, np.ndarray] | None] = {}
        self.kept = self.encoded_bytes = 0

    def _tokens(self, data: bytes) -> np.ndarray:
        self.encoded_bytes += len(data)
        return self.encoding.encode_to_numpy(data.decode(), allowed_special="all")

    def _agreed(self, chunk: bytes) -> tuple[int, int, np.ndarray] | None:
        """First and last byte offset where a word begins in ``chunk``, and the tokens between them."""
        if chunk in self.known:
            return self.known[chunk]
        tokens = self._tokens(chunk)
        words = np.flatnonzero(self.begins_word[tokens])
        found = None
        if len(words) > 1:
            first, last = words[0], words[-1]
            start = int(self.sizes[tokens[:first]].sum())
            core = tokens[first:last].astype("<u4")
            found = start, start + int(self.sizes[core].sum()), core
        if self.kept > BYTES_KEPT:
            self.known.clear()
            self.kept = 0
        self.known[chunk] = found
        self.kept += len(chunk)
        return found

    def encode(self, text: str) -> np.ndarray:
        """The ids of ``text``, as little-endian 32-bit numbers."""
        data = text.encode()
        parts, start, unsettled = [], 0, 0
        for end in chunk_ends(data):
            agreed = self._agreed(data[start:end]) if end - start >= LEAST_BYTES else None
            if agreed:
                first, last, core = agreed
                parts += [self._tokens(data[unsettled:start + first]), core]
                unsettled = start + last
            start = end
        parts.append(self._tokens(data[unsettled:]))
        return np.concatenate(parts).astype("<u4")


def _rank_lines(docs: DataFrame, rank_file: str):
    with open(rank_file, "rb") as file:
        return docs.sparkSession.sparkContext.broadcast(file.read().splitlines())  # a vocabulary file, under 1 MB


def encode_documents(docs: DataFrame, rank_file: str) -> DataFrame:
    """doc_id and ids (little-endian 32-bit numbers, as bytes) for each row of ``docs`` (doc_id, text).

    The text of the end-of-text token counts as that token.  A null text is
    empty and has no ids.  Repeated rows are returned each; an empty table
    gives no rows.  Other columns are ignored.
    """
    lines = _rank_lines(docs, rank_file)
    line_hash = F.array_min(F.transform(F.split("text", "\n"), lambda line: F.xxhash64(line)))
    # the second column splits groups of copies that are too large for one task
    placed = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
        .withColumn("place", line_hash).repartitionByRange("place", F.xxhash64("doc_id")).sortWithinPartitions("place")
    )

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder(lines.value)
        for batch in batches:
            for row in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.slice(row, ROWS_AT_ONCE)
                ids = pa.array([encoder.encode(text.as_py()).tobytes() for text in part["text"]], pa.binary())
                yield pa.RecordBatch.from_arrays([part["doc_id"], ids], ["doc_id", "ids"])

    return placed.select("doc_id", "text").mapInArrow(encoded, "doc_id long, ids binary")


def decode_documents(encoded: DataFrame, rank_file: str) -> DataFrame:
    """``encoded`` (doc_id, ids), as ``encode_documents`` returns it, with the text of the ids."""
    lines = _rank_lines(encoded, rank_file)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = token_texts(lines.value)
        for batch in batches:
            for row in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.slice(row, ROWS_AT_ONCE)
                texts = pa.array([decode(np.frombuffer(ids.as_py(), "<u4"), tokens) for ids in part["ids"]], pa.string())
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["ids"], texts], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decoded, "doc_id long, ids binary, text string")
