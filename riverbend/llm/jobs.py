"""The operators applied to the standard tables, with their production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbend.llm import line_runs, mixing, nearest, packing, quality, shared_chunks, simhash, token_counts, toxicity
from riverbend.sources.tables import table_path


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's SimHash and near-duplicate group: doc_id, fingerprint (16 hex digits), component_id."""
    groups = simhash.near_duplicate_groups(spark, _table(spark, base_dir, "documents"), shingle_words=3, max_bits=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def line_deduplicated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of each document without repeated lines: doc_id, n_lines, n_dropped, kept_sha256."""
    cleaned = line_runs.drop_repeated_lines(spark, _table(spark, base_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 vectors with the highest inner product for every 20th vector: query_id, rank, vec_id, score."""
    vectors = _table(spark, base_dir, "embeddings").select(
        "vec_id", nearest.grid_values(F.col("embedding"), 64).alias("vector"))
    return nearest.top_k(spark, vectors, vectors.where("vec_id % 20 = 0"), k=20)


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """One epoch of documents with sources weighted by the square root of their size, in random order."""
    docs = _table(spark, base_dir, "documents")
    return mixing.mix_sources(docs, mixing.target_weights(docs), epochs=1.0, seed=7)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text statistics and the verdict of line-first cleaning for each document.

    base_failed marks texts of under 10 words, and those with over a fifth of
    their words in repeated five-word windows.
    """
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    judged = quality.text_statistics(quality.clean_lines(docs))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return judged.select(
        "doc_id", *quality.STATISTICS, failed.alias("base_failed"), (~failed & F.col("enough_left")).alias("kept"))


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens: each piece's ids checksum, sequence and offset."""
    return packing.pack_documents(spark, _table(spark, base_dir, "documents"), _tokenizer("byte_bpe_50k.tiktoken"))


def is_held_out(doc_id: Column) -> Column:
    """A quarter of the documents, by their id, whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of each document: doc_id, held_out, score, predicted."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    labels = _table(spark, base_dir, "labels").where(~is_held_out(F.col("doc_id")))
    scored = toxicity.score_documents(docs, toxicity.fit(spark, docs, labels))
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts of each document: doc_id, n_bytes, n_tokens, over_limit."""
    return token_counts.count_tokens(_table(spark, base_dir, "documents"), _tokenizer("word_bpe_49k.json"))


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document encoded and decoded again: doc_id, n_tokens and checksums of ids and text."""
    vocabulary = _tokenizer("byte_bpe_50k.tiktoken")
    encoded = shared_chunks.encode_documents(_table(spark, base_dir, "documents"), vocabulary)
    return shared_chunks.decode_documents(encoded, vocabulary).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("text", "UTF-8"), 256).alias("decoded_sha256"))
