"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before it kept and is written as Parquet before
the next one reads it, so a lost executor or a failed stage costs one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbend.llm import jobs, line_runs, mixing, packing, simhash, toxicity
from riverbend.session import work_dir
from riverbend.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, fitted on the labels that may be learned from, doesn't reject."""
    labels = spark.read.parquet(table_path(sf_dir, "labels")).where(~jobs.is_held_out(F.col("doc_id")))
    scored = toxicity.score_documents(docs, toxicity.fit(spark, docs, labels))
    return scored.where("predicted = 0").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document, without lines that three or more documents hold; n_chars follows the text."""
    cleaned = line_runs.drop_repeated_lines(spark, docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group: fingerprints of three-word shingles within two bits."""
    return simhash.drop_near_duplicates(spark, docs, shingle_words=3, max_bits=2)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One epoch, sources weighted by the square root of their size, in random order."""
    return mixing.mix_sources(docs, mixing.target_weights(docs), epochs=1.0, seed=7).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's tokens placed in sequences of 1024."""
    return packing.pack_documents(spark, docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near dedup", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed pieces."""
    docs, folder = spark.read.parquet(table_path(sf_dir, "documents")), work_dir(spark, "corpus")
    for name, stage in STAGES:
        path = f"{folder}/{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
