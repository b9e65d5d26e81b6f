"""Plain-text sources: one string row per line, as a batch or as a stream of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def text_scan(spark: SparkSession, path: str) -> DataFrame:
    """One ``value`` row per line of the text file(s) at ``path``."""
    return spark.read.text(path)


def line_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of text files arriving in ``folder``, as a stream with a ``value`` column."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)
