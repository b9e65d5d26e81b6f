"""Reading the Parquet input tables.

Each table is one Parquet file (or folder) named ``<name>.parquet`` under a
base folder.  Readers select only the columns a job needs so the scan's
``ReadSchema`` stays narrow.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbend.session import is_directory


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read one input table, optionally projected to ``columns``."""
    df = spark.read.parquet(table_path(base_dir, name))
    return df.select(*columns) if columns else df


def stream_table(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one input table as a stream of arriving Parquet files.

    A streaming file source needs a folder, so a single-file table is read
    through its parent folder with a glob filter on the file name.
    """
    path = table_path(base_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)


def stream_in_order(spark: SparkSession, base_dir: str, name: str, order: Sequence[str], files_at_once: int | None = 1) -> DataFrame:
    """Read one input table as a stream whose micro-batches follow the ``order`` of its rows.

    The file source takes the oldest files first, ``files_at_once`` for each
    micro-batch.  Where that isn't the order of their rows, or where files are
    equally old, what has arrived comes as one micro-batch instead.
    """
    written = F.col("_metadata.file_modification_time").alias("written")
    place = F.struct(*order)
    files = read_table(spark, base_dir, name).groupBy(F.col("_metadata.file_path"), written).agg(
        F.min(place).alias("first"), F.max(place).alias("last"))
    spans = sorted(files.select("written", "first", "last").collect())  # one row for each file
    is_ordered = all(a.written < b.written and a.last <= b.first for a, b in zip(spans, spans[1:]))
    return stream_table(spark, base_dir, name, files_at_once if is_ordered else None)
