"""Resumable, idempotent landing of a record stream into a keyed table.

The table is a folder with one sub-folder per micro-batch, ``batch_id=<n>``.
A batch is reduced to one row per record id, ids already stored by earlier
batches are removed (an anti join on the id columns only), and the rest is
written to the batch's own folder with overwrite.  If the query dies after
the write but before the checkpoint commit, the replayed batch rewrites the
same folder with the same rows, so every record is stored exactly once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbend.session import path_exists
from riverbend.streaming.runner import BATCH_COL, run_batches, state_folder


def merge_batch(spark: SparkSession, batch: DataFrame, batch_id: int, table_path: str, keys: Sequence[str],
                position: str | None = None) -> None:
    """Store the batch's records whose id no earlier batch stored, in the batch's own folder.

    ``position`` names an id column that grows along the log (an offset).  A
    stored copy of a record shares its position, so only stored rows at or
    above the batch's lowest position are read; Parquet skips the older row
    groups by their statistics instead of scanning every id ever landed.
    """
    fresh = batch.dropDuplicates(list(keys))
    if state_folder(spark, table_path, batch_id):
        stored = spark.read.parquet(table_path).where(F.col(BATCH_COL) < batch_id).select(*keys)
        if position is not None:
            lowest = fresh.agg(F.min(position)).first()[0]
            if lowest is None:
                return
            stored = stored.where(F.col(position) >= F.lit(lowest))
        fresh = fresh.join(stored, list(keys), "left_anti")
    fresh.write.mode("overwrite").parquet(f"{table_path.rstrip('/')}/{BATCH_COL}={batch_id}")


def read_landed(spark: SparkSession, table_path: str) -> DataFrame:
    """All stored records (the batch folder column dropped)."""
    return spark.read.parquet(table_path).drop(BATCH_COL)


def from_group_offsets(records: DataFrame, committed: DataFrame, path: str) -> DataFrame:
    """``records`` from where a consumer group left off: ``committed`` has the next offset to read per topic and partition.

    A partition without one is read from its earliest record.  The offsets are
    kept in ``path`` by the first run; later runs go on from the job's own
    progress, and what the group has committed since then changes nothing.
    """
    spark = records.sparkSession
    if not path_exists(spark, f"{path}/_SUCCESS"):
        committed.selectExpr("topic AS start_topic", "partition AS start_partition", "offset AS start_offset").write.mode(
            "overwrite").parquet(path)
    starts = F.broadcast(spark.read.parquet(path))  # one row for each partition of the log
    placed = records.join(starts, (F.col("topic") == F.col("start_topic")) & (F.col("partition") == F.col("start_partition")), "left")
    return placed.where(F.col("start_offset").isNull() | (F.col("offset") >= F.col("start_offset"))).select(*records.columns)


def ingest_records(spark: SparkSession, records: DataFrame, table_path: str, checkpoint: str,
                   keys: Sequence[str], available_now: bool = True, position: str | None = None) -> DataFrame:
    """Stream ``records`` into the keyed table at ``table_path``; return the table.

    With ``available_now`` the query processes everything available and
    stops; started again with the same checkpoint it resumes where it ended.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        merge_batch(spark, batch, batch_id, table_path, keys, position)

    run_batches(records, write_batch, checkpoint, available_now)
    return read_landed(spark, table_path).select(*records.columns)
