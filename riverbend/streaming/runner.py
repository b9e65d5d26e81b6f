"""Running streaming queries to completion and landing their results.

``run_upsert`` drives an update-mode aggregation with ``foreachBatch``: each
micro-batch's changed rows are written under their batch id with overwrite,
so a replayed batch after a failure rewrites the same folder instead of
adding rows.  ``read_latest`` then keeps, per key, the row of the highest
batch -- a keyed table with last-write-wins semantics.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riverbend.session import list_names

BATCH_COL = "batch_id"
TASK_PARTIALS = 500_000
READ_TASKS = "spark.sql.files.minPartitionNum"
STATE_CODEC = "spark.sql.streaming.stateStore.compression.codec"


def _start(writer, available_now: bool, checkpoint: str) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_batches(stream: DataFrame, write_batch: Callable[[DataFrame, int], None], checkpoint: str,
                available_now: bool = True) -> StreamingQuery:
    """Hand each micro-batch and its id to ``write_batch``."""
    q = _start(stream.writeStream.foreachBatch(write_batch), available_now, checkpoint)
    if available_now:
        q.awaitTermination()
    return q


def state_folder(spark: SparkSession, path: str, batch_id: int) -> str | None:
    """The folder under ``path`` that the last micro-batch before ``batch_id`` wrote.

    It is complete, since a micro-batch starts when the one before has ended.
    """
    numbers = [int(name.split("=", 1)[1]) for name in list_names(spark, path) if name.startswith(f"{BATCH_COL}=")]
    earlier = [number for number in numbers if number < batch_id]
    return f"{path}/{BATCH_COL}={max(earlier)}" if earlier else None


def run_upsert(stream: DataFrame, out_path: str, checkpoint: str, available_now: bool = True,
               output_mode: str = "update") -> StreamingQuery:
    """Write each micro-batch's rows to ``out_path/batch_id=<id>`` (idempotent per batch)."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_path}/{BATCH_COL}={batch_id}")

    q = _start(stream.writeStream.outputMode(output_mode).foreachBatch(write_batch), available_now, checkpoint)
    if available_now:
        q.awaitTermination()
    return q


def run_partials(stream: DataFrame, partial: Callable[[DataFrame], DataFrame], out_path: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Land ``partial(batch)``, an aggregate that can be added up, for each micro-batch under its batch id.

    No state is kept and no row is ever late, so the totals are exact in
    whatever order the input arrives.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        partial(batch).write.mode("overwrite").parquet(f"{out_path}/{BATCH_COL}={batch_id}")

    return run_batches(stream, write_batch, checkpoint, available_now)


def _add_up(landed: DataFrame, keys: Sequence[str], total: str, tasks: int) -> DataFrame:
    return landed.repartition(tasks, *keys).groupBy(*keys).agg(F.sum(total).alias(total))


def read_totals(spark: SparkSession, out_path: str, keys: Sequence[str], total: str) -> DataFrame:
    """Per key, the sum of ``total`` over the partials landed so far.

    A micro-batch has few partials of the same key, so they are not added up
    before they are sent, and each task gets about ``TASK_PARTIALS``.
    """
    landed = spark.read.parquet(out_path)
    return _add_up(landed, keys, total, landed.count() // TASK_PARTIALS + 1)


def write_totals(spark: SparkSession, out_path: str, keys: Sequence[str], total: str, target: str) -> None:
    """Write the rows of ``read_totals`` to ``target``.

    Partials are small in files and large in memory, so at least as many tasks read them as add them up.
    """
    landed = spark.read.parquet(out_path)
    tasks = landed.count() // TASK_PARTIALS + 1
    before = spark.conf.get(READ_TASKS, None)
    spark.conf.set(READ_TASKS, str(max(tasks, spark.sparkContext.defaultParallelism)))
    try:
        _add_up(landed, keys, total, tasks).write.mode("overwrite").parquet(target)
    finally:
        if before is None:
            spark.conf.unset(READ_TASKS)
        else:
            spark.conf.set(READ_TASKS, before)


def read_latest(spark: SparkSession, out_path: str, keys: Sequence[str]) -> DataFrame:
    """Per key, the row written by the latest micro-batch."""
    df = spark.read.parquet(out_path)
    value_cols = [c for c in df.columns if c != BATCH_COL]
    best = df.groupBy(*keys).agg(F.max_by(F.struct(*value_cols), F.col(BATCH_COL)).alias("_row"))
    return best.select("_row.*")


def run_append(stream: DataFrame, fmt: str, out_path: str, checkpoint: str, available_now: bool = True,
               options: dict | None = None) -> StreamingQuery:
    """Append a stream to files of ``fmt`` with progress kept in ``checkpoint``, its state compressed with zstd.

    Joined streams can hold all their rows there.
    """
    writer = stream.writeStream.outputMode("append").format(fmt).option("path", out_path)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    conf = stream.sparkSession.conf
    codec = conf.get(STATE_CODEC)
    conf.set(STATE_CODEC, "zstd")  # a query takes the settings that hold when it starts
    try:
        q = _start(writer, available_now, checkpoint)
    finally:
        conf.set(STATE_CODEC, codec)
    if available_now:
        q.awaitTermination()
    return q
