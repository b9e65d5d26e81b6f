"""Running totals per key on a stream, for keys of any size.

Each micro-batch is worked on by the same distributed prefix aggregate as a
batch job.  What earlier micro-batches add up to enters it as one row per key,
placed at the key's latest arrival so far, so no task has to see all rows of
a key.  Results and the new totals are written under the batch id with
overwrite: a batch replayed after a failure rewrites the same folders.

The result depends on the arrival order, so a key's rows must be delivered in
it.  One that comes before a row already counted stops the stream with an error.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbend.operators.ordered import ordered_prefix
from riverbend.streaming.runner import BATCH_COL, run_batches, state_folder

_AMOUNT, _IS_NEW, _LAST = "_state_amount", "_state_is_new", "_state_last"


def _check_order(arrived: DataFrame, carried: DataFrame, key: str, order: Sequence[str]) -> None:
    first = arrived.groupBy(F.col(key).alias("_arrived_key")).agg(F.min(F.struct(*order)).alias("first"))
    last = carried.select(key, F.struct(*order).alias(_LAST))
    early = first.join(last, F.col("_arrived_key").eqNullSafe(F.col(key))).where(F.col("first") < F.col(_LAST)).first()
    if early:
        raise ValueError(f"rows came out of order: {early['first']} after {early[_LAST]} for {key} {early[key]}")


def run_running_total(spark: SparkSession, stream: DataFrame, key: str, order: Sequence[str], amount: Column, total: str,
                      result: Callable[[DataFrame], DataFrame], out_dir: str, checkpoint: str) -> DataFrame:
    """Add ``total``, the sum of ``amount`` over a key's rows up to and including each row, and land ``result`` of that.

    ``result`` is applied to each micro-batch by itself.  Processes what is
    available, resuming from ``checkpoint``, and returns all that has landed.
    """

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        arrived = batch.select("*", amount.cast("long").alias(_AMOUNT), F.lit(True).alias(_IS_NEW))
        rows, before = arrived, state_folder(spark, f"{out_dir}/state", batch_id)
        if before:
            carried = spark.read.parquet(before)
            _check_order(arrived, carried, key, order)
            rows = arrived.unionByName(carried.withColumn(_IS_NEW, F.lit(False)), allowMissingColumns=True)
        running = ordered_prefix(rows, [key], [*order, _IS_NEW], {total: ("sum", F.col(_AMOUNT))})
        result(running.where(_IS_NEW).drop(_AMOUNT, _IS_NEW)).write.mode("overwrite").parquet(
            f"{out_dir}/out/{BATCH_COL}={batch_id}")
        totals = rows.groupBy(key).agg(F.max(F.struct(*order)).alias(_LAST), F.sum(_AMOUNT).alias(_AMOUNT))
        totals.select(key, f"{_LAST}.*", _AMOUNT).write.mode("overwrite").parquet(f"{out_dir}/state/{BATCH_COL}={batch_id}")

    run_batches(stream, per_batch, checkpoint)
    return spark.read.parquet(f"{out_dir}/out").drop(BATCH_COL)
