"""Late-data classification on a stream, one micro-batch at a time.

Each micro-batch is classified with the same rule as the batch jobs
(:mod:`riverbend.operators.lateness`), seeded with the highest event time of
all earlier batches.  The batch's classified rows and its new highest event
time are written under its batch id with overwrite, so a batch replayed after
a failure rewrites the same folders.  The window summary and the late side
output are then both derived from the one landed classification.

The result depends on the arrival order, so files must be delivered in it.  A
row that comes before one of an earlier batch stops the stream with an error.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbend.operators.lateness import classify, firings_of, on_time_windows, windows_after
from riverbend.operators.ordered import order_numbers
from riverbend.streaming.runner import BATCH_COL, run_batches, state_folder


def state_before(spark: SparkSession, state_path: str, batch_id: int) -> tuple[dict[str, int], list[int] | None]:
    """What the last batch before ``batch_id`` left: the highest event time per feed (``""`` for all feeds), and the last arrival."""
    before = state_folder(spark, state_path, batch_id)
    if not before:
        return {}, None
    rows = spark.read.parquet(before).collect()
    return {r.feed: r.max_ms for r in rows}, max((r.last_arrival for r in rows), default=None)


def classify_stream(spark: SparkSession, stream: DataFrame, to_rows: Callable[[DataFrame], DataFrame], ms: str,
                    order: Sequence[str], size_ms: int, delay_ms: int, lateness_ms: int, out_dir: str,
                    checkpoint: str, available_now: bool = True, feed: str | None = None,
                    n_feeds: int = 0, then: Callable[[DataFrame, int, int], None] | None = None) -> DataFrame:
    """Classify every row of ``stream`` (after ``to_rows``) and land it under ``out_dir/classified``.

    With ``feed`` the watermark is the minimum of the watermarks of all
    ``n_feeds`` feeds, each carried across batches.  ``order`` has whole
    numbers or timestamps.  ``then`` is called with each micro-batch's landed
    rows, its id and the watermark after it.  Returns the landed classification
    so far.
    """
    root = out_dir.rstrip("/")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        rows = to_rows(batch)
        seeds, last = state_before(spark, f"{root}/state", batch_id)
        place = F.array(*order_numbers(rows, order))
        earliest, latest = rows.agg(F.min(place), F.max(place)).first()
        if last and earliest and earliest < last:
            raise ValueError(f"rows came out of order: {dict(zip(order, earliest))} after {dict(zip(order, last))}")
        classified = classify(rows, ms, order, size_ms, delay_ms, lateness_ms, feed=feed, n_feeds=n_feeds, seeds=seeds)
        landed = f"{root}/classified/{BATCH_COL}={batch_id}"
        classified.write.mode("overwrite").parquet(landed)
        tops = rows.groupBy((F.col(feed) if feed else F.lit("")).alias("feed")).agg(F.max(ms).alias("m"))
        merged = dict(seeds)
        for r in tops.where("feed is not null and m is not null").collect():
            merged[r.feed] = max(r.m, merged.get(r.feed, r.m))
        if then:
            seen = min(merged.values()) if len(merged) >= max(n_feeds, 1) else 0
            then(spark.read.schema(classified.schema).parquet(landed), batch_id, max(seen, 0) - delay_ms)
        (spark.createDataFrame([(*item, latest or last) for item in sorted(merged.items())],
                               "feed string, max_ms bigint, last_arrival array<bigint>").coalesce(1)
         .write.mode("overwrite").parquet(f"{root}/state/{BATCH_COL}={batch_id}"))

    run_batches(stream, per_batch, checkpoint, available_now)
    return spark.read.parquet(f"{root}/classified").drop(BATCH_COL)


def run_window_firings(spark: SparkSession, stream: DataFrame, to_rows: Callable[[DataFrame], DataFrame], key: str, ms: str,
                       order: Sequence[str], size_ms: int, delay_ms: int, lateness_ms: int, out_dir: str, checkpoint: str,
                       ended: bool = True) -> DataFrame:
    """Every window's firings so far, each landed by the micro-batch that caused it.

    Between micro-batches one row is kept for each key and window that can
    still fire.  With ``ended`` the input is taken to be over, so that windows
    that are still open fire too; these firings are returned but not landed,
    since the job may go on.
    """
    root = out_dir.rstrip("/")

    def fire(classified: DataFrame, batch_id: int, watermark: int) -> None:
        before = state_folder(spark, f"{root}/windows", batch_id)
        windows = on_time_windows(classified, key, ms, spark.read.parquet(before) if before else None)
        end = F.col("ws") + (size_ms - 1)
        firings_of(windows, classified, key, ms, order, end <= watermark).write.mode("overwrite").parquet(
            f"{root}/firings/{BATCH_COL}={batch_id}")
        windows_after(windows, classified, key, ms, end <= watermark).where(end + lateness_ms > watermark).write.mode(
            "overwrite").parquet(f"{root}/windows/{BATCH_COL}={batch_id}")

    landed = classify_stream(spark, stream, to_rows, ms, order, size_ms, delay_ms, lateness_ms, root, checkpoint, then=fire)
    firings = spark.read.parquet(f"{root}/firings").drop(BATCH_COL)
    if not ended:
        return firings
    still_open = spark.read.parquet(state_folder(spark, f"{root}/windows", sys.maxsize))
    return firings.unionByName(firings_of(still_open, landed.limit(0), key, ms, order, F.lit(True)))
