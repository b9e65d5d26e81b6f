"""Sliding top-N items on a stream: pane counts landed per micro-batch, ranking per run.

A pane is a slide-sized, epoch-aligned bucket of event time.  Every
micro-batch lands its own count per (item, pane) under its batch id, so a
replay rewrites rather than adds, and messages may come in any order.  The
ranking adds the counts up and runs the same segment plan as the batch job,
so each (window, item) count is produced once, never per message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbend.operators.sliding_topn import top_n_from_panes
from riverbend.streaming.runner import read_totals, run_partials


def run_sliding_top_n(spark: SparkSession, events: DataFrame, item: str, ts: str, size_ms: int, slide_ms: int,
                      n: int, out_dir: str, checkpoint: str) -> DataFrame:
    """Process the stream now available (resuming from ``checkpoint``) and rank every window so far."""

    def pane_counts(batch: DataFrame) -> DataFrame:
        pane = F.floor(F.unix_millis(ts) / F.lit(slide_ms)).alias("p")
        return batch.groupBy(item, pane).agg(F.count(F.lit(1)).alias("c"))

    run_partials(events, pane_counts, f"{out_dir}/panes", checkpoint)
    panes = read_totals(spark, f"{out_dir}/panes", [item, "p"], "c")
    return top_n_from_panes(panes, item, size_ms, slide_ms, n)
