"""Sliding-window word count as a resumable stream job.

Lines with their logging time arrive as files in a folder.  Each micro-batch
lands its own counts per word and 2 s window sliding by 1 s under its batch
id, and the final counts are their sums.  Stopped and started again with the
same checkpoint, the job continues where it stopped: no file is read twice,
and lines may arrive in any order.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbend.functions.times import epoch_ms, floor_ms
from riverbend.functions.tokenize import whitespace_tokens
from riverbend.operators.windows import window_starts_for_pane
from riverbend.session import list_names, path_exists
from riverbend.streaming.runner import BATCH_COL, run_partials, write_totals

LINE_SCHEMA = "logged_at timestamp, line string"
TASK_CHARS = 4_000_000  # of text in one task, which holds a count for nearly every word


def sliding_counts(lines: DataFrame, size_ms: int = 2000, slide_ms: int = 1000) -> DataFrame:
    """(window_start, window_end, word, count) over (logged_at, line); a word's counts in a window are still to be added up.

    Lines are dealt out by time before they are cut into words, so a task's
    share is small however large the files are.  Moments with more text than
    that are split over several tasks.
    """
    pane_ms = math.gcd(size_ms, slide_ms)
    timed = lines.where("logged_at IS NOT NULL").select(
        floor_ms(epoch_ms("logged_at"), pane_ms).alias("pane"), F.hash("logged_at", "line").alias("split"), "line")
    chars = timed.groupBy("pane").agg(F.sum(F.length("line") + 1).alias("n"))  # an empty line has a word, too
    total, most = (n or 0 for n in chars.agg(F.sum("n"), F.max("n")).first())
    dealt = timed.withColumn("split", F.pmod("split", F.lit(most // TASK_CHARS + 1))).repartition(
        total // TASK_CHARS + 1, "pane", "split")
    words = dealt.select("pane", "split", F.explode(whitespace_tokens("line")).alias("word"))
    counted = words.groupBy("pane", "split", "word").agg(F.count(F.lit(1)).alias("count"))
    start = F.explode(window_starts_for_pane(F.col("pane"), pane_ms, size_ms, slide_ms)).alias("start")
    return counted.select(start, "word", "count").select(
        F.timestamp_millis("start").alias("window_start"), F.timestamp_millis(F.col("start") + size_ms).alias("window_end"),
        "word", "count")


def run_sliding_word_count(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every file now in ``source_dir`` (resuming from ``checkpoint``); write and return the final counts.

    They go to ``<out_dir>/final/batches=<n>``, n micro-batches having been counted.
    """
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    parts = f"{out_dir}/parts"
    run_partials(reader.parquet(source_dir), sliding_counts, parts, checkpoint)
    landed = sum(name.startswith(f"{BATCH_COL}=") for name in list_names(spark, parts))
    final = f"{out_dir}/final/batches={landed}"
    if not path_exists(spark, f"{final}/_SUCCESS"):  # there already if no file came since the last run
        write_totals(spark, parts, ["window_start", "window_end", "word"], "count", final)
    return spark.read.parquet(final)
