"""Jobs over numbered counter values from parallel source tasks (table ``counter_ticks``).

Tumbling sums (global, keyed, merged from two streams, replicated), window
callbacks, pairwise keyed state, parity routing, integer column arithmetic,
rule-based placement and processing-time windows.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbend.functions import numeric as num
from riverbend.operators.ordered import row_number_in_key
from riverbend.operators.partitioning import replicate, rule_partition, with_partition_id
from riverbend.operators.routing import connect_map, select_route, split_labels
from riverbend.operators.window_process import window_process
from riverbend.operators.windows import tumbling_aggregate
from riverbend.session import work_dir
from riverbend.sources.tables import read_table, stream_in_order, stream_table
from riverbend.streaming.closing import run_feeds, window_process_stream
from riverbend.streaming.keyed_state import run_running_total
from riverbend.streaming.runner import read_totals, run_partials

TICK_ORDER = ["tick_ms", "tick_id"]


def _ticks(spark: SparkSession, base_dir: str, *cols: str) -> DataFrame:
    return read_table(spark, base_dir, "counter_ticks", list(cols) or None)


def window_total(ticks: DataFrame, size_ms: int, keys: list[str] | None = None) -> DataFrame:
    """Sum of ``value`` (64-bit) per key and tumbling window of ``tick_ms``."""
    return tumbling_aggregate(ticks, "tick_ms", size_ms, keys or [],
                              [F.sum(F.col("value").cast("bigint")).alias("total")])


def global_tumbling_sum(spark: SparkSession, base_dir: str, size_ms: int = 2000) -> DataFrame:
    """(window_start, window_end, total): unkeyed sum per 2 s window over all tasks."""
    return window_total(_ticks(spark, base_dir, "tick_ms", "value"), size_ms)


def union_tumbling_sum(spark: SparkSession, base_dir: str, size_ms: int = 2000, out_dir: str | None = None) -> DataFrame:
    """Merge the streams of tasks 0-1 and tasks 2-3 and sum per 2 s window.

    Runs as a streaming query to completion; each micro-batch lands its own
    window sums, and their totals are returned.
    """
    left = stream_table(spark, base_dir, "counter_ticks").where(F.col("task").isin(0, 1)).select("tick_ms", "value")
    right = stream_table(spark, base_dir, "counter_ticks").where(F.col("task").isin(2, 3)).select("tick_ms", "value")
    work = out_dir or work_dir(spark, "union-tumbling-sum")
    run_partials(left.union(right), lambda batch: window_total(batch, size_ms), f"{work}/out", f"{work}/checkpoint")
    return read_totals(spark, f"{work}/out", ["window_start", "window_end"], "total")


def keyed_tumbling_sum(spark: SparkSession, base_dir: str, size_ms: int = 5000) -> DataFrame:
    """(key, window_start, window_end, total): incremental sum per key and 5 s window."""
    return window_total(_ticks(spark, base_dir, "key", "tick_ms", "value"), size_ms, ["key"])


def keyed_window_count_sum(spark: SparkSession, base_dir: str, size_ms: int = 5000) -> DataFrame:
    """(key, window_start, window_end, ticks, total) per key and 5 s window."""
    ticks = _ticks(spark, base_dir, "key", "tick_ms", "value")
    return tumbling_aggregate(ticks, "tick_ms", size_ms, ["key"],
                              [F.count(F.lit(1)).alias("ticks"), F.sum(F.col("value").cast("bigint")).alias("total")])


def count_and_sum(key: tuple, start: pd.Timestamp, end: pd.Timestamp, rows: pd.DataFrame) -> dict:
    """Window callback: the number of rows and the sum of their values."""
    return {"key": int(key[0]), "window_start": start, "window_end": end,
            "ticks": int(len(rows)), "total": int(rows["value"].astype("int64").sum())}


WINDOW_SUMMARY = "key bigint, window_start timestamp, window_end timestamp, ticks bigint, total bigint"


def window_process_summary(spark: SparkSession, base_dir: str, size_ms: int = 5000) -> DataFrame:
    """Per key and 5 s window, count and sum computed by a callback over all the window's rows."""
    ticks = _ticks(spark, base_dir, "key", "tick_ms", "value")
    return window_process(ticks, "tick_ms", size_ms, ["key"], count_and_sum, WINDOW_SUMMARY)


def window_process_summary_stream(spark: SparkSession, base_dir: str, size_ms: int = 5000, delay: str = "1 day",
                                  out_dir: str | None = None, ended: bool = True,
                                  files_at_once: int | None = None) -> DataFrame:
    """The same on live ticks: the callback gets a window's ticks once they are ``delay`` behind the newest one.

    With ``ended`` there are no more ticks, so the last windows close too.
    """
    ticks = stream_table(spark, base_dir, "counter_ticks", files_at_once).select(
        "key", "tick_ms", "value", F.timestamp_millis("tick_ms").alias("event_time"))

    def summary(timed: DataFrame) -> DataFrame:
        return window_process_stream(timed, "tick_ms", size_ms, ["key"], count_and_sum, WINDOW_SUMMARY)

    return run_feeds(summary, [(ticks, "event_time")], delay, out_dir or work_dir(spark, "window-process"), ended)


def replicated_window_sum(spark: SparkSession, base_dir: str, p: int = 4, size_ms: int = 2000) -> DataFrame:
    """Each tick sent to all ``p`` tasks, then the per-window sum (``p`` times the plain sum)."""
    return window_total(replicate(_ticks(spark, base_dir, "tick_ms", "value"), p), size_ms)


def pairwise_average(ticks: DataFrame, n: int = 2) -> DataFrame:
    """Per key, the integer mean (truncated) of every full group of ``n`` consecutive values."""
    return full_group_averages(group_sums(row_number_in_key(ticks, ["key"], TICK_ORDER, "row_no"), n), n)


def group_sums(numbered: DataFrame, n: int) -> DataFrame:
    """(key, pair_no, count, total) of the ticks in each group of ``n`` row numbers."""
    return numbered.groupBy("key", (F.floor((F.col("row_no") - 1) / n) + 1).alias("pair_no")).agg(
        F.count(F.lit(1)).alias("count"), F.sum(F.col("value").cast("bigint")).alias("total"))


def full_group_averages(sums: DataFrame, n: int) -> DataFrame:
    """(key, pair_no, average) of the groups that have all their ``n`` values."""
    return sums.where(F.col("count") == n).select("key", "pair_no", num.truncating_div(F.col("total"), n).alias("average"))


def pairwise_key_average(spark: SparkSession, base_dir: str) -> DataFrame:
    """(key, pair_no, average) for every complete pair of consecutive values per key."""
    return pairwise_average(_ticks(spark, base_dir, "tick_id", "tick_ms", "key", "value"))


def pairwise_key_average_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The pairwise key average computed on the ticks read as a stream.

    Each micro-batch numbers a key's ticks on from the last and lands what it
    has of every pair, so a pair may be split between two of them.
    """
    work = out_dir or work_dir(spark, "pairwise-stream")
    stream = stream_in_order(spark, base_dir, "counter_ticks", TICK_ORDER).select("tick_id", "tick_ms", "key", "value")
    parts = run_running_total(spark, stream, "key", TICK_ORDER, F.lit(1), "row_no", lambda rows: group_sums(rows, 2), work,
                              f"{work}/checkpoint")
    sums = parts.groupBy("key", "pair_no").agg(F.sum("count").alias("count"), F.sum("total").alias("total"))
    return full_group_averages(sums, 2)


def parity_routes(ticks: DataFrame) -> DataFrame:
    """Label each tick ``even`` or ``odd`` by its value (negatives included)."""
    return split_labels(ticks, [("even", F.col("value") % 2 == 0), ("odd", F.col("value") % 2 != 0)])


def parity_split(spark: SparkSession, base_dir: str, route: str = "even") -> DataFrame:
    """(tick_id, value) of the ``even`` selection; ``route='odd'`` gives the complement."""
    routed = parity_routes(_ticks(spark, base_dir, "tick_id", "value"))
    return select_route(routed, route).select("tick_id", "value")


def numeric_column_transforms(spark: SparkSession, base_dir: str) -> DataFrame:
    """(tick_id, total, rem5, quot3, larger) with JVM integer signs."""
    t = _ticks(spark, base_dir, "tick_id", "key", "value")
    return t.select("tick_id", num.add64("value", "key").alias("total"),
                    num.remainder(F.col("value").cast("bigint"), 5).alias("rem5"),
                    num.truncating_div("value", 3).alias("quot3"),
                    num.larger(F.col("value").cast("bigint"), F.col("key").cast("bigint")).alias("larger"))


def mod_partitioned_copy(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """(tick_id, key, value, partition): each tick placed in partition ``key mod 5`` (wrapped)."""
    placed = rule_partition(_ticks(spark, base_dir, "tick_id", "key", "value"), n, F.col("key"))
    return with_partition_id(placed, "partition").select("tick_id", "key", "value", "partition")


def arrival_windows(ticks: DataFrame, size: str = "5 seconds") -> DataFrame:
    """Per key and processing-time window: tick count and value sum (batch or stream)."""
    stamped = ticks.withColumn("_arrival", F.current_timestamp())
    out = stamped.groupBy("key", F.window("_arrival", size)).agg(
        F.count(F.lit(1)).alias("ticks"), F.sum(F.col("value").cast("bigint")).alias("total"))
    return out.select("key", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                      "ticks", "total")


def arrival_time_windows(spark: SparkSession, base_dir: str, size: str = "5 seconds",
                         out_dir: str | None = None) -> DataFrame:
    """Keyed 5 s window counts and sums by the wall clock when each micro-batch is processed.

    The ticks are read as a stream; every row is stamped with the processing
    time of its micro-batch, which lands its own counts and sums.  Those of a
    window that several micro-batches fall in are added up.
    """
    work = out_dir or work_dir(spark, "arrival-windows")
    ticks = stream_table(spark, base_dir, "counter_ticks", 1).select("key", "value")
    run_partials(ticks, lambda batch: arrival_windows(batch, size), f"{work}/out", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/out").groupBy("key", "window_start", "window_end").agg(
        F.sum("ticks").alias("ticks"), F.sum("total").alias("total"))


def connected_streams_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """(side, source_id, num, text): counter values (side 1) and ``_``-prefixed categories (side 2)."""
    ticks = _ticks(spark, base_dir, "tick_id", "value")
    sales = read_table(spark, base_dir, "category_sales", ["sale_id", "category"])
    return connect_map([
        (1, ticks, {"source_id": F.col("tick_id"), "num": F.col("value").cast("bigint")}),
        (2, sales, {"source_id": F.col("sale_id"), "text": F.concat(F.lit("_"), F.col("category"))}),
    ]).select("side", "source_id", "num", "text")


# DuckDB statements stating what the counter jobs return, used to check them.
GLOBAL_WINDOW_SUM_DUCKDB = """
SELECT make_timestamp((tick_ms // 2000) * 2000 * 1000) AS window_start,
       make_timestamp(((tick_ms // 2000) * 2000 + 2000) * 1000) AS window_end,
       sum(value)::BIGINT AS total
FROM counter_ticks GROUP BY ALL
"""

KEYED_WINDOW_SUM_DUCKDB = """
SELECT key, make_timestamp((tick_ms // 5000) * 5000 * 1000) AS window_start,
       make_timestamp(((tick_ms // 5000) * 5000 + 5000) * 1000) AS window_end,
       sum(value)::BIGINT AS total
FROM counter_ticks GROUP BY ALL
"""

KEYED_WINDOW_COUNT_SUM_DUCKDB = """
SELECT key, make_timestamp((tick_ms // 5000) * 5000 * 1000) AS window_start,
       make_timestamp(((tick_ms // 5000) * 5000 + 5000) * 1000) AS window_end,
       count(*)::BIGINT AS ticks, sum(value)::BIGINT AS total
FROM counter_ticks GROUP BY ALL
"""

REPLICATED_WINDOW_SUM_DUCKDB = """
SELECT make_timestamp((tick_ms // 2000) * 2000 * 1000) AS window_start,
       make_timestamp(((tick_ms // 2000) * 2000 + 2000) * 1000) AS window_end,
       (4 * sum(value))::BIGINT AS total
FROM counter_ticks GROUP BY ALL
"""

PAIRWISE_AVERAGE_DUCKDB = """
WITH numbered AS (
  SELECT key, value, row_number() OVER (PARTITION BY key ORDER BY tick_ms, tick_id) AS rn FROM counter_ticks
), pairs AS (
  SELECT key, (rn + 1) // 2 AS pair_no, count(*) AS n, sum(value) AS s FROM numbered GROUP BY ALL
)
SELECT key, pair_no::BIGINT AS pair_no, trunc(s / 2)::BIGINT AS average FROM pairs WHERE n = 2
"""

EVEN_VALUES_DUCKDB = "SELECT tick_id, value FROM counter_ticks WHERE value % 2 = 0"

NUMERIC_TRANSFORMS_DUCKDB = """
SELECT tick_id, (value + key)::BIGINT AS total, (value % 5)::BIGINT AS rem5,
       trunc(value / 3)::BIGINT AS quot3, greatest(value, key)::BIGINT AS larger
FROM counter_ticks
"""

CONNECTED_STREAMS_DUCKDB = """
SELECT 1 AS side, tick_id AS source_id, value AS num, NULL::VARCHAR AS text FROM counter_ticks
UNION ALL
SELECT 2, sale_id, NULL::BIGINT, '_' || category FROM category_sales
"""

MOD_PLACEMENT_DUCKDB = "SELECT tick_id, key, value, ((key % 5 + 5) % 5)::INT AS partition FROM counter_ticks"
