"""Jobs over ``key,epoch_millis`` sensor lines from three feeds (table ``reading_lines``).

Event time comes from the line; the watermark trails the highest event time
seen so far by 10 s; windows are 3 s.  The jobs summarise windows, route late
lines to a side output, emit every firing under 2 s of allowed lateness,
follow the slowest of several feeds, trace each line's status and report
data quality per feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbend.functions.times import epoch_ms, parse_event_time
from riverbend.operators import lateness as L
from riverbend.operators.asof import sessions
from riverbend.operators.ordered import ordered_prefix
from riverbend.session import work_dir
from riverbend.sources.delimited import parse_sensor_lines
from riverbend.sources.tables import read_table, stream_in_order
from riverbend.streaming.late_data import classify_stream, run_window_firings

WINDOW_MS = 3000
DELAY_MS = 10_000
LATENESS_MS = 2000
ARRIVAL = ["received_at", "line_id"]


def sensor_rows(lines: DataFrame) -> DataFrame:
    """Valid lines as (line_id, feed, received_at, key, ms); invalid lines are left out."""
    parsed = parse_sensor_lines(lines)
    return parsed.where(F.col("valid")).select("line_id", "feed", "received_at", "key", "ms")


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "reading_lines", ["line_id", "feed", "received_at", "line"])


def classified_lines(spark: SparkSession, base_dir: str, lateness_ms: int) -> DataFrame:
    """Every valid line with its window, the watermark it meets and its status."""
    return L.classify(sensor_rows(_lines(spark, base_dir)), "ms", ARRIVAL, WINDOW_MS, DELAY_MS, lateness_ms)


def land_classification(spark: SparkSession, classified: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Write one classification once and read it back, so every output derives from it."""
    path = f"{out_dir or work_dir(spark, 'sensor-classification')}/classified"
    classified.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def late_rows(classified: DataFrame) -> DataFrame:
    """Side output: (line_id, key, event_time, window_start, watermark) of late lines."""
    return classified.where(F.col("status") == L.LATE).select(
        "line_id", "key", F.timestamp_millis("ms").alias("event_time"),
        F.timestamp_millis("ws").alias("window_start"), "watermark")


def route_window_outputs(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """(on-time window summary, late lines) from one landed classification (lateness 0)."""
    landed = land_classification(spark, classified_lines(spark, base_dir, 0), out_dir)
    return L.window_summary(landed, "key", "ms", WINDOW_MS), late_rows(landed)


def sensor_window_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """(key, window_start, window_end, rows, first_time, last_time) of on-time lines per 3 s window."""
    return L.window_summary(classified_lines(spark, base_dir, 0), "key", "ms", WINDOW_MS)


def sensor_activity_sessions(spark: SparkSession, base_dir: str, gap_ms: int = 60_000) -> DataFrame:
    """(key, session_start, session_end, readings, silence_ms): periods of activity per sensor, and the silence after each.

    A reading ``gap_ms`` or more after the one before it begins a new period.
    All feeds count together, late lines too.
    """
    found = sessions(sensor_rows(_lines(spark, base_dir)), "key", "ms", gap_ms, tie="line_id")
    return found.select("key", F.timestamp_millis("first").alias("session_start"), F.timestamp_millis("last").alias("session_end"),
                        F.col("rows").alias("readings"), F.col("silence").alias("silence_ms"))


def sensor_late_lines(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Late lines routed to a side output, next to the on-time summary from the same classification."""
    _, late = route_window_outputs(spark, base_dir, out_dir)
    return late


def sensor_late_lines_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                             max_files_per_trigger: int | None = 1) -> DataFrame:
    """Late lines of the sensor feed classified as a stream, batch by batch.

    The table is read as arriving files; each micro-batch is classified
    against the watermark carried over from earlier batches, and the on-time
    window summary (``<out_dir>/summary``) and the late side output come from
    the same landed classification.
    """
    work = out_dir or work_dir(spark, "sensor-stream")
    stream = stream_in_order(spark, base_dir, "reading_lines", ARRIVAL, max_files_per_trigger)
    landed = classify_stream(spark, stream, sensor_rows, "ms", ARRIVAL, WINDOW_MS, DELAY_MS, 0, work,
                             f"{work}/checkpoint")
    L.window_summary(landed, "key", "ms", WINDOW_MS).write.mode("overwrite").parquet(f"{work}/summary")
    return late_rows(landed)


def sensor_window_firings_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                                 max_files_per_trigger: int | None = 1, ended: bool = True) -> DataFrame:
    """Window firings under 2 s allowed lateness on a stream, each landed by the micro-batch that caused it."""
    work = out_dir or work_dir(spark, "firings-stream")
    stream = stream_in_order(spark, base_dir, "reading_lines", ARRIVAL, max_files_per_trigger)
    return run_window_firings(spark, stream, sensor_rows, "key", "ms", ARRIVAL, WINDOW_MS, DELAY_MS, LATENESS_MS, work,
                              f"{work}/checkpoint", ended)


def multi_feed_window_summary_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                                     max_files_per_trigger: int | None = 1) -> DataFrame:
    """The slowest-feed window summary on a stream; each feed's watermark is carried across batches.

    The feeds are those of the table; the late lines are written beside the
    landed classification (``<out_dir>/late``).
    """
    work = out_dir or work_dir(spark, "multi-feed-stream")
    n_feeds = L.count_feeds(_lines(spark, base_dir), "feed")
    stream = stream_in_order(spark, base_dir, "reading_lines", ARRIVAL, max_files_per_trigger)
    landed = classify_stream(spark, stream, sensor_rows, "ms", ARRIVAL, WINDOW_MS, DELAY_MS, 0, work,
                             f"{work}/checkpoint", feed="feed", n_feeds=n_feeds)
    multi_feed_late_lines(landed).write.mode("overwrite").parquet(f"{work}/late")
    return L.window_summary(landed, "key", "ms", WINDOW_MS)


def sensor_window_firings(spark: SparkSession, base_dir: str) -> DataFrame:
    """(key, window_start, firing, rows, first_time, last_time) under 2 s allowed lateness."""
    classified = classified_lines(spark, base_dir, LATENESS_MS)
    return L.window_firings(classified, "key", "ms", ARRIVAL)


def multi_feed_classification(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid lines classified against the minimum of per-feed watermarks (lateness 0)."""
    lines = _lines(spark, base_dir)
    return L.classify(sensor_rows(lines), "ms", ARRIVAL, WINDOW_MS, DELAY_MS, 0, feed="feed",
                      n_feeds=L.count_feeds(lines, "feed"))


def multi_feed_late_lines(classified: DataFrame) -> DataFrame:
    """Side output of the multi-feed job: (line_id, feed, key, event_time) of late lines."""
    return classified.where(F.col("status") == L.LATE).select(
        "line_id", "feed", "key", F.timestamp_millis("ms").alias("event_time"))


def multi_feed_window_summary(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """On-time window summary when the watermark follows the slowest feed.

    The classification is landed once; the late lines are written beside it
    as the side output (``<out_dir>/late``).
    """
    work = out_dir or work_dir(spark, "multi-feed")
    landed = land_classification(spark, multi_feed_classification(spark, base_dir), work)
    multi_feed_late_lines(landed).write.mode("overwrite").parquet(f"{work}/late")
    return L.window_summary(landed, "key", "ms", WINDOW_MS)


def multi_feed_late_lines_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """(line_id, feed, key, event_time): the lines the multi-feed job routes to its late output."""
    return multi_feed_late_lines(multi_feed_classification(spark, base_dir))


def sensor_watermark_trace(spark: SparkSession, base_dir: str) -> DataFrame:
    """(line_id, key, event_time, window_start, watermark, status) per valid line, 2 s lateness."""
    c = classified_lines(spark, base_dir, LATENESS_MS)
    return c.select("line_id", "key", F.timestamp_millis("ms").alias("event_time"),
                    F.timestamp_millis("ws").alias("window_start"), "watermark", "status")


def late_line_report_per_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """(feed, lines, invalid, on_time, allowed, late) per feed, single watermark, 2 s lateness."""
    lines = _lines(spark, base_dir)
    parsed = parse_sensor_lines(lines)
    totals = parsed.groupBy("feed").agg(F.count(F.lit(1)).alias("lines"),
                                        F.sum(F.when(~F.col("valid"), 1).otherwise(0)).cast("bigint").alias("invalid"))
    valid = parsed.where(F.col("valid")).select("line_id", "feed", "received_at", "key", "ms")
    c = L.classify(valid, "ms", ARRIVAL, WINDOW_MS, DELAY_MS, LATENESS_MS)
    by_status = c.groupBy("feed").agg(
        *[F.sum(F.when(F.col("status") == s, 1).otherwise(0)).cast("bigint").alias(s)
          for s in (L.ON_TIME, L.ALLOWED, L.LATE)])
    out = totals.join(by_status, ["feed"], "left")
    return out.select("feed", "lines", "invalid", *[F.coalesce(F.col(s), F.lit(0)).alias(s)
                                                    for s in (L.ON_TIME, L.ALLOWED, L.LATE)])


def event_lags(rows: DataFrame, feed: list[str], ms: str, order: list[str]) -> DataFrame:
    """Add ``lag``: how far ``ms`` is behind the highest one that the feed had before, 0 if it isn't."""
    seen = ordered_prefix(rows, feed, order, {"_seen": ("max", F.col(ms))}, inclusive=False)
    return seen.withColumn("lag", F.greatest(F.coalesce(F.col("_seen") - F.col(ms), F.lit(0)), F.lit(0))).drop("_seen")


def watermark_delay_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """(source_table, feed, valid_rows, out_of_order, behind_10s, delay_99_ms, delay_999_ms, delay_all_ms) for each feed.

    The delays are those with which a watermark keeps 99 %, 99.9 % or all of
    the feed's rows.  Lags are counted per millisecond, so what has to be
    sorted for a feed is as long as its longest lag, however many rows it has.
    """
    def timed(table: str, number: str, time: str) -> DataFrame:
        rows = read_table(spark, base_dir, table, [number, time, "received_at"])
        return rows.select(F.lit(table).alias("feed"), "received_at", F.col(number).alias("number"), epoch_ms(parse_event_time(time)).alias("ms"),
                           F.lit(table).alias("source_table"))

    lines = sensor_rows(_lines(spark, base_dir)).select("feed", "received_at", F.col("line_id").alias("number"), "ms",
                                                        F.lit("reading_lines").alias("source_table"))
    rows = timed("trades", "trade_id", "tx_time").union(timed("quotes", "quote_id", "md_time")).union(lines).where("ms is not null")
    feed = ["source_table", "feed"]
    counted = event_lags(rows, feed, "ms", ["received_at", "number", "ms"]).groupBy(*feed, "lag").agg(F.count("*").alias("n"))
    up_to = counted.select("*", F.sum("n").over(Window.partitionBy(*feed).orderBy("lag")).alias("up_to"),
                           F.sum("n").over(Window.partitionBy(*feed)).alias("all"))

    def rows_behind(ms: int) -> Column:
        return F.sum(F.when(F.col("lag") > ms, F.col("n")).otherwise(0))

    def delay(per_mille: int) -> Column:
        return F.min(F.when(F.col("up_to") * 1000 >= F.col("all") * per_mille, F.col("lag")))

    return up_to.groupBy(*feed).agg(
        F.sum("n").alias("valid_rows"), rows_behind(0).alias("out_of_order"), rows_behind(DELAY_MS).alias("behind_10s"),
        delay(990).alias("delay_99_ms"), delay(999).alias("delay_999_ms"), delay(1000).alias("delay_all_ms"))


# DuckDB statements stating what the sensor jobs return, used to check them.
_CLASSIFIED = r"""
WITH parsed AS (
  SELECT line_id, feed, received_at, line, string_split(line, ',') AS parts FROM reading_lines
), valid AS (
  SELECT line_id, feed, received_at, parts[1] AS key, TRY_CAST(parts[2] AS BIGINT) AS ms FROM parsed
  WHERE len(parts) >= 2 AND regexp_full_match(parts[2], '-?[0-9]+') AND TRY_CAST(parts[2] AS BIGINT) IS NOT NULL
), wm AS (
  SELECT *, greatest(coalesce(max(ms) OVER (ORDER BY received_at, line_id
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0), 0) - 10000 AS watermark,
         (ms // 3000) * 3000 - CASE WHEN ms % 3000 < 0 THEN 3000 ELSE 0 END AS ws
  FROM valid
), classified AS (
  SELECT *, CASE WHEN watermark < ws + 3000 - 1 THEN 'on_time'
                 WHEN watermark >= ws + 3000 - 1 + {lateness} THEN 'late' ELSE 'allowed' END AS status
  FROM wm
)
"""

WINDOW_SUMMARY_DUCKDB = _CLASSIFIED.format(lateness=0) + """
SELECT key, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 3000) * 1000) AS window_end,
       count(*)::BIGINT AS rows, make_timestamp(min(ms) * 1000) AS first_time, make_timestamp(max(ms) * 1000) AS last_time
FROM classified WHERE status = 'on_time' GROUP BY key, ws
"""

ACTIVITY_SESSIONS_DUCKDB = _CLASSIFIED.format(lateness=0) + """,
marked AS (SELECT *, CASE WHEN ms - lag(ms) OVER (PARTITION BY key ORDER BY ms) < 60000 THEN 0 ELSE 1 END AS starts FROM valid),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY key ORDER BY ms ROWS UNBOUNDED PRECEDING) AS n FROM marked),
found AS (SELECT key, n, min(ms) AS first, max(ms) AS last, count(*) AS readings FROM numbered GROUP BY ALL)
SELECT key, make_timestamp(first * 1000) AS session_start, make_timestamp(last * 1000) AS session_end, readings::BIGINT AS readings,
       lead(first) OVER (PARTITION BY key ORDER BY first) - last AS silence_ms FROM found
"""

LATE_LINES_DUCKDB = _CLASSIFIED.format(lateness=0) + """
SELECT line_id, key, make_timestamp(ms * 1000) AS event_time, make_timestamp(ws * 1000) AS window_start, watermark
FROM classified WHERE status = 'late'
"""

WATERMARK_TRACE_DUCKDB = _CLASSIFIED.format(lateness=2000) + """
SELECT line_id, key, make_timestamp(ms * 1000) AS event_time, make_timestamp(ws * 1000) AS window_start,
       watermark, status FROM classified
"""

WINDOW_FIRINGS_DUCKDB = _CLASSIFIED.format(lateness=2000) + """
, kept AS (
  SELECT *, sum(CASE WHEN status = 'on_time' THEN 1 ELSE 0 END) OVER (PARTITION BY key, ws) AS n0,
         row_number() OVER (PARTITION BY key, ws, status ORDER BY received_at, line_id) AS k
  FROM classified WHERE status <> 'late'
), points AS (
  SELECT key, ws, 1 AS firing, n0 AS upto_allowed, 0 AS k FROM kept WHERE status = 'on_time' GROUP BY key, ws, n0
  UNION ALL
  SELECT key, ws, k + CASE WHEN n0 > 0 THEN 1 ELSE 0 END, n0, k FROM kept WHERE status = 'allowed'
)
SELECT p.key, make_timestamp(p.ws * 1000) AS window_start, p.firing::INT AS firing, count(*)::BIGINT AS rows,
       make_timestamp(min(c.ms) * 1000) AS first_time, make_timestamp(max(c.ms) * 1000) AS last_time
FROM points p JOIN kept c ON c.key = p.key AND c.ws = p.ws
     AND (c.status = 'on_time' OR (c.status = 'allowed' AND c.k <= p.k))
GROUP BY p.key, p.ws, p.firing
"""

FEED_REPORT_DUCKDB = _CLASSIFIED.format(lateness=2000) + """
SELECT r.feed, count(*)::BIGINT AS lines, (count(*) - coalesce(max(s.n), 0))::BIGINT AS invalid,
       coalesce(max(s.on_time), 0)::BIGINT AS on_time, coalesce(max(s.allowed), 0)::BIGINT AS allowed,
       coalesce(max(s.late), 0)::BIGINT AS late
FROM reading_lines r LEFT JOIN (
  SELECT feed, count(*) AS n, count(*) FILTER (WHERE status = 'on_time') AS on_time,
         count(*) FILTER (WHERE status = 'allowed') AS allowed, count(*) FILTER (WHERE status = 'late') AS late
  FROM classified GROUP BY feed) s USING (feed)
GROUP BY r.feed
"""

_MULTI_FEED_CLASSIFIED = r"""
WITH parsed AS (
  SELECT line_id, feed, received_at, line, string_split(line, ',') AS parts FROM reading_lines
), valid AS (
  SELECT line_id, feed, received_at, parts[1] AS key, TRY_CAST(parts[2] AS BIGINT) AS ms FROM parsed
  WHERE len(parts) >= 2 AND regexp_full_match(parts[2], '-?[0-9]+') AND TRY_CAST(parts[2] AS BIGINT) IS NOT NULL
), feeds AS (SELECT DISTINCT feed AS f FROM reading_lines),
per_feed AS (
  SELECT v.line_id, f.f,
         greatest(coalesce(max(CASE WHEN v.feed = f.f THEN v.ms END) OVER (PARTITION BY f.f ORDER BY v.received_at, v.line_id
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0), 0) - 10000 AS wm
  FROM valid v CROSS JOIN feeds f
), wm AS (SELECT line_id, min(wm) AS watermark FROM per_feed GROUP BY line_id),
classified AS (
  SELECT v.*, w.watermark, (ms // 3000) * 3000 - CASE WHEN ms % 3000 < 0 THEN 3000 ELSE 0 END AS ws FROM valid v JOIN wm w USING (line_id)
)
"""

MULTI_FEED_SUMMARY_DUCKDB = _MULTI_FEED_CLASSIFIED + """
SELECT key, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 3000) * 1000) AS window_end,
       count(*)::BIGINT AS rows, make_timestamp(min(ms) * 1000) AS first_time, make_timestamp(max(ms) * 1000) AS last_time
FROM classified WHERE watermark < ws + 3000 - 1 GROUP BY key, ws
"""

MULTI_FEED_LATE_DUCKDB = _MULTI_FEED_CLASSIFIED + """
SELECT line_id, feed, key, make_timestamp(ms * 1000) AS event_time FROM classified WHERE watermark >= ws + 3000 - 1
"""

DELAY_REPORT_DUCKDB = _CLASSIFIED.format(lateness=0) + r""",
texts AS (SELECT 'trades' AS feed, received_at, trade_id AS number, tx_time AS t FROM trades
          UNION ALL SELECT 'quotes', received_at, quote_id, md_time FROM quotes),
rows AS (SELECT feed AS source_table, feed, received_at, number, epoch_ms(TRY_CAST(t AS TIMESTAMP)) AS ms FROM texts
         WHERE regexp_full_match(t, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{3}')
         UNION ALL SELECT 'reading_lines', feed, received_at, line_id, ms FROM valid),
lags AS (SELECT *, greatest(coalesce(max(ms) OVER (PARTITION BY source_table, feed ORDER BY received_at NULLS FIRST, number NULLS FIRST, ms
                                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - ms, 0), 0) AS lag FROM rows WHERE ms IS NOT NULL),
placed AS (SELECT *, 1000 * count(*) OVER (PARTITION BY source_table, feed ORDER BY lag) AS up_to,
                  count(*) OVER (PARTITION BY source_table, feed) AS n FROM lags)
SELECT source_table, feed, count(*) AS valid_rows, count(*) FILTER (WHERE lag > 0) AS out_of_order, count(*) FILTER (WHERE lag > 10000) AS behind_10s,
       min(lag) FILTER (WHERE up_to >= 990 * n) AS delay_99_ms, min(lag) FILTER (WHERE up_to >= 999 * n) AS delay_999_ms, max(lag) AS delay_all_ms
FROM placed GROUP BY source_table, feed
"""
