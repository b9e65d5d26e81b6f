"""Jobs over the trade feed and market quotes (tables ``trades`` and ``quotes``).

Bag union of the feeds, skew-removing and key-grouping redistributions, the
SQL join of trades with quote snapshots (batch and stream-stream), joins
within the same 3 s event-time window (inner, co-group, both anti joins and
a coverage summary), window counts under an ascending-time watermark, and an
idempotent keyed load of the at-least-once feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbend.functions.times import epoch_ms, floor_ms, format_event_time, parse_event_time
from riverbend.operators.asof import latest_before
from riverbend.operators.joins import spread_hot_keys
from riverbend.operators.ordered import ordered_prefix
from riverbend.operators.partitioning import hash_partition, range_partition, rebalance
from riverbend.session import work_dir
from riverbend.sinks.files import EXACT_TEXT, read_csv
from riverbend.sinks.tables import read_bucketed_table, upsert_bucketed
from riverbend.sources.tables import read_table, stream_table
from riverbend.streaming.closing import run_feeds, unmatched_in_window
from riverbend.streaming.runner import run_append

WINDOW_MS = 3000
TRADE_COLUMNS = ["trade_id", "tx_time", "tx_code", "tx_value", "received_at"]

# SQL joins of trades with quote snapshots on the instrument code, no time condition.
TRADE_QUOTE_JOIN_SQL = """
SELECT tx_time, tx_code, tx_value, md_time, md_code, md_value
FROM {trades} AS t JOIN {quotes} AS q ON tx_code = md_code AND t.salt = q.salt
"""
TRADE_COLUMNS_JOIN_SQL = """
SELECT tx_time, tx_code, tx_value FROM {quotes} JOIN {trades} ON tx_code = md_code
"""


def _trades(spark: SparkSession, base_dir: str, *cols: str) -> DataFrame:
    return read_table(spark, base_dir, "trades", list(cols) or TRADE_COLUMNS)


def _quotes(spark: SparkSession, base_dir: str, *cols: str) -> DataFrame:
    return read_table(spark, base_dir, "quotes", list(cols) or ["quote_id", "md_time", "md_code", "md_value",
                                                                 "received_at"])


def feed_union_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """(code, time_text, value): every trade and quote row, duplicates kept (columns by position)."""
    t = _trades(spark, base_dir, "tx_code", "tx_time", "tx_value")
    q = _quotes(spark, base_dir, "md_code", "md_time", "md_value")
    return t.union(q).toDF("code", "time_text", "value")


def rebalanced_copy(spark: SparkSession, base_dir: str, n: int = 8) -> DataFrame:
    """Every trade row spread round-robin over ``n`` near-equal partitions."""
    return rebalance(_trades(spark, base_dir), n)


def hash_partitioned_copy(spark: SparkSession, base_dir: str, n: int = 8) -> DataFrame:
    """Every trade row, all rows of one code in the same partition."""
    return hash_partition(_trades(spark, base_dir), n, "tx_code")


def range_partitioned_copy(spark: SparkSession, base_dir: str, n: int = 8) -> DataFrame:
    """Every trade row, each partition holding a contiguous, disjoint range of codes."""
    return range_partition(_trades(spark, base_dir), n, "tx_code")


def trade_quote_sql_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """SQL inner join of trades and quotes on exactly equal codes; six columns per pair.

    The pairs are far more than the rows they come from, so both sides are laid
    out over all shuffle partitions, however small they are.
    """
    trades, quotes = spread_hot_keys(_trades(spark, base_dir), _quotes(spark, base_dir), "tx_code", "md_code")
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    trades.repartition(n, "tx_code", "salt").createOrReplaceTempView("trades_feed")
    quotes.repartition(n, "md_code", "salt").createOrReplaceTempView("quote_snapshots")
    return spark.sql(TRADE_QUOTE_JOIN_SQL.format(trades="trades_feed", quotes="quote_snapshots"))


def stream_trade_quote_join_csv(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                                bound_seconds: int | None = None) -> DataFrame:
    """Stream-stream SQL join of trades and quotes on code, trade columns appended to CSV.

    With no ``bound_seconds`` the join keeps every row of both sides in state,
    as the unbounded join requires.  ``bound_seconds`` adds watermarks on
    arrival time and a condition that the quote arrives within that many
    seconds of the trade, so state can be dropped.  The bounded join is also
    keyed by arrival bucket, four times as wide as the bound: each quote is
    offered to the one or two buckets that its trades can be in, the trade
    looks only in its own bucket, so a hot code's state is probed one bucket at
    a time and every pair still meets exactly once.

    The CSV files are compressed.  A micro-batch's left rows are stored before
    its right rows look for them, so with the trades on the right all equal
    rows of a trade stand together, which takes hardly any space.  Returns the
    CSV folder read back.
    """
    work = out_dir or work_dir(spark, "trade-quote-stream-join")
    trades = stream_table(spark, base_dir, "trades").select("tx_time", "tx_code", "tx_value",
                                                            F.col("received_at").alias("t_arrival"))
    quotes = stream_table(spark, base_dir, "quotes").select("md_code", F.col("received_at").alias("q_arrival"))
    if bound_seconds:
        reach = bound_seconds * 1_000_000
        bound = f"INTERVAL {int(bound_seconds)} SECONDS"

        def bucket(arrival: str, shift: int = 0) -> Column:
            return F.call_function("div", F.unix_micros(arrival) + shift, F.lit(4 * reach).cast("bigint"))

        trades = trades.withWatermark("t_arrival", f"{int(bound_seconds)} seconds").withColumn("t_bucket", bucket("t_arrival"))
        quotes = (quotes.withWatermark("q_arrival", f"{int(bound_seconds)} seconds")
                  .withColumn("q_bucket", F.explode(F.sequence(bucket("q_arrival", -reach), bucket("q_arrival", reach)))))
        joined = quotes.join(trades, F.expr(
            f"tx_code = md_code AND t_bucket = q_bucket AND q_arrival >= t_arrival - {bound} "
            f"AND q_arrival <= t_arrival + {bound}")).select("tx_time", "tx_code", "tx_value")
    else:
        trades.createOrReplaceTempView("trades_stream")
        quotes.createOrReplaceTempView("quotes_stream")
        joined = spark.sql(TRADE_COLUMNS_JOIN_SQL.format(trades="trades_stream", quotes="quotes_stream"))
    run_append(joined, "csv", f"{work}/csv", f"{work}/checkpoint",
               options=EXACT_TEXT | {"compression": "gzip"})
    return read_csv(spark, f"{work}/csv", "tx_time string, tx_code string, tx_value double")


def trade_quote_bounded_stream_join(spark: SparkSession, base_dir: str, bound_seconds: int = 60) -> DataFrame:
    """The stream-stream code join limited to quotes arriving within ``bound_seconds`` of the trade.

    Watermarks on both arrival times let Spark drop join state older than the
    bound, so state stays proportional to the bound instead of the stream.
    """
    return stream_trade_quote_join_csv(spark, base_dir, bound_seconds=bound_seconds)


def timed_trades(trades: DataFrame) -> DataFrame:
    """Trades with a valid event time, plus ``ms`` and the 3 s ``ws`` (window start, ms)."""
    ms = epoch_ms(parse_event_time("tx_time"))
    return (trades.withColumn("ms", ms).where(F.col("ms").isNotNull())
            .withColumn("ws", floor_ms(F.col("ms"), WINDOW_MS))
            .withColumnRenamed("tx_code", "code"))


def timed_quotes(quotes: DataFrame) -> DataFrame:
    """Quotes with a valid event time, plus ``ms`` and the 3 s ``ws``."""
    ms = epoch_ms(parse_event_time("md_time"))
    return (quotes.withColumn("ms", ms).where(F.col("ms").isNotNull())
            .withColumn("ws", floor_ms(F.col("ms"), WINDOW_MS))
            .withColumnRenamed("md_code", "code"))


def window_join(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Every (trade, quote) pair with equal code in the same 3 s window."""
    t = timed_trades(trades).select("code", "ws", "tx_time", "tx_value")
    q = timed_quotes(quotes).select("code", "ws", "md_time", "md_value")
    return t.join(q, ["code", "ws"]).select("code", F.timestamp_millis("ws").alias("window_start"),
                                             "tx_time", "md_time", "tx_value", "md_value")


def trade_quote_window_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """(code, window_start, tx_time, md_time, tx_value, md_value) for same-window pairs."""
    return window_join(_trades(spark, base_dir, "tx_time", "tx_code", "tx_value"),
                       _quotes(spark, base_dir, "md_time", "md_code", "md_value"))


def trade_quote_window_join_stream(spark: SparkSession, base_dir: str, watermark: str | None = None,
                                   out_dir: str | None = None) -> DataFrame:
    """The same-window trade/quote join with both feeds read as streams.

    Without ``watermark`` all rows stay in state and no pair is lost.  With
    one, Spark drops a window's state once both feeds have passed it, and
    rows further than that behind the newest event are lost with it.  Pairs
    are appended to Parquet and returned.
    """
    work = out_dir or work_dir(spark, "window-join-stream")

    def side(name: str, time_col: str, code_col: str, value_col: str, prefix: str) -> DataFrame:
        raw = stream_table(spark, base_dir, name).select(time_col, code_col, value_col)
        et = parse_event_time(time_col)
        timed = raw.withColumn(f"{prefix}_et", et).where(F.col(f"{prefix}_et").isNotNull())
        return ((timed.withWatermark(f"{prefix}_et", watermark) if watermark else timed)
                .withColumn(f"{prefix}_ws", F.window(f"{prefix}_et", f"{WINDOW_MS} milliseconds").start))

    t = side("trades", "tx_time", "tx_code", "tx_value", "t")
    q = side("quotes", "md_time", "md_code", "md_value", "q")
    joined = t.join(q, F.expr("tx_code = md_code AND t_ws = q_ws")).select(
        F.col("tx_code").alias("code"), F.col("t_ws").alias("window_start"), "tx_time", "md_time", "tx_value",
        "md_value")
    run_append(joined, "parquet", f"{work}/out", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/out")


def _side_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per (code, window): trade and quote row counts, 0 for an empty side (a co-group)."""
    t = timed_trades(_trades(spark, base_dir, "tx_time", "tx_code")).groupBy("code", "ws").agg(
        F.count(F.lit(1)).alias("trade_rows"))
    q = timed_quotes(_quotes(spark, base_dir, "md_time", "md_code")).groupBy("code", "ws").agg(
        F.count(F.lit(1)).alias("quote_rows"))
    return t.join(q, ["code", "ws"], "full").select(
        "code", "ws", F.coalesce("trade_rows", F.lit(0)).alias("trade_rows"),
        F.coalesce("quote_rows", F.lit(0)).alias("quote_rows"))


def trade_quote_window_cogroup(spark: SparkSession, base_dir: str) -> DataFrame:
    """(code, window_start, window_end, trade_rows, quote_rows) per code and 3 s window."""
    c = _side_counts(spark, base_dir)
    return c.select("code", F.timestamp_millis("ws").alias("window_start"),
                    F.timestamp_millis(F.col("ws") + WINDOW_MS).alias("window_end"), "trade_rows", "quote_rows")


def unmatched_trades(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Rows of ``trades`` without a row of ``quotes`` of the same ``code`` and ``ws`` (anti join)."""
    return trades.join(quotes, ["code", "ws"], "left_anti").select(
        "trade_id", "code", F.timestamp_millis("ws").alias("window_start"), "tx_time", "tx_value")


def unmatched_quotes(quotes: DataFrame, trades: DataFrame) -> DataFrame:
    """Rows of ``quotes`` without a row of ``trades`` of the same ``code`` and ``ws`` (anti join)."""
    return quotes.join(trades, ["code", "ws"], "left_anti").select(
        "quote_id", "code", F.timestamp_millis("ws").alias("window_start"), "md_time", "md_value")


def unmatched_trades_per_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trades with no quote of the same code in the same 3 s window."""
    return unmatched_trades(timed_trades(_trades(spark, base_dir, "trade_id", "tx_time", "tx_code", "tx_value")),
                            timed_quotes(_quotes(spark, base_dir, "md_time", "md_code")).select("code", "ws"))


def unmatched_quotes_per_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quotes with no trade of the same code in the same 3 s window."""
    return unmatched_quotes(timed_quotes(_quotes(spark, base_dir, "quote_id", "md_time", "md_code", "md_value")),
                            timed_trades(_trades(spark, base_dir, "tx_time", "tx_code")).select("code", "ws"))


def _feed(spark: SparkSession, base_dir: str, name: str, columns: list[str], time_text: str, files_at_once: int | None) -> DataFrame:
    """A feed as a stream, with its ``event_time``; rows without a valid one are left out."""
    rows = stream_table(spark, base_dir, name, files_at_once).select(*columns, parse_event_time(time_text).alias("event_time"))
    return rows.where(F.col("event_time").isNotNull())


def _unmatched_stream(spark: SparkSession, base_dir: str, of_trades: bool, delay: str, out_dir: str | None, ended: bool,
                      files_at_once: int | None) -> DataFrame:
    trades = _feed(spark, base_dir, "trades", ["trade_id", F.col("tx_code").alias("code"), "tx_time", "tx_value"], "tx_time", files_at_once)
    quotes = _feed(spark, base_dir, "quotes", ["quote_id", F.col("md_code").alias("code"), "md_time", "md_value"], "md_time", files_at_once)
    feeds = [trades, quotes] if of_trades else [quotes, trades]
    row_id, *others = [c for c in feeds[0].columns if c not in ("code", "event_time")]

    def unmatched(left: DataFrame, right: DataFrame) -> DataFrame:
        rows = unmatched_in_window(left, right, "code", "event_time", f"{WINDOW_MS} milliseconds")
        return rows.select(row_id, "code", F.col("window.start").alias("window_start"), *others)

    return run_feeds(unmatched, [(feed, "event_time") for feed in feeds], delay, out_dir or work_dir(spark, "unmatched-rows"), ended)


def unmatched_trades_per_window_stream(spark: SparkSession, base_dir: str, delay: str = "1 day", out_dir: str | None = None,
                                       ended: bool = True, files_at_once: int | None = None) -> DataFrame:
    """The trades without a same-window quote, from two live feeds.

    A window's trades come out once both feeds have passed it by ``delay``, and
    are never withdrawn.  Rows that are later than that are dropped.  With
    ``ended`` the feeds get no more rows, so the last windows close too.
    """
    return _unmatched_stream(spark, base_dir, True, delay, out_dir, ended, files_at_once)


def unmatched_quotes_per_window_stream(spark: SparkSession, base_dir: str, delay: str = "1 day", out_dir: str | None = None,
                                       ended: bool = True, files_at_once: int | None = None) -> DataFrame:
    """The quotes without a same-window trade, in the way of ``unmatched_trades_per_window_stream``."""
    return _unmatched_stream(spark, base_dir, False, delay, out_dir, ended, files_at_once)


def prevailing_quotes(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Each trade once, with the quote of its code that was in force at its time (nulls where there was none yet)."""
    t = timed_trades(trades.dropDuplicates(["trade_id"])).select("trade_id", "code", "tx_time", "tx_value", "ms")
    q = timed_quotes(quotes).select("code", "ms", "quote_id", "md_time", "md_value")
    return latest_before(t, q, ["code"], "ms", "quote_id").drop("ms").select(
        "trade_id", "code", "tx_time", "tx_value", "quote_id", "md_time", "md_value")


def trade_prevailing_quote(spark: SparkSession, base_dir: str) -> DataFrame:
    """(trade_id, code, tx_time, tx_value, quote_id, md_time, md_value): each trade with the latest quote before it."""
    return prevailing_quotes(_trades(spark, base_dir, "trade_id", "tx_time", "tx_code", "tx_value"),
                             _quotes(spark, base_dir, "quote_id", "md_time", "md_code", "md_value"))


def minute_bars(trades: DataFrame, quotes: DataFrame, size_ms: int = 60_000) -> DataFrame:
    """Trades, traded value and quote prices of each code and minute that has a trade or a quote.

    Both feeds meet in one aggregate that is worked out in part before the
    shuffle, so a code with many rows is no burden for one task.
    """
    t = timed_trades(trades.dropDuplicates(["trade_id"])).select("code", "ms", "trade_id", "tx_value")
    q = timed_quotes(quotes).select("code", "ms", "quote_id", "md_value")
    order = F.when(F.col("md_value").isNotNull(), F.struct("ms", "quote_id"))
    bars = t.unionByName(q, allowMissingColumns=True).groupBy("code", floor_ms("ms", size_ms).alias("minute")).agg(
        F.count("trade_id").alias("trades"), F.sum("tx_value").alias("traded_value"), F.count("quote_id").alias("quotes"),
        F.min_by("md_value", order).alias("open"), F.max("md_value").alias("high"), F.min("md_value").alias("low"),
        F.max_by("md_value", order).alias("close"))
    return bars.select("code", F.timestamp_millis("minute").alias("minute_start"), *bars.columns[2:])


def rows_without_time(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """(source_table, id, time_text, code, value) of the rows of either feed without a valid event time."""
    def untimed(rows: DataFrame, name: str) -> DataFrame:
        return rows.toDF("id", "time_text", "code", "value").where(parse_event_time("time_text").isNull()).select(
            F.lit(name).alias("source_table"), "*")

    return untimed(trades, "trades").union(untimed(quotes, "quotes"))


def market_minute_bars(spark: SparkSession, base_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """(code, minute_start, trades, traded_value, quotes, open, high, low, close) per code and minute.

    Redelivered trades count once.  Rows without a valid time are written to
    the quarantine table and count nowhere.
    """
    trades = _trades(spark, base_dir, "trade_id", "tx_time", "tx_code", "tx_value")
    quotes = _quotes(spark, base_dir, "quote_id", "md_time", "md_code", "md_value")
    folder = quarantine_dir or f"{work_dir(spark, 'market-bars')}/quarantine"
    rows_without_time(trades, quotes).write.mode("overwrite").parquet(folder)
    return minute_bars(trades, quotes)


def trade_match_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per code: trade rows, those matched by a same-window quote, quote rows, quotes with no trade."""
    c = _side_counts(spark, base_dir)
    return c.groupBy("code").agg(
        F.sum("trade_rows").cast("bigint").alias("trade_rows"),
        F.sum(F.when(F.col("quote_rows") > 0, F.col("trade_rows")).otherwise(0)).cast("bigint")
        .alias("matched_trade_rows"),
        F.sum("quote_rows").cast("bigint").alias("quote_rows"),
        F.sum(F.when(F.col("trade_rows") == 0, F.col("quote_rows")).otherwise(0)).cast("bigint")
        .alias("unmatched_quotes"),
    )


def ascending_window_counts(trades: DataFrame) -> DataFrame:
    """Per code and 3 s window: count and value total of trades not late for their window.

    A trade is late when a trade that arrived strictly earlier, by
    ``(received_at, trade_id)``, carries an event time at or after the end of
    its window.  Redelivered copies share their arrival key, so the highest
    event time seen before each arrival key is computed once per key (a
    distributed prefix maximum) and joined back.
    """
    t = timed_trades(trades)
    arrivals = t.groupBy("received_at", "trade_id").agg(F.max("ms").alias("_key_ms"))
    seen = ordered_prefix(arrivals, [], ["received_at", "trade_id"], {"_seen_ms": ("max", F.col("_key_ms"))},
                          inclusive=False)
    on_time = (t.join(seen.select("received_at", "trade_id", "_seen_ms"), ["received_at", "trade_id"])
               .where(F.col("_seen_ms").isNull() | (F.col("_seen_ms") < F.col("ws") + WINDOW_MS)))
    out = on_time.groupBy("code", "ws").agg(F.count(F.lit(1)).alias("trades"), F.sum("tx_value").alias("total_value"))
    return out.select("code", F.timestamp_millis("ws").alias("window_start"),
                      F.timestamp_millis(F.col("ws") + WINDOW_MS).alias("window_end"), "trades", "total_value")


def trade_window_counts_ascending(spark: SparkSession, base_dir: str) -> DataFrame:
    """(code, window_start, window_end, trades, total_value) under an ascending-time watermark."""
    return ascending_window_counts(_trades(spark, base_dir))


def time_column_transforms(spark: SparkSession, base_dir: str) -> DataFrame:
    """(quote_id, event_time, event_ms, text_again, arrival_lag_ms) parsed from quote time text.

    Text not exactly in the feed format parses to NULL, and so do the
    columns derived from it.
    """
    q = _quotes(spark, base_dir, "quote_id", "md_time", "received_at")
    et = parse_event_time("md_time")
    lag = F.call_function("div", F.unix_micros("received_at") - F.unix_micros(et), F.lit(1000).cast("bigint"))
    return q.select("quote_id", et.alias("event_time"), epoch_ms(et).alias("event_ms"),
                    format_event_time(et).alias("text_again"), lag.alias("arrival_lag_ms"))


def typed_trades(trades: DataFrame) -> DataFrame:
    """Trades with ``event_time`` parsed from ``tx_time`` (NULL when not exactly the feed format)."""
    return trades.select("trade_id", parse_event_time("tx_time").alias("event_time"), "tx_time", "tx_code",
                         "tx_value", "received_at")


def trades_dedup_load(spark: SparkSession, base_dir: str, table_dir: str | None = None, reruns: int = 2,
                      id_range: int | None = None) -> DataFrame:
    """Load the at-least-once feed into a table keyed by trade_id, ``reruns`` times.

    Each load is a keyed merge (upsert) over ranges of ``id_range`` trade
    ids: only the ranges the feed touches are rewritten, so reloading the
    same or an overlapping feed leaves the table's content unchanged and a
    feed of new ids rewrites only its own ranges.  All loads into one table
    must use the same range, by default about a million ids; for a new table
    of its own it is a 4096th of the feed's ids where that is more.  Returns
    the final table.
    """
    table = table_dir or work_dir(spark, "trades-table")
    if id_range is None and table_dir:
        id_range = 1 << 20
    elif id_range is None:
        first, last = _trades(spark, base_dir).agg(F.min("trade_id"), F.max("trade_id")).first()
        id_range = max(1 << 20, ((last or 0) - (first or 0)) // 4096 + 1)
    for _ in range(max(1, reruns)):
        upsert_bucketed(spark, typed_trades(_trades(spark, base_dir)), table, "trade_id", id_range)
    return read_bucketed_table(spark, table, ["trade_id", "event_time", "tx_time", "tx_code", "tx_value",
                                              "received_at"])


# DuckDB statements stating what the trade jobs return, used to check them.
_VALID_TX = r"regexp_full_match(tx_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}')"
_VALID_MD = r"regexp_full_match(md_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}')"
_TX_MS = "epoch_ms(try_strptime(tx_time, '%Y-%m-%d %H:%M:%S.%g'))"
_MD_MS = "epoch_ms(try_strptime(md_time, '%Y-%m-%d %H:%M:%S.%g'))"

TIMED_TRADES_DUCKDB = f"""
WITH tt AS (SELECT *, tx_code AS code, {_TX_MS} AS ms, ({_TX_MS} // 3000) * 3000 AS ws
            FROM trades WHERE {_VALID_TX} AND {_TX_MS} IS NOT NULL),
tq AS (SELECT *, md_code AS code, {_MD_MS} AS ms, ({_MD_MS} // 3000) * 3000 AS ws
       FROM quotes WHERE {_VALID_MD} AND {_MD_MS} IS NOT NULL)
"""

FEED_UNION_DUCKDB = """
SELECT tx_code AS code, tx_time AS time_text, tx_value AS value FROM trades
UNION ALL SELECT md_code, md_time, md_value FROM quotes
"""

TRADE_QUOTE_JOIN_DUCKDB = """
SELECT tx_time, tx_code, tx_value, md_time, md_code, md_value FROM trades JOIN quotes ON tx_code = md_code
"""

TRADE_COLUMNS_JOIN_DUCKDB = "SELECT tx_time, tx_code, tx_value FROM trades JOIN quotes ON tx_code = md_code"

WINDOW_JOIN_DUCKDB = TIMED_TRADES_DUCKDB + """
SELECT tt.code, make_timestamp(tt.ws * 1000) AS window_start, tx_time, md_time, tx_value, md_value
FROM tt JOIN tq ON tt.code = tq.code AND tt.ws = tq.ws
"""

WINDOW_COGROUP_DUCKDB = TIMED_TRADES_DUCKDB + """
SELECT coalesce(a.code, b.code) AS code, make_timestamp(coalesce(a.ws, b.ws) * 1000) AS window_start,
       make_timestamp((coalesce(a.ws, b.ws) + 3000) * 1000) AS window_end,
       coalesce(a.n, 0)::BIGINT AS trade_rows, coalesce(b.n, 0)::BIGINT AS quote_rows
FROM (SELECT code, ws, count(*) AS n FROM tt GROUP BY ALL) a
FULL JOIN (SELECT code, ws, count(*) AS n FROM tq GROUP BY ALL) b ON a.code = b.code AND a.ws = b.ws
"""

UNMATCHED_TRADES_DUCKDB = TIMED_TRADES_DUCKDB + """
SELECT trade_id, code, make_timestamp(ws * 1000) AS window_start, tx_time, tx_value FROM tt
WHERE NOT EXISTS (SELECT 1 FROM tq WHERE tq.code = tt.code AND tq.ws = tt.ws)
"""

UNMATCHED_QUOTES_DUCKDB = TIMED_TRADES_DUCKDB + """
SELECT quote_id, code, make_timestamp(ws * 1000) AS window_start, md_time, md_value FROM tq
WHERE NOT EXISTS (SELECT 1 FROM tt WHERE tq.code = tt.code AND tq.ws = tt.ws)
"""

PREVAILING_QUOTE_DUCKDB = TIMED_TRADES_DUCKDB + """,
once AS (SELECT DISTINCT ON (trade_id) * FROM tt)
SELECT trade_id, once.code, tx_time, tx_value, quote_id, md_time, md_value
FROM once ASOF LEFT JOIN (SELECT DISTINCT ON (code, ms) * FROM tq ORDER BY code, ms, quote_id DESC) q
ON once.code = q.code AND once.ms >= q.ms
"""

MINUTE_BARS_DUCKDB = TIMED_TRADES_DUCKDB + """,
t AS (SELECT code, ms // 60000 AS m, count(*) AS trades, sum(tx_value) AS traded_value
      FROM (SELECT DISTINCT ON (trade_id) * FROM tt) GROUP BY ALL),
q AS (SELECT code, ms // 60000 AS m, count(*) AS quotes,
             first(md_value ORDER BY ms, quote_id) FILTER (md_value IS NOT NULL) AS open, max(md_value) AS high,
             min(md_value) AS low, last(md_value ORDER BY ms, quote_id) FILTER (md_value IS NOT NULL) AS close
      FROM tq GROUP BY ALL)
SELECT code, make_timestamp(m * 60000000) AS minute_start, coalesce(trades, 0)::BIGINT AS trades, traded_value,
       coalesce(quotes, 0)::BIGINT AS quotes, open, high, low, close
FROM t FULL JOIN q USING (code, m)
"""

MATCH_SUMMARY_DUCKDB = TIMED_TRADES_DUCKDB + """
SELECT code, sum(t)::BIGINT AS trade_rows, sum(CASE WHEN q > 0 THEN t ELSE 0 END)::BIGINT AS matched_trade_rows,
       sum(q)::BIGINT AS quote_rows, sum(CASE WHEN t = 0 THEN q ELSE 0 END)::BIGINT AS unmatched_quotes
FROM (SELECT coalesce(a.code, b.code) AS code, coalesce(a.n, 0) AS t, coalesce(b.n, 0) AS q
      FROM (SELECT code, ws, count(*) AS n FROM tt GROUP BY ALL) a
      FULL JOIN (SELECT code, ws, count(*) AS n FROM tq GROUP BY ALL) b ON a.code = b.code AND a.ws = b.ws)
GROUP BY code
"""

ASCENDING_WINDOW_COUNTS_DUCKDB = TIMED_TRADES_DUCKDB + """
SELECT code, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 3000) * 1000) AS window_end,
       count(*)::BIGINT AS trades, sum(tx_value) AS total_value
FROM tt JOIN (
  SELECT received_at, trade_id,
         max(key_ms) OVER (ORDER BY received_at, trade_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM (SELECT received_at, trade_id, max(ms) AS key_ms FROM tt GROUP BY ALL)) s USING (received_at, trade_id)
WHERE seen IS NULL OR seen < ws + 3000
GROUP BY ALL
"""

TRADES_DEDUP_DUCKDB = r"""
SELECT DISTINCT trade_id,
       CASE WHEN regexp_full_match(tx_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}')
            THEN try_strptime(tx_time, '%Y-%m-%d %H:%M:%S.%g') END AS event_time,
       tx_time, tx_code, tx_value, received_at
FROM trades
"""

TIME_TRANSFORMS_DUCKDB = r"""
WITH q AS (
  SELECT quote_id, received_at,
         CASE WHEN regexp_full_match(md_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}')
              THEN try_strptime(md_time, '%Y-%m-%d %H:%M:%S.%g') END AS et FROM quotes)
SELECT quote_id, et::TIMESTAMPTZ AS event_time, epoch_ms(et) AS event_ms, strftime(et, '%Y-%m-%d %H:%M:%S.%g') AS text_again,
       (epoch_us(received_at) - epoch_us(et)) // 1000 AS arrival_lag_ms
FROM q
"""

ALL_TRADE_ROWS_DUCKDB = "SELECT trade_id, tx_time, tx_code, tx_value, received_at FROM trades"

BOUNDED_CODE_JOIN_DUCKDB = """
SELECT tx_time, tx_code, tx_value FROM trades JOIN quotes ON tx_code = md_code
AND quotes.received_at BETWEEN trades.received_at - INTERVAL 60 SECOND AND trades.received_at + INTERVAL 60 SECOND
"""
