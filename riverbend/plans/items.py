"""Jobs over the item-sales message log (table ``item_messages``).

One message is one sale of the item named by its value.  The jobs rank the
best sellers of every sliding hour, count hourly sales after removing
redeliveries, and land the log resumably into a keyed table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbend.functions.times import bucket_start
from riverbend.operators.ordered import ordered_prefix
from riverbend.operators.sliding_topn import approx_sliding_top_n, sliding_top_n
from riverbend.session import work_dir
from riverbend.sources.message_log import decode_records, utf8
from riverbend.sources.tables import read_table, stream_table
from riverbend.streaming.ingest import from_group_offsets, ingest_records
from riverbend.streaming.top_items import run_sliding_top_n

WINDOW_MS = 3_600_000
SLIDE_MS = 5_000
TOP_N = 3
RECORD_ID = ["topic", "partition", "offset"]


def _messages(spark: SparkSession, base_dir: str, *cols: str) -> DataFrame:
    return read_table(spark, base_dir, "item_messages", list(cols) or None)


def sales_events(messages: DataFrame) -> DataFrame:
    """(item, msg_time) per delivered record with a value; the item text is kept exactly."""
    return messages.where(F.col("msg_value").isNotNull()).select(utf8("msg_value").alias("item"), "msg_time")


def sliding_top_items(spark: SparkSession, base_dir: str, n: int = TOP_N) -> DataFrame:
    """(window_start, window_end, rank, item, sales): every 5 s, the best ``n`` items of the last hour.

    The whole log is read from its first record; every delivery counts.
    """
    events = sales_events(_messages(spark, base_dir, "msg_time", "msg_value"))
    return sliding_top_n(events, "item", "msg_time", WINDOW_MS, SLIDE_MS, n)


def sliding_top_items_stream(spark: SparkSession, base_dir: str, n: int = TOP_N, out_dir: str | None = None,
                             max_files_per_trigger: int | None = 1) -> DataFrame:
    """The sliding top items with the log read as a stream from its earliest record.

    Each micro-batch lands its own pane counts; the windows are ranked from
    their totals.
    """
    work = out_dir or work_dir(spark, "top-items-stream")
    messages = stream_table(spark, base_dir, "item_messages", max_files_per_trigger)
    return run_sliding_top_n(spark, sales_events(messages), "item", "msg_time", WINDOW_MS, SLIDE_MS, n, work,
                             f"{work}/checkpoint")


def approx_sliding_top_items(spark: SparkSession, base_dir: str, n: int = TOP_N, tracked: int = 1 << 14) -> DataFrame:
    """(window_start, rank, item, sales): about the sliding top items, for logs with too many items to count each.

    Every 5 s of the log become one sketch of at most ``tracked`` items.
    """
    events = sales_events(_messages(spark, base_dir, "msg_time", "msg_value"))
    return approx_sliding_top_n(events, "item", "msg_time", WINDOW_MS, SLIDE_MS, n, tracked)


def normalised_item(value) -> F.Column:
    """Item id decoded as UTF-8, trimmed of surrounding whitespace (newlines included) and lowercased."""
    return F.lower(F.regexp_replace(utf8(value), r"^\s+|\s+$", ""))


def hourly_item_counts(messages: DataFrame) -> DataFrame:
    """(hour_start, item, sales) over distinct records and normalised item ids."""
    distinct = messages.select(*RECORD_ID, "msg_time", "msg_value").dropDuplicates(RECORD_ID)
    items = distinct.select(bucket_start("msg_time", 3_600_000).alias("hour_start"),
                            normalised_item(F.col("msg_value")).alias("item"))
    kept = items.where(F.col("item").isNotNull() & (F.col("item") != ""))
    return kept.groupBy("hour_start", "item").agg(F.count(F.lit(1)).alias("sales"))


def item_hourly_counts_deduped(spark: SparkSession, base_dir: str) -> DataFrame:
    """(hour_start, item, sales) after removing redelivered messages."""
    return hourly_item_counts(_messages(spark, base_dir))


def next_purchases(messages: DataFrame, n: int) -> DataFrame:
    """(item, rank, next_item, times, followed): the ``n`` items that buyers most often buy right after each item.

    The sale before each sale is the latest one along the log, so a buyer with
    very many sales is spread over ranges of time.
    """
    sales = messages.dropDuplicates(RECORD_ID).select(
        utf8("msg_key").alias("buyer"), normalised_item(F.col("msg_value")).alias("item"), "msg_time", *RECORD_ID)
    order = ["msg_time", *RECORD_ID]
    paired = ordered_prefix(sales.where("buyer is not null and item != ''"), ["buyer"], order,
                            {"before": ("max", F.struct(*order, "item"))}, inclusive=False)
    pairs = (paired.where("before is not null").groupBy(F.col("before.item").alias("item"), F.col("item").alias("next_item"))
             .agg(F.count(F.lit(1)).alias("times")))
    best = Window.partitionBy("item").orderBy(F.col("times").desc(), "next_item")
    followed = pairs.groupBy("item").agg(F.sum("times").alias("followed"))
    ranked = pairs.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
    return ranked.join(followed, "item").select("item", "rank", "next_item", "times", "followed")


def item_next_purchases(spark: SparkSession, base_dir: str, n: int = TOP_N) -> DataFrame:
    """For every item, what its buyers most often buy next; redelivered sales count once."""
    return next_purchases(_messages(spark, base_dir), n)


def consume_items(spark: SparkSession, messages: DataFrame, work: str, committed: DataFrame | None = None) -> DataFrame:
    """Land a stream of item messages in the table of a consumer group, each record once; returns the table.

    The group's first run starts at ``committed`` (topic, partition, offset),
    later ones where the last run in the same ``work`` folder ended.
    """
    records = decode_records(messages, "msg_key", "msg_value", "msg_time")
    if committed is not None:
        records = from_group_offsets(records, committed, f"{work}/start-offsets")
    return ingest_records(spark, records, f"{work}/table", f"{work}/checkpoint", RECORD_ID, position="offset")


def kafka_item_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                      committed: DataFrame | None = None) -> DataFrame:
    """Land the item-sales log into a table keyed by (topic, partition, offset), resumably.

    The log is consumed as a stream from the ``committed`` offset of each
    partition, or from its earliest record where there is none, decoded to
    text, and merged per micro-batch into the keyed table; progress lives in
    the checkpoint, so a restart neither loses nor repeats records.  Here the
    log is read from a landed copy of the topic with the same columns.
    """
    return consume_items(spark, stream_table(spark, base_dir, "item_messages"), out_dir or work_dir(spark, "item-ingest"), committed)


# DuckDB statements stating what the item jobs return, used to check them.
SLIDING_TOP_ITEMS_DUCKDB = """
WITH ev AS (SELECT decode(msg_value) AS item, (epoch_us(msg_time) // 1000) // 5000 AS p FROM item_messages
            WHERE msg_value IS NOT NULL),
pc AS (SELECT item, p, count(*) AS c FROM ev GROUP BY ALL),
wins AS (SELECT DISTINCT unnest(range(p - 719, p + 1)) AS s FROM pc),
wc AS (SELECT w.s, pc.item, sum(pc.c) AS sales FROM wins w JOIN pc ON pc.p BETWEEN w.s AND w.s + 719 GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY s ORDER BY sales DESC, item) AS rank FROM wc)
SELECT make_timestamp(s * 5000 * 1000) AS window_start, make_timestamp((s * 5000 + 3600000) * 1000) AS window_end,
       rank::INT AS rank, item, sales::BIGINT AS sales FROM ranked WHERE rank <= 3
"""

GROUP_RESUME_DUCKDB = """
WITH starts AS (SELECT topic, partition, CASE WHEN partition % 2 = 0 THEN min("offset") + (max("offset") - min("offset")) // 2
                                              ELSE min("offset") END AS first FROM item_messages GROUP BY topic, partition)
SELECT DISTINCT topic, partition, "offset", msg_time, decode(msg_key) AS msg_key, decode(msg_value) AS msg_value
FROM item_messages JOIN starts USING (topic, partition) WHERE "offset" >= first
"""

HOURLY_ITEM_COUNTS_DUCKDB = r"""
WITH d AS (SELECT DISTINCT ON (topic, partition, "offset") * FROM item_messages),
n AS (SELECT make_timestamp(((epoch_us(msg_time) // 1000) // 3600000) * 3600000 * 1000) AS hour_start,
             lower(regexp_replace(decode(msg_value), '^\s+|\s+$', '', 'g')) AS item FROM d)
SELECT hour_start, item, count(*)::BIGINT AS sales FROM n WHERE item IS NOT NULL AND item <> '' GROUP BY ALL
"""

APPROX_TOP_ITEMS_DUCKDB = """
SELECT window_start, rank, item, sales::DOUBLE AS sales FROM (""" + SLIDING_TOP_ITEMS_DUCKDB + """)
"""

KAFKA_INGEST_DUCKDB = """
SELECT DISTINCT topic, partition, "offset", msg_time, decode(msg_key) AS msg_key, decode(msg_value) AS msg_value
FROM item_messages
"""

NEXT_PURCHASES_DUCKDB = r"""
WITH d AS (SELECT DISTINCT ON (topic, partition, "offset") * FROM item_messages WHERE msg_key IS NOT NULL),
s AS (SELECT decode(msg_key) AS buyer, lower(regexp_replace(decode(msg_value), '^\s+|\s+$', '', 'g')) AS item, msg_time, topic, partition, "offset" FROM d),
f AS (SELECT item, lead(item) OVER (PARTITION BY buyer ORDER BY msg_time NULLS FIRST, topic, partition, "offset") AS next_item FROM s WHERE item <> ''),
p AS (SELECT item, next_item, count(*) AS times FROM f WHERE next_item IS NOT NULL GROUP BY ALL)
SELECT item, (row_number() OVER (PARTITION BY item ORDER BY times DESC, next_item))::INT AS rank, next_item, times,
       (sum(times) OVER (PARTITION BY item))::BIGINT AS followed FROM p QUALIFY rank <= 3
"""
