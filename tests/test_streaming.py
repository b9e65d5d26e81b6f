"""Stream jobs: resume from a checkpoint, idempotent landing, replays, sinks."""

from __future__ import annotations

import json
import datetime as dt
import os
import sys
import time
import uuid

import duckdb
import pytest
from pyspark import cloudpickle
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from helpers import assert_matches_sql, assert_same_bag, rows_of
from riverbend.plans import counters, items, trades
from riverbend.sinks.list_store import list_push
from riverbend.sources.tables import read_table
from riverbend.streaming.ingest import ingest_records
from riverbend.streaming import runner, word_count
from riverbend.streaming.word_count import run_sliding_word_count


def test_ingest_is_idempotent_under_replay(spark, sf_small, scratch):
    table = os.path.join(scratch, "table")
    first = items.kafka_item_ingest(spark, sf_small, out_dir=os.path.join(scratch, "a"))
    assert_matches_sql(first, sf_small, items.KAFKA_INGEST_DUCKDB)
    # Two queries with fresh checkpoints both deliver every record into one table.
    from riverbend.sources.message_log import decode_records
    from riverbend.sources.tables import stream_table

    for run in range(2):
        stream = stream_table(spark, sf_small, "item_messages").selectExpr(
            "topic", "partition", "offset", "msg_time AS timestamp", "msg_key AS key", "msg_value AS value")
        landed = ingest_records(spark, decode_records(stream), table, os.path.join(scratch, f"ckpt{run}"),
                                ["topic", "partition", "offset"])
    assert_matches_sql(landed, sf_small, items.KAFKA_INGEST_DUCKDB)


def test_union_of_two_streams_equals_batch(spark, sf_small, scratch):
    streamed = counters.union_tumbling_sum(spark, sf_small, out_dir=scratch)
    assert sorted(rows_of(streamed)) == sorted(rows_of(counters.global_tumbling_sum(spark, sf_small)))


@pytest.mark.parametrize(("bound_seconds", "sql"), [(None, trades.TRADE_COLUMNS_JOIN_DUCKDB), (60, trades.BOUNDED_CODE_JOIN_DUCKDB)])
def test_joined_streams_take_little_space(spark, scratch, bound_seconds, sql):
    # made-up feeds of one code: a trade every 7 s, a quote every 3 s
    at = F.timestamp_seconds(F.lit(1_700_000_000) + F.col("id") * F.col("step"))
    spark.range(200).withColumn("step", F.lit(7)).select(
        F.col("id").alias("trade_id"), at.cast("string").alias("tx_time"), F.lit("XA1").alias("tx_code"), F.rand(1).alias("tx_value"),
        at.alias("received_at")).write.parquet(f"{scratch}/trades.parquet")
    spark.range(460).withColumn("step", F.lit(3)).select(F.lit("XA1").alias("md_code"), at.alias("received_at")).write.parquet(f"{scratch}/quotes.parquet")
    joined = trades.stream_trade_quote_join_csv(spark, scratch, f"{scratch}/work", bound_seconds)
    con = duckdb.connect()
    for name in ("trades", "quotes"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{scratch}/{name}.parquet/*.parquet')")
    assert_same_bag(joined, con.execute(sql).fetchall())
    folder = f"{scratch}/work/csv"
    size = sum(os.path.getsize(f"{folder}/{name}") for name in os.listdir(folder) if name.startswith("part-"))
    assert size < 4 * joined.count()


cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _FolderList:
    # A list store stand-in for the test: each client appends its pushes to its own file.
    def __init__(self, folder):
        self.handle = open(os.path.join(folder, f"{uuid.uuid4().hex}.jsonl"), "a", encoding="utf-8")

    def lpush(self, key, *values):
        for v in values:
            self.handle.write(json.dumps([key, v]) + "\n")

    def close(self):
        self.handle.close()


def test_list_push_one_element_per_row(spark, scratch):
    rows = [("a",), ("b",), ("a",), ("",)]
    df = spark.createDataFrame(rows, "line string").repartition(2)
    list_push(df, "l_words", "line", lambda: _FolderList(scratch))
    pushed = []
    for name in os.listdir(scratch):
        with open(os.path.join(scratch, name), encoding="utf-8") as fh:
            pushed += [tuple(json.loads(x)) for x in fh]
    assert sorted(pushed) == sorted(("l_words", r[0]) for r in rows)


def test_stream_classification_across_batches_equals_batch(spark, sf_small, scratch):
    from riverbend.plans import sensors

    lines = read_table(spark, sf_small, "reading_lines", ["line_id", "feed", "received_at", "line"]) \
        .withColumn("_u", F.unix_micros("received_at"))
    qs = lines.approxQuantile("_u", [0.25, 0.5, 0.75], 0.0)
    edges = [None, *qs, None]
    base = os.path.join(scratch, "tables")
    # The lines arrive as four files, written in arrival order, one per micro-batch.
    for lo, hi in zip(edges, edges[1:]):
        part = lines
        if lo is not None:
            part = part.where(F.col("_u") > lo)
        if hi is not None:
            part = part.where(F.col("_u") <= hi)
        part.drop("_u").coalesce(1).write.mode("append").parquet(os.path.join(base, "reading_lines.parquet"))
    streamed = sensors.sensor_late_lines_stream(spark, base, out_dir=os.path.join(scratch, "work"))
    assert sorted(rows_of(streamed)) == sorted(rows_of(sensors.sensor_late_lines(spark, sf_small)))
    summary = spark.read.parquet(os.path.join(scratch, "work", "summary"))
    assert sorted(rows_of(summary)) == sorted(rows_of(sensors.sensor_window_summary(spark, sf_small)))
    firings = sensors.sensor_window_firings_stream(spark, base, out_dir=os.path.join(scratch, "firings"))
    assert sorted(rows_of(firings)) == sorted(rows_of(sensors.sensor_window_firings(spark, sf_small)))
    multi = sensors.multi_feed_window_summary_stream(spark, base, out_dir=os.path.join(scratch, "multi"))
    assert sorted(rows_of(multi)) == sorted(rows_of(sensors.multi_feed_window_summary(spark, sf_small)))


def test_keyed_state_streams_equal_batch(spark, sf_small, scratch):
    from riverbend.plans import sales

    running = sales.running_category_quantity_stream(spark, sf_small, out_dir=os.path.join(scratch, "r"))
    assert_matches_sql(running, sf_small, sales.RUNNING_QUANTITY_DUCKDB)
    pairs = counters.pairwise_key_average_stream(spark, sf_small, out_dir=os.path.join(scratch, "p"))
    assert_matches_sql(pairs, sf_small, counters.PAIRWISE_AVERAGE_DUCKDB)


def test_sliding_top_items_stream_equals_batch(spark, sf_small, scratch):
    streamed = items.sliding_top_items_stream(spark, sf_small, out_dir=scratch)
    assert sorted(rows_of(streamed)) == sorted(rows_of(items.sliding_top_items(spark, sf_small)))


def test_processing_time_windows_count_every_tick(spark, sf_small, scratch):
    out = counters.arrival_time_windows(spark, sf_small, out_dir=scratch)
    ticks = read_table(spark, sf_small, "counter_ticks")
    totals = out.agg(F.sum("ticks"), F.sum("total")).first()
    assert totals[0] == ticks.count()
    assert totals[1] == ticks.agg(F.sum("value")).first()[0]


def test_window_join_stream_equals_batch(spark, sf_small, scratch):
    streamed = trades.trade_quote_window_join_stream(spark, sf_small, out_dir=scratch)
    assert sorted(rows_of(streamed)) == sorted(rows_of(trades.trade_quote_window_join(spark, sf_small)))


def test_unmatched_rows_of_streams_equal_batch_whatever_the_file_order(spark, sf_small, scratch):
    for name in ("trades", "quotes"):
        rows = read_table(spark, sf_small, name).withColumn("_at", F.unix_micros("received_at"))
        _newest_first(rows, "_at", os.path.join(scratch, "tables", f"{name}.parquet"), files=3)
    base = os.path.join(scratch, "tables")
    late = trades.unmatched_trades_per_window_stream(spark, base, out_dir=os.path.join(scratch, "t"))
    assert_matches_sql(late, sf_small, trades.UNMATCHED_TRADES_DUCKDB)
    late = trades.unmatched_quotes_per_window_stream(spark, base, out_dir=os.path.join(scratch, "q"))
    assert_matches_sql(late, sf_small, trades.UNMATCHED_QUOTES_DUCKDB)


def test_totals_per_trigger_end_at_the_final_totals(spark, sf_small, scratch):
    from riverbend.plans import sales

    snaps = sales.category_totals_per_trigger(spark, sf_small, out_dir=scratch).collect()
    last = max(snaps, key=lambda r: r.batch_id)
    last_sale = read_table(spark, sf_small, "category_sales").orderBy(F.col("sold_at").desc(),
                                                                      F.col("sale_id").desc()).first().sale_id
    final = sales.category_totals_snapshot(spark, sf_small).where(F.col("sale_id") == last_sale).first()
    assert last.totals == final.totals and last.grand_total == final.grand_total


def test_small_totals_take_no_task_for_each_shuffle_partition(spark, scratch):
    """The totals of three files, one for each trigger; a state store would have a part for every shuffle partition."""
    from riverbend.plans import sales

    # made-up rows
    rows = spark.range(30).select(F.col("id").alias("sale_id"), F.concat(F.lit("c"), F.col("id") % 4).alias("category"),
                                  F.lit(2).alias("quantity"), F.col("id").alias("key"), F.lit(3).alias("value"))
    for name in ("category_sales", "counter_ticks"):
        _newest_first(rows, "sale_id", os.path.join(scratch, f"{name}.parquet"), files=3)
    snaps = sales.category_totals_per_trigger(spark, scratch, out_dir=os.path.join(scratch, "totals"))
    assert [row.grand_total for row in snaps.orderBy("batch_id").collect()] == [22, 42, 60]
    windows = counters.arrival_time_windows(spark, scratch, out_dir=os.path.join(scratch, "windows"))
    assert windows.agg(F.sum("ticks"), F.sum("total"), F.countDistinct("key")).first() == (30, 90, 30)
    for job in ("totals", "windows"):
        assert not os.path.exists(os.path.join(scratch, job, "checkpoint", "state"))


def test_ingest_resumes_after_a_stop_without_loss_or_repeats(spark, sf_small, scratch):
    from riverbend.sources.message_log import decode_records
    from riverbend.streaming.ingest import ingest_records

    log = read_table(spark, sf_small, "item_messages")
    middle = log.agg(F.percentile_approx(F.unix_micros("msg_time"), 0.5)).first()[0]
    topic = os.path.join(scratch, "topic")
    schema = log.schema

    def run():
        stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(topic)
                  .selectExpr("topic", "partition", "offset", "msg_time AS timestamp", "msg_key AS key",
                              "msg_value AS value"))
        return ingest_records(spark, decode_records(stream), os.path.join(scratch, "table"),
                              os.path.join(scratch, "ckpt"), ["topic", "partition", "offset"], position="offset")

    # The log arrives in two parts; the job stops after the first and restarts from its checkpoint.
    log.where(F.unix_micros("msg_time") < middle).coalesce(1).write.mode("append").parquet(topic)
    run()
    log.where(F.unix_micros("msg_time") >= middle).coalesce(1).write.mode("append").parquet(topic)
    assert_matches_sql(run(), sf_small, items.KAFKA_INGEST_DUCKDB)


def _newest_first(df, order, folder, files=4):
    """Write ``df`` as files that arrive in reverse order of ``order``."""
    bounds = df.approxQuantile(order, [i / files for i in range(1, files)], 0.0)
    for low, high in reversed(list(zip([None, *bounds], [*bounds, None]))):
        part = df if low is None else df.where(F.col(order) >= low)
        (part if high is None else part.where(F.col(order) < high)).coalesce(1).write.mode("append").parquet(folder)


def test_word_count_loses_no_late_file(spark, scratch):
    # made-up lines over two days, the newest in the first file
    lines = spark.range(400).select(F.timestamp_seconds(F.col("id") * 431).alias("logged_at"),
                                    F.concat(F.lit("word w"), F.col("id") % 5).alias("line"), "id")
    source = os.path.join(scratch, "incoming")
    _newest_first(lines, "id", source)
    counts = run_sliding_word_count(spark, source, os.path.join(scratch, "out"), os.path.join(scratch, "ckpt"), 1)
    assert counts.agg(F.sum("count")).first()[0] == 400 * 2 * 2  # two words a line, two windows a moment


def test_top_items_lose_no_late_file(spark, scratch):
    from riverbend.operators.sliding_topn import sliding_top_n
    from riverbend.streaming.top_items import run_sliding_top_n

    sales = spark.range(3000).select("id", F.concat(F.lit("item-"), F.pmod(F.hash("id"), F.lit(9))).alias("item"),
                                     F.timestamp_seconds(F.col("id") * 7).alias("at"))
    source = os.path.join(scratch, "incoming")
    _newest_first(sales, "id", source)
    stream = spark.readStream.schema(sales.schema).option("maxFilesPerTrigger", 1).parquet(source)
    found = run_sliding_top_n(spark, stream, "item", "at", 600_000, 60_000, 3, os.path.join(scratch, "out"), os.path.join(scratch, "ckpt"))
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, sliding_top_n(sales, "item", "at", 600_000, 60_000, 3).collect()))


def test_streams_that_follow_arrival_order_refuse_a_late_file(spark, scratch):
    """Files of one run may come in any order; one that is earlier than what a run before has counted may not."""
    from riverbend.plans import sales, sensors

    # made-up rows, the newest in the first file
    rows = spark.range(-9, 400).withColumn("at", F.timestamp_seconds("id")).withColumn("s", F.pmod(F.hash("id"), F.lit(30)))
    sold = rows.select(F.col("id").alias("sale_id"), F.lit("a").alias("category"), F.lit(1).alias("quantity"), F.col("at").alias("sold_at"))
    ticks = rows.select(F.col("id").alias("tick_id"), F.col("id").alias("tick_ms"), F.col("id") % 3, F.col("s").alias("value")).toDF(
        "tick_id", "tick_ms", "key", "value")
    lines = rows.select(F.col("id").alias("line_id"), F.when(F.col("id") % 3 > 0, "f").otherwise("g").alias("feed"), F.col("at").alias("received_at"),
                        F.concat(F.lit("s,"), (F.col("id") + 100 - F.col("s")) * 1000).alias("line"))
    for name, table, number, jobs in (
            ("category_sales", sold, "sale_id", [(sales.running_category_quantity_stream, sales.running_category_quantity)]),
            ("counter_ticks", ticks, "tick_id", [(counters.pairwise_key_average_stream, counters.pairwise_key_average)]),
            ("reading_lines", lines, "line_id", [(sensors.sensor_late_lines_stream, sensors.sensor_late_lines),
                                                 (sensors.sensor_window_firings_stream, sensors.sensor_window_firings),
                                                 (sensors.multi_feed_window_summary_stream, sensors.multi_feed_window_summary)])):
        folder = os.path.join(scratch, f"{name}.parquet")
        _newest_first(table.where(F.col(number) >= 0), number, folder)
        for stream, batch in jobs:
            expected = sorted(rows_of(batch(spark, scratch)))
            assert expected and sorted(rows_of(stream(spark, scratch, out_dir=os.path.join(scratch, stream.__name__)))) == expected
        table.where(F.col(number) < 0).coalesce(1).write.mode("append").parquet(folder)
        for stream, _ in jobs:
            with pytest.raises(StreamingQueryException, match="out of order"):
                stream(spark, scratch, out_dir=os.path.join(scratch, stream.__name__))


def test_running_totals_go_on_over_micro_batches(spark, scratch):
    """Files of odd sizes cut keys and pairs; one key holds most rows, another comes late."""
    from riverbend.plans import sales
    from riverbend.streaming.runner import BATCH_COL

    key = F.when(F.col("id") % 5 > 0, 0).when(F.col("id") > 60, 7).otherwise(F.col("id") % 3)
    rows = spark.range(101).withColumn("key", key.cast("long")).withColumn("value", (F.col("id") * 13 % 50 - 9).cast("long"))
    ticks = rows.select(F.col("id").alias("tick_id"), (F.col("id") * 10).alias("tick_ms"), "key", "value")
    sold = rows.select(F.col("id").alias("sale_id"), F.col("key").cast("string").alias("category"),
                       F.when(F.col("id") % 11 > 0, F.col("value").cast("int")).alias("quantity"),
                       F.timestamp_seconds("id").alias("sold_at"))
    for name, table, number in (("counter_ticks", ticks, "tick_id"), ("category_sales", sold, "sale_id")):
        for low, high in ((0, 33), (33, 34), (34, 101)):
            part = table.where((F.col(number) >= low) & (F.col(number) < high))
            part.coalesce(1).write.mode("append").parquet(os.path.join(scratch, f"{name}.parquet"))
            time.sleep(0.02)  # the file source takes the oldest file first
    for stream, batch in ((counters.pairwise_key_average_stream, counters.pairwise_key_average),
                          (sales.running_category_quantity_stream, sales.running_category_quantity)):
        out = os.path.join(scratch, stream.__name__)
        assert sorted(rows_of(stream(spark, scratch, out_dir=out))) == sorted(rows_of(batch(spark, scratch)))
        assert spark.read.parquet(f"{out}/state").select(BATCH_COL).distinct().count() == 3


def test_event_time_header_becomes_the_record_time(spark):
    from riverbend.sinks.message_log import with_event_time

    records = spark.sql("""SELECT TIMESTAMP '2026-01-02 00:00:00' AS timestamp, h AS headers FROM VALUES
        (array(named_struct('key', 'event_time', 'value', CAST('2026-01-01T10:11:12.123456Z' AS BINARY)))), (NULL) AS t(h)""")
    assert sorted(r[0].isoformat() for r in with_event_time(records).select(F.col("timestamp").cast("timestamp_ntz")).collect()) == [
        "2026-01-01T10:11:12.123456", "2026-01-02T00:00:00"]


def test_ingest_starts_at_committed_offsets(spark, sf_small):
    from riverbend.plans.items import kafka_item_ingest

    committed = spark.createDataFrame([("item-sales", 0, 5), ("item-sales", 3, 1 << 40)], "topic string, partition int, offset long")
    records = kafka_item_ingest(spark, sf_small, committed=committed)
    first = {r.partition: r.first for r in records.groupBy("partition").agg(F.min("offset").alias("first")).collect()}
    assert first[0] == 5 and 3 not in first and first[1] == 0


def test_group_goes_on_from_its_own_progress(spark, scratch):
    schema = "topic string, partition int, offset long, msg_time timestamp, msg_key binary, msg_value binary"

    def run(offsets, committed):
        rows = [("t", p, o, None, None, f"{o}\n".encode()) for p, o in offsets]
        spark.createDataFrame(rows, schema).write.mode("append").parquet(f"{scratch}/log")
        messages = spark.readStream.schema(schema).parquet(f"{scratch}/log")
        commits = spark.createDataFrame(committed, "topic string, partition int, offset long")
        return sorted(row[1:3] for row in rows_of(items.consume_items(spark, messages, f"{scratch}/job", commits)))

    first = run([(0, 3), (0, 4), (0, 5), (1, 0), (1, 0)], [("t", 0, 4), ("other", 1, 9)])
    assert first == [(0, 4), (0, 5), (1, 0)]
    # redelivered records, and commits that come too late to matter
    assert run([(0, 2), (0, 5), (0, 6), (1, 1)], [("t", 0, 0), ("t", 1, 99)]) == [*first[:2], (0, 6), (1, 0), (1, 1)]


def test_word_count_after_a_failed_final_write(spark, scratch):
    lines = spark.createDataFrame([(dt.datetime(2026, 3, 2), "made up up")], "logged_at timestamp, line string")
    lines.write.parquet(f"{scratch}/lines")
    folder = f"{scratch}/out/final/batches=1"
    os.makedirs(folder)  # what a write that failed leaves: a folder without its marker, with part of the rows
    lines.selectExpr("logged_at AS window_start", "logged_at AS window_end", "'half' AS word", "1L AS count").write.mode("append").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(folder)
    for _ in range(2):
        counts = run_sliding_word_count(spark, f"{scratch}/lines", f"{scratch}/out", f"{scratch}/checkpoint")
        assert sorted(row[2:] for row in rows_of(counts)) == [("made", 1), ("made", 1), ("up", 2), ("up", 2)]


def test_word_count_keeps_tasks_small(spark, scratch, monkeypatch):
    monkeypatch.setattr(word_count, "TASK_CHARS", 2_000)
    monkeypatch.setattr(runner, "TASK_PARTIALS", 500)
    # made-up lines in one file: half of them at the same moment, as lines without a time of their own have it
    lines = spark.range(2000).select(
        F.timestamp_seconds(F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id"))).alias("logged_at"),
        F.concat(F.lit("word w"), F.col("id")).alias("line"))
    lines.coalesce(1).write.parquet(f"{scratch}/lines")
    before = spark.conf.get(runner.READ_TASKS, None)
    counts = run_sliding_word_count(spark, f"{scratch}/lines", f"{scratch}/out", f"{scratch}/checkpoint")
    assert spark.conf.get(runner.READ_TASKS, None) == before
    assert counts.where("word = 'word' AND window_start = timestamp_seconds(0)").select("count").collect() == [(1001,)]
    assert counts.count() == counts.select("window_start", "word").distinct().count()
    assert counts.agg(F.sum("count")).first()[0] == 2000 * 2 * 2  # two words a line, two windows a moment
    for folder in ("out/parts", "out/final"):  # each task writes one file
        rows = spark.read.parquet(f"{scratch}/{folder}").groupBy(F.input_file_name()).count()
        assert rows.agg(F.max("count")).first()[0] < 1500, folder
