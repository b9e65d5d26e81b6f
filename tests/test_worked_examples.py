"""Jobs on small made-up tables, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from riverbend.plans import counters, items, sales, sensors, trades

DAY = "2026-05-01 "


def write(spark, folder, name, schema, rows):
    """Write a table; timestamps are given as text of the time of day."""
    types = dict(column.split() for column in schema.split(", "))
    given = ", ".join(f"{c} {'string' if t == 'timestamp' else t}" for c, t in types.items())
    df = spark.createDataFrame(rows, given)
    df.select(*(F.concat(F.lit(DAY), c).cast(t).alias(c) if t == "timestamp" else F.col(c) for c, t in types.items())) \
        .write.parquet(os.path.join(folder, f"{name}.parquet"))


def found(df):
    """Sorted rows; timestamps as text in UTC."""
    shown = [F.col(c).cast("string") if t == "timestamp" else F.col(c) for c, t in df.dtypes]
    return sorted((tuple(r) for r in df.select(*shown).collect()), key=repr)


def expected(rows):
    return sorted(rows, key=repr)


@pytest.fixture()
def feeds(spark, scratch):
    """Windows start at 10:00:00, :03 and :06.  One trade came twice, some codes and times are malformed."""
    write(spark, scratch, "trades", "trade_id long, tx_time string, tx_code string, tx_value double, received_at timestamp", [
        (1, DAY + "10:00:00.000", "KA000001", 5.0, "10:00:00.5"),
        (2, DAY + "10:00:02.999", "KA000001", None, "10:00:03.0"),
        (2, DAY + "10:00:02.999", "KA000001", None, "10:00:03.0"),
        (3, DAY + "10:00:03.000", "KA000001", 7.0, "10:00:03.1"),
        (4, DAY + "10:00:00.100", "ka000001", 1.0, "10:00:03.2"),
        (5, "2026-05-01T10:00:01.000Z", "KA000001", 9.0, "10:00:03.3"),
        (6, DAY + "10:00:01.000", "LO000002", 2.0, "10:00:09"),
    ])
    write(spark, scratch, "quotes", "quote_id long, md_time string, md_code string, md_value double, received_at timestamp", [
        (11, DAY + "10:00:02.000", "KA000001", 50.0, "10:00:02.0015"),
        (12, DAY + "10:00:06.000", "KA000001", 51.0, "10:00:05.9985"),
        (13, DAY + "10:00:01.500", "MU000003", 52.0, "10:00:01.500"),
        (14, None, "KA000001", 53.0, "10:00:02"),
        (15, DAY + "10:00:04", "KA000001", 54.0, "10:00:04"),
    ])
    return scratch


def test_trades_and_quotes_meet_in_their_window(spark, feeds):
    start = DAY + "10:00:00"
    assert found(trades.trade_quote_window_join(spark, feeds)) == expected([
        ("KA000001", start, DAY + "10:00:00.000", DAY + "10:00:02.000", 5.0, 50.0),
        ("KA000001", start, DAY + "10:00:02.999", DAY + "10:00:02.000", None, 50.0),
        ("KA000001", start, DAY + "10:00:02.999", DAY + "10:00:02.000", None, 50.0),
    ])
    assert found(trades.unmatched_trades_per_window(spark, feeds)) == expected([
        (3, "KA000001", DAY + "10:00:03", DAY + "10:00:03.000", 7.0),
        (4, "ka000001", start, DAY + "10:00:00.100", 1.0),
        (6, "LO000002", start, DAY + "10:00:01.000", 2.0),
    ])
    assert found(trades.unmatched_quotes_per_window(spark, feeds)) == expected([
        (12, "KA000001", DAY + "10:00:06", DAY + "10:00:06.000", 51.0),
        (13, "MU000003", start, DAY + "10:00:01.500", 52.0),
    ])
    assert found(trades.trade_match_summary(spark, feeds)) == expected([
        ("KA000001", 4, 3, 2, 1), ("LO000002", 1, 0, 0, 0), ("MU000003", 0, 0, 1, 1), ("ka000001", 1, 0, 0, 0)])


def test_trades_after_a_closed_window_are_dropped(spark, feeds):
    """Trade 3 closes the first window, so trades 4 and 6 come too late for it."""
    assert found(trades.trade_window_counts_ascending(spark, feeds)) == expected([
        ("KA000001", DAY + "10:00:00", DAY + "10:00:03", 3, 5.0), ("KA000001", DAY + "10:00:03", DAY + "10:00:06", 1, 7.0)])


def test_quote_times(spark, feeds):
    def ms(second, milli=0):
        return int(dt.datetime(2026, 5, 1, 10, 0, second, tzinfo=dt.timezone.utc).timestamp()) * 1000 + milli

    assert found(trades.time_column_transforms(spark, feeds)) == expected([
        (11, DAY + "10:00:02", ms(2), DAY + "10:00:02.000", 1), (12, DAY + "10:00:06", ms(6), DAY + "10:00:06.000", -1),
        (13, DAY + "10:00:01.5", ms(1, 500), DAY + "10:00:01.500", 0), (14, None, None, None, None), (15, None, None, None, None)])


def test_late_lines_per_feed(spark, scratch):
    """The second line lifts the watermark to 10 s after ``zero``; windows end every 3 s."""
    zero = 1_770_000_000_000
    texts = [("f1", f"a,{zero + 20000}"), ("f1", f"b,{zero + 20000}"), ("f2", f"a,{zero + 9000}"), ("f2", f"a,{zero + 8999}"),
             ("f2", f"a,{zero + 5999},more"), ("f2", f"a {zero}"), ("f3", "")]
    write(spark, scratch, "reading_lines", "line_id long, feed string, received_at timestamp, line string",
          [(i, feed, f"10:00:0{i}", line) for i, (feed, line) in enumerate(texts)])
    assert found(sensors.late_line_report_per_feed(spark, scratch)) == [("f1", 2, 0, 2, 0, 0), ("f2", 4, 1, 1, 1, 1), ("f3", 1, 1, 0, 0, 0)]


def test_hourly_item_counts(spark, scratch):
    write(spark, scratch, "item_messages",
          "topic string, partition int, offset long, msg_time timestamp, msg_key binary, msg_value binary", [
              ("t", 0, 1, "09:59:59.999", None, b" item-1\n"), ("t", 0, 1, "09:59:59.999", None, b" item-1\n"),
              ("t", 0, 2, "10:00:00", None, b"ITEM-1"), ("t", 1, 2, "10:59:00", b"b", b"item-1"),
              ("t", 1, 3, "10:10:00", None, b"  "), ("t", 1, 4, "10:10:00", None, None)])
    assert found(items.item_hourly_counts_deduped(spark, scratch)) == [
        (DAY + "09:00:00", "item-1", 1), (DAY + "10:00:00", "item-1", 2)]


def test_integer_columns(spark, scratch):
    write(spark, scratch, "counter_ticks", "tick_id long, task int, tick_ms long, key long, value long", [
        (1, 0, 0, 3, -7), (2, 0, 0, 2, 8), (3, 0, 0, 1, 2147483647)])
    assert found(counters.numeric_column_transforms(spark, scratch)) == [
        (1, -4, -2, -2, 3), (2, 10, 3, 2, 8), (3, 2147483648, 2, 715827882, 2147483647)]


def test_hourly_quantities(spark, scratch):
    write(spark, scratch, "category_sales", "sale_id long, category string, quantity int, sold_at timestamp", [
        (1, "tea", 3, "10:00:00"), (2, "tea", 1, "10:59:59"), (3, "tea", 3, "10:30:00"), (4, "tea", None, "10:30:00"),
        (5, "tea", None, "11:00:00")])
    assert found(sales.collection_column_transforms(spark, scratch)) == [
        ("tea", DAY + "10:00:00", [1, 3, 3], 3, 1, 3), ("tea", DAY + "11:00:00", [], 0, None, None)]
