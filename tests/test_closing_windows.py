"""Streams whose windows come out once they close, seen run by run."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from helpers import rows_of
from riverbend.plans import counters, prices, sensors, trades


def at(second, code="AB000001"):
    return f"2026-03-02 00:00:{second:06.3f}", code


@pytest.fixture()
def feeds(spark, scratch):
    """A folder of made-up feeds, and a function that lets more rows arrive there as a file."""
    schemas = {"trades": "trade_id long, tx_time string, tx_code string, tx_value double",
               "quotes": "quote_id long, md_time string, md_code string, md_value double",
               "counter_ticks": "key long, tick_ms long, value long",
               "text_lines": "line_id long, source string, logged_at timestamp, line string",
               "reading_lines": "line_id long, feed string, received_at timestamp, line string"}

    def arrive(name, rows):
        spark.createDataFrame(rows, schemas[name]).coalesce(1).write.mode("append").parquet(f"{scratch}/{name}.parquet")

    return scratch, arrive


def test_unmatched_trades_come_out_when_both_feeds_have_passed(spark, feeds):
    base, arrive = feeds
    out = os.path.join(base, "job")

    def unmatched(ended):
        found = trades.unmatched_trades_per_window_stream(spark, base, "2 seconds", out, ended)
        return sorted(row[0] for row in rows_of(found))

    arrive("trades", [(1, *at(1), 1.0), (2, *at(4), 2.0), (2, *at(4), 2.0), (3, "not a time", "AB000001", 3.0), (4, *at(20), None)])
    arrive("quotes", [(1, *at(2), 1.0), (2, *at(2, "ab000001"), 1.0)])
    assert unmatched(False) == []  # the quotes are still in the first window
    arrive("quotes", [(3, *at(9), 1.0)])
    arrive("trades", [(5, *at(21), 5.0)])  # a run that goes on waits for news of both feeds
    assert unmatched(False) == [2, 2]  # passed by both; the trades from 20 s on wait for quotes
    arrive("quotes", [(4, *at(5), 1.0)])  # too late to take a row back
    assert unmatched(False) == [2, 2]
    assert unmatched(True) == [2, 2, 4, 5]


def test_unmatched_quotes(spark, feeds):
    base, arrive = feeds
    arrive("trades", [(1, *at(1), 1.0), (1, *at(1), 1.0)])
    arrive("quotes", [(1, *at(2.999), 1.0), (2, *at(3), None), (3, *at(1, "AB000001 "), 5.0), (4, None, "AB000001", 5.0)])
    found = trades.unmatched_quotes_per_window_stream(spark, base, files_at_once=1)
    assert sorted((row[0], row[1], row[4]) for row in rows_of(found)) == [(2, "AB000001", None), (3, "AB000001 ", 5.0)]


def test_unmatched_rows_are_held_in_one_state_store(spark, feeds):
    base, arrive = feeds
    arrive("trades", [(1, *at(1), 1.0), (2, *at(1, None), 2.0), (3, *at(4), 3.0)])
    arrive("quotes", [(1, *at(2), 1.0), (2, *at(2, None), 1.0)])
    found = trades.unmatched_trades_per_window_stream(spark, base, out_dir=f"{base}/job")
    assert sorted(row[0] for row in rows_of(found)) == [2, 3]  # codes that are null match nothing
    state = f"{base}/job/checkpoint/state"
    assert [name for name in os.listdir(state) if name.isdigit()] == ["0"]
    assert [name for name in os.listdir(f"{state}/0/0") if os.path.isdir(f"{state}/0/0/{name}")] in ([], ["_metadata"])


def test_callback_gets_all_ticks_of_a_closed_window(spark, feeds):
    base, arrive = feeds
    out = os.path.join(base, "job")

    def summary(ended):
        found = counters.window_process_summary_stream(spark, base, delay="3 seconds", out_dir=out, ended=ended)
        return sorted((row[0], row[1].second, *row[3:]) for row in rows_of(found))

    arrive("counter_ticks", [(7, 1000, 5), (-1, 4999, -2), (7, 5000, 1)])
    assert summary(False) == []
    arrive("counter_ticks", [(7, 2500, 1 << 31), (7, 8000, 1)])
    assert summary(False) == [(-1, 0, 1, -2), (7, 0, 2, 5 + (1 << 31))]
    arrive("counter_ticks", [(7, 100, 9)])  # too late
    assert summary(True) == [(-1, 0, 1, -2), (7, 0, 2, 5 + (1 << 31)), (7, 5, 2, 2)]


def test_alerts_follow_event_time_not_arrival(spark, feeds):
    base, arrive = feeds
    out = os.path.join(base, "job")

    def alerts(ended):
        found = prices.quote_move_alerts(spark, base, delay="10 seconds", out_dir=out, ended=ended)
        return sorted((row[0], *row[3:]) for row in rows_of(found))

    arrive("quotes", [(2, *at(3), 1.05), (1, *at(1), 1.0), (3, *at(3), 1.08), (9, *at(4), None), (8, *at(4), 0.001)])
    assert alerts(False) == []  # nothing is certain yet
    arrive("quotes", [(4, *at(2), 1.04), (5, *at(30), 1.11)])
    assert alerts(False) == [(2, 105, 100)]
    arrive("quotes", [(6, *at(2), 9.0)])  # too late
    assert alerts(True) == [(2, 105, 100), (5, 111, 105)]


def test_each_run_adds_only_new_firings(spark, feeds):
    base, arrive = feeds
    out = os.path.join(base, "job")
    start = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)

    def firings(ended):
        found = sensors.sensor_window_firings_stream(spark, base, out, ended=ended)
        return sorted((row[1].second, *row[2:4]) for row in rows_of(found))

    def line(number, ms):
        return number, "feed-a", start + dt.timedelta(seconds=number), f"s,{ms}"

    arrive("reading_lines", [line(1, 1000), line(2, 2000), line(3, 12_000)])
    assert firings(False) == []  # the watermark is at 2 s
    arrive("reading_lines", [line(4, 13_500)])
    assert firings(False) == [(0, 1, 2)]
    arrive("reading_lines", [line(5, 500), line(6, 15_500), line(7, 100)])  # allowed, then too late
    assert firings(False) == [(0, 1, 2), (0, 2, 3)]
    assert firings(True) == [(0, 1, 2), (0, 2, 3), (12, 1, 2), (15, 1, 1)]
