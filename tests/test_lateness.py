"""Watermarks, on-time / allowed / late classification, window firings and feeds."""

from __future__ import annotations

from pyspark.sql import functions as F

from riverbend.operators import lateness as L

# One key, arrival order by seq, 3 s windows, 10 s delay.
EVENTS = [(1, 1000), (2, 2000), (3, 12999), (4, 1500), (5, 14999), (6, 2500), (7, 3100), (8, 30000)]


def _rows(spark):
    return spark.createDataFrame([(s, "k", ms) for s, ms in EVENTS], "seq long, key string, ms long")


def test_watermark_and_status(spark):
    strict = {r.seq: (r.watermark, r.status) for r in
              L.classify(_rows(spark), "ms", ["seq"], 3000, 10_000, 0).collect()}
    assert [strict[i][0] for i in range(1, 9)] == [-10000, -9000, -8000, 2999, 2999, 4999, 4999, 4999]
    assert {i for i, (_, s) in strict.items() if s == L.LATE} == {4, 6}
    relaxed = {r.seq: r.status for r in L.classify(_rows(spark), "ms", ["seq"], 3000, 10_000, 2000).collect()}
    assert relaxed[4] == L.ALLOWED and relaxed[6] == L.LATE
    assert {i for i, s in relaxed.items() if s == L.ON_TIME} == {1, 2, 3, 5, 7, 8}


def test_window_summary_and_firings(spark):
    strict = L.classify(_rows(spark), "ms", ["seq"], 3000, 10_000, 0)
    summary = sorted((int(r.window_start.timestamp() * 1000), r.rows, int(r.first_time.timestamp() * 1000),
                      int(r.last_time.timestamp() * 1000)) for r in L.window_summary(strict, "key", "ms", 3000).collect())
    assert summary == [(0, 2, 1000, 2000), (3000, 1, 3100, 3100), (12000, 2, 12999, 14999), (30000, 1, 30000, 30000)]
    relaxed = L.classify(_rows(spark), "ms", ["seq"], 3000, 10_000, 2000)
    firings = sorted((int(r.window_start.timestamp() * 1000), r.firing, r.rows)
                     for r in L.window_firings(relaxed, "key", "ms", ["seq"]).collect())
    assert firings == [(0, 1, 2), (0, 2, 3), (3000, 1, 1), (12000, 1, 2), (30000, 1, 1)]


def test_slowest_feed_holds_the_watermark(spark):
    rows = [(1, "a", "k", 50_000), (2, "a", "k", 60_000), (3, "b", "k", 1000), (4, "a", "k", 2000)]
    df = spark.createDataFrame(rows, "seq long, feed string, key string, ms long")
    single = {r.seq: r.status for r in L.classify(df, "ms", ["seq"], 3000, 10_000, 0).collect()}
    multi = {r.seq: (r.watermark, r.status) for r in
             L.classify(df, "ms", ["seq"], 3000, 10_000, 0, feed="feed", n_feeds=3).collect()}
    assert single[3] == L.LATE and single[4] == L.LATE
    # Feed c never delivers, so the watermark stays at -10000 and nothing is late.
    assert all(wm == -10000 and s == L.ON_TIME for wm, s in multi.values())
