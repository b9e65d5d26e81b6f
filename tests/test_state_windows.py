"""Keyed running state, snapshots, prefix aggregates and window operators."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from riverbend.operators.ordered import ordered_prefix, with_ranges
from riverbend.operators.sliding_topn import sliding_top_n
from riverbend.operators.window_process import window_process
from riverbend.operators.windows import sliding_sums, tumbling_aggregate
from riverbend.plans.counters import count_and_sum, pairwise_average, window_total
from riverbend.plans.sales import running_quantity, totals_snapshot


def test_pairwise_average_truncates_and_drops_unfinished_pair(spark):
    rows = [(1, 8, 10), (2, 9, -8), (3, 8, 25), (4, 9, -1), (5, 8, -6), (6, 8, 1), (7, 8, 99)]
    ticks = spark.createDataFrame([(i, i * 10, k, v) for i, k, v in rows], "tick_id long, tick_ms long, key long, value long")
    out = sorted(tuple(r) for r in pairwise_average(ticks).collect())
    assert out == [(8, 1, 17), (8, 2, -2), (9, 1, -4)]


def test_running_totals_per_key(spark):
    sales = spark.createDataFrame([(1, "A", 3, 1), (2, "B", 5, 2), (3, "A", 2, 3), (4, "A", None, 4)],
                                  "sale_id long, category string, quantity int, t long")
    sales = sales.withColumn("sold_at", F.timestamp_seconds("t"))
    out = sorted((r.sale_id, r.running_quantity) for r in running_quantity(sales).collect())
    assert out == [(1, 3), (2, 5), (3, 5), (4, 5)]


def test_totals_snapshot_after_every_sale(spark):
    sales = spark.createDataFrame([(1, "A", 3, 1), (2, "B", 5, 2), (3, "A", 2, 3)],
                                  "sale_id long, category string, quantity int, t long").withColumn(
        "sold_at", F.timestamp_seconds("t"))
    out = {r.sale_id: (r.totals, r.grand_total) for r in totals_snapshot(sales).collect()}
    assert out == {1: ({"A": 3}, 3), 2: ({"A": 3, "B": 5}, 8), 3: ({"A": 5, "B": 5}, 10)}


def test_ordered_prefix_equals_plain_window_with_hot_and_null_keys(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        key = "hot" if rnd.random() < 0.4 else (None if rnd.random() < 0.05 else f"k{rnd.randint(0, 30)}")
        rows.append((i, key, rnd.randint(0, 500), rnd.choice([None, rnd.randint(-50, 50)])))
    df = spark.createDataFrame(rows, "id long, key string, t long, v long")
    out = ordered_prefix(df, ["key"], ["t", "id"], {
        "s": ("sum", F.col("v")), "m": ("max", F.col("v")), "c": ("count", F.lit(1))}, num_ranges=7)
    w = Window.partitionBy("key").orderBy("t", "id").rowsBetween(Window.unboundedPreceding, 0)
    ref = df.select("id", F.coalesce(F.sum("v").over(w), F.lit(0)).alias("s"), F.max("v").over(w).alias("m"),
                    F.count(F.lit(1)).over(w).alias("c"))
    assert sorted(tuple(r) for r in out.select("id", "s", "m", "c").collect()) == sorted(tuple(r) for r in ref.collect())
    w2 = Window.orderBy("t", "id").rowsBetween(Window.unboundedPreceding, -1)
    ref2 = sorted(tuple(r) for r in df.select("id", F.max("v").over(w2).alias("m")).collect())
    for n in (5, 600):
        excl = ordered_prefix(df, [], ["t", "id"], {"m": ("max", F.col("v"))}, inclusive=False, num_ranges=n)
        assert sorted(tuple(r) for r in excl.select("id", "m").collect()) == ref2


def test_ranges_split_rows_tied_on_the_first_order_column(spark):
    rows = spark.range(4000).select("id", F.when(F.col("id") % 2 == 0, 500).otherwise(F.col("id") % 1000).alias("t"))
    ranged, count = with_ranges(rows, ["t", "id"], 16)
    sizes = [r["count"] for r in ranged.groupBy("_prefix_range").count().collect()]
    assert max(sizes) <= 400 and len(sizes) <= count
    placed = [r["_prefix_range"] for r in ranged.orderBy("t", "id").collect()]
    assert placed == sorted(placed) and 0 <= placed[0] and placed[-1] < count


def test_running_state_holds_any_number_of_values(spark):
    rnd = random.Random(5)
    rows = [(i, rnd.choice([None, *(f"c{k}" for k in range(1500))]), rnd.choice([None, 1, 2, 3])) for i in range(3000)]
    sales = spark.createDataFrame(rows, "sale_id long, category string, quantity int").withColumn(
        "sold_at", F.timestamp_seconds(F.col("sale_id") % 10))
    got = {r.sale_id: (r.totals, r.grand_total) for r in totals_snapshot(sales).collect()}
    totals = {}
    for i, category, quantity in sorted(rows, key=lambda r: (r[0] % 10, r[0])):
        if category is not None:
            totals[category] = totals.get(category, 0) + (quantity or 0)
        assert got.pop(i) == (totals, sum(totals.values()))
    assert not got


def _windowed(spark):
    # Values 1..6 at 0 s .. 5 s.
    return spark.createDataFrame([(i * 1000, 1, i + 1) for i in range(6)], "tick_ms long, key long, value long")


def test_tumbling_sums(spark):
    assert [r.total for r in window_total(_windowed(spark), 2000).orderBy("window_start").collect()] == [3, 7, 11]
    out = tumbling_aggregate(_windowed(spark), "tick_ms", 5000, ["key"],
                             [F.count(F.lit(1)).alias("n"), F.sum("value").alias("s")]).orderBy("window_start")
    assert [(r.n, r.s) for r in out.collect()] == [(5, 15), (1, 6)]


def test_window_callback_equals_aggregate(spark):
    out = window_process(_windowed(spark), "tick_ms", 5000, ["key"], count_and_sum,
                         "key bigint, window_start timestamp, window_end timestamp, ticks bigint, total bigint")
    assert sorted((r.ticks, r.total) for r in out.collect()) == [(1, 6), (5, 15)]


def test_sliding_sums_match_builtin_window(spark):
    lines = spark.createDataFrame([(10500, "a"), (10500, "a"), (10500, "c"), (11500, "a")], "ms long, word string")
    out = sliding_sums(lines, "ms", 2000, 1000, ["word"], {"count": F.lit(1).cast("bigint")})
    got = sorted((r.window_start, r.word, r["count"]) for r in out.collect())
    ref = (lines.withColumn("ts", F.timestamp_millis("ms")).groupBy(F.window("ts", "2 seconds", "1 second"), "word")
           .agg(F.count(F.lit(1)).alias("count")))
    assert got == sorted((r.window.start, r.word, r["count"]) for r in ref.collect())
    by_start = {}
    for start, word, n in got:
        by_start.setdefault(start, {})[word] = n
    assert [by_start[k] for k in sorted(by_start)] == [{"a": 2, "c": 1}, {"a": 3, "c": 1}, {"a": 1}]


def test_sliding_top_n_matches_brute_force(spark):
    rnd = random.Random(3)
    events = [(rnd.choice("abcdefg"), 1_000_000 + rnd.randint(0, 60_000)) for _ in range(400)]
    events += [("hot", 1_030_000)] * 30 + [("", 1_000_000), ("A\n", 1_000_001)]
    df = spark.createDataFrame(events, "item string, ms long").withColumn("ts", F.timestamp_millis("ms"))
    size, slide, n = 20_000, 5_000, 3
    got = {(r.window_start, r["rank"]): (r.item, r.sales) for r in sliding_top_n(df, "item", "ts", size, slide, n).collect()}
    # Brute force: every window start that holds an event, counted from the raw events.
    starts = {s for _, ms in events for s in range((ms // slide) * slide - size + slide, (ms // slide) * slide + 1, slide)}
    expected = {}
    for s in starts:
        counts = {}
        for item, ms in events:
            if s <= ms < s + size:
                counts[item] = counts.get(item, 0) + 1
        best = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:n]
        for rank, (item, c) in enumerate(best, 1):
            expected[(s, rank)] = (item, c)
    got_ms = {(int(k[0].timestamp() * 1000), k[1]): v for k, v in got.items()}
    assert got_ms == expected
    from riverbend.operators.sliding_topn import item_segments, pruned_top_n_from_segments

    for candidates, block in ((2, 1), (3, 2), (16, 4)):
        pruned = pruned_top_n_from_segments(item_segments(df, "item", "ts", size, slide), "item", size, slide, n,
                                            candidates=candidates, block=block)
        assert {(int(r.window_start.timestamp() * 1000), r["rank"]): (r.item, r.sales)
                for r in pruned.collect()} == expected


def test_window_cogroup_hands_both_sides_to_the_callback(spark):
    from riverbend.operators.window_process import window_cogroup

    # Trades and snapshots made up for the test; times are ms after an epoch-aligned origin, 3 s windows.
    trades = spark.createDataFrame([(1000, "A", 10.0), (2900, "B", 20.0)], "t long, code string, v double")
    quotes = spark.createDataFrame([(2000, "A", 11.0), (2500, "A", 12.0), (3000, "B", 21.0)],
                                   "t long, code string, v double")

    def sizes(key, start, end, left, right):
        return [{"code": key[0], "start_ms": int(start.timestamp() * 1000), "l": len(left), "r": len(right),
                 "lsum": float(left["v"].sum()), "rsum": float(right["v"].sum())}]

    out = window_cogroup(trades, quotes, ["code"], "t", "t", 3000, sizes,
                         "code string, start_ms long, l long, r long, lsum double, rsum double")
    got = sorted(tuple(r) for r in out.collect())
    assert got == [("A", 0, 1, 2, 10.0, 23.0), ("B", 0, 1, 0, 20.0, 0.0), ("B", 3000, 0, 1, 0.0, 21.0)]


def test_window_callback_groups_null_keys_together(spark):
    rows = [(i * 100, None if i % 2 else 7, 1) for i in range(20)]
    df = spark.createDataFrame(rows, "tick_ms long, key long, value long")

    def count(key, start, end, group):
        return {"key": key[0], "window_start": start, "window_end": end, "ticks": len(group),
                "total": int(group["value"].sum())}

    out = window_process(df, "tick_ms", 5000, ["key"], count,
                         "key bigint, window_start timestamp, window_end timestamp, ticks bigint, total bigint")
    assert sorted((r.key is None, r.ticks) for r in out.collect()) == [(False, 10), (True, 10)]


def test_windows_cut_by_batches_reach_the_callback_whole():
    import pandas as pd

    from riverbend.operators.window_process import call_per_window

    # made-up rows: key, first ms of the window, value
    rows = pd.DataFrame([(1, 0, 1), (1, 0, 2), (1, 5, 3), (2, 5, 4), (2, 5, 5), (2, 5, 6), (2, 10, 7), (3, 0, 8)], columns=["key", "at", "value"])

    def seen(key, start, end, window):
        assert list(window.index) == list(range(len(window))) and list(window.columns) == ["key", "value"]
        return {"key": key[0], "ms": start.value // 10**6, "size": (end - start).value // 10**6, "values": list(window["value"])}

    expected = [(1, 0, 5, [1, 2]), (1, 5, 5, [3]), (2, 5, 5, [4, 5, 6]), (2, 10, 5, [7]), (3, 0, 5, [8])]
    for size in range(1, 9):
        batches = (rows.iloc[i:i + size] for i in range(0, 8, size))
        assert [tuple(found.values()) for found in call_per_window(seen, batches, ["key"], "at", 5)] == expected
