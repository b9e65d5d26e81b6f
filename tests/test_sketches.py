"""Sliding top items from sketches that are too small for all items (made-up sales)."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from riverbend.operators.sliding_topn import approx_sliding_top_n


def test_counts_stay_within_the_bound(spark):
    rng, start, tracked = random.Random(3), dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc), 64
    sold = [(rng.choice(["a", "a", "b", "c-%d" % rng.randrange(400)]), rng.randrange(40)) for _ in range(3000)]
    events = spark.createDataFrame([(item, start + dt.timedelta(seconds=second)) for item, second in sold], "item string, at timestamp")
    found = approx_sliding_top_n(events, "item", "at", 8000, 1000, 2, tracked).selectExpr(
        "unix_seconds(window_start) AS s", "rank", "item", "sales").collect()
    assert len(found) == 2 * (40 + 7)
    for row in found:
        first = row.s - int(start.timestamp())
        counts = Counter(item for item, second in sold if first <= second < first + 8)
        assert abs(row.sales - counts[row.item]) <= 3.5 / tracked * counts.total()
        if 0 <= first <= 32:
            assert row.item == "ab"[row.rank - 1]
