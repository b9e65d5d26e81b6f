"""Event-time watermarks and late-data classification, row by row and repeatable.

For a row whose event time ``ms`` falls in the window ``[start, end)``:

* the watermark it meets is ``max(0, highest event time of all earlier rows)
  - delay`` (earlier along the arrival order; ``-delay`` for the first row);
  with several feeds it is the minimum of that value per feed, so the slowest
  feed holds the watermark back;
* it is **on time** if ``watermark < end - 1``, **late** if
  ``watermark >= end - 1 + lateness`` and **allowed** otherwise.

A window fires once with its on-time rows, then once more, cumulatively, for
every allowed row.  Late rows are dropped from the window and may be routed
to a side output.

The "highest earlier event time" is a prefix maximum along the arrival
order, computed range by range (:mod:`riverbend.operators.ordered`), so no
single task ever sees all rows.  One classification feeds every output
(summary, firings, late rows, reports), so a row can never be both counted
and reported late.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riverbend.functions.times import floor_ms
from riverbend.operators.ordered import lowest_of, ordered_prefix, with_running_state

ON_TIME = "on_time"
ALLOWED = "allowed"
LATE = "late"


def status_of(watermark: Column, window_end: Column, lateness_ms: int) -> Column:
    """``on_time``, ``allowed`` or ``late`` from the watermark a row meets and its window end."""
    return (F.when(watermark < window_end - 1, F.lit(ON_TIME))
            .when(watermark >= window_end - 1 + F.lit(lateness_ms), F.lit(LATE))
            .otherwise(F.lit(ALLOWED)))


def _watermark(seen: Column, delay_ms: int) -> Column:
    return F.greatest(F.coalesce(seen, F.lit(0)), F.lit(0)) - F.lit(delay_ms)


def classify(rows: DataFrame, ms: str, order: Sequence[str], size_ms: int, delay_ms: int, lateness_ms: int,
             feed: str | None = None, n_feeds: int = 0, seeds: dict[str, int] | None = None) -> DataFrame:
    """Add ``ws`` (window start, ms), ``watermark`` and ``status`` to every row.

    ``order`` is the arrival order and must be unique.  With ``feed`` the
    watermark is the minimum of each feed's own; ``n_feeds`` is how many feeds
    there are, those without rows here included.  ``seeds`` holds the highest
    event time seen before these rows (by earlier micro-batches of a stream)
    for each feed, or under ``""`` for the single watermark.
    """
    seeds = seeds or {}
    if feed is None:
        seen = ordered_prefix(rows, [], order, {"_seen": ("max", F.col(ms))}, inclusive=False).withColumn(
            "_seen", F.greatest("_seen", F.lit(seeds.get("")).cast("bigint")))
    else:
        # until every feed has delivered, the silent ones hold the watermark at its start
        seen = with_running_state(
            rows, order, feed, F.col(ms), "max", lowest_of(n_feeds), "_seen", T.LongType(), inclusive=False, start=seeds)
    return (
        seen.withColumn("ws", floor_ms(F.col(ms), size_ms))
        .withColumn("watermark", _watermark(F.col("_seen"), delay_ms).cast("bigint"))
        .withColumn("status", status_of(F.col("watermark"), F.col("ws") + F.lit(size_ms), lateness_ms))
        .drop("_seen")
    )


def count_feeds(df: DataFrame, feed: str) -> int:
    """How many different feeds ``df`` has."""
    return df.agg(F.count_distinct(feed)).first()[0]


def window_summary(classified: DataFrame, key: str, ms: str, size_ms: int) -> DataFrame:
    """Per key and window, the on-time rows: count, first and last event time."""
    on_time = classified.where(F.col("status") == ON_TIME)
    out = on_time.groupBy(key, "ws").agg(F.count(F.lit(1)).alias("rows"), F.min(ms).alias("_first"),
                                         F.max(ms).alias("_last"))
    return out.select(key, F.timestamp_millis("ws").alias("window_start"),
                      F.timestamp_millis(F.col("ws") + F.lit(size_ms)).alias("window_end"), "rows",
                      F.timestamp_millis("_first").alias("first_time"), F.timestamp_millis("_last").alias("last_time"))


def on_time_windows(classified: DataFrame, key: str, ms: str, before: DataFrame | None = None) -> DataFrame:
    """(key, ws, rows, first, last, fired) of the on-time rows per key and window, added to the windows ``before``."""
    found = classified.where(F.col("status") == ON_TIME).groupBy(key, "ws").agg(
        F.count(F.lit(1)).alias("rows"), F.min(ms).alias("first"), F.max(ms).alias("last"), F.lit(0).cast("bigint").alias("fired"))
    return _added_up(before.unionByName(found), key) if before else found


def _added_up(windows: DataFrame, key: str) -> DataFrame:
    return windows.groupBy(key, "ws").agg(*(how(name).alias(name) for how, name in (
        (F.sum, "rows"), (F.min, "first"), (F.max, "last"), (F.sum, "fired"))))


def firings_of(windows: DataFrame, classified: DataFrame, key: str, ms: str, order: Sequence[str], closed: Column) -> DataFrame:
    """What ``windows`` fire: first those that are ``closed`` and haven't yet, then once for every allowed row of ``classified``.

    Only allowed rows -- those arriving within the lateness span after their
    window closed -- go through a running window.
    """
    first = windows.where((F.col("fired") == 0) & closed).withColumn("fired", F.lit(1))
    w = Window.partitionBy(key, "ws").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    allowed = classified.where(F.col("status") == ALLOWED).select(
        key, "ws", F.count(F.lit(1)).over(w).alias("_k"), F.min(ms).over(w).alias("_rmin"), F.max(ms).over(w).alias("_rmax"))
    fired = F.when(F.col("fired").isNull(), 0).otherwise(F.greatest("fired", F.lit(1)))
    later = allowed.join(windows, [key, "ws"], "left").select(
        key, "ws", (F.coalesce("rows", F.lit(0)) + F.col("_k")).alias("rows"), F.least("first", "_rmin").alias("first"),
        F.greatest("last", "_rmax").alias("last"), (fired + F.col("_k")).alias("fired"))
    return first.unionByName(later).select(
        key, F.timestamp_millis("ws").alias("window_start"), F.col("fired").cast("int").alias("firing"), F.col("rows").cast("bigint"),
        F.timestamp_millis("first").alias("first_time"), F.timestamp_millis("last").alias("last_time"))


def windows_after(windows: DataFrame, classified: DataFrame, key: str, ms: str, closed: Column) -> DataFrame:
    """``windows`` once :func:`firings_of` has run: their rows with the allowed ones, and how often each has fired."""
    allowed = classified.where(F.col("status") == ALLOWED).groupBy(key, "ws").agg(
        F.count(F.lit(1)).alias("rows"), F.min(ms).alias("first"), F.max(ms).alias("last"), F.count(F.lit(1)).alias("fired"))
    fired = F.when((F.col("fired") == 0) & closed, 1).otherwise(F.col("fired"))
    return _added_up(windows.withColumn("fired", fired).unionByName(allowed), key)


def window_firings(classified: DataFrame, key: str, ms: str, order: Sequence[str]) -> DataFrame:
    """One row per window firing: the on-time firing, then one per allowed row, cumulative."""
    return firings_of(on_time_windows(classified, key, ms), classified, key, ms, order, F.lit(True))
