"""Tumbling and sliding event-time windows.

Windows are epoch-aligned and half-open ``[start, end)``.  Times are epoch
milliseconds (``bigint``) so window arithmetic is exact integer work.

Sliding windows are computed with panes ("No Pane, No Gain", Li et al.,
SIGMOD Record 2005): rows are first aggregated per pane of
``gcd(size, slide)`` milliseconds, and only the pane partials are fanned out
to the ``size / slide`` windows that contain them.  The raw rows are never
replicated, which matters when one row would otherwise enter hundreds of
windows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverbend.functions.times import floor_ms


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tumbling_aggregate(df: DataFrame, ms: str | Column, size_ms: int, keys: Sequence[str],
                       aggs: Sequence[Column]) -> DataFrame:
    """Aggregate rows per key and tumbling window.

    Output columns: ``keys``, ``window_start``, ``window_end`` (timestamps),
    then the aggregate columns.
    """
    start = floor_ms(_col(ms), size_ms)
    out = df.groupBy(*keys, start.alias("_ws")).agg(*aggs)
    agg_names = [c for c in out.columns if c not in (*keys, "_ws")]
    return out.select(
        *keys,
        F.timestamp_millis("_ws").alias("window_start"),
        F.timestamp_millis(F.col("_ws") + F.lit(size_ms)).alias("window_end"),
        *agg_names,
    )


def window_starts_for_pane(pane_start: Column, pane_ms: int, size_ms: int, slide_ms: int) -> Column:
    """Array of the starts of all sliding windows that contain a pane.

    A window ``[s, s + size)`` with ``s`` a multiple of ``slide`` contains the
    pane starting at ``p`` when ``s <= p`` and ``p + pane <= s + size``.
    """
    last = pane_start - F.pmod(pane_start, F.lit(slide_ms))
    first_raw = pane_start + F.lit(pane_ms) - F.lit(size_ms)
    first = first_raw + F.pmod(-first_raw, F.lit(slide_ms))
    return F.sequence(first, last, F.lit(slide_ms).cast("bigint"))


def sliding_sums(df: DataFrame, ms: str | Column, size_ms: int, slide_ms: int, keys: Sequence[str],
                 values: dict[str, Column]) -> DataFrame:
    """Sums per key and sliding window, through pane pre-aggregation.

    ``values`` maps output names to additive expressions (use ``F.lit(1)`` for
    a count).  Output: ``keys``, ``window_start``, ``window_end``, then one
    ``bigint``/``double`` sum per value.
    """
    pane_ms = math.gcd(size_ms, slide_ms)
    pane = floor_ms(_col(ms), pane_ms).alias("_pane")
    partial = df.groupBy(*keys, pane).agg(*[F.sum(v).alias(n) for n, v in values.items()])
    fanned = partial.select(
        *keys,
        F.explode(window_starts_for_pane(F.col("_pane"), pane_ms, size_ms, slide_ms)).alias("_ws"),
        *values.keys(),
    )
    out = fanned.groupBy(*keys, "_ws").agg(*[F.sum(n).alias(n) for n in values])
    return out.select(
        *keys,
        F.timestamp_millis("_ws").alias("window_start"),
        F.timestamp_millis(F.col("_ws") + F.lit(size_ms)).alias("window_end"),
        *values.keys(),
    )
