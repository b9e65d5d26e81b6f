"""Top-N items of every sliding window, without replicating rows into each window.

A 1 h window sliding by 5 s puts every message in 720 windows; expanding the
rows that way costs 720 times the input.  Instead:

1. count messages per item and pane (a slide-sized, epoch-aligned bucket);
2. per item, turn pane counts into +count / -count events at the first and
   one-past-last window start that contains the pane; a running sum over an
   item's events gives its count as a step function of the window start, in
   segments of constant count;
3. expand each non-zero segment to the window starts it covers -- exactly
   the (window, item) pairs that have sales, each produced once -- and keep
   the best N items per window with a window group limit, which trims to N
   rows per window inside every task before the shuffle.

Panes follow "No Pane, No Gain" (Li et al., SIGMOD Record 2005).  The slide
must divide the window size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riverbend.functions.times import epoch_ms


def pane_counts(events: DataFrame, item: str, ts: str, slide_ms: int) -> DataFrame:
    """(item, p, c): messages per item and slide-sized pane (``p`` is the pane index)."""
    pane = F.floor(epoch_ms(ts) / F.lit(slide_ms)).cast("bigint")
    return events.groupBy(item, pane.alias("p")).agg(F.count(F.lit(1)).alias("c"))


def item_segments(events: DataFrame, item: str, ts: str, size_ms: int, slide_ms: int) -> DataFrame:
    """(item, first, last, sales): window-start indices ``first..last`` all with ``sales`` messages."""
    return segments_from_panes(pane_counts(events, item, ts, slide_ms), item, size_ms, slide_ms)


def segments_from_panes(panes: DataFrame, item: str, size_ms: int, slide_ms: int) -> DataFrame:
    """Constant-count segments of window starts from (item, p, c) pane counts."""
    if size_ms % slide_ms:
        raise ValueError("the slide must divide the window size")
    span = size_ms // slide_ms
    deltas = panes.select(item, F.explode(F.array(
        F.struct((F.col("p") - F.lit(span - 1)).alias("s"), F.col("c").alias("d")),
        F.struct((F.col("p") + F.lit(1)).alias("s"), (-F.col("c")).alias("d")))).alias("e"))
    net = deltas.groupBy(item, F.col("e.s").alias("s")).agg(F.sum("e.d").alias("d"))
    w = Window.partitionBy(item).orderBy("s")
    steps = net.select(item, "s", F.sum("d").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("sales"),
                       F.lead("s").over(w).alias("next_s"))
    return steps.where(F.col("sales") > 0).select(item, F.col("s").alias("first"),
                                                  (F.col("next_s") - 1).alias("last"), "sales")


def sliding_top_n(events: DataFrame, item: str, ts: str, size_ms: int, slide_ms: int, n: int) -> DataFrame:
    """(window_start, window_end, rank, item, sales): best ``n`` items per sliding window.

    Ranked by sales descending, ties by item ascending.
    """
    return pruned_top_n_from_segments(item_segments(events, item, ts, size_ms, slide_ms), item, size_ms, slide_ms, n)


def top_n_from_panes(panes: DataFrame, item: str, size_ms: int, slide_ms: int, n: int) -> DataFrame:
    """Sliding top-N from pane counts already aggregated elsewhere (for example by a stream)."""
    return pruned_top_n_from_segments(segments_from_panes(panes, item, size_ms, slide_ms), item, size_ms, slide_ms, n)


def _div(c, k: int):
    return F.call_function("div", c, F.lit(k).cast("bigint"))


def bar_per_block(seg: DataFrame, item: str, n: int, candidates: int, block: int) -> DataFrame:
    """(b, bar): per block ``b`` of ``block`` window starts, a count every top-``n`` item reaches.

    For each window the ``n``-th best count among a few candidate items (the
    highest peak counts) is a lower bound of the window's true ``n``-th best
    count, since the candidates are a subset of all items.  The bar of a block
    is the smallest such bound over all its windows; a block with a window
    where fewer than ``n`` candidates sell gets no bar (0).  Only the
    candidates' counts are expanded to windows.
    """
    peaks = seg.groupBy(item).agg(F.max("sales").alias("peak"))
    chosen = peaks.orderBy(F.col("peak").desc(), F.col(item).asc()).limit(candidates).select(item)
    cand = seg.join(F.broadcast(chosen), [item])
    per_window = cand.select(item, "sales", F.explode(F.sequence("first", "last")).alias("s"))
    w = Window.partitionBy("s").orderBy(F.col("sales").desc(), F.col(item).asc())
    nth = per_window.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == n)
    full = nth.groupBy(_div(F.col("s"), block).alias("b")).agg(F.min("sales").alias("bar"),
                                                               F.count(F.lit(1)).alias("covered"))
    return full.where(F.col("covered") == block).select("b", "bar")


def pruned_top_n_from_segments(seg: DataFrame, item: str, size_ms: int, slide_ms: int, n: int,
                               candidates: int = 16, block: int = 24) -> DataFrame:
    """The same result as :func:`top_n_from_segments`, expanding only segments that can rank.

    A segment is expanded over a block of windows only when its count reaches
    the block's bar (:func:`bar_per_block`); anything below it is beaten by at
    least ``n`` items in every window of the block.  The result stays exact,
    while the long tail of rarely sold items is never expanded to windows.
    """
    bars = bar_per_block(seg, item, n, candidates, block)
    per_block = seg.select(item, "sales", "first", "last",
                           F.explode(F.sequence(_div(F.col("first"), block), _div(F.col("last"), block))).alias("b"))
    kept = per_block.join(bars, ["b"], "left").where(
        F.col("bar").isNull() | (F.col("sales") >= F.col("bar")))
    lo = F.greatest(F.col("first"), F.col("b") * F.lit(block))
    hi = F.least(F.col("last"), F.col("b") * F.lit(block) + F.lit(block - 1))
    clipped = kept.select(item, "sales", lo.alias("first"), hi.alias("last"))
    return top_n_from_segments(clipped, item, size_ms, slide_ms, n)


def top_n_from_segments(seg: DataFrame, item: str, size_ms: int, slide_ms: int, n: int) -> DataFrame:
    """Expand constant-count segments to their window starts and keep the best ``n`` per window."""
    per_window = seg.select(item, "sales", F.explode(F.sequence("first", "last")).alias("s"))
    w = Window.partitionBy("s").orderBy(F.col("sales").desc(), F.col(item).asc())
    top = per_window.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    start = F.col("s") * F.lit(slide_ms)
    return top.select(F.timestamp_millis(start).alias("window_start"),
                      F.timestamp_millis(start + F.lit(size_ms)).alias("window_end"),
                      F.col("rank").cast("int"), F.col(item).alias("item"), F.col("sales").cast("bigint"))


def approx_sliding_top_n(events: DataFrame, item: str, ts: str, size_ms: int, slide_ms: int, n: int, tracked: int) -> DataFrame:
    """(window_start, rank, item, sales): about the best ``n`` items per sliding window, from sketches of bounded size.

    A sketch keeps at most ``tracked`` items (a power of 2).  Its counts are
    exact until there are more than three quarters of that; beyond it they are
    off by at most about ``3.5 / tracked`` of the window's messages.

    Each pane has one sketch.  Panes are put in blocks as long as a window, and
    merged along the block from either end.  A window that starts inside a
    block is the rest of that block and the beginning of the next, so it takes
    two sketches whatever its number of panes.
    """
    if size_ms % slide_ms:
        raise ValueError("the slide must divide the window size")
    span = size_ms // slide_ms
    panes = (
        events.select(item, F.floor(epoch_ms(ts) / F.lit(slide_ms)).cast("bigint").alias("p")).groupBy("p")
        .agg(F.expr(f"approx_top_k_accumulate(`{item}`, {tracked})").alias("sketch"))
        .withColumn("first", F.col("p") - F.pmod("p", F.lit(span)))
    )
    merged = F.expr(f"approx_top_k_combine(sketch, {tracked})")
    block = Window.partitionBy("first")
    along, back = block.orderBy("p"), block.orderBy(F.col("p").desc())
    so_far = (Window.unboundedPreceding, Window.currentRow)
    from_here = panes.select(merged.over(back.rowsBetween(*so_far)).alias("sketch"), F.sequence(
        F.coalesce(F.lag("p").over(along) + 1, F.col("first")), F.col("p")).alias("starts"))
    # a window that ends with its block is that whole block, which the other side has
    ends = F.least(F.coalesce(F.lead("p").over(along) - 1, F.col("first") + span - 2), F.col("first") + span - 2)
    up_to_here = panes.select("p", merged.over(along.rowsBetween(*so_far)).alias("sketch"), ends.alias("end")).where("end >= p").select(
        "sketch", F.sequence(F.col("p") - span + 1, F.col("end") - span + 1).alias("starts"))
    windows = from_here.union(up_to_here).select("sketch", F.explode("starts").alias("s")).groupBy("s").agg(merged.alias("sketch"))
    # some more than n, so that items with equal counts come in order
    found = F.expr(f"approx_top_k_estimate(sketch, {min(10 * n, tracked)})")
    ranked = F.slice(F.array_sort(F.transform(found, lambda one: F.struct((-one["count"]).alias("less"), one["item"].alias("item")))), 1, n)
    return windows.select("s", F.posexplode(ranked).alias("at", "one")).select(
        F.timestamp_millis(F.col("s") * slide_ms).alias("window_start"), (F.col("at") + 1).alias("rank"), "one.item",
        (-F.col("one.less")).cast("double").alias("sales"))
