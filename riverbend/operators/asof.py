"""As-of joins and sessions: rows matched or grouped by their neighbours along time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riverbend.operators.ordered import RANGE, ordered_prefix, with_ranges


def latest_before(left: DataFrame, right: DataFrame, keys: Sequence[str], time: str, tie: str) -> DataFrame:
    """Each row of ``left`` with the columns of the latest row of ``right`` that has its ``keys`` at or before its ``time``.

    Of rows of ``right`` with equal times the one with the largest ``tie``
    counts.  Rows of ``left`` without such a row have nulls there.  ``time`` is
    a whole number and never null.

    Both sides are laid along time and the latest row of ``right`` is carried
    forward, also over the ends of time ranges, so a key with many rows is
    spread over many tasks.
    """
    carried = [c for c in right.columns if c not in (*keys, time)]
    own = [c for c in left.columns if c not in (*keys, time)]
    both = (
        right.select(*keys, time, F.lit(0).alias("_side"), F.struct(time, tie, *(c for c in carried if c != tie)).alias("_right"))
        .unionByName(left.select(*keys, time, F.lit(1).alias("_side"), F.struct(*own).alias("_left")), allowMissingColumns=True)
    )
    met = ordered_prefix(both, keys, [time, "_side"], {"_latest": ("max", F.col("_right"))})
    return met.where("_side = 1").select(
        *keys, time, *(F.col(f"_left.`{c}`") for c in own), *(F.col(f"_latest.`{c}`") for c in carried))


def sessions(rows: DataFrame, key: str, time: str, gap: int, tie: str) -> DataFrame:
    """Stretches of a key's rows that follow each other in less than ``gap``: key, first, last, rows, and the silence after.

    ``time`` and ``gap`` are whole numbers; ``silence`` is null after a key's
    last session.  Sessions are first built inside time ranges, so raw rows of
    a key are spread over many tasks.  Then those that go on in the next range
    are joined; a key has at most one for each ``gap`` of time and each range.
    """
    ranged, _ = with_ranges(rows.select(key, time, tie), [time, tie])

    def starts(since: Column, along) -> Column:
        """How many rows up to this one begin a session, if each begins at ``time`` and the one before ended at ``since``."""
        return F.sum(F.when(F.col("first") - since < gap, 0).otherwise(1)).over(along)

    inside = Window.partitionBy(key, RANGE).orderBy("first")
    parts = (
        ranged.withColumnRenamed(time, "first").withColumn("since", F.lag("first").over(inside))
        .withColumn("number", starts(F.col("since"), inside))
        .groupBy(key, RANGE, "number").agg(F.min("first").alias("first"), F.max("first").alias("last"), F.count("*").alias("rows"))
    )
    # parts with equal ends are of one session, in whatever order they come
    along = Window.partitionBy(key).orderBy("first", "last")
    whole = (
        parts.withColumn("since", F.lag("last").over(along)).withColumn("number", starts(F.col("since"), along))
        .groupBy(key, "number").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("rows").alias("rows"))
    )
    following = F.lead("first").over(Window.partitionBy(key).orderBy("first"))
    return whole.select(key, "first", "last", "rows", (following - F.col("last")).alias("silence"))
