"""First-N, per-group first-N/top-N, global top-N and per-partition sorts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def first_n(df: DataFrame, n: int, order: Sequence[str | Column]) -> DataFrame:
    """The first ``n`` rows along ``order`` (a global top-N: a bounded sort per task, then a merge)."""
    return df.orderBy(*_cols(order)).limit(n)


def group_first_n(df: DataFrame, keys: Sequence[str], n: int, order: Sequence[str | Column],
                  rank_col: str | None = None) -> DataFrame:
    """Up to ``n`` rows per key along ``order``.

    Planned as a window group limit: each task keeps only its best ``n`` rows
    per key before the shuffle, so a hot key costs ``n`` rows per task.
    """
    w = Window.partitionBy(*keys).orderBy(*_cols(order))
    rank = rank_col or "_rank"
    out = df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= n)
    return out if rank_col else out.drop(rank)


def top_n(df: DataFrame, n: int, order: Sequence[str | Column], rank_col: str = "rank") -> DataFrame:
    """Global top ``n`` with a 1-based rank column, rows in rank order."""
    top = df.orderBy(*_cols(order)).limit(n)
    w = Window.orderBy(*_cols(order))
    return top.withColumn(rank_col, F.row_number().over(w).cast("int"))


def sort_partitions(df: DataFrame, order: Sequence[str | Column]) -> DataFrame:
    """Sort inside each partition only; no rows move between partitions."""
    return df.sortWithinPartitions(*_cols(order))
