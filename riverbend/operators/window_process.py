"""Window callbacks: a user function sees the key, the window bounds and all its rows.

Built-in aggregates are preferred whenever they express the result; this is
for logic that needs the whole window at once.

Rows are hash-partitioned on (key, window) and sorted inside each partition,
so the rows of one window arrive contiguously.  A ``mapInPandas`` task then
walks its Arrow batches, cuts them at group boundaries and calls the function
once per complete window; a window that continues into the next batch is
carried over.  Only one window's rows are ever held at a time beyond the
current batch, and there is no per-window round trip between the JVM and
Python.  A hot key is cut into bounded time slices by the window itself.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverbend.functions.times import floor_ms

_WS = "_ws"


def _group_bounds(pdf: pd.DataFrame, cols: list[str]) -> np.ndarray:
    """Start offsets of the runs of equal ``cols`` values in a sorted frame, plus its length."""
    n = len(pdf)
    if n == 0:
        return np.array([0])
    change = np.zeros(n, dtype=bool)
    change[0] = True
    for c in cols:
        col = pdf[c]
        missing = col.isna().to_numpy()
        v = col.to_numpy()
        differs = (v[1:] != v[:-1]) & ~(missing[1:] & missing[:-1])
        change[1:] |= differs | (missing[1:] != missing[:-1])
    return np.append(np.flatnonzero(change), n)


def _whole_groups(batches: Iterator[pd.DataFrame], cols: Sequence[str]) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """The sorted rows as frames that hold groups as a whole, with their bounds; a group's pieces are joined once, when it ends."""
    pieces: list[pd.DataFrame] = []

    def joined() -> tuple[pd.DataFrame, np.ndarray]:
        group = pd.concat(pieces, ignore_index=True)
        return group, np.array([0, len(group)])

    for batch in batches:
        if batch.empty:
            continue
        bounds = _group_bounds(batch, cols)
        if pieces:
            meeting = pd.concat([pieces[-1].iloc[-1:], batch.iloc[:1]], ignore_index=True)
            if len(_group_bounds(meeting, cols)) > 2:
                yield joined()
                pieces = []
            elif len(bounds) > 2:
                pieces.append(batch.iloc[:bounds[1]])
                yield joined()
                pieces, bounds = [], bounds[1:]
        if len(bounds) > 2:
            yield batch.iloc[bounds[0]:bounds[-2]], bounds[:-1] - bounds[0]
        pieces.append(batch.iloc[bounds[-2]:])
    if pieces:
        yield joined()


def groups_of_sorted(batches: Iterator[pd.DataFrame], cols: Sequence[str]) -> Iterator[pd.DataFrame]:
    """Each group of the sorted rows as one frame."""
    for rows, bounds in _whole_groups(batches, cols):
        for first, end in zip(bounds, bounds[1:]):
            yield rows.iloc[first:end]


def call_per_window(fn: Callable[[tuple, pd.Timestamp, pd.Timestamp, pd.DataFrame], dict], batches: Iterator[pd.DataFrame],
                    keys: Sequence[str], start: str, size_ms: int) -> Iterator[dict]:
    """``fn(key, window_start, window_end, rows)`` for each window of rows sorted by ``keys`` and ``start``, the window's first ms.

    There may be a window for almost every row, so all that can be done for
    many windows at once is: a window then costs one small copy beside ``fn``.
    """
    for rows, bounds in _whole_groups(batches, [*keys, start]):
        starts, names, rest = rows[start].array, [rows[key].array for key in keys], rows.drop(columns=start)
        for first, end in zip(bounds, bounds[1:]):
            window = rest.iloc[first:end].copy()
            window.index = pd.RangeIndex(end - first)
            at = int(starts[first])
            yield fn(tuple(name[first] for name in names), pd.Timestamp(at, unit="ms", tz="UTC"),
                     pd.Timestamp(at + size_ms, unit="ms", tz="UTC"), window)


def _frames(rows: Iterator[dict], size: int = 10_000) -> Iterator[pd.DataFrame]:
    while held := list(islice(rows, size)):
        yield pd.DataFrame(held)


def window_process(df: DataFrame, ms: str | Column, size_ms: int, keys: Sequence[str],
                   fn: Callable[[tuple, pd.Timestamp, pd.Timestamp, pd.DataFrame], dict],
                   schema: str, num_partitions: int | None = None) -> DataFrame:
    """Call ``fn(key, window_start, window_end, rows)`` once per key and tumbling window.

    ``fn`` returns one output row as a dict matching ``schema``.
    """
    m = F.col(ms) if isinstance(ms, str) else ms
    key_list = list(keys)
    group_cols = [*key_list, _WS]
    # An explicit partition count keeps the Python work spread over all tasks;
    # adaptive execution would merge small partitions into a few.
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    arranged = (df.withColumn(_WS, floor_ms(m, size_ms))
                .repartition(n, *group_cols)
                .sortWithinPartitions(*group_cols))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _frames(call_per_window(fn, batches, key_list, _WS, size_ms))

    return arranged.mapInPandas(run, schema)


def window_cogroup(left: DataFrame, right: DataFrame, keys: Sequence[str], left_ms: str, right_ms: str, size_ms: int,
                   fn: Callable[[tuple, pd.Timestamp, pd.Timestamp, pd.DataFrame, pd.DataFrame], list[dict]],
                   schema: str, num_partitions: int | None = None) -> DataFrame:
    """Call ``fn(key, start, end, left_rows, right_rows)`` once per key and tumbling window present on either side.

    Either side's frame may be empty.  ``fn`` returns a list of output rows
    (dicts matching ``schema``).  Both inputs are tagged, merged, hash
    partitioned on (key, window) and sorted, then walked group by group as in
    :func:`window_process`.
    """
    key_list = list(keys)
    lcols = [c for c in left.columns if c not in key_list]
    rcols = [c for c in right.columns if c not in key_list]
    tagged_l = left.select(*key_list, floor_ms(F.col(left_ms), size_ms).alias(_WS), F.lit(0).alias("_side"),
                           *[F.col(c).alias(f"_l_{c}") for c in lcols])
    tagged_r = right.select(*key_list, floor_ms(F.col(right_ms), size_ms).alias(_WS), F.lit(1).alias("_side"),
                            *[F.col(c).alias(f"_r_{c}") for c in rcols])
    group_cols = [*key_list, _WS]
    n = num_partitions or int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    arranged = (tagged_l.unionByName(tagged_r, allowMissingColumns=True)
                .repartition(n, *group_cols).sortWithinPartitions(*group_cols, "_side"))

    def call(group: pd.DataFrame) -> list[dict]:
        start_ms = int(group[_WS].iloc[0])
        key = tuple(group[k].iloc[0] for k in key_list)
        side = group["_side"].to_numpy()
        lrows = group.loc[side == 0, [f"_l_{c}" for c in lcols]].set_axis(lcols, axis=1).reset_index(drop=True)
        rrows = group.loc[side == 1, [f"_r_{c}" for c in rcols]].set_axis(rcols, axis=1).reset_index(drop=True)
        return fn(key, pd.Timestamp(start_ms, unit="ms", tz="UTC"), pd.Timestamp(start_ms + size_ms, unit="ms", tz="UTC"),
                  lrows, rrows)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _frames(row for group in groups_of_sorted(batches, group_cols) for row in call(group))

    return arranged.mapInPandas(run, schema)
