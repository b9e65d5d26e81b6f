"""Prefix (running) aggregates along an arrival order, computed without a single task.

Running totals, per-key row numbers and watermarks are all prefix aggregates:
the value for a row depends on every row of its key (or of the whole input)
that arrived before it.  A plain ``Window.partitionBy(key).orderBy(order)``
sends a whole key -- possibly a third of the data -- through one task, and an
unkeyed one sends everything through one task.

Here the order is cut into ranges of about equal size, whatever the skew of any
key.  One aggregate per range and key gives what earlier ranges add up to, and
that enters each range as its first row.  So every range is finished by itself,
and the raw rows are shuffled once.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROWS_PER_RANGE = 2_000_000
#: Rows whose running states are held at a time.
ROWS_AT_ONCE = 256
RANGE, _IS_ROW, _VALUE, _BEFORE = "_prefix_range", "_prefix_is_row", "_prefix_value", "_prefix_before"
_AGGREGATES = {"sum": F.sum, "count": F.sum, "max": F.max, "min": F.min}
#: How two numbers become one, and the number that changes nothing.
_COMBINED = {"sum": (np.add, 0), "max": (np.maximum, np.iinfo(np.int64).min), "min": (np.minimum, np.iinfo(np.int64).max)}


def order_numbers(df: DataFrame, order: Sequence[str | Column]) -> list[Column]:
    """The numeric ``order`` columns as whole numbers that sort alike, timestamps in microseconds, NULL first."""
    numbers = []
    for column, field in zip(order, df.select(*order).schema):
        column = F.col(column) if isinstance(column, str) else column
        if isinstance(field.dataType, (T.TimestampType, T.TimestampNTZType)):
            column = F.unix_micros(column.cast("timestamp"))
        elif isinstance(field.dataType, T.DateType):
            column = F.unix_date(column)
        elif not isinstance(field.dataType, T.IntegralType):
            break
        numbers.append(F.coalesce(column.cast("long"), F.lit(-(1 << 63))))
    return numbers


def _with_cuts_passed(df: DataFrame, number: Column, cuts: list[float], name: str) -> DataFrame:
    """Add ``name``: how many of the sorted ``cuts`` are at or below ``number``."""
    if not cuts:
        return df.withColumn(name, F.lit(0))
    splits = [-math.inf, *cuts, math.inf]
    placed = Bucketizer(splits=splits, inputCol="_cut_in", outputCol="_cut_out").transform(
        df.withColumn("_cut_in", number.cast("double")))
    return placed.withColumn(name, F.col("_cut_out").cast("int")).drop("_cut_in", "_cut_out")


def with_ranges(df: DataFrame, order: Sequence[str | Column], n: int | None = None) -> tuple[DataFrame, int]:
    """Add the number of the range of the order that a row is in; also returns how many numbers there are.

    Ranges are cut at ``n`` quantiles of the first order column (by default,
    one for every ``ROWS_PER_RANGE`` rows), and where many rows are tied on
    it, at quantiles of the second.  The first column must be a whole number,
    a date or a timestamp.  A row's number depends on the row alone and never
    falls along the order.
    """
    n = n or max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(df.count() / ROWS_PER_RANGE))
    first, *others = order_numbers(df, order)

    def quantiles(rows: DataFrame, number: Column, count: int) -> list[float]:
        shares = [i / count for i in range(1, count)]
        return rows.select(number.cast("double").alias("o")).approxQuantile("o", shares, min(0.001, 0.25 / count)) if shares else []

    found = quantiles(df, first, n)
    tied = sorted({a for a, b in zip(found, found[1:]) if a == b}) if others else []
    after_tied = [math.nextafter(value, math.inf) for value in tied]
    cuts = sorted({*found, *after_tied})
    ranged = _with_cuts_passed(df, first, cuts, RANGE)
    if not tied:
        return ranged, len(cuts) + 1
    is_tied = first.cast("double").isin(tied)
    inner = sorted(set(quantiles(df.where(is_tied), others[0], len(found) - len(set(found)) + 2)))
    ranged = _with_cuts_passed(ranged, first, after_tied, "_tied_before")
    ranged = _with_cuts_passed(ranged, others[0], inner, "_inner")
    number = F.col(RANGE) + len(inner) * F.col("_tied_before") + F.when(is_tied, F.col("_inner")).otherwise(0)
    return ranged.withColumn(RANGE, number).drop("_tied_before", "_inner"), len(cuts) + 1 + len(inner) * len(tied)


def ordered_prefix(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                   aggs: dict[str, tuple[str, Column]], inclusive: bool = True,
                   num_ranges: int | None = None) -> DataFrame:
    """Add one prefix aggregate column per entry of ``aggs``.

    ``aggs`` maps an output name to ``(kind, expression)`` with kind one of
    ``sum``, ``max``, ``min`` or ``count``.  With ``inclusive`` the row itself
    is part of its prefix; otherwise only rows strictly before it in
    ``order`` (ties in ``order`` must not occur).  An empty prefix gives
    0 for ``sum``/``count`` and null for ``max``/``min``.
    """
    for kind, _ in aggs.values():
        if kind not in _AGGREGATES:
            raise ValueError(f"unsupported prefix aggregate {kind!r}")
    values = {name: f"{_VALUE}_{i}" for i, name in enumerate(aggs)}
    ranged, _ = with_ranges(df.select("*", *(
        (expr.isNotNull().cast("long") if kind == "count" else expr).alias(values[name])
        for name, (kind, expr) in aggs.items())), order, num_ranges)

    def aggregated(over=None) -> dict[str, Column]:
        found = {name: _AGGREGATES[kind](values[name]) for name, (kind, _) in aggs.items()}
        return {name: value.over(over) for name, value in found.items()} if over else found

    earlier = Window.partitionBy(*keys).orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    before = (
        ranged.groupBy(RANGE, *keys).agg(*(value.alias(values[name]) for name, value in aggregated().items()))
        .select(RANGE, *keys, F.lit(False).alias(_IS_ROW),
                *(value.alias(values[name]) for name, value in aggregated(earlier).items()))
    )
    inside = Window.partitionBy(RANGE, *keys).orderBy(_IS_ROW, *order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow if inclusive else -1)
    running = {name: F.coalesce(value, F.lit(0)) if aggs[name][0] in ("sum", "count") else value
               for name, value in aggregated(inside).items()}
    return (
        ranged.withColumn(_IS_ROW, F.lit(True)).unionByName(before, allowMissingColumns=True)
        .select(*df.columns, _IS_ROW, *(value.alias(name) for name, value in running.items()))
        .where(_IS_ROW).drop(_IS_ROW)
    )


def row_number_in_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], name: str = "row_no",
                      num_ranges: int | None = None) -> DataFrame:
    """1-based position of each row within its key along ``order``."""
    return ordered_prefix(df, keys, order, {name: ("count", F.lit(1))}, num_ranges=num_ranges)


def with_running_state(df: DataFrame, order: Sequence[str], by: str, value: Column, kind: str,
                       look: Callable[[np.ndarray, np.ndarray, np.ndarray], pa.Array], result: str, result_type: T.DataType,
                       inclusive: bool = True, start: dict[str, int] | None = None,
                       num_ranges: int | None = None) -> DataFrame:
    """Add ``result``: what ``look`` reads from the state of all ``by`` values when a row arrives.

    The state maps each ``by`` seen so far to the ``sum``, ``max`` or ``min``
    of its whole-number ``value``, the row's own included if ``inclusive``;
    ``start`` is the state before the first row.  Rows where either is NULL
    leave the state as it is.  Any number of ``by`` values may occur.

    ``look(names, numbers, seen)`` gets many rows at a time: the ``by`` values,
    and two arrays with a line for each row and a column for each name, of
    which ``seen`` tells where there is a number yet.
    """
    ranged, count = with_ranges(df.withColumn(_VALUE, value.cast("long")), order, num_ranges)
    along = Window.partitionBy(by).orderBy(RANGE)
    # what a value adds up to holds from the next range to the one where it is found again
    holds = F.sequence(F.col(RANGE) + 1, F.coalesce(F.lead(RANGE).over(along), F.lit(count)))
    before = (
        ranged.where(F.col(by).isNotNull() & F.col(_VALUE).isNotNull())
        .groupBy(RANGE, by).agg(_AGGREGATES[kind](_VALUE).alias(_VALUE))
        .select(by, _AGGREGATES[kind](_VALUE).over(along).alias(_VALUE), holds.alias("ranges"))
        .select(by, _VALUE, F.explode("ranges").alias(RANGE))
        .groupBy(RANGE).agg(F.map_from_entries(F.collect_list(F.struct(by, _VALUE))).alias(_BEFORE))
    )
    marked = (
        ranged.unionByName(before, allowMissingColumns=True)
        .repartition(RANGE).sortWithinPartitions(RANGE, F.col(_BEFORE).isNull(), *order)
    )
    (combine, neutral), columns, first = _COMBINED[kind], df.columns, start or {}
    schema = T.StructType([*marked.select(*columns).schema, T.StructField(result, result_type)])

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, places, numbers, seen = None, {}, np.array([], np.int64), np.array([], bool)
        for part in (batch.slice(row, ROWS_AT_ONCE) for batch in batches for row in range(0, len(batch), ROWS_AT_ONCE)):
            ranges = part[RANGE].to_numpy(zero_copy_only=False)
            edges = [0, *(np.flatnonzero(np.diff(ranges)) + 1), len(part)]
            for lo, hi in zip(edges, edges[1:]):
                rows = part.slice(lo, hi - lo)
                if ranges[lo] != at:
                    at, state = ranges[lo], dict(first)
                    if rows[_BEFORE][0].is_valid:
                        for name, number in rows[_BEFORE][0].as_py():
                            state[name] = int(combine(state.get(name, neutral), number))
                        rows = rows.slice(1)
                    places = {name: place for place, name in enumerate(state)}
                    numbers, seen = np.array([*state.values()], np.int64), np.ones(len(state), bool)
                named = rows[by].dictionary_encode()
                place = np.array([*(places.setdefault(name, len(places)) for name in named.dictionary.to_pylist()), -1])
                more = len(places) - len(numbers)
                numbers, seen = np.append(numbers, np.full(more, neutral)), np.append(seen, np.zeros(more, bool))
                # line 0 is the state before the first row, line i that after row i
                steps, news = np.full((len(rows) + 1, len(places)), neutral), np.zeros((len(rows) + 1, len(places)), bool)
                steps[0], news[0] = numbers, seen
                counts = np.flatnonzero(pc.and_(rows[by].is_valid(), rows[_VALUE].is_valid()).to_numpy(zero_copy_only=False))
                which = place[named.indices.fill_null(-1).to_numpy(zero_copy_only=False)][counts]
                steps[counts + 1, which] = rows[_VALUE].fill_null(0).to_numpy(zero_copy_only=False)[counts]
                news[counts + 1, which] = True
                steps, news = combine.accumulate(steps), np.logical_or.accumulate(news)
                numbers, seen = steps[-1], news[-1]
                shown = slice(1, None) if inclusive else slice(None, -1)
                found = look(np.array([*places], object), steps[shown], news[shown])
                yield from pa.Table.from_batches([rows]).select(columns).append_column(result, found).to_batches()

    return marked.mapInArrow(walk, schema)


def lowest_of(count: int) -> Callable[[np.ndarray, np.ndarray, np.ndarray], pa.Array]:
    """For ``with_running_state``: the lowest number of all names, null until ``count`` names have one."""

    def look(names: np.ndarray, numbers: np.ndarray, seen: np.ndarray) -> pa.Array:
        lowest = np.where(seen, numbers, np.iinfo(np.int64).max).min(axis=1, initial=np.iinfo(np.int64).max)
        return pa.array(lowest, mask=seen.sum(axis=1) < max(count, 1))

    return look


def as_maps(names: np.ndarray, numbers: np.ndarray, seen: np.ndarray) -> pa.Array:
    """For ``with_running_state``: a map of all names that have a number."""
    ends = np.append(0, np.cumsum(seen.sum(axis=1)))
    return pa.MapArray.from_arrays(pa.array(ends, pa.int32()), pa.array(names[np.nonzero(seen)[1]], pa.string()), pa.array(numbers[seen]))
