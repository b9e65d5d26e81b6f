"""Event-time windows on streams whose results come once, when the windows close.

A window closes when the watermark passes its end.  The watermark trails the
newest event time by an allowed delay, and with several feeds it follows the
slowest one.  So the last windows would stay open for ever after the last
event: when an input has ended, a row without content but with a far-off event
time is sent after it (``end_input``), which closes them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from riverbend.functions.times import floor_ms
from riverbend.operators.window_process import call_per_window
from riverbend.streaming.runner import run_append

#: Event time of the row that ends an input; later than any event.
END_OF_INPUT = dt.datetime(2200, 1, 1, tzinfo=dt.timezone.utc)
#: Windows whose rows are kept together in the state.
WINDOWS_TOGETHER = 16


def timed_feed(rows: DataFrame, time: str, delay: str, end_dir: str) -> DataFrame:
    """The stream ``rows`` under a watermark on ``time``, with what ``end_input`` writes to ``end_dir`` after it."""
    spark = rows.sparkSession
    spark.createDataFrame([], rows.schema).write.mode("append").parquet(end_dir)  # the folder has to exist
    return rows.unionByName(spark.readStream.schema(rows.schema).parquet(end_dir)).withWatermark(time, delay)


def end_input(feed: DataFrame, time: str, end_dir: str) -> None:
    """Say that ``feed`` has ended, which closes its windows the next time that the query runs."""
    nothing = [F.lit(END_OF_INPUT if field.name == time else None).cast(field.dataType).alias(field.name) for field in feed.schema]
    feed.sparkSession.range(1).select(*nothing).write.mode("append").parquet(end_dir)


def run_feeds(build: Callable[..., DataFrame], feeds: Sequence[tuple[DataFrame, str]], delay: str, work: str,
              ended: bool = True) -> DataFrame:
    """Run ``build(*timed feeds)``, appending its rows under ``work``; returns all that have come so far.

    ``feeds`` lists each stream with its event-time column.  Works through
    what is there, going on from the last run in the same ``work`` folder, and
    with ``ended`` closes the windows that are left.
    """
    spark = feeds[0][0].sparkSession
    folders = [f"{work}/end-{i}" for i in range(len(feeds))]
    result = build(*(timed_feed(rows, time, delay, folder) for (rows, time), folder in zip(feeds, folders)))
    run_append(result, "parquet", f"{work}/out", f"{work}/checkpoint")
    if ended:
        for (rows, time), folder in zip(feeds, folders):
            end_input(rows, time, folder)
        run_append(result, "parquet", f"{work}/out", f"{work}/checkpoint")
    return spark.read.schema(result.schema).parquet(f"{work}/out")


def unmatched_in_window(left: DataFrame, right: DataFrame, key: str, time: str, size: str) -> DataFrame:
    """Rows of the stream ``left`` without a row of ``right`` of the same ``key`` in the same tumbling window of ``time``.

    Both need a watermark.  A row comes out with its ``window`` once both have
    passed that.  The state has one entry for each key and window, with the
    rows of ``left`` in it and whether ``right`` has any.
    """
    rows = left.select(time, key, F.struct(*left.columns).alias("_row"))
    others = right.select(time, key, F.lit(None).cast(rows.schema["_row"].dataType).alias("_row"))
    # null keys match nothing; a filter for them would also take out the row that ends the input
    is_match = F.col("_row").isNull() & F.col(key).isNotNull()
    held = rows.union(others).groupBy(F.window(time, size), key).agg(
        F.collect_list("_row").alias("_rows"), F.max(is_match).alias("_is_matched"))
    return held.where(~F.col("_is_matched")).select("window", F.inline("_rows"))


def _packed(rows: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema) as writer:
        writer.write_table(rows)
    return sink.getvalue().to_pybytes()


def window_process_stream(stream: DataFrame, ms: str, size_ms: int, keys: Sequence[str],
                          fn: Callable[[tuple, pd.Timestamp, pd.Timestamp, pd.DataFrame], dict],
                          schema: str) -> DataFrame:
    """Call ``fn(key, window_start, window_end, rows)`` for each key and tumbling window, once the window has closed.

    The stream form of ``operators.window_process``; ``stream`` needs a
    watermark, and ``ms`` is its event time in epoch milliseconds.  Rows are
    kept in the state of a few groups of keys for each ``WINDOWS_TOGETHER``
    windows, with an event-time timer for the next window that closes.  Rows
    that are later than the watermark are dropped.
    """
    groups = int(stream.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = stream.select("*", floor_ms(ms, size_ms * WINDOWS_TOGETHER).alias("_span"), floor_ms(ms, size_ms).alias("_start"),
                           F.pmod(F.xxhash64(*keys), F.lit(groups)).alias("_group"))

    def step(group: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if pd.isna(group[0]):
            return  # the row that ends the input
        held = [pa.ipc.open_stream(state.get[0]).read_all()] if state.exists else []
        if state.hasTimedOut:
            is_closed = pc.less_equal(held[0]["_start"], state.getCurrentWatermarkMs() - size_ms)
            closed = held[0].filter(is_closed).to_pandas().sort_values([*keys, "_start"], ignore_index=True)
            yield pd.DataFrame(call_per_window(fn, iter([closed]), keys, "_start", size_ms))
            rest = held[0].filter(pc.invert(is_closed))
        else:
            new = [pa.Table.from_pandas(batch.drop(columns=["_span", "_group"]), preserve_index=False) for batch in batches]
            rest = pa.concat_tables([*held, *new], promote_options="permissive")
        if len(rest):
            state.update((_packed(rest),))
            state.setTimeoutTimestamp(pc.min(rest["_start"]).as_py() + size_ms - 1)  # goes off once the watermark is past it
        else:
            state.remove()

    return placed.groupBy("_span", "_group").applyInPandasWithState(
        step, schema, "rows binary", "append", GroupStateTimeout.EventTimeTimeout)


def follow_in_order(stream: DataFrame, key: str, ms: str, order: Sequence[str],
                    step: Callable[[int | None, pd.DataFrame], tuple[int | None, pd.DataFrame]], schema: str) -> DataFrame:
    """Hand each ``key``'s rows to ``step(carried, rows)`` in their ``order``, whatever order they come in.

    ``step`` returns what to carry on to the key's next rows (None at first)
    and the rows to emit.  ``stream`` needs a watermark; rows wait in the state
    until it has passed ``ms``, their event time in epoch milliseconds, so that
    nothing earlier can follow.
    """
    columns = T.StructType.fromDDL(schema).names

    def follow(group: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if pd.isna(group[0]):
            return  # the row that ends the input
        packed, carried = state.get if state.exists else (None, None)
        held = [pa.ipc.open_stream(packed).read_all()] if packed else []
        if not state.hasTimedOut:
            held += [pa.Table.from_pandas(batch, preserve_index=False) for batch in batches]
        rows = pa.concat_tables(held, promote_options="permissive")
        has_passed = pc.less_equal(rows[ms], state.getCurrentWatermarkMs())
        due, rest = rows.filter(has_passed), rows.filter(pc.invert(has_passed))
        if len(due):
            carried, found = step(carried, due.sort_by([(name, "ascending") for name in order]).to_pandas())
            yield found[columns]
        state.update((_packed(rest) if len(rest) else None, carried))
        if len(rest):
            state.setTimeoutTimestamp(pc.min(rest[ms]).as_py())

    return stream.groupBy(key).applyInPandasWithState(follow, schema, "rows binary, carried long", "append", GroupStateTimeout.EventTimeTimeout)
