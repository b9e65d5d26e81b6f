"""Pushing rows onto a list in a key-value store (Redis-style ``LPUSH``).

Every partition opens one client, pushes its values in pipelined chunks and
closes it; values of one task keep their order (a later row ends nearer the
head), the order across tasks is open.  A retried task pushes its values
again, so the sink is at-least-once.

The client comes from a factory argument, so the same code drives a real
store or any object with ``lpush(key, *values)`` and ``close()``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def redis_client_factory(host: str, port: int = 6379, db: int = 0, password: str | None = None) -> Callable:
    """Factory of ``redis`` clients (the package must be installed on the executors)."""

    def make():
        import redis  # imported on the executor, where the client is used

        return redis.Redis(host=host, port=port, db=db, password=password)

    return make


def _push_partition(rows: Iterable, key: str, column: str, factory: Callable, chunk: int) -> None:
    client = factory()
    try:
        buf = []
        for row in rows:
            buf.append(row[column])
            if len(buf) >= chunk:
                client.lpush(key, *buf)
                buf = []
        if buf:
            client.lpush(key, *buf)
    finally:
        client.close()


def list_push(df: DataFrame, key: str, column: str, client_factory: Callable, chunk: int = 500) -> None:
    """``LPUSH key value`` for every row's ``column`` value, one client per partition."""
    df.select(column).foreachPartition(lambda rows: _push_partition(rows, key, column, client_factory, chunk))


def list_push_stream(stream: DataFrame, key: str, column: str, client_factory: Callable, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Push every micro-batch of a stream onto the list."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        list_push(batch, key, column, client_factory)

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    q = writer.start()
    if available_now:
        q.awaitTermination()
    return q
