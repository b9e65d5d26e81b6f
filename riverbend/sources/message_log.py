"""Message-log (Kafka-style) records: reading, decoding and encoding.

A record carries ``topic, partition, offset, timestamp, key, value`` with
binary key and value.  Spark's Kafka source yields exactly these columns;
a table with the same columns (for example a landed copy of a topic) is
decoded the same way, so the jobs do not care which one they read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str, starting_offsets: str = "earliest",
                 group_id: str | None = None, extra: dict | None = None) -> DataFrame:
    """Subscribe to a topic as a stream.

    Spark tracks its own offsets in the query checkpoint; on the first run
    ``starting_offsets`` applies (``earliest``, ``latest`` or a JSON map of a
    consumer group's committed offsets).
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if group_id:
        reader = reader.option("kafka.group.id", group_id)
    for k, v in (extra or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def utf8(c: Column | str) -> Column:
    """Binary to text as UTF-8, exactly (no trimming); NULL stays NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("string")


def decode_records(df: DataFrame, key: str = "key", value: str = "value", timestamp: str = "timestamp") -> DataFrame:
    """(topic, partition, offset, msg_time, msg_key, msg_value) with key and value as UTF-8 text."""
    return df.select("topic", "partition", "offset", F.col(timestamp).alias("msg_time"),
                     utf8(key).alias("msg_key"), utf8(value).alias("msg_value"))


def encode_records(df: DataFrame, key: Column, value: Column, timestamp: Column | None = None) -> DataFrame:
    """Records ready for a message-log sink: binary ``key`` and ``value``, optional ``timestamp``."""
    cols = [key.cast("string").cast("binary").alias("key"), value.cast("string").cast("binary").alias("value")]
    if timestamp is not None:
        cols.append(timestamp.alias("timestamp"))
    return df.select(*cols)
