"""Publishing records to a message log (Kafka-style topics).

Records are encoded once (:func:`riverbend.sources.message_log.encode_records`)
and handed to Spark's Kafka sink, which delivers at least once: a retried
task or a replayed micro-batch can publish a record twice.  Jobs that must
not be seen twice key every record by a stable id, and readers keep one
record per key (:func:`read_distinct_keys`).

``target`` is either a :class:`KafkaTarget` or a folder path; a folder holds
the topic's records as Parquet, which is how a topic is landed for replay or
audit and how the jobs run where no broker is reachable.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


@dataclass
class KafkaTarget:
    bootstrap_servers: str
    topic: str
    options: dict = field(default_factory=dict)


def publish(records: DataFrame, target: KafkaTarget | str) -> None:
    """Append encoded records (``key``, ``value``, optional ``timestamp``) to the target."""
    if isinstance(target, KafkaTarget):
        out = records
        if "timestamp" in records.columns:
            # The record time travels as a header next to the broker's own timestamp.
            out = records.withColumn("headers", F.array(F.struct(
                F.lit("event_time").alias("key"),
                F.date_format("timestamp", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").cast("binary").alias("value"))))
            out = out.drop("timestamp")
        writer = (out.write.format("kafka").option("kafka.bootstrap.servers", target.bootstrap_servers)
                  .option("topic", target.topic))
        for k, v in target.options.items():
            writer = writer.option(k, v)
        writer.save()
    else:
        records.write.mode("append").parquet(target)


def publish_stream(records: DataFrame, target: KafkaTarget | str, checkpoint: str,
                   available_now: bool = True) -> StreamingQuery:
    """Publish a stream of encoded records, micro-batch by micro-batch (at least once)."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        publish(batch, target)

    writer = records.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    q = writer.start()
    if available_now:
        q.awaitTermination()
    return q


def read_topic(spark: SparkSession, target: KafkaTarget | str) -> DataFrame:
    """All records of a topic as a batch: ``key``, ``value`` (binary) and ``timestamp``."""
    if isinstance(target, KafkaTarget):
        reader = (spark.read.format("kafka").option("kafka.bootstrap.servers", target.bootstrap_servers)
                  .option("subscribe", target.topic).option("startingOffsets", "earliest").option("includeHeaders", "true"))
        return with_event_time(reader.load())
    return spark.read.parquet(target)


def with_event_time(records: DataFrame) -> DataFrame:
    """``records`` with the time of their ``event_time`` header as ``timestamp``; the broker's time where there is none."""
    sent = F.filter("headers", lambda header: header["key"] == "event_time")
    return records.withColumn(
        "timestamp", F.coalesce(F.get(sent, 0)["value"].cast("string").cast("timestamp"), F.col("timestamp"))).drop("headers")


def read_distinct_keys(records: DataFrame) -> DataFrame:
    """A reader's view that keeps one record per key (repeated deliveries dropped)."""
    return records.dropDuplicates(["key"])
