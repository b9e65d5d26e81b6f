"""Data distribution: rebalance, hash, range, user-rule placement and replication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rebalance(df: DataFrame, n: int) -> DataFrame:
    """Round-robin rows into ``n`` partitions of near-equal size, whatever the key skew."""
    return df.repartition(n)


def hash_partition(df: DataFrame, n: int, *keys: str) -> DataFrame:
    """All rows with equal keys in one of ``n`` partitions."""
    return df.repartition(n, *keys)


def range_partition(df: DataFrame, n: int, *keys: str) -> DataFrame:
    """Contiguous, disjoint key ranges per partition (boundaries from a sample)."""
    return df.repartitionByRange(n, *keys)


def rule_partition(df: DataFrame, n: int, partition_expr: Column) -> DataFrame:
    """Place each row in the partition an integer expression names (wrapped into ``0..n-1``)."""
    return df.repartitionById(n, F.pmod(partition_expr, F.lit(n)).cast("int"))


def replicate(df: DataFrame, p: int, replica_col: str = "replica") -> DataFrame:
    """Give each of ``p`` consumers every row: ``p`` copies tagged ``0..p-1``.

    Copies stay in the partitions of their rows, so each replica is worked on
    by as many tasks as the input has.
    """
    return df.select("*", F.explode(F.sequence(F.lit(0), F.lit(p - 1))).alias(replica_col))


def with_partition_id(df: DataFrame, name: str = "partition") -> DataFrame:
    """Tag each row with the index of the partition it lies in."""
    return df.withColumn(name, F.spark_partition_id())
