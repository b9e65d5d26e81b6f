"""First-N, per-group ranking, global top-N, partition sorts and data placement."""

from __future__ import annotations

from pyspark.sql import functions as F

from riverbend.operators.ordering import first_n, group_first_n, sort_partitions, top_n
from riverbend.operators.partitioning import (hash_partition, range_partition, rebalance, replicate,
                                              rule_partition, with_partition_id)

LAPS = [(1, 30, "kite"), (2, 10, "wren"), (3, 20, "dove"), (4, 10, "rook"), (5, 30, "coot"), (6, 30, "teal"), (7, 40, "swan")]


def _laps(spark):
    return spark.createDataFrame(LAPS, "seq long, k int, v string")


def test_first_n(spark):
    assert [(r.k, r.v) for r in first_n(_laps(spark), 2, ["seq"]).collect()] == [(30, "kite"), (10, "wren")]


def test_group_first_n_by_arrival(spark):
    out = sorted((r.k, r.v) for r in group_first_n(_laps(spark), ["k"], 2, ["seq"]).collect())
    assert out == [(10, "rook"), (10, "wren"), (20, "dove"), (30, "coot"), (30, "kite"), (40, "swan")]


def test_group_top_n_sorted(spark):
    out = sorted((r.k, r.v) for r in group_first_n(_laps(spark), ["k"], 1, [F.col("v").desc()]).collect())
    assert out == [(10, "wren"), (20, "dove"), (30, "teal"), (40, "swan")]


def test_global_top_n(spark):
    out = [(r["rank"], r.k, r.v) for r in top_n(_laps(spark), 3, [F.col("k").desc(), F.col("v").asc()]).collect()]
    assert out == [(1, 40, "swan"), (2, 30, "coot"), (3, 30, "kite")]


def test_sort_partitions_sorts_each_partition(spark):
    df = spark.range(0, 200).select((F.col("id") % 7).alias("a"), (F.col("id") % 11).alias("b")).repartition(4)
    parts = sort_partitions(df, [F.col("a").asc(), F.col("b").desc()]).rdd.glom().collect()
    for part in parts:
        keys = [(r.a, -r.b) for r in part]
        assert keys == sorted(keys)
    assert sum(len(p) for p in parts) == 200


def _skewed(spark):
    """Forty rows: half of them with key 13, the others with keys 0 to 19."""
    return spark.range(40).select(F.when(F.col("id") < 20, 13).otherwise(F.col("id") - 20).cast("int").alias("k"), "id")


def test_rule_partition_places_by_key_mod_5(spark):
    placed = with_partition_id(rule_partition(_skewed(spark), 5, F.col("k")), "p")
    assert {r.p: r["count"] for r in placed.groupBy("p").count().collect()} == {0: 4, 1: 4, 2: 4, 3: 24, 4: 4}
    negative = spark.createDataFrame([(-1,), (-6,), (-10,)], "k int")
    assert sorted(r.p for r in with_partition_id(rule_partition(negative, 5, F.col("k")), "p").collect()) == [0, 4, 4]


def test_hash_and_range_keep_keys_together(spark):
    for placed in (hash_partition(_skewed(spark), 4, "k"), range_partition(_skewed(spark), 4, "k")):
        tagged = with_partition_id(placed, "p")
        per_key = tagged.groupBy("k").agg(F.countDistinct("p").alias("n")).collect()
        assert all(r.n == 1 for r in per_key)
        assert tagged.count() == 40
    ranges = (with_partition_id(range_partition(_skewed(spark), 3, "k"), "p")
              .groupBy("p").agg(F.min("k").alias("lo"), F.max("k").alias("hi")).orderBy("p").collect())
    for a, b in zip(ranges, ranges[1:]):
        assert a.hi < b.lo


def test_rebalance_evens_out_skew(spark):
    df = spark.range(0, 10000).select(F.when(F.col("id") < 9000, 1).otherwise(F.col("id")).alias("k"))
    sizes = [len(p) for p in rebalance(df, 8).rdd.glom().collect()]
    assert sum(sizes) == 10000 and max(sizes) - min(sizes) <= 0.05 * (10000 / 8)


def test_replicate_gives_every_replica_all_rows_in_many_partitions(spark):
    out = with_partition_id(replicate(_skewed(spark).repartition(6), 3), "p")
    per_replica = out.groupBy("replica").agg(F.count_distinct("id").alias("ids"), F.count("*").alias("n"), F.count_distinct("p").alias("parts"))
    assert sorted(tuple(r) for r in per_replica.collect()) == [(i, 40, 40, 6) for i in range(3)]


def test_trade_copies_keep_their_placement_promises(spark, sf_mid):
    from riverbend.plans import counters, sales, trades

    sizes = [len(p) for p in trades.rebalanced_copy(spark, sf_mid, n=8).rdd.glom().collect()]
    assert len(sizes) == 8 and max(sizes) - min(sizes) <= 0.03 * (sum(sizes) / 8)
    by_code = with_partition_id(trades.hash_partitioned_copy(spark, sf_mid), "p")
    assert by_code.groupBy("tx_code").agg(F.countDistinct("p").alias("n")).where("n > 1").count() == 0
    ranges = (with_partition_id(trades.range_partitioned_copy(spark, sf_mid), "p").groupBy("p")
              .agg(F.min("tx_code").alias("lo"), F.max("tx_code").alias("hi")).orderBy("p").collect())
    assert all(a.hi < b.lo for a, b in zip(ranges, ranges[1:]))
    placed = counters.mod_partitioned_copy(spark, sf_mid)
    assert placed.where(F.col("partition") != F.pmod("key", F.lit(5))).count() == 0
    for part in sales.sorted_partitions(spark, sf_mid).rdd.glom().collect():
        keys = [(r.category, -(r.quantity if r.quantity is not None else -10**9)) for r in part]
        assert keys == sorted(keys)
