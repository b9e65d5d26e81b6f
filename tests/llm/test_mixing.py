"""Source mixing: rates reached, counts that repeat, and odd rows."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from riverbend.llm import mixing


def test_poisson_steps(spark):
    rates = spark.createDataFrame([("a", 0.5), ("b", 30.0), ("c", 900.0), (None, 0.0)], "source string, rate double")
    for source, rate in ((r.source, r.rate) for r in rates.collect()):
        steps, = (r.steps for r in mixing._poisson_steps(rates).collect() if r.source == source)
        at_most = 0.0
        for n, step in enumerate(steps):
            at_most += math.exp(n * math.log(rate) - rate - math.lgamma(n + 1)) if rate else float(n == 0)
            assert abs(step - at_most) < 1e-9


def test_sources_reach_their_weights(spark):
    docs = spark.range(30_000).select(
        F.col("id").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"),
        F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 3 == 1, "warm").when(F.col("id") % 30 == 2, None).otherwise("cold").alias("source"))
    weights = spark.createDataFrame([("hot", 1.0), ("cold", 3.0), (None, 1.0), ("absent", 5.0)], "source string, weight double")
    mixed = mixing.mix_sources(docs, weights, epochs=2.0, seed=3)
    share = {r.source: r["count"] / 60_000 for r in mixed.groupBy("source").count().collect()}
    assert share.keys() == {"hot", "cold", None}
    assert abs(share["hot"] - 0.2) < 0.01 and abs(share["cold"] - 0.6) < 0.02 and abs(share[None] - 0.2) < 0.02
    again = mixing.mix_sources(docs.repartition(5), weights, epochs=2.0, seed=3)
    assert mixed.exceptAll(again).isEmpty() and again.exceptAll(mixed).isEmpty()
    shuffled = mixing.mix_sources(docs, weights, epochs=2.0, seed=3, most_sent=0)  # as with very many sources
    assert mixed.exceptAll(shuffled).isEmpty() and shuffled.count() == mixed.count()
    ids = [r.doc_id for r in mixed.limit(500).collect()]
    assert ids != sorted(ids)


def test_odd_documents(spark, odd_documents, no_documents):
    clashing = odd_documents.selectExpr("*", "'x' AS copy", "1 AS steps", "2 AS place")
    mixed = mixing.mix_sources(clashing, mixing.target_weights(clashing), epochs=20.0)
    assert mixed.columns == [*odd_documents.columns, "steps", "place", "copy"]
    assert {r.source for r in mixed.collect()} == {"s0", "s1", "s2", None}
    assert mixing.mix_sources(no_documents, mixing.target_weights(no_documents)).count() == 0
