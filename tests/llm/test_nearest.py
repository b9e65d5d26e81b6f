"""Exact top-k against every inner product."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from riverbend.llm import nearest


def plain(rows, queries, k):
    out = []
    for query, asked in queries:
        scored = sorted((-sum(a * b for a, b in zip(asked, v)), i) for i, v in rows if i != query)
        out += [(query, rank + 1, i, -s) for rank, (s, i) in enumerate(scored[:k])]
    return sorted(out)


@pytest.mark.parametrize("slices,size,top", [(1, 6, 3), (2, 6, 50), (4, 3, 1 << 29)])
def test_matches_all_products(spark, monkeypatch, slices, size, top):
    monkeypatch.setattr(nearest, "VECTORS_PER_BLOCK", 50)
    monkeypatch.setattr(nearest, "QUERIES_PER_BLOCK", 7)
    rng = random.Random(size)
    rows = [(i, [rng.randrange(-top, top) for _ in range(size)]) for i in range(300)]
    rows += [(1000 + i, v) for i, v in rows[:40]] + [(2000, [1]), (2001, [])]  # ties and short vectors
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = nearest.top_k(spark, vectors, vectors.where("vec_id % 20 = 0"), k=9, slices=slices)
    assert sorted(tuple(r) for r in found.collect()) == plain(rows, [r for r in rows if r[0] % 20 == 0], 9)
    assert found.count() == found.select("score").count() == 9 * sum(i % 20 == 0 for i, _ in rows)


def test_few_vectors_and_none(spark):
    vectors = spark.createDataFrame([(1, [1, 2]), (2, [3, 4]), (None, [9, 9]), (3, None)], "vec_id long, vector array<long>")
    found = nearest.top_k(spark, vectors, vectors.where("vec_id <= 3"), k=5)
    assert sorted(tuple(r) for r in found.collect()) == [(1, 1, 2, 11), (2, 1, 1, 11)]
    assert nearest.top_k(spark, vectors.limit(0), vectors, k=5).count() == 0
    assert nearest.top_k(spark, vectors, vectors.limit(0), k=5).count() == 0


def test_grid_values(spark):
    rows = [([0.5, -0.01],), ([math.nan, 1.0],), ([math.inf],), ([None, 1.0],), (None,), ([],)]
    df = spark.createDataFrame(rows, "v array<float>").select(nearest.grid_values(F.col("v"), 64))
    assert [r[0] for r in df.collect()] == [[32, -1], None, None, None, None, []]
