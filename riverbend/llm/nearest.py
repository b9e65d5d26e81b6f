"""Exact top-k search by inner product, with a uniform threshold in three phases.

A score is the sum of partial scores over slices of the dimensions.  First,
blocks of vectors give the scores of their best candidates for each query; the
k-th best of these is a cutoff that no result can lie under.  Second, a vector
can only reach the cutoff if one of its partial scores is at least an equal
share of it, so only such entries are collected.  Third, their scores are
resolved in full and ranked.

Queries and vectors meet in the cells of a grid.  A cell holds one block of
each, so its memory does not grow with the tables.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbend.session import checkpoint_root

VECTORS_PER_BLOCK = 4096
QUERIES_PER_BLOCK = 1024
#: Products of whole numbers below this are exact as doubles.
EXACT = 1 << 53
#: Real scores lie above this; a query's own vector scores under it.
OWN = -(1 << 61)


def grid_values(vector: Column, scale: int) -> Column:
    """Each component x as floor(scale * x); null for vectors that are null or hold a null or non-finite component."""
    unusable = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~unusable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of whole numbers; short vectors are filled up with zeros."""
    rows = lists.combine_chunks()
    sizes = np.diff(rows.offsets.to_numpy())
    out = np.zeros((len(rows), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = rows.flatten().to_numpy()
    return out


def _partial_scores(queries: pa.Table, vectors: pa.Table, slices: int) -> np.ndarray:
    """Scores by slice, query and vector; a query's own vector scores least in every slice."""
    sides = queries["sought"], vectors["vector"]
    width = max(*(max(side.combine_chunks().value_lengths().to_pylist(), default=0) for side in sides), 1)
    left, right = (_matrix(side, width) for side in sides)
    if float(np.abs(left).max()) * float(np.abs(right).max()) * width < EXACT:
        left, right = left.astype(float), right.astype(float)
    cuts = np.array_split(np.arange(width), min(slices, width))
    partial = np.stack([left[:, c] @ right[:, c].T for c in cuts]).astype(np.int64)
    own = queries["query_id"].to_numpy()[:, None] == vectors["vec_id"].to_numpy()
    partial[:, own] = np.iinfo(np.int64).min // (2 * len(cuts))
    return partial


def top_k(spark: SparkSession, vectors: DataFrame, queries: DataFrame, k: int, slices: int = 2) -> DataFrame:
    """The ``k`` rows of ``vectors`` (vec_id, vector) with the highest inner product for each row of ``queries``.

    Both hold whole numbers in ``vector``, small enough that scores fit a
    long; a null vector takes no part.  Returns query_id, rank (from 1),
    vec_id and score, ties to the smaller vec_id, fewer than ``k`` rows where
    there are fewer vectors.  Rows with the query's own id never count;
    repeated vectors each do, and a repeated query is answered once for each
    of its rows.  An empty table on either side gives no rows.
    """
    checkpoint_root(spark)
    number = F.monotonically_increasing_id()
    vectors = vectors.where("vector is not null and vec_id is not null").select("vec_id", "vector", number.alias("n")).checkpoint()
    # no column is the same on both sides: Spark would prune it from one where a caller needs few of the results
    queries = queries.where("vector is not null and vec_id is not null").select(
        F.col("vec_id").alias("query_id"), F.col("vector").alias("sought"), number.alias("query_row")).checkpoint()
    rows = max(1, math.ceil(vectors.count() / VECTORS_PER_BLOCK))
    columns = max(1, math.ceil(queries.count() / QUERIES_PER_BLOCK))

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    placed = (
        vectors.select("vec_id", "vector", (F.col("n") % rows).alias("row"), every(columns).alias("column"))
        .select((F.col("row") * columns + F.col("column")).alias("cell"), "vec_id", "vector")
    )

    def asked(queries: DataFrame) -> DataFrame:
        return queries.select("*", every(rows).alias("row")).withColumn(
            "cell", F.col("row") * columns + F.col("query_row") % columns).drop("row")

    def local_best(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        if not len(queries) or not len(vectors):
            return pa.table({"query_row": pa.array([], "int64"), "score": pa.array([], "int64")})
        partial = _partial_scores(queries, vectors, slices)
        most = min(k, partial.shape[2])
        near = np.argpartition(partial, -most, axis=2)[:, :, -most:]
        near = np.sort(np.concatenate(near, axis=1), axis=1)
        scores = np.take_along_axis(partial.sum(axis=0), near, axis=1)
        scores[:, 1:][near[:, 1:] == near[:, :-1]] = OWN  # found in two slices
        scores = -np.sort(-scores, axis=1)[:, :most]
        real = scores > OWN
        return pa.table({"query_row": np.repeat(queries["query_row"].to_numpy(), real.sum(axis=1)), "score": scores[real]})

    def sufficient(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        if not len(queries) or not len(vectors):
            return pa.table({n: pa.array([], "int64") for n in ("query_row", "query_id", "vec_id", "score")})
        partial = _partial_scores(queries, vectors, slices)
        cutoff = queries["cutoff"].to_numpy()[:, None]
        query, vector = np.nonzero((partial >= cutoff // len(partial)).any(axis=0))
        scores = partial[:, query, vector].sum(axis=0)
        kept = (scores >= cutoff[query, 0]) & (scores > OWN)
        query, vector = query[kept], vector[kept]
        return pa.table({"query_row": queries["query_row"].to_numpy()[query], "query_id": queries["query_id"].to_numpy()[query],
                         "vec_id": vectors["vec_id"].to_numpy()[vector], "score": scores[kept]})

    by_score = Window.partitionBy("query_row").orderBy(F.desc("score"))
    cutoffs = (
        asked(queries).groupBy("cell").cogroup(placed.groupBy("cell"))
        .applyInArrow(local_best, "query_row long, score long")
        .withColumn("place", F.row_number().over(by_score)).where(F.col("place") <= k)
        .groupBy("query_row").agg(F.when(F.count("*") == k, F.min("score")).alias("cutoff"))
    )
    aimed = queries.join(cutoffs, "query_row", "left").fillna({"cutoff": OWN}).checkpoint()
    ranked = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    return (
        asked(aimed).groupBy("cell").cogroup(placed.groupBy("cell"))
        .applyInArrow(sufficient, "query_row long, query_id long, vec_id long, score long")
        .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )

