"""Mixing sources to target weights by Poisson replication."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Counts this many standard deviations over the mean are rarer than the steps of a hashed number.
TAIL = 12
#: Up to this many sources, their steps are sent to every task instead of shuffling the documents by source.
MOST_SENT = 10_000
#: With more sources, each is spread over this many groups, as one may hold a large part of the documents.
SPREAD = 64


def target_weights(docs: DataFrame, power: float = 0.5) -> DataFrame:
    """(source, weight): each source's share of all rows to ``power``, so that small sources gain and large ones lose."""
    return docs.groupBy("source").agg(F.pow(F.count("*").cast("double"), F.lit(power)).alias("weight"))


def _poisson_steps(rates: DataFrame) -> DataFrame:
    """``rates`` (source, rate) with ``steps``: the probabilities of at most 0, 1, 2, ... copies."""
    top = F.ceil(F.col("rate") + TAIL * F.sqrt("rate") + TAIL).cast("int")
    counts = rates.select("source", "rate", F.explode(F.sequence(F.lit(0), top)).alias("copies"))
    so_far = Window.partitionBy("source").orderBy("copies")
    log_factorial = F.sum(F.log(F.greatest("copies", F.lit(1)))).over(so_far)
    log_rate = F.when(F.col("rate") > 0, F.log("rate")).otherwise(F.lit(0.0))
    chance = F.when(F.col("rate") > 0, F.exp(F.col("copies") * log_rate - F.col("rate") - F.col("log_factorial"))).otherwise(
        (F.col("copies") == 0).cast("double"))
    return (
        counts.withColumn("log_factorial", log_factorial).withColumn("chance", chance)
        .withColumn("at_most", F.sum("chance").over(so_far))
        .groupBy("source").agg(F.sort_array(F.collect_list("at_most")).alias("steps"))
    )


def mix_sources(docs: DataFrame, weights: DataFrame, epochs: float = 1.0, seed: int = 0,
                most_sent: int = MOST_SENT) -> DataFrame:
    """Repeat or leave out rows of ``docs`` so that sources are present by ``weights`` (source, weight), in random order.

    A source's repetition rate is its share of the weights times ``epochs``
    times all rows, over its own rows.  Each row gets a Poisson number of
    copies with that mean, inverted from a hash of ``seed``, doc_id and text,
    so a run can be repeated exactly.  Returns the rows with ``copy`` (from
    1).  A null source is a source like any other; one without a weight, or
    with a null or negative one, is left out.  Rows alike in doc_id and text
    get the same number of copies.  An empty table gives no rows.
    """
    weighted = weights.groupBy("source").agg(F.greatest(F.coalesce(F.sum("weight"), F.lit(0.0)), F.lit(0.0)).alias("weight"))
    sizes = docs.groupBy("source").agg(F.count("*").alias("n"))
    present = sizes.join(weighted.withColumnRenamed("source", "weighted"), F.col("source").eqNullSafe(F.col("weighted")))
    total, n_sources = sizes.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    all_weights, = present.agg(F.coalesce(F.sum("weight"), F.lit(0.0))).first()
    rates = present.select(
        "source", (F.col("weight") / F.lit(all_weights or 1.0) * (epochs * total) / F.col("n")).alias("rate"))
    steps = _poisson_steps(rates).withColumnRenamed("source", "stepped")
    if n_sources <= most_sent:
        steps, group = F.broadcast(steps.withColumn("spread", F.lit(0))), F.lit(0)
    else:
        steps = steps.withColumn("spread", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
        group = F.pmod(F.xxhash64("row.doc_id", "row.text"), F.lit(SPREAD)).cast("int")

    chance = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "row.doc_id", "row.text"), 11) / F.lit(float(1 << 53))
    copies = F.size(F.filter("steps", lambda at_most: at_most <= F.col("chance")))
    columns = [F.col(f"row.`{name}`") for name in docs.columns if name != "copy"]
    order = F.xxhash64(F.lit(seed + 1), "row.doc_id", "row.text", "copy")
    return (
        docs.select(F.struct("*").alias("row"))
        .withColumn("group", group).join(steps, F.col("row.source").eqNullSafe(F.col("stepped")) & (F.col("group") == F.col("spread")))
        .withColumn("chance", chance).withColumn("copies", copies).where("copies > 0")
        .select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
        .withColumn("place", order)
        .repartition("place").sortWithinPartitions("place")
        .select(*columns, "copy")
    )
