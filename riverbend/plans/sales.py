"""Jobs over a shop's sale events (table ``category_sales``).

Arrival-ordered first-N, per-category first/top-N, global top-N, partition
sorts, running keyed totals, whole-shop snapshots after every sale, hourly
quantity lists and a city-by-category grid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riverbend.functions.collections import expand_counts, first_element, last_element
from riverbend.functions.times import bucket_start
from riverbend.operators.joins import cross_join
from riverbend.operators.ordered import as_maps, ordered_prefix, with_running_state
from riverbend.operators.ordering import first_n, group_first_n, sort_partitions, top_n
from riverbend.session import work_dir
from riverbend.sources.tables import read_table, stream_in_order, stream_table
from riverbend.streaming.keyed_state import run_running_total
from riverbend.streaming.runner import BATCH_COL, run_batches, state_folder

ARRIVAL = ["sold_at", "sale_id"]
HOUR_MS = 3_600_000


def _sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "category_sales", ["sale_id", "category", "quantity", "sold_at"])


def first_n_rows(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """The first ``n`` sales in arrival order."""
    return first_n(_sales(spark, base_dir), n, ARRIVAL)


def first_n_per_category(spark: SparkSession, base_dir: str, n: int = 2) -> DataFrame:
    """Up to ``n`` sales per category, the first to arrive."""
    return group_first_n(_sales(spark, base_dir), ["category"], n, ARRIVAL)


def top_n_per_category(spark: SparkSession, base_dir: str, n: int = 2) -> DataFrame:
    """(category, rank, sale_id, quantity): the ``n`` smallest quantities per category."""
    ranked = group_first_n(_sales(spark, base_dir), ["category"], n,
                           [F.col("quantity").asc_nulls_last(), F.col("sale_id").asc()], rank_col="rank")
    return ranked.select("category", F.col("rank").cast("int"), "sale_id", "quantity")


def top_n_overall(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """(rank, sale_id, category, quantity): first ``n`` after category asc, quantity desc."""
    ranked = top_n(_sales(spark, base_dir), n,
                   [F.col("category").asc(), F.col("quantity").desc_nulls_last(), F.col("sale_id").asc()])
    return ranked.select("rank", "sale_id", "category", "quantity").orderBy("rank")


def sorted_partitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every sale once; each partition sorted by category asc, quantity desc (no global order)."""
    return sort_partitions(_sales(spark, base_dir), [F.col("category").asc(), F.col("quantity").desc_nulls_last()])


def running_quantity(sales: DataFrame) -> DataFrame:
    """Per sale, the category's quantity total up to and including it (NULL adds 0)."""
    return ordered_prefix(sales, ["category"], ARRIVAL,
                          {"running_quantity": ("sum", F.coalesce(F.col("quantity").cast("bigint"), F.lit(0)))})


def running_category_quantity(spark: SparkSession, base_dir: str) -> DataFrame:
    """(sale_id, category, running_quantity) for every sale."""
    return running_quantity(_sales(spark, base_dir)).select("sale_id", "category", "running_quantity")


def running_category_quantity_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The running quantity per category computed on the sales read as a stream.

    Each micro-batch goes on from the totals that the one before left; every
    sale gives one row.  Results land in ``<out_dir>/out`` and are returned.
    """
    work = out_dir or work_dir(spark, "running-quantity-stream")
    stream = stream_in_order(spark, base_dir, "category_sales", ARRIVAL).select("sale_id", "category", "quantity", "sold_at")
    return run_running_total(
        spark, stream, "category", ARRIVAL, F.coalesce("quantity", F.lit(0)), "running_quantity",
        lambda rows: rows.select("sale_id", "category", "running_quantity"), work, f"{work}/checkpoint")


def category_totals_per_trigger(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                                max_files_per_trigger: int | None = 1) -> DataFrame:
    """(batch_id, totals, grand_total): a snapshot of every category's running quantity per trigger.

    The sales are read as a stream.  Each micro-batch adds its own sums to the
    category totals that the one before left (one row per category), turns them
    into one map and writes both under its batch id, so a replayed trigger
    rewrites its own snapshot.
    """
    work = out_dir or work_dir(spark, "totals-per-trigger")
    sales = stream_table(spark, base_dir, "category_sales", max_files_per_trigger).select(
        "category", F.coalesce(F.col("quantity").cast("bigint"), F.lit(0)).alias("q"))

    def snapshot(batch: DataFrame, batch_id: int) -> None:
        before, state = state_folder(spark, f"{work}/state", batch_id), f"{work}/state/{BATCH_COL}={batch_id}"
        sums = batch.groupBy("category").agg(F.sum("q").alias("q"))
        if before:
            sums = sums.union(spark.read.parquet(before)).groupBy("category").agg(F.sum("q").alias("q"))
        sums.write.mode("overwrite").parquet(state)
        row = spark.read.schema(sums.schema).parquet(state).agg(
            F.map_from_entries(F.collect_list(F.struct("category", "q"))).alias("totals"), F.sum("q").alias("grand_total"))
        row.select(F.lit(batch_id).cast("bigint").alias("batch_id"), "totals", "grand_total") \
            .write.mode("overwrite").parquet(f"{work}/snapshots/batch={batch_id}")

    run_batches(sales, snapshot, f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/snapshots").drop("batch")


def totals_snapshot(sales: DataFrame) -> DataFrame:
    """Per sale, a map of each category seen so far to its running quantity, and their sum (NULL adds 0)."""
    seen = with_running_state(
        sales.select("sale_id", "category", "quantity", "sold_at"), ARRIVAL, "category", F.coalesce("quantity", F.lit(0)), "sum",
        as_maps, "totals", T.MapType(T.StringType(), T.LongType()))
    grand = F.aggregate(F.map_values("totals"), F.lit(0).cast("bigint"), lambda total, q: total + q)
    return seen.select("sale_id", "totals", grand.alias("grand_total"))


def category_totals_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """(sale_id, totals, grand_total) after every sale."""
    return totals_snapshot(_sales(spark, base_dir))


def collection_column_transforms(spark: SparkSession, base_dir: str) -> DataFrame:
    """(category, hour_start, quantities, size, smallest, largest) per category and hour.

    Quantities are counted per distinct value first, so a hot category never
    ships its raw rows to one task; the sorted list is rebuilt from the counts.
    """
    sales = _sales(spark, base_dir).select("category", bucket_start("sold_at", HOUR_MS).alias("hour_start"),
                                           "quantity")
    counted = sales.groupBy("category", "hour_start", "quantity").agg(F.count(F.lit(1)).alias("n"))
    pairs = counted.groupBy("category", "hour_start").agg(
        F.sort_array(F.collect_list(F.when(F.col("quantity").isNotNull(),
                                           F.struct(F.col("quantity").alias("value"), F.col("n").alias("count")))))
        .alias("_pairs"))
    lists = pairs.select("category", "hour_start", expand_counts(F.col("_pairs")).alias("quantities"))
    return lists.select("category", "hour_start", "quantities", F.size("quantities").cast("int").alias("size"),
                        first_element("quantities").alias("smallest"), last_element("quantities").alias("largest"))


def category_city_cross(spark: SparkSession, base_dir: str) -> DataFrame:
    """(city_id, city, category): every city paired with every distinct category.

    The output is the product of two dimension lists, so it grows with the
    number of cities and categories, never with the sales.  The distinct
    categories are reduced first (map-side).
    """
    cities = read_table(spark, base_dir, "cities", ["city_id", "city"])
    categories = read_table(spark, base_dir, "category_sales", ["category"]).distinct()
    return cross_join(cities, categories).select("city_id", "city", "category")


# DuckDB statements stating what the sales jobs return, used to check them.
FIRST_N_ROWS_DUCKDB = "SELECT sale_id, category, quantity, sold_at FROM category_sales ORDER BY sold_at, sale_id LIMIT 3"

FIRST_N_PER_CATEGORY_DUCKDB = """
SELECT sale_id, category, quantity, sold_at FROM category_sales
QUALIFY row_number() OVER (PARTITION BY category ORDER BY sold_at, sale_id) <= 2
"""

TOP_N_PER_CATEGORY_DUCKDB = """
SELECT category, rank::INT AS rank, sale_id, quantity FROM (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY quantity ASC NULLS LAST, sale_id) AS rank
  FROM category_sales) WHERE rank <= 2
"""

TOP_N_OVERALL_DUCKDB = """
SELECT row_number() OVER (ORDER BY category, quantity DESC NULLS LAST, sale_id)::INT AS rank, sale_id, category, quantity
FROM category_sales ORDER BY category, quantity DESC NULLS LAST, sale_id LIMIT 3
"""

RUNNING_QUANTITY_DUCKDB = """
SELECT sale_id, category,
       sum(coalesce(quantity, 0)) OVER (PARTITION BY category ORDER BY sold_at, sale_id
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS running_quantity
FROM category_sales
"""

HOURLY_QUANTITY_LISTS_DUCKDB = """
SELECT category, make_timestamp(((epoch_us(sold_at) // 1000) // 3600000) * 3600000 * 1000) AS hour_start,
       list_sort(coalesce(list(quantity) FILTER (WHERE quantity IS NOT NULL), [])) AS quantities,
       count(quantity)::INT AS size, min(quantity) AS smallest, max(quantity) AS largest
FROM category_sales GROUP BY ALL
"""

CATEGORY_CITY_CROSS_DUCKDB = """
SELECT city_id, city, category FROM cities CROSS JOIN (SELECT DISTINCT category FROM category_sales)
"""

ALL_SALE_ROWS_DUCKDB = "SELECT sale_id, category, quantity, sold_at FROM category_sales"

TOTALS_SNAPSHOT_DUCKDB = """
WITH o AS (SELECT sale_id, category, coalesce(quantity, 0) AS q,
                  row_number() OVER (ORDER BY sold_at, sale_id) AS pos FROM category_sales),
r AS (SELECT category, pos, sum(q) OVER (PARTITION BY category ORDER BY pos) AS run FROM o),
g AS (SELECT o.sale_id, o.pos, c.category FROM o CROSS JOIN (SELECT DISTINCT category FROM o) c),
j AS (SELECT g.sale_id, g.category, r.run FROM g ASOF LEFT JOIN r ON g.category = r.category AND g.pos >= r.pos)
SELECT sale_id, map_from_entries(list((category, run::BIGINT)) FILTER (WHERE run IS NOT NULL)) AS totals,
       coalesce(sum(run), 0)::BIGINT AS grand_total
FROM j GROUP BY sale_id
"""
