"""Customer profiles from order lines, score lines, people and cities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbend.session import work_dir
from riverbend.sources.delimited import parse_order_lines, parse_score_lines, split_valid
from riverbend.sources.tables import read_table


def profiles(orders: DataFrame, scores: DataFrame, persons: DataFrame, cities: DataFrame) -> DataFrame:
    """One row per name on an order or score: what its lines add up to, and age and city of its latest person.

    The sources are laid under each other and meet in one aggregate, which is
    worked out in part before the shuffle: a chain of full joins would shuffle
    each of them and gather all rows of a common name in one task.
    """
    tagged = (
        orders.select("name", "price").unionByName(scores.select("name", "scode"), allowMissingColumns=True)
        .unionByName(persons.select("name", "person_id", F.struct("age", "city_id").alias("person")), allowMissingColumns=True)
    )
    merged = tagged.where(F.col("name").isNotNull()).groupBy("name").agg(
        F.count("price").alias("orders"), F.coalesce(F.sum("price"), F.lit(0.0)).alias("spend"),
        F.count("scode").alias("scores"), F.avg("scode").alias("mean_score"), F.max_by("person", "person_id").alias("person"))
    named = cities.select(F.col("city_id").alias("_city_id"), "city")
    return merged.where("orders + scores > 0").join(named, F.col("person.city_id") == F.col("_city_id"), "left").select(
        "name", "orders", "spend", "scores", "mean_score", "person.age", "city")


def customer_profile(spark: SparkSession, base_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """(name, orders, spend, scores, mean_score, age, city) per customer name.

    Malformed lines go to a quarantine table as (source_table, line_id, line, reason).
    """
    parsed = {"order_lines": parse_order_lines, "score_lines": parse_score_lines}
    good, bad = zip(*(split_valid(parse(read_table(spark, base_dir, name, ["line_id", "line"]))) for name, parse in parsed.items()))
    wrong = [rows.select(F.lit(name).alias("source_table"), "line_id", "line", "reason") for name, rows in zip(parsed, bad)]
    folder = quarantine_dir or f"{work_dir(spark, 'customer-profile')}/quarantine"
    wrong[0].union(wrong[1]).write.mode("overwrite").parquet(folder)
    persons = read_table(spark, base_dir, "persons", ["person_id", "name", "age", "city_id"])
    return profiles(*good, persons, read_table(spark, base_dir, "cities"))


# DuckDB statement stating what the profile job returns, used to check it.
CUSTOMER_PROFILE_DUCKDB = r"""
WITH o AS (SELECT string_split(line, ' ') AS f FROM order_lines),
s AS (SELECT list_transform(string_split(line, ','), lambda x: trim(x, ' ' || chr(9))) AS f FROM score_lines),
od AS (SELECT f[2] AS name, count(*) AS orders, sum(f[4]::DOUBLE) AS spend FROM o
       WHERE len(f) >= 4 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL
         AND regexp_full_match(f[4], '[+-]?[0-9]+(\.[0-9]+)?') GROUP BY ALL),
sc AS (SELECT f[2] AS name, count(*) AS scores, avg(f[4]::DOUBLE) AS mean_score FROM s
       WHERE len(f) >= 4 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL
         AND regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL
         AND regexp_full_match(f[4], '[+-]?[0-9]+(\.[0-9]+)?') GROUP BY ALL),
p AS (SELECT DISTINCT ON (name) name, age, city_id FROM persons ORDER BY name, person_id DESC)
SELECT name, coalesce(orders, 0)::BIGINT AS orders, coalesce(spend, 0)::DOUBLE AS spend, coalesce(scores, 0)::BIGINT AS scores,
       mean_score, age, city
FROM od FULL JOIN sc USING (name) LEFT JOIN p USING (name) LEFT JOIN cities USING (city_id)
"""
