"""Jobs that follow the price of each instrument along time (table ``quotes``).

A gapless price series per minute, and alerts on price moves from the live feed.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbend.functions.times import floor_ms
from riverbend.operators.ordered import ordered_prefix
from riverbend.plans.trades import timed_quotes
from riverbend.session import work_dir
from riverbend.sources.tables import read_table, stream_table
from riverbend.streaming.closing import follow_in_order, run_feeds

MINUTE_MS = 60_000


def priced_quotes(quotes: DataFrame) -> DataFrame:
    """(quote_id, code, ms, price) of the quotes that have an event time and a finite price."""
    finite = F.col("md_value").isNotNull() & ~F.isnan("md_value") & (F.abs("md_value") != float("inf"))
    return timed_quotes(quotes).where(finite).select("quote_id", "code", "ms", F.col("md_value").alias("price"))


def price_grid(quotes: DataFrame) -> DataFrame:
    """(code, minute_start, quotes, close_price, mean_price) for every minute from a code's first quote to its last.

    A price is in force until the code's next quote.  That stretch is found
    along the order of time, so a code with very many quotes is spread over
    many tasks, and cut into minutes, which are then added up.
    """
    changes = quotes.groupBy("code", "ms").agg(F.max_by("price", "quote_id").alias("price"), F.count(F.lit(1)).alias("quotes"))
    followed = ordered_prefix(changes, ["code"], ["ms"], {"before": ("max", F.struct("ms", "price"))}, inclusive=False)
    last = changes.groupBy("code").agg(F.max(F.struct("ms", "price")).alias("before")).select(
        "code", "before", (floor_ms("before.ms", MINUTE_MS) + MINUTE_MS).alias("ms"))
    stretches = followed.where("before is not null").select("code", "before", "ms").unionByName(last)
    minutes = F.sequence(floor_ms("before.ms", MINUTE_MS), floor_ms(F.col("ms") - 1, MINUTE_MS), F.lit(MINUTE_MS).cast("bigint"))
    length = F.least("ms", F.col("minute") + MINUTE_MS) - F.greatest("before.ms", "minute")
    in_force = stretches.select("*", F.explode(minutes).alias("minute")).select(
        "code", "minute", F.col("before.ms").alias("since"), "before.price", length.alias("length"))
    counts = changes.select("code", floor_ms("ms", MINUTE_MS).alias("minute"), "quotes")
    return in_force.unionByName(counts, allowMissingColumns=True).groupBy("code", F.timestamp_millis("minute").alias("minute_start")).agg(
        F.coalesce(F.sum("quotes"), F.lit(0)).alias("quotes"), F.max_by("price", "since").alias("close_price"),
        (F.sum(F.col("price") * F.col("length")) / F.sum("length")).alias("mean_price"))


def minute_price_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """The price of every instrument in every minute, also in those without a quote."""
    return price_grid(priced_quotes(read_table(spark, base_dir, "quotes", ["quote_id", "md_time", "md_code", "md_value"])))


def in_cents(price: Column) -> Column:
    """Whole cents, halves rounded up."""
    return F.round(F.round(price, 2) * 100).cast("bigint")


def quote_move_alerts(spark: SparkSession, base_dir: str, percent: int = 5, delay: str = "1 day", out_dir: str | None = None,
                      ended: bool = True, files_at_once: int | None = None) -> DataFrame:
    """(quote_id, code, event_time, price_cents, reference_cents): live quotes ``percent`` or more off the code's last alert.

    A code's first quote is its first reference.  Quotes are followed in
    order of event time, each once ``delay`` has passed since, so that no
    alert has to be withdrawn.
    """
    quotes = priced_quotes(stream_table(spark, base_dir, "quotes", files_at_once)).select(
        "quote_id", "code", "ms", in_cents(F.col("price")).alias("cents"), F.timestamp_millis("ms").alias("event_time")).where("cents >= 1")

    def moves(reference: int | None, rows: pd.DataFrame) -> tuple[int, pd.DataFrame]:
        references = {}
        for row, cents in enumerate(rows["cents"].tolist()):
            if reference is not None and 100 * abs(cents - reference) < percent * reference:
                continue
            if reference is not None:
                references[row] = reference
            reference = cents
        return reference, rows.iloc[[*references]].assign(reference=[*references.values()])

    def alerts(timed: DataFrame) -> DataFrame:
        found = follow_in_order(timed, "code", "ms", ["ms", "quote_id"], moves, "quote_id long, code string, ms long, cents long, reference long")
        return found.select("quote_id", "code", F.timestamp_millis("ms").alias("event_time"), F.col("cents").alias("price_cents"),
                            F.col("reference").alias("reference_cents"))

    return run_feeds(alerts, [(quotes, "event_time")], delay, out_dir or work_dir(spark, "move-alerts"), ended)


# DuckDB statements stating what the jobs return, used to check them.
_PRICED = r"""
WITH RECURSIVE priced AS (SELECT quote_id, md_code AS code, epoch_ms(TRY_CAST(md_time AS TIMESTAMP)) AS ms, md_value AS price FROM quotes
  WHERE regexp_full_match(md_time, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{3}') AND TRY_CAST(md_time AS TIMESTAMP) IS NOT NULL AND isfinite(md_value))
"""

PRICE_GRID_DUCKDB = _PRICED + """,
changes AS (SELECT code, ms, max_by(price, quote_id) AS price, count(*) AS n FROM priced GROUP BY ALL),
spans AS (SELECT *, lead(ms, 1, 9000000000000000) OVER (PARTITION BY code ORDER BY ms) AS until FROM changes),
minutes AS (SELECT code, 60000 * unnest(range(min(ms) // 60000, max(ms) // 60000 + 1)) AS m FROM changes GROUP BY code),
parts AS (SELECT code, m, s.ms, n, price, least(until, m + 60000) - greatest(s.ms, m) AS length
          FROM minutes JOIN spans s USING (code) WHERE s.ms < m + 60000 AND until > m)
SELECT code, make_timestamp(m * 1000) AS minute_start, coalesce(sum(n) FILTER (WHERE ms >= m), 0)::BIGINT AS quotes,
       max_by(price, ms) AS close_price, sum(price * length) / sum(length) AS mean_price FROM parts GROUP BY code, m
"""

MOVE_ALERTS_DUCKDB = _PRICED + """,
numbered AS (SELECT quote_id, code, ms, round(price * 100)::BIGINT AS cents, row_number() OVER (PARTITION BY code ORDER BY ms, quote_id) AS i
             FROM priced WHERE round(price * 100) >= 1),
followed AS (SELECT *, cents AS reference, NULL::BIGINT AS before FROM numbered WHERE i = 1
  UNION ALL SELECT n.*, CASE WHEN 20 * abs(n.cents - f.reference) >= f.reference THEN n.cents ELSE f.reference END,
                   CASE WHEN 20 * abs(n.cents - f.reference) >= f.reference THEN f.reference END
  FROM followed f JOIN numbered n ON n.code = f.code AND n.i = f.i + 1)
SELECT quote_id, code, make_timestamp(ms * 1000) AS event_time, cents AS price_cents, before AS reference_cents FROM followed WHERE before IS NOT NULL
"""
