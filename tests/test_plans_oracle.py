"""Jobs over the standard tables compared with DuckDB statements of their results.

Each job runs on the mid-size tables and on the odd tables (nulls, repeated
rows and keys, malformed lines).
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helpers import assert_matches_sql
from riverbend.plans import items, sales, trades


def test_big_join_fingerprint(spark, sf_small):
    """The code join's output is the product of both sides per code; compare per-code fingerprints."""
    from helpers import duck

    got = trades.trade_quote_sql_join(spark, sf_small)
    fp = sorted(tuple(r) for r in got.groupBy("tx_code").agg({"*": "count", "tx_value": "sum", "md_value": "sum"})
                .selectExpr("tx_code", "`count(1)`", "round(`sum(tx_value)`, 2)", "round(`sum(md_value)`, 2)").collect())
    ref = duck(sf_small).execute(
        "SELECT tx_code, count(*), round(sum(tx_value), 2), round(sum(md_value), 2) "
        "FROM trades JOIN quotes ON tx_code = md_code GROUP BY tx_code").fetchall()
    assert fp == sorted(tuple(r) for r in ref)


def test_big_join_is_spread_over_tasks(spark, sf_small):
    pairs = trades.trade_quote_sql_join(spark, sf_small)
    sizes = [r["count"] for r in pairs.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == 8 and max(sizes) < sum(sizes) / 3
