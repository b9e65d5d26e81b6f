"""As-of joins, sessions, minute bars, profiles and change feeds on small made-up rows."""

from __future__ import annotations

import random

import pytest

from helpers import assert_matches_sql, rows_of
from riverbend.operators import asof
from riverbend.plans import profiles, sensors, trades


@pytest.mark.parametrize("job, sql", [
    (trades.trade_prevailing_quote, trades.PREVAILING_QUOTE_DUCKDB), (trades.market_minute_bars, trades.MINUTE_BARS_DUCKDB),
    (sensors.sensor_activity_sessions, sensors.ACTIVITY_SESSIONS_DUCKDB), (profiles.customer_profile, profiles.CUSTOMER_PROFILE_DUCKDB)])
def test_jobs_return_what_their_statement_says(spark, sf_small, odd_dir, job, sql):
    for base in (sf_small, odd_dir):
        assert_matches_sql(job(spark, base), base, sql)


def test_latest_before_takes_equal_times_and_null_values(spark):
    left = spark.createDataFrame([("a", 5, 1), ("a", 9, 2), ("a", 1, 3), ("b", 5, 4)], "k string, t long, id long")
    right = spark.createDataFrame([("a", 2, 1, 1.0), ("a", 5, 7, None), ("a", 5, 3, 3.0), ("a", 10, 9, 9.0)], "k string, t long, q long, v double")
    found = asof.latest_before(left, right, ["k"], "t", "q")
    assert sorted(rows_of(found), key=str) == [("a", 1, 3, None, None), ("a", 5, 1, 7, None), ("a", 9, 2, 7, None), ("b", 5, 4, None, None)]


def test_latest_before_carries_a_hot_key_over_ranges(spark):
    rng = random.Random(1)
    left = [("hot", rng.randrange(500), i) for i in range(2000)]
    right = [("hot", rng.randrange(0, 500, 40), i) for i in range(30)]
    found = asof.latest_before(spark.createDataFrame(left, "k string, t long, id long"),
                               spark.createDataFrame(right, "k string, t long, q long"), ["k"], "t", "q")
    best = {i: max(((u, q) for _, u, q in right if u <= t), default=(None, None))[1] for _, t, i in left}
    assert {row[2]: row[3] for row in rows_of(found)} == best


def test_sessions_go_on_over_ranges(spark):
    rows = [("a", t, i) for i, t in enumerate([*range(0, 3000, 59), 3100, 3100, 3160, 3219])] + [("b", -5, 0)]
    found = asof.sessions(spark.createDataFrame(rows, "key string, ms long, id long"), "key", "ms", 60, "id")
    assert sorted(rows_of(found), key=str) == [("a", 0, 2950, 51, 150), ("a", 3100, 3100, 2, 60), ("a", 3160, 3219, 2, None), ("b", -5, -5, 1, None)]


def test_minute_bars(spark):
    day = "2026-03-02 00:0"
    sold = [(1, f"{day}0:59.999", "c", 2.0), (1, f"{day}0:59.999", "c", 2.0), (2, f"{day}1:00.000", "c", None), (3, "2026-03-02T00:00:00Z", "c", 1.0)]
    asked = [(9, f"{day}0:01.000", "c", 5.0), (1, f"{day}0:01.000", "c", None), (3, f"{day}0:01.000", "c", 7.0), (2, f"{day}0:30.000", "c", 6.0)]
    t = spark.createDataFrame(sold, "trade_id long, tx_time string, tx_code string, tx_value double")
    q = spark.createDataFrame(asked, "quote_id long, md_time string, md_code string, md_value double")
    found = {row[1].minute: row[2:] for row in rows_of(trades.minute_bars(t, q))}
    assert found == {0: (1, 2.0, 4, 7.0, 7.0, 5.0, 6.0), 1: (1, None, 0, None, None, None, None)}
    assert [tuple(row)[:3] for row in trades.rows_without_time(t, q).collect()] == [("trades", 3, "2026-03-02T00:00:00Z")]


def test_profile_of_a_name(spark):
    orders = spark.createDataFrame([("Ada", 2.5), ("Ada", 1.0), ("ada", 4.0)], "name string, price double")
    scores = spark.createDataFrame([("Ada", 7.0), ("Bo", 1.0), ("Bo", 2.0)], "name string, scode double")
    persons = spark.createDataFrame([(1, "Ada", 30, 1), (5, "Ada", None, 2), (2, "Cy", 9, 1), (3, None, 9, 1)], "person_id long, name string, age int, city_id int")
    cities = spark.createDataFrame([(1, "Ur"), (2, "Uruk")], "city_id int, city string")
    found = sorted(rows_of(profiles.profiles(orders, scores, persons, cities)))
    assert found == [("Ada", 2, 3.5, 1, 7.0, None, "Uruk"), ("Bo", 0, 0.0, 2, 1.5, None, None), ("ada", 1, 4.0, 0, None, None, None)]
