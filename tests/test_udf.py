"""Registered user functions: the SQL form and the vectorised pandas form agree."""

from __future__ import annotations

from riverbend.functions.udf import register_suffix_function, register_suffix_pandas_udf


def test_suffix_functions_agree_in_sql(spark):
    register_suffix_function(spark, "site_sql", ".com")
    register_suffix_pandas_udf(spark, "site_pandas", ".com")
    spark.createDataFrame([("hello", 1), ("hello", 1), ("you", 1), (None, 1)],
                          "word string, frequency long").createOrReplaceTempView("udf_words")
    rows = spark.sql("SELECT site_sql(word) AS a, site_pandas(word) AS b, SUM(frequency) AS f "
                     "FROM udf_words GROUP BY word").collect()
    assert sorted((r.a, r.b, r.f) for r in rows if r.a) == [("hello.com", "hello.com", 2), ("you.com", "you.com", 1)]
    assert [(r.a, r.b) for r in rows if r.a is None] == [(None, None)]


def test_suffix_with_quotes_is_escaped(spark):
    register_suffix_function(spark, "site_quote", "'.org")
    assert spark.sql("SELECT site_quote('x') AS s").first().s == "x'.org"
