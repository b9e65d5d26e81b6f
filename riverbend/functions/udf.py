"""User functions registered by name for SQL.

A function whose body is expressible in SQL is registered as a SQL function,
so it stays inside generated JVM code.  The vectorised pandas form is offered
for bodies that need Python.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def register_suffix_function(spark: SparkSession, name: str, suffix: str = ".com") -> str:
    """Register ``name(word)`` returning ``word`` followed by ``suffix`` (a SQL function)."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(word STRING) RETURNS STRING "
        f"RETURN concat(word, {_sql_literal(suffix)})"
    )
    return name


def suffix_pandas_udf(suffix: str = ".com"):
    """The same function as a vectorised pandas UDF, parameterised by ``suffix``."""

    @F.pandas_udf(T.StringType())
    def add_suffix(words: pd.Series) -> pd.Series:
        return words.where(words.isna(), words + suffix)

    return add_suffix


def register_suffix_pandas_udf(spark: SparkSession, name: str, suffix: str = ".com") -> str:
    """Register the pandas form of the suffix function under ``name``."""
    spark.udf.register(name, suffix_pandas_udf(suffix))
    return name
