"""Integer arithmetic with the signs of JVM integer semantics.

Remainder takes the dividend's sign and division truncates toward zero,
exactly as Spark's ``%`` and ``div`` do; sums are 64-bit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def add64(a: Column | str, b: Column | str) -> Column:
    """Sum of two integers in 64 bits."""
    return _col(a).cast("bigint") + _col(b).cast("bigint")


def remainder(a: Column | str, n: int) -> Column:
    """``a`` remainder ``n`` with the dividend's sign (-7 rem 5 = -2)."""
    return _col(a) % F.lit(n)


def truncating_div(a: Column | str, n: int | Column) -> Column:
    """``a / n`` truncated toward zero (-7 / 3 = -2)."""
    d = n if isinstance(n, Column) else F.lit(n)
    return F.call_function("div", _col(a).cast("bigint"), d.cast("bigint"))


def larger(a: Column | str, b: Column | str) -> Column:
    """The greater of two values."""
    return F.greatest(_col(a), _col(b))
