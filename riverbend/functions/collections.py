"""Collection columns: sorted lists from pre-aggregated counts, first and last."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def expand_counts(pairs: Column, value: str = "value", count: str = "count") -> Column:
    """Flatten an array of (value, count) structs into an array with each value repeated."""
    return F.flatten(F.transform(pairs, lambda p: F.array_repeat(p[value], p[count].cast("int"))))


def first_element(arr: Column | str) -> Column:
    """First element, or NULL for an empty array."""
    return F.get(_col(arr), 0)


def last_element(arr: Column | str) -> Column:
    """Last element, or NULL for an empty array."""
    return F.try_element_at(_col(arr), F.lit(-1))
