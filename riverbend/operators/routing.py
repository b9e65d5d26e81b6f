"""Routing: label rows for named outputs, and merge differently typed inputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_labels(df: DataFrame, rules: Sequence[tuple[str, Column]], name: str = "routes") -> DataFrame:
    """Attach the array of route labels whose condition holds for each row."""
    labels = [F.when(cond, F.lit(label)) for label, cond in rules]
    return df.withColumn(name, F.filter(F.array(*labels), lambda x: x.isNotNull()))


def select_route(df: DataFrame, label: str, name: str = "routes") -> DataFrame:
    """Rows carrying ``label`` among their routes."""
    return df.where(F.array_contains(F.col(name), label))


def connect_map(sides: Sequence[tuple[int, DataFrame, dict[str, Column]]], side_col: str = "side") -> DataFrame:
    """Merge differently typed inputs, each with its own mapping, into one tagged frame.

    Each entry is ``(side_number, frame, {output column: expression})``; a
    column one side does not produce is NULL on that side.
    """
    mapped = [df.select(F.lit(n).cast("int").alias(side_col), *[e.alias(c) for c, e in cols.items()])
              for n, df, cols in sides]
    out = mapped[0]
    for m in mapped[1:]:
        out = out.unionByName(m, allowMissingColumns=True)
    return out
