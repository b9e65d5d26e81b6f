"""Delimited text lines to typed records, with a validity flag and a reason.

Every rule is a column expression, so parsing runs in generated JVM code.
A line is never dropped silently: each parser keeps the line with a boolean
``valid`` and a ``reason`` so callers can split valid rows from a quarantine.

Rules (fields are 1-based):

* order line ``id name book price`` split at every single space; at least
  four fields; field 1 a 32-bit integer, field 4 a decimal number.
* score line ``id, name, code, scode`` split at every comma, each field
  trimmed of spaces and tabs; at least four fields; fields 1 and 3 32-bit
  integers, field 4 a decimal number.
* sensor line ``key,epoch_millis`` split at every comma; at least two fields;
  field 2 an optional minus and digits that fit in 64 bits.

Further fields are ignored everywhere.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverbend.functions.strings import trim_blanks

# Shapes of numeric fields: optional sign and digits; a decimal adds an optional fraction.
INTEGER_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?$"
MILLIS_TEXT = r"^-?[0-9]+$"


def _field(parts: Column, i: int) -> Column:
    return F.get(parts, i - 1)


def int32_field(text: Column) -> Column:
    """The text as a 32-bit integer, or NULL when it is not exactly one."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))


def decimal_field(text: Column) -> Column:
    """The text as a double when it is a plain decimal number, else NULL."""
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))


def _first_failure(checks: Sequence[tuple[Column, str]]) -> Column:
    out = F.lit(None).cast("string")
    for ok, reason in reversed(checks):
        out = F.when(~F.coalesce(ok, F.lit(False)), F.lit(reason)).otherwise(out)
    return out


def _with_validity(df: DataFrame, checks: Sequence[tuple[Column, str]]) -> DataFrame:
    reason = _first_failure(checks)
    return df.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())


def parse_order_lines(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``id, name, book, price, valid, reason`` to rows holding order lines."""
    parts = F.split(F.col(line_col), " ", -1)
    out = df.withColumn("_parts", parts).select(
        "*",
        int32_field(_field(F.col("_parts"), 1)).alias("id"),
        _field(F.col("_parts"), 2).alias("name"),
        _field(F.col("_parts"), 3).alias("book"),
        decimal_field(_field(F.col("_parts"), 4)).alias("price"),
    )
    checks = [
        (F.size("_parts") >= 4, "fewer than four fields"),
        (F.col("id").isNotNull(), "id is not a 32-bit integer"),
        (F.col("price").isNotNull(), "price is not a decimal number"),
    ]
    return _with_validity(out, checks).drop("_parts")


def parse_score_lines(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``id, name, code, scode, valid, reason`` to rows holding score lines."""
    parts = F.transform(F.split(F.col(line_col), ",", -1), lambda f: trim_blanks(f))
    out = df.withColumn("_parts", parts).select(
        "*",
        int32_field(_field(F.col("_parts"), 1)).alias("id"),
        _field(F.col("_parts"), 2).alias("name"),
        int32_field(_field(F.col("_parts"), 3)).alias("code"),
        decimal_field(_field(F.col("_parts"), 4)).alias("scode"),
    )
    checks = [
        (F.size("_parts") >= 4, "fewer than four fields"),
        (F.col("id").isNotNull(), "id is not a 32-bit integer"),
        (F.col("code").isNotNull(), "code is not a 32-bit integer"),
        (F.col("scode").isNotNull(), "scode is not a decimal number"),
    ]
    return _with_validity(out, checks).drop("_parts")


def parse_sensor_lines(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``key, ms, valid, reason`` to rows holding ``key,epoch_millis`` lines."""
    parts = F.split(F.col(line_col), ",", -1)
    ms_text = _field(F.col("_parts"), 2)
    out = df.withColumn("_parts", parts).select(
        "*",
        _field(F.col("_parts"), 1).alias("key"),
        F.when(ms_text.rlike(MILLIS_TEXT), ms_text.try_cast("bigint")).alias("ms"),
    )
    checks = [
        (F.size("_parts") >= 2, "fewer than two fields"),
        (F.col("ms").isNotNull(), "time is not epoch milliseconds"),
    ]
    return _with_validity(out, checks).drop("_parts")


def split_valid(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantined rows) of a parsed frame."""
    return parsed.where(F.col("valid")), parsed.where(~F.col("valid"))


_NUMERIC_SHAPES = {"int": INTEGER_TEXT, "bigint": INTEGER_TEXT, "smallint": INTEGER_TEXT, "tinyint": INTEGER_TEXT,
                   "double": DECIMAL_TEXT, "float": DECIMAL_TEXT}


def delimited_scan(lines: DataFrame, fields: Sequence[tuple[str, str]], sep: str = " ", trim: bool = False,
                   on_error: str = "fail", line_col: str = "value") -> DataFrame:
    """Typed records from headerless delimited lines (batch or stream).

    ``fields`` lists ``(name, type)`` for the leading fields; further fields
    are ignored.  Lines are split at every ``sep`` (no quoting); with ``trim``
    each field loses surrounding spaces and tabs.  A numeric field must be
    written as a plain number.  ``on_error`` decides what a malformed line
    does: ``fail`` stops the job on it, ``drop`` leaves it out, ``null`` keeps
    it with NULL fields.  Other columns of ``lines`` are kept in front.
    """
    if on_error not in ("fail", "drop", "null"):
        raise ValueError("on_error must be fail, drop or null")
    import re

    parts = F.split(F.col(line_col), re.escape(sep), -1)
    if trim:
        parts = F.transform(parts, lambda f: trim_blanks(f))
    typed = []
    checks = [F.size("_parts") >= len(fields)]
    for i, (name, dtype) in enumerate(fields, 1):
        text = _field(F.col("_parts"), i)
        shape = _NUMERIC_SHAPES.get(dtype)
        value = F.when(text.rlike(shape), text.try_cast(dtype)) if shape else text.cast(dtype)
        typed.append((name, value))
        if shape:
            checks.append(value.isNotNull())
    ok = checks[0]
    for c in checks[1:]:
        ok = ok & c
    keep = [c for c in lines.columns if c != line_col]
    staged = lines.withColumn("_parts", parts).withColumn("_ok", F.coalesce(ok, F.lit(False)))
    cols = []
    for j, (name, value) in enumerate(typed):
        if on_error == "fail" and j == 0:
            value = F.when(F.col("_ok"), value).otherwise(
                F.raise_error(F.concat(F.lit("malformed line: "), F.coalesce(F.col(line_col), F.lit("NULL")))))
        elif on_error == "null":
            value = F.when(F.col("_ok"), value)
        cols.append(value.cast(dict(fields)[name]).alias(name))
    out = staged
    if on_error == "drop":
        out = out.where(F.col("_ok"))
    return out.select(*keep, *cols)
