"""Delimited line parsing: validity rules and typed fields."""

from __future__ import annotations

from riverbend.sources.delimited import parse_order_lines, parse_score_lines, parse_sensor_lines


def _parse(spark, parser, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "line_id long, line string")
    return {r.line_id: r for r in parser(df).collect()}


def test_order_lines(spark):
    lines = ["1 ann b1 10.5", "2 bo b2 4.0 extra", "3 ann b3", "", "4 cy b4 12,5", "5  dd b5 1.0", "x ee b6 1.0",
             "99999999999 ff b7 1.0", "6 gg b8 -2", "7 hh b9 +3.25"]
    got = _parse(spark, parse_order_lines, lines)
    assert [i for i, r in got.items() if r.valid] == [0, 1, 8, 9]
    assert (got[0].id, got[0].name, got[0].book, got[0].price) == (1, "ann", "b1", 10.5)
    assert got[9].price == 3.25 and got[2].reason


def test_score_lines(spark):
    lines = ["1, ann, 7, 9.5", "2,\tbo ,7,8.0", "3, ann, 8", "4, cy, x, 1.0", "5, dd, 9, n/a", "6, ee, 1, 2.0, more"]
    got = _parse(spark, parse_score_lines, lines)
    assert [i for i, r in got.items() if r.valid] == [0, 1, 5]
    assert got[1].name == "bo" and got[1].code == 7


def test_sensor_lines(spark):
    lines = ["sensor-1,1772409600123", "sensor-2 1772409600123", "sensor-3,n/a", "", "sensor-4,1772409600123,x",
             " sensor-5,17 ", "sensor-6,-5"]
    got = _parse(spark, parse_sensor_lines, lines)
    assert [i for i, r in got.items() if r.valid] == [0, 4, 6]
    assert got[0].key == "sensor-1" and got[0].ms == 1772409600123 and got[6].ms == -5


def test_generic_scan_error_modes(spark):
    import pytest

    from riverbend.sources.delimited import delimited_scan

    # Word-count rows as space-separated text; the second line carries a non-numeric count.
    lines = spark.createDataFrame([("a 1",), ("b x",), ("c 3 extra",)], "value string")
    fields = [("word", "string"), ("som", "bigint")]
    assert sorted(tuple(r) for r in delimited_scan(lines, fields, on_error="drop").collect()) == [("a", 1), ("c", 3)]
    kept = [tuple(r) for r in delimited_scan(lines, fields, on_error="null").collect()]
    assert sorted(kept, key=repr) == sorted([("a", 1), (None, None), ("c", 3)], key=repr)
    with pytest.raises(Exception):
        delimited_scan(lines, fields).collect()
    scores = spark.createDataFrame([("1, ann, 7, 9.5",)], "value string")
    typed = delimited_scan(scores, [("id", "int"), ("name", "string"), ("code", "int"), ("scode", "double")],
                           sep=",", trim=True).collect()
    assert tuple(typed[0]) == (1, "ann", 7, 9.5)


def test_generic_scan_on_a_stream_of_text_files(spark, scratch):
    import os

    from riverbend.sources.delimited import delimited_scan
    from riverbend.sources.text import line_stream
    from riverbend.streaming.runner import run_append

    folder = os.path.join(scratch, "in")
    # Order lines made up for the test; one has a decimal comma and is dropped.
    spark.createDataFrame([("1 ann b1 10.5",), ("2 bo b2 4,0",), ("3 ann b3 2.0",)], "value string") \
        .coalesce(1).write.text(folder)
    fields = [("id", "int"), ("name", "string"), ("book", "string"), ("price", "double")]
    typed = delimited_scan(line_stream(spark, folder), fields, on_error="drop")
    run_append(typed, "parquet", os.path.join(scratch, "out"), os.path.join(scratch, "ckpt"))
    got = sorted(tuple(r) for r in spark.read.parquet(os.path.join(scratch, "out")).collect())
    assert got == [(1, "ann", "b1", 10.5), (3, "ann", "b3", 2.0)]
