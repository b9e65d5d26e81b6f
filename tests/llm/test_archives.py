"""ARC to WARC and back: both versions, revisits, and broken files."""

from __future__ import annotations

import base64
import gzip
import hashlib

import pytest
from pyspark.sql import functions as F

from riverbend.llm import archives


def arc(version, records):
    """A made-up ARC file with ``records`` of url and block."""
    more = {"1": "", "2": "200 - - 0 made-up.arc "}[version]
    about = f"{version} 0 Made-Up\n{' '.join(archives.ARC_FIELDS[version])}\n".encode()
    out = f"filedesc://made-up.arc 0.0.0.0 20010203040506 text/plain {more}{len(about)}\n".encode() + about + b"\n"
    for url, block in records:
        out += f"{url} 1.2.3.4 20010203040506 text/html {more}{len(block)}\n".encode() + block + b"\n"
    return out


def http(number, payload):
    return f"HTTP/1.0 200 OK\r\nX-Number: {number}\r\n\r\n".encode() + payload


@pytest.mark.parametrize("least_bytes", [0, 3])
def test_round_trip(spark, scratch, least_bytes):
    payloads = {1: b"same", 2: b"", 3: b"same", 4: b"\xff\x00\r\n\r\nWARC/1.1\r\n", 5: b"same", 6: b"", 7: "é\n".encode() * 5000}
    folder = f"{scratch}/arc"
    (spark.sparkContext._jvm.java.io.File(folder)).mkdir()
    first, second = ([(f"http://x/{n}", http(n, p)) for n, p in payloads.items() if n % 2 == odd] for odd in (0, 1))
    with open(f"{folder}/a.arc", "wb") as a, open(f"{folder}/b.arc.gz", "wb") as b:
        a.write(arc("1", first))
        b.write(gzip.compress(arc("2", second)))
    number = F.regexp_extract("http", r"X-Number: (\d+)", 1).cast("long")
    archives.convert_arc(spark, folder, f"{scratch}/warc", prefer=number, least_bytes=least_bytes)
    rows = {r.n: r for r in archives.warc_records(spark, f"{scratch}/warc").withColumn("n", number).collect()}
    assert rows.keys() == payloads.keys()
    for n, payload in payloads.items():
        row, last = rows[n], max(m for m, p in payloads.items() if p == payload)
        assert row.payload_bytes == len(payload) and row.date == "2001-02-03T04:05:06Z" and row.uri == f"http://x/{n}"
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        revisits = n != last and len(payload) >= least_bytes
        assert (row.record_type, row.refers_to) == (("revisit", rows[last].record_id) if revisits else ("response", None))


def test_broken_archives():
    whole = arc("1", [("http://x/1", http(1, b"payload"))])
    assert [r["url"] for r in archives.read_arc_records(whole)] == ["http://x/1"]
    with pytest.raises(ValueError, match="ends within"):
        list(archives.read_arc_records(whole[:-5]))
    with pytest.raises(ValueError, match="version block"):
        list(archives.read_arc_records(whole.replace(b"\n1 0", b"\n7 0", 1)))
    assert list(archives.read_arc_records(b"")) == [] == list(archives.read_warc_records(b""))
