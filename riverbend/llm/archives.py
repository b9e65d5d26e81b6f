"""Converting legacy ARC web archives to WARC.

An ARC file starts with a version block; its version tells which fields the
header line of every record has, and each header declares the record's length.
WARC records get what ARC lacks: identifiers, ISO times, types and digests.
Payloads that equal another record's are written as revisits of it.

Archives are read one to a task, as a stream, so a task holds one compressed
archive and one record.  Both formats are written by Spark, gzip-compressed.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: The fields of a record's header line, by version of the format.
ARC_FIELDS = {
    "1": ("url", "ip", "date", "content_type", "length"),
    "2": ("url", "ip", "date", "content_type", "result_code", "checksum", "location", "offset", "filename", "length"),
}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CRLF = "\r\n"
#: How Spark writes archives: the usual level of gzip takes most of the time of a conversion.
FAST_GZIP = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
#: Bytes of records handed on at a time.
BATCH_BYTES = 8 << 20

ARC_RECORD = ("record_id string, uri string, ip string, date string, content_type string, http string, payload binary, "
              "payload_bytes long, payload_digest string")
WARC_RECORD = ("record_id string, record_type string, uri string, date string, refers_to string, http string, "
               "payload_bytes long, payload_digest string")


def _opened(archive: bytes) -> io.BufferedIOBase:
    return gzip.open(io.BytesIO(archive)) if archive[:2] == b"\x1f\x8b" else io.BytesIO(archive)


def _exactly(file: io.BufferedIOBase, length: int) -> bytes:
    if len(found := file.read(length)) < length:
        raise ValueError(f"the archive ends within a record: {len(found)} of {length} bytes")
    return found


def _http(block: bytes) -> tuple[str, bytes]:
    """The header of an HTTP message, and its payload; a block without a header is all payload."""
    if block.startswith(b"HTTP/") and b"\r\n\r\n" in block:
        header, _, payload = block.partition(b"\r\n\r\n")
        return header.decode("latin-1"), payload
    return "", block


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def read_arc_records(archive: bytes) -> Iterator[dict[str, str | bytes]]:
    """The fields and ``block`` of each record after the version block."""
    file, fields = _opened(archive), None
    while line := file.readline():
        if not line.strip():
            continue
        header = line.decode("utf-8", "replace").rstrip("\r\n")
        if fields is None:
            length = int(header.rsplit(" ", 1)[1])
            version = _exactly(file, length).split(b" ", 1)[0].decode()
            if not header.startswith("filedesc://") or version not in ARC_FIELDS:
                raise ValueError(f"not the version block of an ARC file: {header[:80]!r}")
            fields = ARC_FIELDS[version]
            continue
        found = dict(zip(fields, header.rsplit(" ", len(fields) - 1)))
        yield found | {"block": _exactly(file, int(found["length"]))}


def read_warc_records(archive: bytes) -> Iterator[dict[str, str | bytes]]:
    """The named fields, in lower case, and ``block`` of each record."""
    file = _opened(archive)
    while line := file.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not the start of a WARC record: {line[:80]!r}")
        found = {}
        while line := file.readline().strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            found[name.lower()] = value.strip()
        yield found | {"block": _exactly(file, int(found["content-length"]))}


def _in_batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row.get("payload") or b"") + 1000
        if size >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def arc_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the ARC files in ``folder``, with the identifier, time and digest that its WARC record gets.

    Bytes of an HTTP header are read as Latin-1.  An ARC date of 14 digits
    becomes an ISO time in UTC; any other date becomes 1970-01-01T00:00:00Z.
    """
    schema = pa.schema([(n, t) for n, t in zip(
        (c.split()[0] for c in ARC_RECORD.split(", ")), [pa.string()] * 6 + [pa.binary(), pa.int64(), pa.string()])])

    def iso(date: str) -> str:
        try:
            return datetime.strptime(date, "%Y%m%d%H%M%S").strftime("%Y-%m-%dT%H:%M:%SZ")
        except ValueError:
            return "1970-01-01T00:00:00Z"

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                for number, record in enumerate(read_arc_records(content.as_py())):
                    http, payload = _http(record["block"])
                    yield {
                        "record_id": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{path.as_py()}#{number}')}>",
                        "uri": record["url"], "ip": record["ip"], "date": iso(record["date"]),
                        "content_type": record["content_type"], "http": http,
                        "payload": payload, "payload_bytes": len(payload), "payload_digest": digest(payload)}

    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    return files.mapInArrow(lambda batches: _in_batches(rows(batches), schema), ARC_RECORD)


def convert_arc(spark: SparkSession, arc_folder: str, warc_folder: str, prefer: Column, least_bytes: int = 0) -> None:
    """Write every record of the ARC files in ``arc_folder`` as a WARC record into ``warc_folder``.

    Of records with equal payloads of at least ``least_bytes``, the one with
    the largest ``prefer``, an expression over ``arc_records``, is written as
    the response; the others are revisits that name it and keep their HTTP
    header only.  Smaller payloads are all written as responses.
    """
    records = arc_records(spark, arc_folder).withColumn("prefer", prefer)
    first = (
        records.where(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest")
        .agg(F.max(F.struct("prefer", "record_id", "uri", "date")).alias("first"))
    )
    is_revisit = F.col("first.record_id") != F.col("record_id")
    joined = records.join(first, "payload_digest", "left").withColumn(
        "first", F.when((F.col("payload_bytes") >= least_bytes) & is_revisit, F.col("first")))
    revisit = F.col("first").isNotNull()
    http = F.when(F.col("http") != "", F.encode(F.concat("http", F.lit(CRLF * 2)), "ISO-8859-1")).otherwise(F.lit(b""))
    block = F.when(revisit, http).otherwise(F.concat(http, "payload"))

    def field(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value)

    header = F.concat_ws(
        CRLF, F.lit("WARC/1.1"),
        field("WARC-Type", F.when(revisit, "revisit").when(F.col("http") == "", "resource").otherwise("response")),
        field("WARC-Record-ID", F.col("record_id")), field("WARC-Date", F.col("date")),
        field("WARC-Target-URI", F.col("uri")), field("WARC-IP-Address", F.col("ip")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        F.when(revisit, f"WARC-Profile: {REVISIT_PROFILE}"),
        field("WARC-Refers-To", F.col("first.record_id")), field("WARC-Refers-To-Target-URI", F.col("first.uri")),
        field("WARC-Refers-To-Date", F.col("first.date")),
        field("Content-Type", F.when(F.col("http") == "", F.col("content_type")).otherwise("application/http; msgtype=response")),
        field("Content-Length", F.octet_length("block").cast("string")), F.lit(CRLF))
    # a record ends with two line ends, which is what the writer puts between rows
    joined.withColumn("block", block).select(
        F.concat(F.encode(header, "UTF-8"), "block").cast("string").alias("value")
    ).write.option("lineSep", CRLF * 2).options(**FAST_GZIP).text(warc_folder)


def warc_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the WARC files in ``folder``.

    Length and digest are of the full payload: a revisit takes them from the
    record it refers to, and has nulls if that isn't in ``folder``.
    """
    schema = pa.schema([(n, t) for n, t in zip(
        (c.split()[0] for c in WARC_RECORD.split(", ")), [pa.string()] * 6 + [pa.int64(), pa.string()])])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for content in batch["content"]:
                for record in read_warc_records(content.as_py()):
                    http, payload = _http(record["block"])
                    full = record["warc-type"] != "revisit"
                    yield {
                        "record_id": record["warc-record-id"], "record_type": record["warc-type"],
                        "uri": record.get("warc-target-uri"), "date": record["warc-date"],
                        "refers_to": record.get("warc-refers-to"), "http": http,
                        "payload_bytes": len(payload) if full else None, "payload_digest": digest(payload) if full else None}

    files = spark.read.format("binaryFile").load(folder).select("content")
    records = files.mapInArrow(lambda batches: _in_batches(rows(batches), schema), WARC_RECORD)
    full = records.where("record_type != 'revisit'").select(
        F.col("record_id").alias("refers_to"), F.col("payload_bytes").alias("full_bytes"), F.col("payload_digest").alias("full_digest"))
    return records.join(full, "refers_to", "left").select(
        "record_id", "record_type", "uri", "date", "refers_to", "http",
        F.coalesce("payload_bytes", "full_bytes").alias("payload_bytes"),
        F.coalesce("payload_digest", "full_digest").alias("payload_digest"))
