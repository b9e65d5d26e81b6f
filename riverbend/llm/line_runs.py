"""Dropping lines that many documents repeat.

The lines seen so far are held as sorted runs of line hashes in levels, as a
log-structured store holds its keys: each batch of documents is merge-joined
against the runs, adds what they do not settle yet as a run of its own, and a
level with enough runs is merged into one run of the next level.  Runs are
bucketed and sorted by hash, so joins with them move only the new batch.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbend.session import work_dir

KEY = ["high", "low"]
RUN = "high long, low long, docs long, top long"
WHITE = " \t\n\v\f\r"


def line_hashes(text: str, min_chars: int) -> list[bytes | None]:
    """A 128-bit hash for each line's key, or None where the key has under ``min_chars`` code points.

    The key is the line without ASCII white space at its ends, A-Z lower-cased.
    """
    keys = (line.strip(WHITE) for line in text.split("\n"))
    return [xxhash.xxh3_128_digest(k.encode().lower()) if len(k) >= min_chars else None for k in keys]


def hashed_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """(band, doc_id, high, low): each distinct line key of each row of ``docs`` (band, doc_id, text)."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [set(line_hashes(t.as_py() or "", min_chars)) - {None} for t in batch["text"]]
            rows = np.repeat(np.arange(len(found)), [len(f) for f in found])
            halves = np.frombuffer(b"".join(h for f in found for h in f), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [batch["band"].take(pa.array(rows)), batch["doc_id"].take(pa.array(rows)),
                 pa.array(halves[:, 0]), pa.array(halves[:, 1])], ["band", "doc_id", *KEY])

    return docs.select("band", "doc_id", "text").mapInArrow(hashed, "band int, doc_id long, high long, low long")


class LineRuns:
    """Levelled sorted runs of (high, low, docs, top): in how many documents a line is, and the largest doc_id of them.

    Batches must come in descending doc_id ranges, so that a line's first run
    has its largest doc_id.  Runs are tables of the session's catalogue until ``close``.
    """

    def __init__(self, spark: SparkSession, min_docs: int, fan_out: int = 3):
        self.spark, self.min_docs, self.fan_out = spark, min_docs, fan_out
        self.folder = work_dir(spark, "line-runs")
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = [[]]

    def add(self, lines: DataFrame) -> None:
        """Take in a batch of (doc_id, high, low), a line's repeats in one document included or not."""
        batch = lines.distinct().groupBy(KEY).agg(F.count("*").alias("docs"), F.max("doc_id").alias("top"))
        for run in (run for level in self.levels for run in level):
            # a line that has its keeper and enough documents already can't change any more
            batch = batch.join(self.spark.table(run).where(F.col("docs") >= self.min_docs), KEY, "left_anti")
        self.levels[0].append(self._write(batch))
        for depth, level in enumerate(self.levels):
            if len(level) >= self.fan_out:
                merged = self._write(self._merged(level))
                self._forget(level)
                self.levels[depth] = []
                if depth + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[depth + 1].append(merged)

    def repeated(self) -> DataFrame:
        """(high, low, top) of the lines found in ``min_docs`` or more documents."""
        runs = [run for level in self.levels for run in level]
        path = f"{self.folder}/repeated"
        self._merged(runs).where(F.col("docs") >= self.min_docs).select(*KEY, "top").write.parquet(path)
        return self.spark.read.schema("high long, low long, top long").parquet(path)

    def close(self) -> None:
        """Take the runs out of the catalogue."""
        self._forget([run for level in self.levels for run in level])
        self.levels = [[]]

    def _merged(self, runs: list[str]) -> DataFrame:
        # read as plain files: a union of bucketed tables would count as grouped by hash, which it isn't
        rows = self.spark.read.schema(RUN).parquet(*(f"{self.folder}/{run}" for run in runs))
        return rows.groupBy(KEY).agg(F.sum("docs").alias("docs"), F.max("top").alias("top"))

    def _write(self, rows: DataFrame) -> str:
        name = f"line_run_{uuid.uuid4().hex}"
        (rows.repartition(self.buckets, *KEY).write.bucketBy(self.buckets, *KEY).sortBy(*KEY)
         .option("path", f"{self.folder}/{name}").saveAsTable(name))
        return name

    def _forget(self, runs: list[str]) -> None:
        for run in runs:
            self.spark.sql(f"DROP TABLE {run}")  # the files stay, as the table's folder was given


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, min_chars: int = 20, min_docs: int = 3,
                        batches: int = 4) -> DataFrame:
    """Drop lines that ``min_docs`` or more documents hold, except in the largest doc_id holding them.

    Only keys (see ``line_hashes``) of at least ``min_chars`` code points
    count.  Returns ``docs`` with the other lines joined by a newline as text,
    and n_lines (before dropping) and n_dropped, in place of columns of these
    names.  A null or empty text is one
    empty line.  Rows with one doc_id are one document, and so are rows
    without a doc_id, which count as smaller than all others.
    """
    known = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    keyed = docs.select(known.alias("doc_id"), "text")
    number = F.col("doc_id").cast("double")
    shares = [i / batches for i in range(1, batches)]
    cuts = keyed.select(number.alias("number")).approxQuantile("number", shares, 0.01) if shares else []
    # batches of about equal size, the one with the largest ids first
    keyed = keyed.withColumn("band", sum(((number <= cut).cast("int") for cut in cuts), F.lit(0)))
    path = f"{work_dir(spark, 'line-hashes')}/lines"
    hashed_lines(keyed, min_chars).write.partitionBy("band").parquet(path)
    lines = spark.read.schema("doc_id long, high long, low long, band int").parquet(path)

    runs = LineRuns(spark, min_docs)
    try:
        for number in range(batches):
            runs.add(lines.where(F.col("band") == number).select("doc_id", *KEY))
        repeated = runs.repeated()
    finally:
        runs.close()
    dropped = (
        lines.join(repeated, KEY).where("doc_id < top")
        .groupBy("doc_id").agg(F.collect_set(F.struct(*KEY)).alias("dropped_keys"))
        .withColumnRenamed("doc_id", "dropped_from")
    )
    rows = docs.select(F.struct("*").alias("row"), known.alias("known_id"))
    joined = rows.join(dropped, F.col("known_id") == F.col("dropped_from"), "left")
    cleaned = _without_lines(min_chars)(F.col("row.text"), F.col("dropped_keys.high"), F.col("dropped_keys.low"))
    kept = [name for name in docs.columns if name not in ("n_lines", "n_dropped")]
    return joined.select("row", cleaned.alias("cleaned")).select(
        *(F.col("cleaned.text" if name == "text" else f"row.`{name}`") for name in kept),
        "cleaned.n_lines", "cleaned.n_dropped")


def _without_lines(min_chars: int):
    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def cleaned(texts: pd.Series, highs: pd.Series, lows: pd.Series) -> pd.DataFrame:
        out = []
        for text, high, low in zip(texts, highs, lows):
            text = text or ""
            if high is None:
                out.append((text, text.count("\n") + 1, 0))
                continue
            gone = {h.tobytes() for h in np.stack([high, low], axis=1).astype(np.int64)}
            lines = text.split("\n")
            kept = [line for line, key in zip(lines, line_hashes(text, min_chars)) if key not in gone]
            out.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
        return pd.DataFrame(out, columns=["text", "n_lines", "n_dropped"])

    return cleaned
