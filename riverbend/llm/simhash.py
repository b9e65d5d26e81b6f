"""Near-duplicate groups from SimHash fingerprints.

Texts get a 64-bit fingerprint; fingerprints within a few bits of each other
are linked by a self-join of their binary trie, and linked fingerprints form a
group.  The trie is cut into subtries that Spark spreads over the cluster:
two values that differ in at most ``k`` bits agree on two whole blocks when
the 64 bits are cut into ``k + 2`` blocks, so each value is placed once for
every pair of blocks, with those blocks moved to the front.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbend.session import checkpoint_root

HASH_SEED = 42
#: Shingles unpacked to single bits at a time.
SHINGLES_AT_ONCE = 1 << 16
#: Trie node pairs expanded at a time; wider frontiers are walked depth first.
PAIRS_AT_ONCE = 1 << 19
TOP_BIT = -(1 << 63)


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of one text: a bit is 1 if it is set in over half the shingle hashes.

    Words are runs of anything but ASCII white space, A-Z lower-cased.  A text
    with fewer words than a shingle is one shingle; one without words gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    total = len(words) - width + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, total)
    ones = np.zeros(64, np.int64)
    for at in range(0, total, SHINGLES_AT_ONCE):
        part = hashes[at:at + SHINGLES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.uint64)[0])


def fingerprint_column(text: Column, shingle_words: int) -> Column:
    """The fingerprint of a text column, as a signed long."""

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        found = np.fromiter((fingerprint(t, shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(found.view(np.int64))

    return hashed(text)


def close_pairs(values: np.ndarray, shared_bits: int, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of sorted, distinct uint64 ``values`` that share their first
    ``shared_bits`` bits and differ in at most ``max_bits`` bits.

    Walks pairs of trie nodes together from the shared prefixes down.  A node
    is a range of ``values``; each step splits both nodes at the next bit,
    adds up the differing bits and drops pairs over ``max_bits``.
    """
    prefix = values >> np.uint64(64 - shared_bits)
    start = np.flatnonzero(np.r_[True, prefix[1:] != prefix[:-1]])
    end = np.r_[start[1:], len(values)]
    many = end - start > 1
    start, end = start[many], end[many]
    stack = [(63 - shared_bits, np.stack([start, end, start, end, np.zeros_like(start)]))]
    while stack:
        bit, pairs = stack.pop()
        if pairs.shape[1] > PAIRS_AT_ONCE:
            stack += [(bit, half) for half in np.array_split(pairs, 2, axis=1)]
            continue
        a, a_end, b, b_end, _ = pairs
        leaves = (a_end - a == 1) & (b_end - b == 1)
        left, right = a[leaves & (a != b)], b[leaves & (a != b)]
        near = np.bitwise_count(values[left] ^ values[right]) <= max_bits
        if near.any():
            yield left[near], right[near]
        a, a_end, b, b_end, errors = pairs[:, ~leaves]
        if not len(a):
            continue
        a_mid, b_mid = _first_with_bit(values, a, bit), _first_with_bit(values, b, bit)
        other = a != b  # a node paired with itself has one mixed pair of children, not two
        below = np.concatenate([
            np.stack([a, a_mid, b, b_mid, errors]),
            np.stack([a_mid, a_end, b_mid, b_end, errors]),
            np.stack([a, a_mid, b_mid, b_end, errors + 1]),
            np.stack([a_mid, a_end, b, b_mid, errors + 1])[:, other],
        ], axis=1)
        stack.append((bit - 1, below[:, (below[0] < below[1]) & (below[2] < below[3]) & (below[4] <= max_bits)]))


def _first_with_bit(values: np.ndarray, start: np.ndarray, bit: int) -> np.ndarray:
    """Where the second child of each node that begins at ``start`` begins."""
    up = np.uint64(bit + 1)
    return np.searchsorted(values, (values[start] >> up << up) | np.uint64(1 << bit))


def _unite(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Join the groups of ``left`` and ``right`` in place; ``root`` maps each member to its group's lowest."""
    while True:
        left, right = root[left], root[right]
        apart = left != right
        if not apart.any():
            return
        left, right = left[apart], right[apart]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root != root[root]).any():
            root[:] = root[root]


def _placements(value: Column, max_bits: int) -> tuple[Column, int]:
    """An array with ``value`` rearranged once for each pair of its blocks, and the bits that lead."""
    cuts = [64 * i // (max_bits + 2) for i in range(max_bits + 3)]
    blocks = list(zip(cuts, cuts[1:]))
    shared = min(a[1] - a[0] + b[1] - b[0] for a, b in combinations(blocks, 2))
    placed = []
    for number, pair in enumerate(combinations(blocks, 2)):
        out, at = F.lit(0).cast("long"), 64
        for low, high in [*pair, *(b for b in blocks if b not in pair)]:
            at -= high - low
            block = F.shiftrightunsigned(value, low).bitwiseAND(F.lit((1 << (high - low)) - 1))
            out = out.bitwiseOR(F.shiftleft(block, at))
        # sorted as signed numbers, so the top bit is turned round
        placed.append(F.struct(F.lit(number).alias("way"), out.bitwiseXOR(F.lit(TOP_BIT)).alias("placed")))
    return F.array(*placed), shared


def links(values: DataFrame, max_bits: int) -> DataFrame:
    """Edges (a, b) that connect all distinct ``fingerprint`` values within ``max_bits`` bits.

    Each subtrie gives a spanning forest of its close pairs, never more edges
    than values, so a dense cluster does not give all its pairs.
    """
    ways, shared = _placements(F.col("fingerprint"), max_bits)
    spread = (
        values.select("fingerprint", F.explode(ways).alias("at")).select("fingerprint", "at.*")
        .withColumn("subtrie", F.shiftrightunsigned("placed", 64 - shared))
        .repartition("way", "subtrie").sortWithinPartitions("way", "placed")
        .select("way", "placed", "fingerprint")
    )

    def forest(way: np.ndarray, placed: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        ends = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for one in np.unique(way):
            ours = way == one
            keys, ids = placed[ours], values[ours]
            root = np.arange(len(keys))
            for left, right in close_pairs(keys, shared, max_bits):
                _unite(root, left, right)
            member = np.flatnonzero(root != np.arange(len(root)))
            ends[0].append(ids[member])
            ends[1].append(ids[root[member]])
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(e)) for e in ends], ["a", "b"])

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = [np.empty(0, np.int32), np.empty(0, np.uint64), np.empty(0, np.int64)]
        for batch in batches:
            way, placed, ids = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            now = [np.concatenate(x) for x in zip(rest, (way, placed.view(np.uint64) ^ np.uint64(1 << 63), ids))]
            subtrie = now[1] >> np.uint64(64 - shared)
            last = np.flatnonzero((subtrie != subtrie[-1]) | (now[0] != now[0][-1])) if len(subtrie) else []
            cut = last[-1] + 1 if len(last) else 0  # the last subtrie may go on in the next batch
            yield forest(*(x[:cut] for x in now))
            rest = [x[cut:] for x in now]
        yield forest(*rest)

    return spread.mapInArrow(joined, "a long, b long")


def connected(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b) but the roots; a root is the lowest node of its component.

    Alternates two steps until nothing changes: every node links its higher
    neighbours, then its lower ones, to the lowest node it knows.
    """
    higher, lower = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges = edges.where("a != b").select(higher, lower).distinct().checkpoint()
    before = None
    while (now := edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()) != before:
        before = now
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        edges = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
        edges = (
            edges.join(lowest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(lowest).distinct().checkpoint()
        )
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def near_duplicate_groups(spark: SparkSession, docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Group ``docs`` (doc_id, text) whose fingerprints are linked at ``max_bits`` or fewer differing bits.

    Returns a row for each row of ``docs``: doc_id, fingerprint (a signed
    long), component_id (the smallest doc_id of the group) and group_key
    (never null).  Null and empty texts have fingerprint zero, which is linked
    like any other; a group whose doc_ids are all null has a null
    component_id.  Repeated rows are kept.  An empty table gives no rows.
    """
    checkpoint_root(spark)
    hashed = docs.select(
        F.col("doc_id").cast("long"), fingerprint_column(F.col("text"), shingle_words).alias("fingerprint")).checkpoint()
    values = hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected(links(values, max_bits))
    rooted = values.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("group_key"))
    lowest = rooted.groupBy("group_key").agg(F.min("first_id").alias("component_id"))
    members = rooted.select("fingerprint", "group_key").join(lowest, "group_key")
    return hashed.join(members, "fingerprint").select("doc_id", "fingerprint", "component_id", "group_key")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: one with the smallest doc_id.

    All columns stay.  Where several rows share that doc_id, the fingerprint
    tells which of them are of the group, and one of those stays.
    """
    groups = near_duplicate_groups(spark, docs, shingle_words, max_bits).checkpoint()
    keepers = groups.groupBy("group_key").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "fingerprint")).alias("keeper"))
    uses = groups.groupBy("doc_id").agg(F.count("*").alias("rows_of_id"))
    wanted = (
        keepers.select("group_key", F.col("keeper.doc_id").alias("keeper_id"), F.col("keeper.fingerprint").alias("keeper_fp"))
        .join(uses, F.col("keeper_id").eqNullSafe(F.col("doc_id"))).drop("doc_id")
    )
    rows = docs.select(F.struct("*").alias("row"))
    kept = rows.join(wanted, F.col("row.doc_id").cast("long").eqNullSafe(F.col("keeper_id")))
    alone = kept.where("rows_of_id = 1").select("row.*")
    # hashed after the join: the text depends on both its sides
    doubtful = fingerprint_column(F.when(F.col("rows_of_id") > 1, F.col("row.text")), shingle_words)
    shared = (
        kept.where("rows_of_id > 1").where(doubtful == F.col("keeper_fp"))
        .dropDuplicates(["group_key"]).select("row.*")
    )
    return alone.union(shared)
