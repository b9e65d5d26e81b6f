"""SimHash groups against all pairs compared one by one."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from riverbend.llm import simhash


def plain_fingerprint(text, width=3):
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(fingerprints, max_bits):
    group = list(range(len(fingerprints)))
    for i, a in enumerate(fingerprints):
        for j in range(i):
            if (a ^ fingerprints[j]).bit_count() <= max_bits:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    return group


@pytest.mark.parametrize("text", [None, "", " \n", "One", "Two words", "ÉA Bé c D e f", "a b c a b c a b c", "x\x0by z\x1cq w e r"])
def test_fingerprint(text):
    assert simhash.fingerprint(text, 3) == plain_fingerprint(text)


@pytest.mark.parametrize("max_bits", [1, 2, 3])
def test_close_pairs_finds_every_pair(max_bits):
    rng = random.Random(max_bits)
    near = [rng.getrandbits(64) for _ in range(20)]
    near += [v ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(1, 5))) for v in near for _ in range(12)]
    values = np.array(sorted({v >> 60 & 1 | (v & ~(0xF << 60)) for v in near}), np.uint64)  # all share the first bits
    found = {(min(p), max(p)) for a, b in simhash.close_pairs(values, 3, max_bits) for p in zip(a.tolist(), b.tolist())}
    whole = [int(v) for v in values]
    assert found == {(i, j) for j in range(len(whole)) for i in range(j) if (whole[i] ^ whole[j]).bit_count() <= max_bits}


@pytest.mark.parametrize("max_bits", [0, 1, 2, 3])
def test_links_connect_the_same_groups_as_all_pairs(spark, max_bits):
    rng = random.Random(10 + max_bits)
    values = [rng.getrandbits(64) for _ in range(30)]
    for _ in range(200):  # chains that drift away from where they began
        values.append(rng.choice(values) ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(1, 5))))
    values = sorted(set(values))
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    edges = simhash.links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), max_bits)
    roots = dict(tuple(r) for r in simhash.connected(edges).collect())
    expected = plain_groups(values, max_bits)
    found = [roots.get(v, v) for v in signed]
    assert len(set(zip(found, expected))) == len(set(found)) == len(set(expected))


def test_groups_of_odd_documents(spark, odd_documents):
    rows = [(r.doc_id, r.text) for r in odd_documents.collect()]
    group = plain_groups([plain_fingerprint(t) for _, t in rows], 2)
    lowest = {g: min((i for (i, _), h in zip(rows, group) if h == g and i is not None), default=None) for g in group}
    expected = sorted(((i, plain_fingerprint(t), lowest[g]) for (i, t), g in zip(rows, group)), key=str)
    found = simhash.near_duplicate_groups(spark, odd_documents).collect()
    assert sorted(((r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in found), key=str) == expected
    kept = simhash.drop_near_duplicates(spark, odd_documents).collect()
    assert len(kept) == len(set(group))
    assert sorted(plain_groups([plain_fingerprint(r.text) for r in kept], 2)) == list(range(len(kept)))
    assert all(lowest[group[rows.index((r.doc_id, r.text))]] == r.doc_id for r in kept)


def test_no_documents(spark, no_documents):
    assert simhash.near_duplicate_groups(spark, no_documents).count() == 0
    assert simhash.drop_near_duplicates(spark, no_documents).count() == 0
