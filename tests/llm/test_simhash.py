"""Fingerprints and their groups, compared with brute force."""

from __future__ import annotations

import re

import numpy as np
import pytest
import xxhash

from recordflow.llm.simhash import Golay, fingerprint, keys_of, simhash_groups


def plain_fingerprint(text):
    text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    """Smallest id reachable over pairs of two bits or fewer."""
    ids, f = np.array([i for i, _ in prints]), np.array([p for _, p in prints], np.uint64)
    links = [np.flatnonzero(np.bitwise_count(f ^ p) <= 2) for p in f]
    group, changed = ids.copy(), True
    while changed:
        new = np.array([group[n].min() for n in links])
        changed, group = (new != group).any(), new
    return dict(zip(ids.tolist(), group.tolist()))


def test_words_that_differ_in_one_bit_share_a_codeword():
    golay, words = Golay(), np.random.default_rng(1).integers(0, 1 << 23, 20_000, dtype=np.uint64)
    own = golay.indices(words)
    assert own.max() < 1 << 12
    for bit in range(23):
        other = golay.indices(words ^ np.uint64(1 << bit))
        assert (own[:, :, None] == other[:, None, :]).any(axis=(1, 2)).all()


def test_close_fingerprints_share_a_key():
    golay, rng = Golay(), np.random.default_rng(2)
    f = rng.integers(0, 1 << 64, 3000, dtype=np.uint64)
    bits = rng.integers(0, 64, (2, 3000), dtype=np.uint64)
    g = f ^ (np.uint64(1) << bits[0]) ^ (np.uint64(1) << bits[1])
    own, other = [set() for _ in f], [set() for _ in f]
    for found, values in ((own, f), (other, g)):
        for key, owner in zip(*keys_of(values, golay)):
            found[owner].add(int(key))
    assert all(a & b for a, b in zip(own, other)) and max(map(len, own)) <= 18


@pytest.mark.parametrize("crowd", [500, 3])
def test_groups_match_brute_force(spark, data_root, crowd):
    table = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    docs = table.collect()
    want = {r.doc_id: plain_fingerprint(r.text) for r in docs}
    groups = plain_groups(list(want.items()))
    got = simhash_groups(table, crowd).collect()
    assert {r.doc_id: r.fingerprint for r in got} == {k: f"{v:016x}" for k, v in want.items()}
    assert {r.doc_id: r.component_id for r in got} == groups and len(set(groups.values())) < len(groups)


def test_near_copies_in_large_numbers(spark):
    """Texts that differ in a word or two from each other crowd their keys."""
    base = [f"word{i}" for i in range(900)]
    rows = [(i, " ".join(base[: i % 890] + ["new"] * (i % 3) + base[i % 890 :])) for i in range(1500)]
    got = {r.doc_id: r.component_id for r in simhash_groups(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), 20).collect()}
    assert got == plain_groups([(i, fingerprint(t)) for i, t in rows])


def test_odd_rows(spark):
    # Made-up rows for the test: without words, short, repeated, without an id, and with columns named like the operator's own.
    rows = [(3, None, 1, "x"), (5, " \n", 2, "x"), (7, "One TWO", 3, "x"), (8, "one two", 4, "x"), (8, "one two", 4, "x"), (None, "one\ttwo", 5, "x"), (9, "é " * 50_000, 6, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, f int, component_id string")
    got = simhash_groups(docs)
    assert got.columns == ["doc_id", "fingerprint", "component_id"]
    assert sorted((r.doc_id or 0, r.component_id) for r in got.collect()) == [(0, 7), (3, 3), (5, 3), (7, 7), (8, 7), (8, 7), (9, 9)]
    assert {r.doc_id: r.fingerprint for r in got.collect()}[9] == f"{plain_fingerprint('é ' * 50_000):016x}"
    assert simhash_groups(docs.limit(0)).count() == 0
