"""Near-duplicate documents by SimHash, found with a Golay code.

A document's fingerprint has 64 bits, each set if most of its shingles' hashes have it.
Documents are linked when their fingerprints differ in two bits or fewer.

Such fingerprints are found by keys. A fingerprint is cut into three segments. Of two bits
that differ, at least one segment has none, and the segment after some such one has one at
most. So a key joins a segment as it is with the next one, reduced to a codeword of the
23-bit Golay code that lies near it. Every word of 23 bits has one codeword within three
bits; a word that is just three away also gets the five that are four away, and then two
words that differ in one bit always have a codeword in common. Fingerprints that share a
key are compared.

Near copies in large numbers crowd their keys. Members of a crowded key aren't compared
with each other. They are linked through their neighbours: two fingerprints differ in two
bits or fewer exactly if one changed bit at most takes both to the same value, and no
value has more than 65 such neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.common import stage, table
from recordflow.llm.components import components
from recordflow.llm.signatures import LOWER

#: Words of a shingle, and the seed of its hash.
LENGTH, SEED = 3, 42
#: First bit and size of the three segments.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: A key with more fingerprints than this counts as crowded.
CROWD = 500
#: Generator polynomial of the Golay code, of degree 11.
_GENERATOR = 0xAE3


def fingerprint(text: str | None) -> int:
    """The SimHash of a text; 0 for one without words."""
    words = (text or "").encode("utf-8", "replace").translate(LOWER).split()
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    count = max(len(words) - LENGTH + 1, 1)
    ranges = zip(starts[:count].tolist(), ends[-count:].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in ranges), np.uint64, count)
    held = np.zeros(64, np.int64)
    for at in range(0, count, 1 << 16):
        part = hashes[at : at + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8)
        held += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * held > count).tobytes(), "big")


def _remainder(word: int) -> int:
    for bit in range(22, 10, -1):
        if word >> bit & 1:
            word ^= _GENERATOR << bit - 11
    return word


def _nearby_errors() -> np.ndarray:
    """By remainder of a word: up to six bit patterns that take the word to a codeword, the last one repeated."""
    found = [[] for _ in range(2048)]
    single = [_remainder(1 << b) for b in range(23)]
    for weight in range(5):
        for bits in combinations(range(23), weight):
            rest = 0
            for b in bits:
                rest ^= single[b]
            # Codewords four bits away only count next to one that is three away.
            if weight < 4 or found[rest][0].bit_count() == 3:
                found[rest].append(sum(1 << b for b in bits))
    return np.array([(f * 6)[:6] if len(f) == 1 else f for f in found], np.uint64)


class Golay:
    """Nearby codewords of many words at once."""

    def __init__(self):
        self.errors = _nearby_errors()
        self.low = np.array([_remainder(w) for w in range(1 << 12)])
        self.high = np.array([_remainder(w << 12) for w in range(1 << 11)])

    def indices(self, words: np.ndarray) -> np.ndarray:
        """A row of six codeword numbers for each word; a word with one codeword repeats it."""
        words = words.astype(np.uint64)
        rest = self.low[words & np.uint64(0xFFF)] ^ self.high[words >> np.uint64(12)]
        return (words[:, None] ^ self.errors[rest]) >> np.uint64(11)


def keys_of(fingerprints: np.ndarray, golay: Golay) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys of each fingerprint, and the place of the fingerprint that each belongs to."""
    parts = [(fingerprints >> np.uint64(at)) & np.uint64((1 << size) - 1) for at, size in SEGMENTS]
    keys, owners = [], []
    for n, exact in enumerate(parts):
        near = golay.indices(parts[(n + 1) % 3])
        first = np.concatenate([np.ones((len(near), 1), bool), near[:, 1:] != near[:, :1]], axis=1)
        key = (exact[:, None] << np.uint64(14)) | (near << np.uint64(2)) | np.uint64(n)
        keys.append(key[first])
        owners.append(np.nonzero(first)[0])
    return np.concatenate(keys), np.concatenate(owners)


def _batch(*columns: np.ndarray, names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)


def key_table(units: DataFrame, crowd: int) -> DataFrame:
    """``key`` and fingerprint ``f`` for all keys; ``crowded`` stands for many fingerprints, which follow with no key."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        golay = Golay()
        for batch in batches:
            f = batch.column("f").to_numpy().view(np.uint64)
            keys, owners = keys_of(f, golay)
            # Members of a key that is crowded here already don't travel under it, so that no task gets them all.
            _, at, where, held = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
            many = held[where] > crowd
            sent = ~many
            sent[at] = True
            yield _batch(keys[sent].view(np.int64), f[owners[sent]].view(np.int64), many[sent], names=["key", "f", "crowded"])
            apart = f[np.unique(owners[many])].view(np.int64)
            nowhere = pa.nulls(len(apart), pa.int64())
            yield pa.RecordBatch.from_arrays([nowhere, pa.array(apart), pa.array(np.ones(len(apart), bool))], ["key", "f", "crowded"])

    return units.select("f").mapInArrow(run, "key long, f long, crowded boolean")


def _whole_runs(batches: Iterator[pa.RecordBatch], crowd: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Rows sorted by key, cut where a key ends; a key beyond ``crowd`` rows comes in parts, all of them crowded."""
    held, hot = None, None
    for batch in batches:
        rows = [batch.column(c).to_numpy(zero_copy_only=False) for c in ("key", "f", "crowded")]
        rows = rows if held is None else [np.concatenate(pair) for pair in zip(held, rows)]
        if not len(rows[0]):
            continue
        if hot is not None:
            rows[2] = rows[2] | (rows[0] == hot)
        begin = np.searchsorted(rows[0], rows[0][-1])
        if len(rows[0]) - begin > crowd:
            hot, begin = rows[0][-1], len(rows[0])
            rows[2] = rows[2] | (rows[0] == hot)
        yield tuple(r[:begin] for r in rows)
        held = [r[begin:] for r in rows]
    if held is not None and len(held[0]):
        yield tuple(held)


def close_pairs(keyed: DataFrame, most_bits: int, crowd: int) -> DataFrame:
    """Links ``a``, ``b`` between fingerprints that share a key; for members of crowded keys, ``a`` alone."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, f, crowded in _whole_runs(batches, crowd):
            if not len(key):
                continue
            starts = np.flatnonzero(np.diff(key, prepend=~key[:1]))
            sizes = np.diff(np.append(starts, len(key)))
            many = np.repeat((sizes > crowd) | np.logical_or.reduceat(crowded, starts), sizes)
            apart = np.unique(f[many])
            yield pa.RecordBatch.from_arrays([pa.array(apart), pa.nulls(len(apart), pa.int64())], ["a", "b"])
            ends = np.repeat(starts + sizes, sizes)
            left, step = np.flatnonzero(~many), 1
            # Every row is compared with the one after it, then the one after that, while the key lasts.
            while len(left := left[left + step < ends[left]]):
                other = left + step
                close = np.bitwise_count(f[left] ^ f[other]) <= most_bits
                yield _batch(f[left[close]], f[other[close]], names=["a", "b"])
                step += 1

    sorted_keys = keyed.repartition("key").sortWithinPartitions("key")
    return sorted_keys.mapInArrow(run, "a long, b long")


def neighbour_links(crowd: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints ``f`` of two differing bits or fewer, each value's neighbours to one of them."""
    near = F.transform(F.sequence(F.lit(0), F.lit(63)), lambda i: F.col("f").bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), i)))
    around = crowd.select("f", F.explode(F.concat(F.array("f"), near)).alias("value"))
    met = around.groupBy("value").agg(F.collect_set("f").alias("fs")).filter("size(fs) > 1")
    return met.select(F.explode("fs").alias("a"), F.array_min("fs").alias("b")).filter("a != b")


def simhash_groups(docs: DataFrame, crowd: int = CROWD) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` of every row of ``docs`` (``doc_id``, ``text``).

    ``component_id`` is the smallest id that can be reached over links. Null, empty and
    blank texts have fingerprint 0 and are linked like any other. Repeated rows stay, each
    with the same result; ids may repeat or be null. Other columns are ignored. Keys with
    more than ``crowd`` fingerprints are linked through neighbours, which gives the same groups.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py()) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "f"])

    signed = stage(docs.select("doc_id", "text").mapInArrow(run, "doc_id long, f long"), "fingerprints")
    units = stage(signed.groupBy("f").agg(F.min("doc_id").alias("first")), "distinct")
    keyed = stage(key_table(units, crowd), "keys")
    near = stage(close_pairs(keyed.filter("key IS NOT NULL"), 2, crowd), "close")
    crowded = keyed.filter("key IS NULL").select("f").union(near.filter("b IS NULL").select("a")).distinct()
    groups = components(near.filter("b IS NOT NULL").union(neighbour_links(crowded)))

    labelled = units.join(groups, units.f == groups.node, "left").select("f", "first", F.coalesce("label", "f").alias("label"))
    least = labelled.groupBy("label").agg(F.min("first").alias("component_id"))
    found = signed.join(labelled.select("f", "label").join(least, "label"), "f")
    return found.select("doc_id", F.lower(F.lpad(F.hex("f"), 16, "0")).alias("fingerprint"), "component_id")


def simhash_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and group of every document."""
    return simhash_groups(table(spark, tables_dir, "documents"))
