"""Finds groups of similar sets among any number, without listing all pairs of a group.

Sets that share a MinHash bucket are candidates. The members of a bucket are compared by size and
odd sketch first, and only those that come close to another one there are looked at in full. Of these,
bitmaps of the items rule out most pairs that are not similar before any sets are compared. Of
two members that are already linked, directly or through others, the comparison is left out, so
a bucket of n near copies yields fewer than n links. Two sets that share several
buckets are compared in the first of them.

What is shuffled to find the candidates is a bucket and a set's number for every set and band,
12 bytes. They travel in arrays, one for each range of buckets, and are sorted there as arrays too.
Sizes and sketches are sent only to buckets that hold several candidates.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.llm.common import likely_in, scratch
from recordflow.llm.components import components

SKETCH = ["s0", "s1", "s2", "s3"]
#: Schema of the sets with candidates: key, size, sketch, half of each band's bucket, and the text behind the set.
CANDIDATES = "key binary, n long, s0 long, s1 long, s2 long, s3 long, bands array<int>, text string"
#: Schema of packed pairs: a range of buckets, and the pairs that fall into it.
PACKED = "part int, pairs binary"
#: Pairs that are sorted together, about.
SORTED_PAIRS = 1 << 21
#: Members of a bucket that are compared in one place; more are cut into blocks, and every two blocks meet.
BLOCK = 4096
#: Pairs that are looked at together.
PAIRS_AT_ONCE = 256
#: Bits of the bitmap by which two sets are weighed before they are compared item by item.
MARKS = 2048
#: Items of sets that a task keeps for the next comparison, about.
KEPT_ITEMS = 1 << 22


def unit() -> Column:
    """The number of a set: the first 48 bits of its content key."""
    return F.conv(F.hex(F.substring("key", 1, 6)), 16, 10).cast("long").alias("unit")


def bucket_ranges(sets: int, bands: int) -> int:
    """Into how many ranges to cut the buckets of so many sets."""
    return sets * bands // SORTED_PAIRS + 1


def _pack(pairs: np.ndarray) -> bytes:
    """Two rows of 48-bit numbers, 16 bits at a time. The first 16 of sorted numbers hardly change, and compress well."""
    return pairs.astype("<u8", copy=False).view("<u2").reshape(2, -1, 4)[:, :, 2::-1].transpose(0, 2, 1).tobytes()


def _unpack(data: pa.Buffer) -> np.ndarray:
    high, middle, low = np.frombuffer(data, "<u2").reshape(2, 3, -1).astype(np.uint64).transpose(1, 0, 2)
    return high << np.uint64(32) | middle << np.uint64(16) | low


def pack_pairs(signed: Iterator[tuple[np.ndarray, np.ndarray]], ranges: int) -> Iterator[pa.RecordBatch]:
    """Rows of ``PACKED`` from arrays of set numbers, and for each set its bucket in every band."""

    def packed() -> pa.RecordBatch:
        bucket, unit = np.concatenate(buckets), np.concatenate(units)
        order = np.argsort(bucket)
        pairs = np.stack([bucket[order] >> np.uint64(16), unit[order]])
        parts, begins = np.unique((pairs[0] >> np.uint64(16)) * np.uint64(ranges) >> np.uint64(32), return_index=True)
        values = [_pack(p) for p in np.split(pairs, begins[1:], axis=1)]
        return pa.RecordBatch.from_arrays([pa.array(parts.astype(np.int32)), pa.array(values, pa.binary())], ["part", "pairs"])

    units, buckets, held = [], [], 0
    for unit, bands in signed:
        units.append(np.repeat(unit.view(np.uint64), bands.shape[1]))
        buckets.append(bands.view(np.uint64).ravel())
        held += bands.size
        if held >= SORTED_PAIRS:
            yield packed()
            units, buckets, held = [], [], 0
    if held:
        yield packed()


def candidates(keys: pa.Array, sizes: np.ndarray, signed: tuple[np.ndarray, np.ndarray], texts: pa.Array) -> pa.RecordBatch:
    """Rows of ``CANDIDATES`` from the sizes, and the buckets and sketches as a ``Signer`` gives them."""
    buckets, sketches = signed
    halves = pa.array((buckets >> 32).astype(np.int32).ravel())
    bands = pa.ListArray.from_arrays(np.arange(len(buckets) + 1, dtype=np.int32) * buckets.shape[1], halves)
    columns = [keys, pa.array(sizes, pa.int64()), *(pa.array(np.ascontiguousarray(s)) for s in sketches.T), bands, texts]
    return pa.RecordBatch.from_arrays(columns, ["key", "n", *SKETCH, "bands", "text"])


def _shared(bucket: np.ndarray, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs whose bucket holds different sets, and one pair of every bucket."""
    order = np.argsort(bucket)
    pairs = np.stack([bucket[order], unit[order]])
    starts = np.flatnonzero(np.diff(pairs[0], prepend=~pairs[0][:1]))
    several = np.minimum.reduceat(pairs[1], starts) != np.maximum.reduceat(pairs[1], starts)
    return pairs[:, np.repeat(several, np.diff(starts, append=len(bucket)))], pairs[:, starts]


def meeting(packed: DataFrame) -> DataFrame:
    """``unit`` of all sets that share a bucket with a different one; rows may repeat.

    A range with more pairs than expected, as copies bring them, is sorted in several goes,
    with one pair of every bucket carried on from each to the next.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def met() -> pa.RecordBatch:
            nonlocal known
            found, known = _shared(*np.concatenate([known, *held], axis=1))
            return pa.RecordBatch.from_arrays([pa.array(np.unique(found[1]).view(np.int64))], ["unit"])

        known, held, size, at = np.empty((2, 0), np.uint64), [], 0, None
        for batch in batches:
            for part, pairs in zip(batch.column("part").to_pylist(), batch.column("pairs")):
                if held and (part != at or size >= 2 * SORTED_PAIRS):
                    yield met()
                    held, size = [], 0
                if part != at:
                    known, at = known[:, :0], part
                held.append(_unpack(pairs.as_buffer()))
                size += held[-1].shape[1]
        if held:
            yield met()

    return packed.repartition("part").sortWithinPartitions("part").mapInArrow(run, "unit long")


def _marks(sets: list[np.ndarray]) -> np.ndarray:
    """A row of 64-bit words for each set, with a bit for each of its items; items may share one."""
    marked = np.zeros((len(sets), MARKS), bool)
    marked[np.repeat(np.arange(len(sets)), [len(x) for x in sets]), np.concatenate(sets) % np.uint64(MARKS)] = True
    return np.packbits(marked, axis=1).view(np.uint64)


def _may_be_similar(x: np.ndarray, y: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets may share enough of their union, by their marks and the sum of their sizes.

    Every bit that differs stands for an item that only one of them has, so no similar pair is missed.
    """
    apart = np.bitwise_count(x ^ y).sum(axis=1, dtype=np.int64)
    return 100 * (sizes - apart) >= percent * (sizes + apart)


def _similar(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets share enough of their union."""
    both = np.sort(np.concatenate([x, y]))
    shared = np.count_nonzero(both[1:] == both[:-1])
    return 100 * shared >= percent * (len(both) - shared)


def _whole_rooms(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rows sorted by ``band``, ``half`` and ``room`` in tables that cut no room in two, and where each row's room ends."""
    rest = None
    for batch in itertools.chain(batches, [None]):
        rows = pa.Table.from_batches([batch]) if batch is not None else None
        rows = pa.concat_tables([x for x in (rest, rows) if x is not None]) if rest or rows else None
        if not rows:
            continue
        place = np.stack([rows.column(c).to_numpy() for c in ("band", "half", "room")])
        edges = np.append(np.flatnonzero((place[:, 1:] != place[:, :-1]).any(axis=0)) + 1, len(rows))
        if batch is not None:  # the last room may go on
            rest, edges = rows.slice(edges[-2] if len(edges) > 1 else 0), edges[:-1]
        if len(edges):
            yield rows.slice(0, edges[-1]), np.repeat(edges, np.diff(edges, prepend=0))


def _close_pairs(rows: pa.Table, ends: np.ndarray, percent: int, most_bits: int, settled: Callable) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows in one room that may reach the similarity, by their sizes and sketches.

    Pairs that share an earlier band are left to it, and those for which ``settled`` holds are left out.
    """
    band, n = rows.column("band").to_numpy(), rows.column("n").to_numpy()
    sketch = np.stack([rows.column(s).to_numpy() for s in SKETCH], axis=1).view(np.uint64)
    bands = rows.column("bands").combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
    at, apart = np.arange(len(rows)), 0
    while len(at):
        apart += 1
        at = at[at + apart < ends[at]]
        i = at[~settled(at, at + apart)]
        i = i[100 * np.minimum(n[i], n[i + apart]) >= percent * np.maximum(n[i], n[i + apart])]
        i = i[np.bitwise_count(sketch[i] ^ sketch[i + apart]).sum(axis=1) <= most_bits]
        i = i[(bands[i] == bands[i + apart]).argmax(axis=1) == band[i]]
        if len(i):
            yield i, i + apart


def in_rooms(sets: DataFrame, hold: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """``sets`` (of ``CANDIDATES``, without texts) once for each bucket, named by ``band`` and ``half``, and ``room`` in it.

    Any two members of a bucket meet in a room. Most buckets have one; a crowded one has a room for every two of its blocks.
    Most sets that are alone in a bucket are left out there.
    """
    counts = sets.select(F.posexplode("bands").alias("band", "half")).groupBy("band", "half").count()
    shared = hold(counts.filter("count > 1").select("band", "half", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")), "shared")
    crowded = hold(shared.filter("blocks > 1"), "crowded")
    own = F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda x: x != own)
    rooms = F.transform(others, lambda x: F.xxhash64(F.least(x, own), F.greatest(x, own)))
    bucket = F.xxhash64("band", "half")
    dealt = likely_in(sets.select("*", F.posexplode("bands").alias("band", "half")), bucket, shared.select(bucket.alias("bucket")))
    dealt = dealt.join(crowded, ["band", "half"], "left")
    return dealt.withColumn("room", F.explode(F.coalesce(rooms, F.array(F.lit(0).cast("long"))))).drop("blocks")


def _by_room(rows: DataFrame) -> DataFrame:
    return rows.repartition("band", "half", "room").sortWithinPartitions("band", "half", "room")


def close_members(dealt: DataFrame, percent: int, most_bits: int) -> DataFrame:
    """``key`` and place of all members that come close to another one in their room."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, ends in _whole_rooms(batches):
            close = np.zeros(len(rows), bool)
            for pair in _close_pairs(rows, ends, percent, most_bits, lambda i, j: close[i] & close[j]):
                close[np.concatenate(pair)] = True
            yield from rows.select(["key", "band", "half", "room"]).filter(pa.array(close)).to_batches()

    return _by_room(dealt).mapInArrow(run, "key binary, band int, half int, room long")


def confirmed_links(members: DataFrame, sets_in: Callable[[list[str]], list[np.ndarray]], percent: int, most_bits: int) -> DataFrame:
    """Links (``a``, ``b``) between sets that reach the similarity, enough of them to connect all that do in a room.

    ``sets_in`` makes sorted sets from texts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, ends in _whole_rooms(batches):
            begins = np.searchsorted(ends, ends)
            texts, group, links, sets, kept = rows.column("text"), np.arange(len(rows)), [], {}, 0
            n, marks = rows.column("n").to_numpy(), np.zeros((len(rows), MARKS // 64), np.uint64)
            for left, right in _close_pairs(rows, ends, percent, most_bits, lambda i, j: group[i] == group[j]):
                for begin in range(0, len(left), PAIRS_AT_ONCE):
                    i, j = left[begin : begin + PAIRS_AT_ONCE], right[begin : begin + PAIRS_AT_ONCE]
                    i, j = i[group[i] != group[j]], j[group[i] != group[j]]
                    if kept > KEPT_ITEMS:
                        sets, kept = {}, 0
                    new = [x for x in np.union1d(i, j).tolist() if x not in sets]
                    if new:
                        made = sets_in(texts.take(new).to_pylist())
                        sets.update(zip(new, made))
                        marks[new] = _marks(made)
                        kept += sum(map(len, made))
                    near = _may_be_similar(marks[i], marks[j], n[i] + n[j], percent)
                    i, j = i[near], j[near]
                    for x, y in zip(i.tolist(), j.tolist()):
                        if group[x] != group[y] and _similar(sets[x], sets[y], percent):
                            links.append((x, y))
                            room = group[begins[x] : ends[x]]
                            room[room == group[y]] = group[x]
            ab = np.array(links, np.int64).reshape(-1, 2)
            yield from pa.table({c: rows.column("key").take(pa.array(x)) for c, x in zip("ab", ab.T)}).to_batches()

    return _by_room(members).mapInArrow(run, "a binary, b binary")


def link(packed: DataFrame, keys: DataFrame, texts_of, sets_in, percent: int, most_bits: int) -> DataFrame:
    """Components (``node``, ``label``) of all sets linked with others.

    ``packed`` has the buckets of all sets, ``keys`` the ``key`` of each. ``texts_of`` takes a
    table of keys and returns these sets as ``CANDIDATES``; it is called once, with the keys
    that have a candidate. ``sets_in`` is as in ``confirmed_links``.
    """
    with scratch(packed.sparkSession) as hold:
        met = hold(meeting(packed).distinct(), "meeting")
        # Should two keys share their number, both are looked at, so none is missed.
        known = hold(likely_in(keys.select("key", unit()), F.col("unit"), met).join(met, "unit"), "keys")
        texts = hold(texts_of(known.select("key")), "texts")
        close = hold(close_members(in_rooms(texts.drop("text"), hold), percent, most_bits), "close")
        links = hold(confirmed_links(close.join(texts, "key"), sets_in, percent, most_bits), "confirmed")
        return components(links)
