"""Removes passages that occur more than once anywhere in the corpus, by sorted suffixes.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts somewhere else. To
find these strings, the suffixes of all texts are sorted by their first ``LENGTH`` bytes, so
that repeats meet. Sorting every suffix of a corpus would take many times its size, so:

* A text's anchors are places chosen by what stands around them, such that every string of
  ``LENGTH`` bytes has one. Only suffixes near an anchor that occurs twice are looked at.
* A difference cover is sampled from these: places whose remainder by ``PERIOD`` is in
  ``COVER``. Any two copies of a long passage have sampled places that correspond. Samples
  are ranked first, by more than ``LENGTH`` bytes. The suffixes that follow a sample with an
  equal one before it are thereby known to repeat, and are left out of the sort.
* The other suffixes are sorted one bucket at a time. A bucket holds those that begin alike.

Strings are compared by 64-bit hashes. A task sorts a bounded slice of them, and sends a
string that many of its texts hold only once, so popular passages don't pile up in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.common import stage, table
from recordflow.llm.signatures import mix

LENGTH = 400
#: Every difference of two numbers, modulo PERIOD, is a difference of two members of COVER.
PERIOD = 133
COVER = [1, 10, 11, 13, 27, 31, 68, 75, 83, 110, 115, 121]
#: Every run of so many suffixes has an anchor.
REACH = 150
BUCKETS = 4
#: Bytes of text that are hashed together, and that one slice of the sort stands for.
PIECE, SLICE_BYTES = 2 << 20, 16 << 20

_STEP = 0x9E3779B97F4A7C15
_LETTERS = np.random.default_rng(2).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _powers(base: int) -> np.ndarray:
    factors = np.full(PIECE + LENGTH + PERIOD + REACH, base % (1 << 64), np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


class Suffixes:
    """Hashes of the strings of any length at every place of a text."""

    up, down = _powers(_STEP), _powers(pow(_STEP, -1, 1 << 64))

    def __init__(self, raw: np.ndarray):
        self.raw = raw
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_LETTERS[raw] * self.up[: len(raw)])])

    def names(self, length: int, at: np.ndarray | None = None) -> np.ndarray:
        """Hashes of the strings of ``length`` bytes, at the places ``at`` or at all that have one."""
        if at is None:
            n = max(0, len(self.raw) - length + 1)
            return mix((self.sums[length : length + n] - self.sums[:n]) * self.down[:n])
        return mix((self.sums[at + length] - self.sums[at]) * self.down[at])


def pieces(raw: np.ndarray, overlap: int) -> Iterator[tuple[int, np.ndarray]]:
    """A long text in parts that share ``overlap`` bytes with the next, with their starts."""
    for begin in range(0, max(1, len(raw) - overlap), PIECE):
        yield begin, raw[begin : begin + PIECE + overlap]


def anchors(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of a text's anchors: the least hash of every ``REACH`` neighbouring ones."""
    length = LENGTH - REACH + 1
    at, names = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
    for begin, piece in pieces(raw, LENGTH - 1):
        found = Suffixes(piece).names(length)
        if len(found) < REACH:
            continue
        place = np.uint64((1 << 22) - 1)
        least, span = (found & ~place) | np.arange(len(found), dtype=np.uint64), 1
        while span < REACH:
            step = min(span, REACH - span)
            least, span = np.minimum(least[:-step], least[step:]), span + step
        chosen = np.unique((least & place).astype(np.int64))
        at.append(chosen + begin)
        names.append(found[chosen])
    at_all, first = np.unique(np.concatenate(at), return_index=True)
    return at_all, np.concatenate(names)[first]


def spread(at: np.ndarray, before: int, after: int, size: int) -> np.ndarray:
    """Which of ``size`` places lie from ``before`` places before to ``after`` places after one of ``at``."""
    edges = np.bincount(np.maximum(at - before, 0), minlength=size + 1)[: size + 1]
    edges = edges - np.bincount(np.minimum(at + after + 1, size), minlength=size + 1)
    return np.cumsum(edges[:size]) > 0


def _suspects(raw: np.ndarray, repeated_anchors: np.ndarray) -> np.ndarray:
    """Which suffixes may begin with a repeated string."""
    return spread(repeated_anchors, REACH - 1, 0, max(0, len(raw) - LENGTH + 1))


def cover_samples(raw: np.ndarray, repeated_anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    length = LENGTH + PERIOD - 1
    at = np.flatnonzero(_suspects(raw, repeated_anchors))
    at = at[np.isin(at % PERIOD, COVER) & (at + length <= len(raw))]
    return at, _names_at(raw, at, length)


def _names_at(raw: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    names = np.empty(len(at), np.uint64)
    for begin, piece in pieces(raw, length - 1):
        own = slice(*np.searchsorted(at, [begin, begin + PIECE]))
        if own.start < own.stop:
            names[own] = Suffixes(piece).names(length, at[own] - begin)
    return names


def bucket_suffixes(raw: np.ndarray, repeated_anchors: np.ndarray, later_samples: np.ndarray, bucket: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes of a bucket that no sample has decided."""
    left = _suspects(raw, repeated_anchors)
    at = np.flatnonzero(left & ~spread(later_samples, 0, PERIOD - 1, len(left)))
    at = at[mix(_LETTERS[raw[at]] + (_LETTERS[raw[at + 1]] >> np.uint64(1))) % np.uint64(BUCKETS) == bucket]
    return at, _names_at(raw, at, LENGTH)


def _places(value: pa.ListScalar) -> np.ndarray:
    return value.values.to_numpy().astype(np.int64) if value.is_valid else np.empty(0, np.int64)


def repeats(texts: DataFrame, pick: Callable, slices: int) -> DataFrame:
    """Places whose string occurs more than once: ``row``, ``first`` and ``later``, arrays of places.

    ``pick`` gives the places of a text to compare and their hashes; it takes the bytes of
    ``text`` and the further columns of ``texts``. Of equal strings, the one with the
    smallest row and place is in ``first``, and all others are in ``later``.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for i in range(len(batch)):
                row, text, *more = (column[i] for column in batch.columns)
                at, names = pick(np.frombuffer(text.as_py().encode(), np.uint8), *map(_places, more))
                if len(at):
                    held.append((row.as_py(), at.astype(np.int32), names))
                    size += len(at)
                if size >= 1 << 21:
                    yield from packed(held)
                    held, size = [], 0
        if held:
            yield from packed(held)

    def packed(held: list) -> Iterator[pa.RecordBatch]:
        held.sort(key=lambda x: x[0])
        rows = np.repeat(np.array([r for r, _, _ in held], np.int64), [len(a) for _, a, _ in held])
        at, names = (np.concatenate([x[k] for x in held]) for k in (1, 2))
        order = np.argsort(names, kind="stable")
        new = np.diff(names[order], prepend=~names[order[:1]]) != 0
        again = np.zeros(len(names), bool)  # occurs before in these texts
        again[order[~new]] = True
        many = np.zeros(len(names), bool)  # occurs after, and not before
        many[order[:-1][new[:-1] & ~new[1:]]] = True
        part = (names % np.uint64(slices)).astype(np.int32)
        part[again] = (rows[again].view(np.uint64) % np.uint64(slices)).astype(np.int32)
        order = np.argsort(part, kind="stable")
        for own in np.split(order, np.flatnonzero(np.diff(part[order])) + 1):
            starts = np.flatnonzero(np.diff(rows[own], prepend=~rows[own[0]]))
            sizes = np.diff(np.append(starts, len(own))).astype(np.int32)
            state = np.packbits(np.stack([again[own], many[own]]), axis=1)
            values = [rows[own][starts], sizes, at[own], names[own][~again[own]], state]
            yield pa.RecordBatch.from_arrays([pa.array([part[own[0]]], pa.int32()), *(pa.array([v.tobytes()], pa.binary()) for v in values)], ["part", "rows", "sizes", "at", "names", "state"])

    def meet(key: tuple, slice_: pa.Table) -> pa.Table:
        got = {c: [v.as_py() for v in slice_.column(c)] for c in ("rows", "sizes", "at", "names", "state")}
        whole = lambda c, kind: np.frombuffer(b"".join(got[c]), kind)
        rows, at = np.repeat(whole("rows", np.int64), whole("sizes", np.int32)), whole("at", np.int32)
        bits = [np.unpackbits(np.frombuffer(s, np.uint8).reshape(2, -1), axis=1)[:, : len(a) // 4] for s, a in zip(got["state"], got["at"])]
        again, many = np.concatenate(bits, axis=1).astype(bool)
        sent, names = np.flatnonzero(~again), whole("names", np.uint64)
        order = np.argsort(names, kind="stable")
        same = np.diff(names[order]) == 0
        twin = np.append(same, False) | np.insert(same, 0, False)[: len(order)] | many[sent[order]]
        sent, names = sent[order][twin], names[order][twin]
        order = np.lexsort((at[sent], rows[sent], names))
        first = np.zeros(len(rows), bool)
        first[sent[order][np.diff(names[order], prepend=~names[order[:1]]) != 0]] = True
        hit = np.concatenate([sent, np.flatnonzero(again)])
        hit = hit[np.lexsort((at[hit], rows[hit]))]
        starts = np.flatnonzero(np.diff(rows[hit], prepend=~rows[hit[:1]]))
        lists = []
        for chosen in (first[hit], ~first[hit]):
            ends = np.concatenate([[0], np.cumsum(chosen)])[np.append(starts, len(hit))].astype(np.int32)
            lists.append(pa.ListArray.from_arrays(ends, pa.array(at[hit][chosen], pa.int32())))
        return pa.table([pa.array(rows[hit][starts]), *lists], ["row", "first", "later"])

    sent = texts.mapInArrow(send, "part int, rows binary, sizes binary, at binary, names binary, state binary")
    found = sent.groupBy("part").applyInArrow(meet, "row long, first array<int>, later array<int>")
    return found.groupBy("row").agg(F.flatten(F.collect_list("first")).alias("first"), F.flatten(F.collect_list("later")).alias("later"))


def cut_texts(texts: DataFrame) -> DataFrame:
    """``row``, ``spans`` and ``kept`` from each text, its repeated ``samples`` and further repeated ``starts``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row, text, samples, starts = (batch.column(c)[i] for c in ("row", "text", "samples", "starts"))
                raw = np.frombuffer(text.as_py().encode(), np.uint8)
                gone = spread(_places(samples), 0, LENGTH + PERIOD - 2, len(raw)) | spread(_places(starts), 0, LENGTH - 1, len(raw))
                if gone.any():
                    spans = np.flatnonzero(np.diff(gone.astype(np.int8), prepend=0, append=0))
                    columns = [pa.array([row.as_py()]), pa.array([spans], pa.list_(pa.int64())), pa.array([raw[~gone].tobytes()], pa.binary())]
                    yield pa.RecordBatch.from_arrays(columns, ["row", "spans", "kept"])

    return texts.select("row", "text", "samples", "starts").mapInArrow(run, "row long, spans array<long>, kept binary")


def document_row() -> Column:
    """What stands for a document here; documents alike in id and text lose the same bytes."""
    return F.xxhash64("doc_id", "text")


def cut_repeats(docs: DataFrame) -> DataFrame:
    """``row``, ``spans`` and ``kept`` of each document that loses bytes.

    ``row`` is the document's ``document_row``. ``spans`` holds the start and end of each
    removed run of bytes, one after the other, and ``kept`` the other bytes. Null texts and
    those shorter than ``LENGTH`` bytes lose nothing.
    """
    texts = docs.select(document_row().alias("row"), "text").filter(F.octet_length("text") >= LENGTH)
    size = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    slices = max(32, size // SLICE_BYTES)

    near = stage(repeats(texts, anchors, slices).select("row", F.concat("first", "later").alias("anchors")), "anchors")
    suspects = stage(texts.join(near, "row"), "suspects")
    ranked = repeats(suspects, cover_samples, slices)
    # A repeated row has the same place twice; it stays in the sort as the first one.
    ranked = stage(ranked.select("row", F.concat("first", "later").alias("samples"), F.array_except("later", "first").alias("later")), "samples")
    decided = suspects.join(ranked.select("row", "later"), "row", "left")
    parts = [stage(_sort_bucket(decided, bucket, slices), f"bucket-{bucket}") for bucket in range(BUCKETS)]
    starts = reduce(DataFrame.union, parts).groupBy("row").agg(F.flatten(F.collect_list("starts")).alias("starts"))
    found = ranked.drop("later").join(starts, "row", "full")
    return cut_texts(suspects.dropDuplicates(["row"]).join(found, "row"))


def _sort_bucket(texts: DataFrame, bucket: int, slices: int) -> DataFrame:
    """``row`` and ``starts``, the places of a bucket's repeated strings."""
    found = repeats(texts, lambda raw, near, later: bucket_suffixes(raw, near, later, bucket), slices)
    return found.select("row", F.concat("first", "later").alias("starts"))


def repeat_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of every document, what it loses to repeats, and a digest of the rest."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    text = F.coalesce("text", F.lit(""))
    lost = F.aggregate("spans", F.lit(0).cast("long"), lambda total, place: place - total)
    cut = cut_repeats(docs).select("row", lost.alias("n_removed"), (F.size("spans") / 2).cast("long").alias("n_spans"), F.sha2("kept", 256).alias("cut_sha256"))
    whole = docs.select(document_row().alias("row"), "doc_id", F.octet_length(text).cast("long").alias("n_bytes"), F.sha2(text, 256).alias("sha256"))
    return whole.join(stage(cut, "cut"), "row", "left").select(
        "doc_id",
        "n_bytes",
        F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).alias("n_spans"),
        F.coalesce("cut_sha256", "sha256").alias("kept_sha256"),
    )
