"""Removes lines that nearly repeat another line anywhere in the corpus.

A line is the set of its character shingles, with A-Z lower-cased. Equal lines are one unit
from the start; units whose shingle sets overlap by 80% or more are linked, found by
high-recall MinHash bands and confirmed on the full sets. Of each group of linked lines,
the first one stays: the one in the document with the smallest id, nearest to its top.
Lines without a word stay.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.common import likely_in, packed, scratch, split_by, stage, table
from recordflow.llm.linking import CANDIDATES, PACKED, bucket_ranges, candidates, link, pack_pairs
from recordflow.llm.signatures import LOWER, Signer, mix, most_differing_bits

BANDS, ROWS = 20, 4
SIMILAR_PERCENT = 80
#: Bytes of a shingle: as many as one machine word holds.
SHINGLE = 8
#: By number of bytes left in a line, from 0: the part of a shingle that lies in it, and line breaks for the rest.
_INSIDE = np.array([(1 << 8 * n) - 1 for n in range(SHINGLE + 1)], np.uint64)
_FILL = np.uint64(0x0A0A0A0A0A0A0A0A) & ~_INSIDE


def _row() -> Column:
    """What tells a document apart when it is read again; rows alike in id and text count as one document."""
    return F.xxhash64("doc_id", "text")


def line_shingles(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Numbers of a text's lines with a word, where each begins among the shingles, and the shingle hashes.

    Shingles start at every byte of a line; those at its end are filled up with line breaks.
    """
    return _shingles(text.encode().translate(LOWER))


def _shingles(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data += b"\n" * SHINGLE
    raw = np.frombuffer(data, np.uint8)[: -SHINGLE + 1]
    breaks = np.flatnonzero(raw == 10)
    starts = np.concatenate([[0], breaks[:-1] + 1])
    filled = np.logical_or.reduceat((raw != 32) & (raw - np.uint8(9) > 4), starts)
    taken = np.repeat(filled, breaks - starts + 1)
    taken[breaks] = False
    sizes = (breaks - starts)[filled]
    ends = np.cumsum(sizes)
    shingles = np.ndarray(len(raw), "<u8", data, strides=(1,))[taken]
    for n in range(1, SHINGLE):  # the last shingles of every line
        last = (ends - n)[sizes >= n]
        shingles[last] = (shingles[last] & _INSIDE[n]) | _FILL[n]
    return np.flatnonzero(filled), ends - sizes, mix(shingles)


def line_keys(begins: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Two 64-bit numbers for each line that tell its bytes and their order.

    Every ``SHINGLE``-th shingle is enough: together they hold all bytes of the line.
    """
    blocks = -(-np.diff(np.append(begins, len(hashes))) // SHINGLE)
    firsts = np.cumsum(blocks) - blocks
    place = np.arange(blocks.sum()) - np.repeat(firsts, blocks)
    one = mix(hashes[np.repeat(begins, blocks) + SHINGLE * place] + place.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    return np.stack([np.add.reduceat(one, firsts), np.add.reduceat(mix(one), firsts)], axis=1)


def _keys_column(keys: np.ndarray) -> pa.Array:
    return pa.array([k.tobytes() for k in keys.astype(">u8")], pa.binary())


def _joined(texts: list[str], size: int = 1 << 17) -> Iterator[tuple[int, int]]:
    """Ranges of texts to work on together, since short arrays cost as much as longer ones."""
    begin = held = 0
    for i, text in enumerate(texts, 1):
        held += len(text)
        if held >= size or i == len(texts):
            yield begin, i
            begin, held = i, 0


def _texts_joined(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Lines of several texts at once: the first text, where each one's lines begin, then as from ``line_shingles``."""
    texts = [t or "" for t in texts.to_pylist()]
    for a, b in _joined(texts):
        number, begins, hashes = line_shingles("\n".join(texts[a:b]))
        if len(number):
            yield a, np.cumsum([0, *(t.count("\n") + 1 for t in texts[a:b])]), number, begins, hashes


def list_lines(docs: DataFrame) -> DataFrame:
    """One row per line with a word: its document's ``row`` and ``doc_id``, its ``line`` number, and its ``key``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, first, number, begins, hashes in _texts_joined(batch.column("text")):
                owner = np.searchsorted(first, number, "right") - 1
                columns = [batch.column(c).take(pa.array(a + owner)) for c in ("row", "doc_id")]
                columns += [pa.array((number - first[owner]).astype(np.int32)), _keys_column(line_keys(begins, hashes))]
                yield pa.RecordBatch.from_arrays(columns, ["row", "doc_id", "line", "key"])

    return docs.select(_row().alias("row"), "doc_id", "text").mapInArrow(run, "row long, doc_id long, line int, key binary")


def sign_lines(docs: DataFrame, ranges: int) -> DataFrame:
    """The buckets of all lines with a word, packed. Copies that a task met not long before are left out."""

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        signer, recent = Signer(BANDS, ROWS), np.zeros(1 << 20, np.uint64)
        for batch in batches:
            for _, _, _, begins, hashes in _texts_joined(batch.column("text")):
                unit = line_keys(begins, hashes)[:, 0] >> np.uint64(16)
                place = unit % np.uint64(len(recent))
                new = recent[place] != unit
                recent[place] = unit
                if new.any():
                    sizes = np.diff(np.append(begins, len(hashes)))
                    ends = np.cumsum(sizes[new])
                    yield unit[new], signer.fold(signer.samples(hashes[np.repeat(new, sizes)], ends - sizes[new]))[0]

    return docs.select("text").mapInArrow(lambda batches: pack_pairs(signed(batches), ranges), PACKED)


def _line_texts(docs: DataFrame) -> DataFrame:
    """The lines that ``wanted`` numbers in each document, as ``CANDIDATES``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signer = Signer(BANDS, ROWS)
        for batch in batches:
            lines = []
            for text, wanted in zip(batch.column("text").to_pylist(), batch.column("wanted").to_pylist()):
                of_text = text.split("\n")
                lines += [of_text[i] for i in wanted]
            for a, b in _joined(lines):
                _, begins, hashes = line_shingles("\n".join(lines[a:b]))
                signed = signer.fold(signer.samples(hashes, begins))
                sizes = np.array([len(x) for x in _sets(begins, hashes)])
                yield candidates(_keys_column(line_keys(begins, hashes)), sizes, signed, pa.array(lines[a:b], pa.string()))

    return docs.select("text", "wanted").mapInArrow(run, CANDIDATES)


def _sets(begins: np.ndarray, hashes: np.ndarray) -> list[np.ndarray]:
    edges = [*begins.tolist(), len(hashes)]
    return [_distinct(hashes[a:b]) for a, b in itertools.pairwise(edges)]


def _distinct(items: np.ndarray) -> np.ndarray:
    """As ``np.unique``, which takes many times as long for the few items of a line."""
    items = np.sort(items)
    new = np.ones(len(items), bool)
    np.not_equal(items[1:], items[:-1], out=new[1:])
    return items[new]


def line_sets(lines: list[str]) -> list[np.ndarray]:
    """The distinct shingle hashes of each line, sorted; every line has a word."""
    return _sets(*line_shingles("\n".join(lines))[1:])


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``row`` and ``lines``: for each document with lines to remove, their numbers from 0."""
    with scratch(docs.sparkSession) as hold:
        lines = hold(list_lines(docs), "lines")
        first = lines.groupBy("key").agg(F.min(F.struct("doc_id", "row", "line")).alias("first"), F.count("*").alias("copies"))
        first = hold(first, "first")

        def texts_of(keys: DataFrame) -> DataFrame:
            wanted = hold(likely_in(first, F.col("key"), keys).join(keys, "key").groupBy("first.row").agg(F.collect_set("first.line").alias("wanted")), "wanted")
            chosen = likely_in(docs.select(_row().alias("row"), "text"), F.col("row"), wanted.select("row")).join(wanted, "row")
            return _line_texts(chosen).dropDuplicates(["key"])

        packed_buckets = sign_lines(docs, bucket_ranges(first.count(), BANDS))
        most_bits = most_differing_bits(BANDS * ROWS, SIMILAR_PERCENT / 100, 3.5)
        groups = link(packed_buckets, first, texts_of, line_sets, SIMILAR_PERCENT, most_bits)
        # A line without copies or similar lines stays, and needs no further look.
        labelled = first.join(groups, first.key == groups.node, "left").filter("copies > 1 OR label IS NOT NULL")
        labelled = hold(labelled.select("key", "first", F.coalesce("label", "key").alias("label")), "labelled")
        least = labelled.groupBy("label").agg(F.min("first").alias("stays"))
        stays = hold(labelled.join(least, "label").select("key", "stays"), "stays")
        extra = likely_in(lines.select("key", "row", "line"), F.col("key"), stays).join(stays, "key").filter("row != stays.row OR line != stays.line")
        return stage(extra.groupBy("row").agg(F.sort_array(F.collect_set("line")).alias("lines")), "repeated")


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id``, ``text`` and others) with ``text`` cut and ``removed``, the number of lines cut.

    A null text stays null, and a text that loses all of its lines is left empty.
    """
    extra = repeated_lines(docs)
    lines = F.split("text", "\n", -1)
    numbered = F.transform(lines, lambda x, i: F.when(~F.array_contains("lines", i), x))
    left = F.when(F.col("lines").isNull(), F.col("text")).otherwise(F.array_join(numbered, "\n"))
    # Only documents that may lose lines are shuffled with their texts.
    some, others = split_by(docs.withColumn("row", _row()), F.col("row"), extra.select("row"))
    cut = some.join(extra, "row", "left").withColumn("text", left).withColumn("removed", F.coalesce(F.size("lines"), F.lit(0)))
    return cut.drop("row", "lines").union(others.drop("row").withColumn("removed", F.lit(0)))


def line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that repeat others."""
    return remove_repeated_lines(table(spark, tables_dir, "documents").select("doc_id", "text"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents without repeated lines; those that consist of nothing else are left out."""
    cut = remove_repeated_lines(packed(docs)).filter("removed = 0 OR text RLIKE '[^\\\\x20\\\\x09-\\\\x0D]'")
    return cut.select(F.col("doc").withField("text", F.col("text")).alias("doc")).select("doc.*")
