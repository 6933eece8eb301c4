"""Near-duplicate documents by MinHash, odd sketches and an exact check.

A document is the set of its distinct shingles of a few words. Documents with equal sets are one
unit from the start, so exact copies cost nothing more. Units whose sets overlap by 80% or
more are linked, and linked documents form groups of which the one with the smallest id is
kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.common import likely_in, packed, row_key, scratch, stage, table
from recordflow.llm.linking import CANDIDATES, PACKED, bucket_ranges, candidates, link, pack_pairs, unit
from recordflow.llm.signatures import Signer, content_key, most_differing_bits, word_shingles

BANDS, ROWS = 24, 5
SIMILAR_PERCENT = 80
#: Words of a shingle in the report, and where documents are dropped: longer ones spare texts that only share phrases.
REPORT_WORDS, DROP_WORDS = 2, 5
ROW = "row struct<unnamed: boolean, doc_id: long, content: long>"


def sign_documents(docs: DataFrame, length: int) -> DataFrame:
    """``row``, its key, and of each document's shingle set the ``key``, size ``n`` and buckets ``bands``; without words, size 0 and none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signer = Signer(BANDS, ROWS)
        for batch in batches:
            keys, sizes, bands = [], [], []
            for text in batch.column("text"):
                items = word_shingles(text.as_py(), length)
                keys.append(content_key(items))
                sizes.append(len(items))
                bands.append(signer.sign(items)[0] if len(items) else np.empty(0, np.int64))
            ends = np.concatenate([[0], np.cumsum([len(b) for b in bands])]).astype(np.int32)
            columns = [batch.column("row"), pa.array(keys, pa.binary()), pa.array(sizes, pa.int64())]
            columns.append(pa.ListArray.from_arrays(ends, np.concatenate(bands)))
            yield pa.RecordBatch.from_arrays(columns, ["row", "key", "n", "bands"])

    return docs.select(row_key().alias("row"), "text").mapInArrow(run, f"{ROW}, key binary, n long, bands array<long>")


def document_buckets(signed: DataFrame, ranges: int) -> DataFrame:
    """The buckets of signed documents that have words, packed."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrays = ((b.column("unit").to_numpy(), b.column("bands").flatten().to_numpy().reshape(-1, BANDS)) for b in batches)
        return pack_pairs(arrays, ranges)

    return signed.select(unit(), "bands").mapInArrow(run, PACKED)


def sketched_texts(docs: DataFrame, length: int) -> DataFrame:
    """The shingle sets of documents that have words, as ``CANDIDATES``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signer = Signer(BANDS, ROWS)
        for batch in batches:
            keys, sizes, signed = [], [], []
            for text in batch.column("text"):
                items = word_shingles(text.as_py(), length)
                keys.append(content_key(items))
                sizes.append(len(items))
                signed.append(signer.sign(items))
            if signed:
                buckets, sketches = map(np.array, zip(*signed))
                yield candidates(pa.array(keys, pa.binary()), np.array(sizes), (buckets, sketches), batch.column("text"))

    return docs.select("text").mapInArrow(run, CANDIDATES)


def near_duplicates(docs: DataFrame, length: int) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document, by shingles of ``length`` words.

    ``component_id`` is the smallest id in the document's group, its own if it has no
    near duplicate. ``row`` is the document's key and ``stays`` that of the one its group
    keeps. Null and blank texts are in no group; different texts under one id are documents
    of their own. ``docs`` is read twice.
    """
    with scratch(docs.sparkSession) as hold:
        signed = hold(sign_documents(docs, length), "signed")
        filled = signed.filter("n > 0")
        first = hold(filled.groupBy("key").agg(F.min("row").alias("row")), "first")

        def texts_of(keys: DataFrame) -> DataFrame:
            rows = hold(first.join(keys, "key").select("row").distinct(), "rows")
            texts = likely_in(docs.select(row_key().alias("row"), "text"), F.col("row"), rows).join(rows, "row")
            return sketched_texts(texts, length).dropDuplicates(["key"])

        def sets_in(texts: list[str]) -> list[np.ndarray]:
            return [word_shingles(t, length) for t in texts]

        buckets = document_buckets(filled, bucket_ranges(first.count(), BANDS))
        groups = link(buckets, first, texts_of, sets_in, SIMILAR_PERCENT, most_differing_bits(BANDS * ROWS, SIMILAR_PERCENT / 100))
        labelled = first.join(groups, first.key == groups.node, "left").select("key", "row", F.coalesce("label", "key").alias("label"))
        least = labelled.groupBy("label").agg(F.min("row").alias("stays"))
        placed = labelled.join(least, "label").select("key", "stays")
        found = signed.join(placed, "key", "left").select("row", "n", F.coalesce("stays", "row").alias("stays"))
        return stage(found.select("row.doc_id", F.col("n").alias("n_shingles"), F.col("stays.doc_id").alias("component_id"), "row", "stays"), "groups")


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of every document, and whether it is the one its group keeps."""
    groups = near_duplicates(table(spark, tables_dir, "documents"), REPORT_WORDS)
    return groups.select("doc_id", "n_shingles", "component_id", (F.col("row") == F.col("stays")).alias("kept"))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group, the one with the smallest id; of rows alike in id and text, one stays."""
    counted = near_duplicates(docs, DROP_WORDS).groupBy("row", "stays").count()
    others = stage(counted.filter("row != stays OR count > 1"), "others")
    rows = packed(docs).select(row_key().alias("row"), "doc")
    single = rows.join(others.select("row"), "row", "left_anti")
    # Only the few rows that occur again are shuffled whole.
    repeated = rows.join(others.filter("row = stays").select("row"), "row", "left_semi").dropDuplicates(["row"])
    return single.union(repeated).select("doc.*")
