"""Deals documents into shards of equal row counts in uniformly random order.

The documents lie in files. How many rows each file sends to each shard is drawn first, from
the multivariate hypergeometric distribution that a perfect shuffle of all rows would
follow, so every shard gets its exact size. Each file's rows are then permuted and dealt by
those counts, exchanged, and permuted again within their shard. The number of rows a task
sorts is bounded: a shard is cut into ranges of random keys, and ranges are numbered on.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.llm.common import stage, table

SHARDS = 24
#: Rows of a shard that are sorted together, about.
RANGE_ROWS = 100_000


def communication_matrix(rows: list[int], shards: int, seed: int) -> np.ndarray:
    """How many of each file's ``rows`` go to each shard; columns sum to shard sizes at most one apart."""
    rng, total = np.random.default_rng(seed), sum(rows)
    left = np.array([total // shards + (s < total % shards) for s in range(shards)], np.int64)
    out = np.zeros((len(rows), shards), np.int64)
    for i, n in enumerate(rows):
        out[i] = rng.multivariate_hypergeometric(left, n, method="marginals")
        left -= out[i]
    return out


def shuffle_into_shards(docs: DataFrame, shards: int = SHARDS, seed: int = 0) -> DataFrame:
    """``docs`` with ``shard`` from 0, and ``slot``, the place in the shard from 0 without gaps.

    Any rows will do, repeated ones included. They are written to the shared folder first:
    a row's file and place there identify it, also when a task is run again.
    """
    placed = stage(docs.select(F.struct("*").alias("doc")), "rows")
    placed = placed.select("doc", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("at"))
    files = placed.groupBy("file").count().orderBy("file").collect()
    matrix = communication_matrix([f["count"] for f in files], shards, seed)
    plan = {f.file: (i, matrix[i]) for i, f in enumerate(files)}

    @F.pandas_udf("int")
    def deal(file: pd.Series, at: pd.Series) -> pd.Series:
        out = np.empty(len(at), np.int32)
        for name, places in at.groupby(file.to_numpy()).indices.items():
            number, counts = plan[name]
            order = np.random.default_rng([seed, number]).permutation(np.repeat(np.arange(shards), counts))
            out[places] = order[at.to_numpy()[places]]
        return pd.Series(out)

    largest = -(-sum(f["count"] for f in files) // shards)
    ranges = max(1, -(-largest // RANGE_ROWS))
    key = F.xxhash64(F.lit(seed), "file", "at")
    dealt = placed.select("doc", "file", "at", deal("file", "at").alias("shard"), key.alias("key"))
    dealt = dealt.withColumn("part", F.pmod("key", F.lit(ranges)))
    held = dealt.groupBy("shard", "part").agg(F.count("*").alias("held"))
    before = F.coalesce(F.sum("held").over(Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    held = stage(held.select("shard", "part", before.alias("before")), "ranges")
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy("key", "file", "at")) - 1
    done = dealt.withColumn("place", place).join(F.broadcast(held), ["shard", "part"])
    return done.select("doc.*", "shard", (F.col("before") + F.col("place")).alias("slot"))


def shard_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document, with its size and a checksum of its text."""
    text = F.coalesce("text", F.lit(""))
    return shuffle_into_shards(table(spark, tables_dir, "documents").select("doc_id", "text")).select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
