"""Helpers the document operators share: reading tables, staging results, working on arrays."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.warehouse import shared_root

#: Has Spark delete the shuffle files of a query when it ends, not when the driver happens to collect its garbage.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
SPACES = r"[\x20\x09-\x0D]+"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    This cuts the lineage with files that outlive any executor, and tells Spark the
    true size of a small result, so that it can broadcast it where that fits.
    """
    return _stage(df, f"{shared_root(df.sparkSession)}/recordflow/llm-{uuid.uuid4().hex[:12]}", name)


def _stage(df: DataFrame, folder: str, name: str) -> DataFrame:
    spark, path = df.sparkSession, f"{folder}/{name}"
    before = spark.conf.get(FREE_SHUFFLES, None)
    # Once the result is written, nobody reads its shuffle files again.
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(FREE_SHUFFLES)
        else:
            spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Gives a ``stage`` for intermediate results, whose files are deleted at the end of the block."""
    folder = f"{shared_root(spark)}/recordflow/llm-{uuid.uuid4().hex[:12]}"
    try:
        yield lambda df, name: _stage(df, f"{folder}/{uuid.uuid4().hex[:8]}", name)
    finally:
        jvm = getattr(spark, "_jvm", None)
        if jvm is not None:  # a Connect session can't delete files, and leaves them
            path = jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def likely_in(df: DataFrame, key: Column, wanted: DataFrame) -> DataFrame:
    """``df`` without most of the rows whose ``key`` isn't in the one column of ``wanted``.

    No row that is in ``wanted`` is lost. An inner join with ``wanted`` after this one shuffles
    few rows in vain (Spark would move a semi join to before it). What is broadcast is a
    bitmap, two bytes for each wanted key and 64 MB at most.
    """
    return split_by(df, key, wanted)[0]


def split_by(df: DataFrame, key: Column, wanted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``df`` in two parts: as from ``likely_in``, and the other rows, none of which has a wanted ``key``."""
    bits = min(16 * wanted.count() + 1, 1 << 29)
    place = lambda c: F.pmod(F.xxhash64(c), F.lit(bits))
    taken = wanted.select(place(wanted[wanted.columns[0]]).alias("place"))
    maps = taken.groupBy(F.bitmap_bucket_number("place").alias("map_number")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("map"))
    placed = df.withColumn("map_place", place(key)).withColumn("map_number", F.bitmap_bucket_number("map_place"))
    at = F.bitmap_bit_position("map_place")
    byte = F.conv(F.hex(F.substring("map", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    likely = F.getbit(byte, (at % 8).cast("int")) == 1
    inside = placed.join(F.broadcast(maps), "map_number").filter(likely)
    outside = placed.join(F.broadcast(maps), "map_number", "left").filter(~F.coalesce(likely, F.lit(False)))
    return inside.select(*df.columns), outside.select(*df.columns)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` names it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of a text as an array: runs of characters other than ASCII white space."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def row_key() -> Column:
    """Tells a document apart when it is read again, also where ids repeat. Orders by id, with none last."""
    return F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", F.xxhash64("text").alias("content"))


def packed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``doc``, the whole row: other columns can't clash with an operator's own."""
    return docs.select("doc_id", "text", F.struct("*").alias("doc"))
