"""Data-quality reports over the topics and the raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordflow.schemas import USER_SCHEMA

# Surrounding white space: ASCII white space and every Unicode space separator (such as U+00A0).
EDGE_SPACE = r"^[\s\p{Zs}]+|[\s\p{Zs}]+$"

# Offsets per block of the running maximum: a window sorts at most this many positions.
OFFSET_BLOCK = 1 << 20


def late_messages(messages: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Messages whose broker time is earlier than that of an earlier offset in the same topic partition.

    One row per late position (copies of a position count once) with the latest
    earlier timestamp and how many seconds the message trails it.

    A running maximum over a whole topic partition would sort that partition in one
    task, and a topic has few partitions. Offsets are cut into blocks of ``block``
    instead: the running maximum within a block is a window over at most ``block``
    positions, and the maximum of all earlier blocks comes from a prefix maximum over
    the per-block maxima, a table of (offset span / block) rows per partition.

    Copies of a position are merged first, in each task before the shuffle, so even a
    position copied very many times reaches the next stage as one row. The block maxima
    come straight from the messages, one row per task and block.
    """
    positions = (
        messages.groupBy("partition", "offset")
        .agg(F.max("timestamp").alias("timestamp"))
        .withColumn("block", F.floor(F.col("offset") / F.lit(block)))
        .repartition("partition", "block")
    )
    in_block = Window.partitionBy("partition", "block").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    within = positions.withColumn("max_before_in_block", F.max("timestamp").over(in_block))
    blocks = messages.groupBy("partition", F.floor(F.col("offset") / F.lit(block)).alias("block"))
    block_max = blocks.agg(F.max("timestamp").alias("block_max"))
    earlier_blocks = Window.partitionBy("partition").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    prefix = block_max.select(
        "partition", "block", F.max("block_max").over(earlier_blocks).alias("max_before_block")
    )
    latest_earlier = F.greatest("max_before_in_block", "max_before_block")
    return (
        within.join(prefix, ["partition", "block"])
        .withColumn("latest_earlier_timestamp", latest_earlier)
        .filter(F.col("timestamp") < F.col("latest_earlier_timestamp"))
        .select(
            "partition",
            "offset",
            "timestamp",
            "latest_earlier_timestamp",
            ((F.unix_micros("latest_earlier_timestamp") - F.unix_micros("timestamp")) / F.lit(1e6)).alias("seconds_late"),
        )
    )


def country_variants(raw: DataFrame) -> DataFrame:
    """Country spellings that differ only in case or surrounding white space, with their row counts.

    One row per spelling whose lower-cased, trimmed form has more than one spelling.
    Rows are counted per spelling first, so the window sees one row per spelling.
    """
    spelled = (
        raw.select(F.col("address.country").alias("country"))
        .filter(F.col("country").isNotNull())
        .groupBy("country")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("normalized", F.lower(F.regexp_replace(F.col("country"), EDGE_SPACE, "")))
    )
    same = Window.partitionBy("normalized")
    return (
        spelled.withColumn("spellings", F.count(F.lit(1)).over(same))
        .filter(F.col("spellings") > 1)
        .select("normalized", "country", "rows", "spellings")
    )


def leaf_paths(schema: T.StructType, prefix: str = "") -> list[str]:
    """Dotted paths of every leaf field of ``schema``, in order."""
    out = []
    for f in schema.fields:
        path = f"{prefix}{f.name}"
        if isinstance(f.dataType, T.StructType):
            out += leaf_paths(f.dataType, path + ".")
        else:
            out.append(path)
    return out


def field_null_counts(raw: DataFrame, schema: T.StructType = USER_SCHEMA) -> DataFrame:
    """Per leaf field of the raw user table: rows, rows where the field is NULL, and that share.

    A NULL parent struct makes its leaves NULL too. All fields are counted in one pass,
    with partial counts per task, and the totals are then turned into one row per field.
    """
    paths = leaf_paths(schema)
    counts = raw.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count(F.when(F.col(p).isNull(), 1)).alias(f"n{i}") for i, p in enumerate(paths)],
    )
    stacked = counts.select(
        "rows",
        F.inline(F.array(*[F.struct(F.lit(p).alias("field"), F.col(f"n{i}").alias("nulls")) for i, p in enumerate(paths)])),
    )
    return stacked.select(
        "field",
        "rows",
        "nulls",
        F.when(F.col("rows") > 0, F.round(F.col("nulls") / F.col("rows"), 6)).alias("null_share"),
    )


# Reference SQL (DuckDB) of the reports.
LATE_MESSAGES_SQL = """
WITH positions AS (
  SELECT "partition", "offset", max("timestamp") AS ts FROM user_messages GROUP BY "partition", "offset"
), running AS (
  SELECT *, max(ts) OVER (PARTITION BY "partition" ORDER BY "offset"
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM positions
)
SELECT "partition", "offset", ts AT TIME ZONE 'UTC' AS "timestamp",
       prev AT TIME ZONE 'UTC' AS latest_earlier_timestamp,
       (epoch_us(prev) - epoch_us(ts)) / 1e6 AS seconds_late
FROM running WHERE ts < prev
"""

COUNTRY_VARIANTS_SQL = r"""
WITH spelled AS (
  SELECT address.country AS country, count(*) AS "rows",
         lower(regexp_replace(address.country, '^[\s\p{Zs}]+|[\s\p{Zs}]+$', '', 'g')) AS normalized
  FROM landed_users WHERE address.country IS NOT NULL GROUP BY address.country
), counted AS (
  SELECT *, count(*) OVER (PARTITION BY normalized) AS spellings FROM spelled
)
SELECT normalized, country, "rows", spellings FROM counted WHERE spellings > 1
"""

FIELD_NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{p}' AS field, count(*) AS \"rows\", count(*) FILTER (WHERE {p} IS NULL) AS nulls, "
    f"CASE WHEN count(*) > 0 THEN round(count(*) FILTER (WHERE {p} IS NULL) / count(*), 6) END AS null_share "
    "FROM landed_users"
    for p in leaf_paths(USER_SCHEMA)
)
