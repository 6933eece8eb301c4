"""Records that reached the topic more than once.

Publishing is at least once and nothing downstream deduplicates, so the same record
(same ``uid``) can sit at several topic positions, identical or not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordflow.operators.records import evaluate_once, parse_record, sql_field, sql_objects, whole_record
from recordflow.schemas import USER_SCHEMA


def duplicate_user_records(messages: DataFrame) -> DataFrame:
    """One row per ``uid`` found at more than one distinct (partition, offset).

    Rows that repeat a position (a topic segment exported twice) count once. Only the
    ``uid`` field is parsed, and values travel as SHA-256 digests rather than whole
    messages, so the shuffles carry a few dozen bytes per message. Positions are first
    reduced to one row each, keyed by (partition, offset), which spreads evenly; the
    aggregate by ``uid`` then counts distinct digests on (uid, digest) keys and merges
    partial counts per uid, so a uid with very many copies is no hot spot.
    """
    uid_schema = T.StructType([USER_SCHEMA["uid"]])
    text = F.col("value").cast("string")
    parsed = evaluate_once(
        messages,
        {"parsed": parse_record(text, uid_schema), "digest": F.sha2(F.col("value"), 256)},
        keep=("partition", "offset", "value"),
    )
    positioned = parsed.select(
        "partition", "offset", "digest", whole_record(F.col("parsed"), text, uid_schema)["uid"].alias("uid")
    ).filter(F.col("uid").isNotNull())
    # Copies of a position are identical rows, so a plain distinct dedupes positions with a
    # hash aggregate (dropDuplicates would keep first() of each column and sort).
    once = positioned.distinct()
    return (
        once.groupBy("uid")
        .agg(
            F.count(F.lit(1)).alias("message_count"),
            F.count_distinct(F.col("digest")).alias("distinct_values"),
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
        )
        .filter(F.col("message_count") > 1)
    )


DUPLICATE_USER_RECORDS_SQL = f"""
WITH {sql_objects("user_messages", [('"partition"', '"partition"'), ('"offset"', '"offset"'), ("value", "value")])},
parsed AS (SELECT "partition", "offset", value, {sql_field("o", ["uid"], T.StringType())} AS uid FROM objects),
once AS (SELECT DISTINCT ON ("partition", "offset") "partition", "offset", value, uid FROM parsed WHERE uid IS NOT NULL)
SELECT uid, count(*) AS message_count, count(DISTINCT value) AS distinct_values,
       min("offset") AS first_offset, max("offset") AS last_offset
FROM once GROUP BY uid HAVING count(*) > 1
"""
