"""Message-level transforms: decoding topic messages, encoding records, reshaping columns.

Each is a plain ``DataFrame -> DataFrame`` function, so one definition serves a batch
read of a topic and a streaming one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.functions.json import to_json_keep_nulls


def decode_value(messages: DataFrame, value: str = "value", out: str = "json_value") -> DataFrame:
    """The message value as UTF-8 text, with the key and all metadata dropped."""
    return messages.select(F.col(value).cast("string").alias(out))


def decode_key_value(messages: DataFrame, out: str = "json_value") -> DataFrame:
    """Message key and value as UTF-8 text, key first; an absent key stays NULL."""
    return messages.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias(out))


def expand_struct(df: DataFrame, struct: str, keep: Sequence[str] = ()) -> DataFrame:
    """Lift the fields of ``struct`` to top-level columns, one level deep, after the ``keep`` columns."""
    return df.select(*[F.col(k) for k in keep], f"{struct}.*")


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns by ``mapping``; every other column keeps its name and position."""
    return df.withColumnsRenamed(dict(mapping))


def encode_json(df: DataFrame, out: str = "value", key: str | None = None) -> DataFrame:
    """Each row as one JSON object text that keeps NULL fields, ready to publish as a message value.

    Nested structs become nested objects and dates ``yyyy-MM-dd`` text. With ``key`` set,
    that column's text is carried in front as the message key.
    """
    value = to_json_keep_nulls(F.struct(*[F.col(c) for c in df.columns])).alias(out)
    if key is None:
        return df.select(value)
    return df.select(F.col(key).cast("string").alias("key"), value)


def as_message(df: DataFrame, value: str = "value", key: str | None = None) -> DataFrame:
    """``key`` and ``value`` as the binary columns a topic writer takes; without ``key`` the key is NULL."""
    k = F.col(key).cast("binary") if key else F.lit(None).cast("binary")
    return df.select(k.alias("key"), F.col(value).cast("binary").alias("value"))


# Reference SQL (DuckDB) over the message tables, as the tests compare the transforms with it.
DECODE_VALUE_SQL = "SELECT decode(value) AS json_value FROM user_messages"
DECODE_KEY_VALUE_SQL = "SELECT decode(key) AS key, decode(value) AS json_value FROM chart_messages"
TOPIC_MESSAGES_SQL = (
    'SELECT key, value, topic, "partition", "offset", "timestamp" AT TIME ZONE \'UTC\' AS "timestamp", timestampType '
    "FROM user_messages"
)
PUBLISHED_COPY_SQL = "SELECT key, value, 'dev_api_data_copy' AS topic FROM user_messages"
DERIVE_IDENTITY_SQL = (
    "SELECT first_name, last_name, first_name || '.' || lower(last_name) AS username, "
    "first_name || '.' || lower(last_name) || '@email.com' AS email FROM landed_users"
)
