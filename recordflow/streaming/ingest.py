"""Streaming ingests: topics into raw tables, continuously and exactly once.

Each ingest is stateless and append-only: decode, parse, append. Nothing is filtered,
deduplicated or reordered, so republished records and late messages land like any
other. The plans have no shuffle; a micro-batch is one stage per source partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from recordflow.functions.text import extract_leading_digits
from recordflow.operators.marts import DIM_SOURCE_SCHEMA, dim_users
from recordflow.operators.messages import decode_key_value, expand_struct, rename_columns
from recordflow.operators.records import chart_schema, parse_chart_json, users_from_messages
from recordflow.operators.validation import classify_messages
from recordflow.schemas import CHART_COLUMN_NAMES, USER_SCHEMA, USER_SCHEMA_FULL
from recordflow.sources.tables import create_namespace
from recordflow.sources.topics import Topic, topic_stream_scan
from recordflow.streaming.sinks import stream_append_table
from recordflow.warehouse import MARTS, RAW, Warehouse

USER_TOPIC = "dev_api_data"
CHART_TOPIC = "daily"


def _raw_namespace(spark: SparkSession, wh: Warehouse) -> None:
    create_namespace(spark, wh.database(RAW), wh.database_location(RAW))


def ingest_users(
    spark: SparkSession,
    topic: Topic,
    wh: Warehouse,
    full_schema: bool = False,
    table: str | None = None,
    trigger: dict | None = None,
    source_options: dict | None = None,
    fmt: str = "parquet",
) -> StreamingQuery:
    """Land the user topic in ``raw.dev_api_data``: decode each value, parse it, append every row.

    Unparsable messages land as rows of NULLs. With ``full_schema`` the record is read as
    generated, keeping ``address.coordinates`` and ``subscription``.
    """
    _raw_namespace(spark, wh)
    target = table or wh.raw_users
    schema = USER_SCHEMA_FULL if full_schema else USER_SCHEMA
    rows = users_from_messages(topic_stream_scan(spark, topic, source_options), schema)
    return stream_append_table(rows, target, wh.checkpoint(RAW, target.split(".")[-1]), fmt=fmt, trigger=trigger)


def finish_chart_rows(parsed: DataFrame) -> DataFrame:
    """Parsed chart entries as the raw table stores them: the title column renamed, Peak cut to its leading digits."""
    renamed = rename_columns(parsed, {CHART_COLUMN_NAMES["Artist and Title"]: "artist_and_title"})
    return renamed.withColumn("Peak", extract_leading_digits(F.col("Peak")))


def chart_rows_from_text(decoded: DataFrame, peak_as_text: bool = False) -> DataFrame:
    """Raw chart rows from decoded ``key`` and ``json_value`` columns."""
    return finish_chart_rows(parse_chart_json(decoded.select("key", "json_value"), peak_as_text=peak_as_text))


def chart_rows(messages: DataFrame, peak_as_text: bool = False) -> DataFrame:
    """Raw chart rows from chart topic messages."""
    return chart_rows_from_text(decode_key_value(messages), peak_as_text)


def ingest_chart(
    spark: SparkSession,
    topic: Topic,
    wh: Warehouse,
    peak_as_text: bool = False,
    trigger: dict | None = None,
    source_options: dict | None = None,
    fmt: str = "parquet",
) -> StreamingQuery:
    """Land the chart topic in ``raw.daily``.

    By default Peak is parsed as an integer before its leading digits are taken, as the
    stored table always had it: '"3(x4)"' gives NULL and -4 gives ''. ``peak_as_text``
    reads Peak as its JSON text, so '"3(x4)"' gives '3'.
    """
    _raw_namespace(spark, wh)
    rows = chart_rows(topic_stream_scan(spark, topic, source_options), peak_as_text)
    return stream_append_table(rows, wh.raw_chart, wh.checkpoint(RAW, "daily"), fmt=fmt, trigger=trigger)


def stream_dim_users(
    spark: SparkSession, topic: Topic, wh: Warehouse, trigger: dict | None = None, source_options: dict | None = None
) -> StreamingQuery:
    """Append the flat user dimension row of every user message to a table of its own, without staging."""
    create_namespace(spark, wh.database(MARTS), wh.database_location(MARTS))
    rows = dim_users(users_from_messages(topic_stream_scan(spark, topic, source_options), DIM_SOURCE_SCHEMA))
    return stream_append_table(rows, wh.streamed_dim_users, wh.checkpoint(MARTS, "dim_users_streamed"), trigger=trigger)


# Quarantine -----------------------------------------------------------------

QUARANTINE_COLUMNS = ("topic", "partition", "offset", "timestamp", "reason")


def _classified_users(messages: DataFrame) -> DataFrame:
    decoded = messages.select(
        *QUARANTINE_COLUMNS[:4], F.col("value").cast("string").alias("json_value")
    )
    return classify_messages(decoded, USER_SCHEMA, keep=QUARANTINE_COLUMNS[:4])


def _classified_chart(messages: DataFrame, peak_as_text: bool) -> DataFrame:
    decoded = messages.select(
        *QUARANTINE_COLUMNS[:4],
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("json_value"),
    )
    return classify_messages(
        decoded, chart_schema(peak_as_text), skip=("Peak",), keep=QUARANTINE_COLUMNS[:4] + ("key",)
    )


def ingest_users_validated(
    spark: SparkSession, topic: Topic, wh: Warehouse, trigger: dict | None = None, source_options: dict | None = None
) -> tuple[StreamingQuery, StreamingQuery]:
    """Land good user messages in ``raw.dev_api_data`` and bad ones, with their reason, in ``raw.dev_api_data_quarantine``.

    Two streams read the topic, each with its own checkpoint and exactly-once file sink:
    one keeps the good messages, the other the bad. A message is bad when its value is
    empty, is not one JSON object, or has a schema field that would not survive parsing.
    """
    _raw_namespace(spark, wh)
    good = (
        _classified_users(topic_stream_scan(spark, topic, source_options))
        .filter(F.col("reason").isNull())
        .select("data")
    )
    bad = (
        _classified_users(topic_stream_scan(spark, topic, source_options))
        .filter(F.col("reason").isNotNull())
        .select(*QUARANTINE_COLUMNS, "json_value")
    )
    quarantine = wh.table(RAW, "dev_api_data_quarantine")
    return (
        stream_append_table(expand_struct(good, "data"), wh.raw_users, wh.checkpoint(RAW, "dev_api_data"), trigger=trigger),
        stream_append_table(bad, quarantine, wh.checkpoint(RAW, "dev_api_data_quarantine"), trigger=trigger),
    )


def ingest_chart_validated(
    spark: SparkSession,
    topic: Topic,
    wh: Warehouse,
    peak_as_text: bool = False,
    trigger: dict | None = None,
    source_options: dict | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Land good chart messages in ``raw.daily`` and bad ones in ``raw.daily_quarantine``.

    Peak's mixed forms are expected and never make a message bad; any other chart field
    that is present but not of its type does.
    """
    _raw_namespace(spark, wh)
    classified = _classified_chart(topic_stream_scan(spark, topic, source_options), peak_as_text)
    good_parsed = expand_struct(classified.filter(F.col("reason").isNull()).select("key", "data"), "data", keep=("key",))
    good = finish_chart_rows(good_parsed.withColumnsRenamed(CHART_COLUMN_NAMES))
    bad = (
        _classified_chart(topic_stream_scan(spark, topic, source_options), peak_as_text)
        .filter(F.col("reason").isNotNull())
        .select(*QUARANTINE_COLUMNS, "key", "json_value")
    )
    quarantine = wh.table(RAW, "daily_quarantine")
    return (
        stream_append_table(good, wh.raw_chart, wh.checkpoint(RAW, "daily"), trigger=trigger),
        stream_append_table(bad, quarantine, wh.checkpoint(RAW, "daily_quarantine"), trigger=trigger),
    )


__all__ = [
    "CHART_TOPIC",
    "USER_TOPIC",
    "chart_rows",
    "chart_rows_from_text",
    "finish_chart_rows",
    "ingest_chart",
    "ingest_chart_validated",
    "ingest_users",
    "ingest_users_validated",
    "stream_dim_users",
]
