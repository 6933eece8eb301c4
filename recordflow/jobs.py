"""Runnable jobs over a folder of the flow's tables, one per operator and flow.

The folder holds one Parquet file per table, named ``<table>.parquet``:
``user_messages`` and ``chart_messages`` (the two topics as a topic reader sees them),
``landed_users`` (a raw user table as ingested), ``api_responses`` (captured HTTP
responses of the record service), ``profile_messages`` (a topic that carries a user's record
again whenever it changes) and ``collector_fetches`` (every fetch of the collector). Every job takes ``(spark, tables_dir)`` and returns a
DataFrame. Jobs that write tables do so in a fresh ``Warehouse`` under
``spark.checkpoint.dir``, with database names of their own, so runs never meet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions.text import derive_email, derive_username, extract_leading_digits, title_case
from recordflow.operators import marts as m
from recordflow.operators.charts import artist_chart_summary, chart_country_leads, chart_country_reach, daily_charts
from recordflow.operators.duplicates import duplicate_user_records
from recordflow.operators.fields import topic_fields
from recordflow.operators.masking import masked_users
from recordflow.operators.messages import decode_key_value, decode_value, encode_json, expand_struct, rename_columns
from recordflow.operators.outages import collection_outages
from recordflow.operators.profiles import daily_subscribers, user_history
from recordflow.operators.quality import country_variants, field_null_counts, late_messages
from recordflow.operators.records import parse_chart_json, parse_user_json, parse_user_json_full
from recordflow.operators.responses import drop_empty_responses, explode_records
from recordflow.plans import flows
from recordflow.plans.collect import collect_and_publish
from recordflow.plans.erase import erase_users, erasure_requests, land_records
from recordflow.plans.marts import refresh_marts
from recordflow.plans.republish import republish_lost
from recordflow.schemas import CHART_COLUMN_NAMES
from recordflow.sources.synth import answer_requests, random_columns
from recordflow.sources.tables import (
    create_namespace,
    materialize_table,
    materialize_view,
    register_files,
    select_all_sql,
    source_table_scan,
)
from recordflow.sources.topics import Topic, topic_publish, topic_read, topic_stream_scan
from recordflow.streaming.counts import stream_country_counts
from recordflow.streaming.ingest import (
    CHART_TOPIC,
    USER_TOPIC,
    ingest_chart,
    ingest_chart_validated,
    ingest_users,
    ingest_users_validated,
    stream_dim_users,
)
from recordflow.streaming.progress import ingest_progress, read_progress
from recordflow.streaming.sinks import run_to_end, stream_append_table
from recordflow.streaming.upsert import current_users
from recordflow.warehouse import MARTS, RAW, STAGING, Warehouse


# Seeds of the generated values; any other number gives other values of the same kind.
USERS_SEED, DRAWS_SEED, MASK_SEED = 2026, 7, 41
PROFILE_TOPIC = "user_profiles"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def stream_path(tables_dir: str, name: str) -> str:
    """The table's path as a pattern, under which a stream reads one file as well as a folder of files."""
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def user_topic(tables_dir: str) -> Topic:
    """The user topic as the exported ``user_messages`` table."""
    return Topic(USER_TOPIC, path=stream_path(tables_dir, "user_messages"))


def chart_topic(tables_dir: str) -> Topic:
    """The chart topic as the exported ``chart_messages`` table."""
    return Topic(CHART_TOPIC, path=stream_path(tables_dir, "chart_messages"))


def profile_topic(tables_dir: str) -> Topic:
    """The profile topic as the exported ``profile_messages`` table."""
    return Topic(PROFILE_TOPIC, path=stream_path(tables_dir, "profile_messages"))


def register_raw_users(spark: SparkSession, tables_dir: str, wh: Warehouse) -> str:
    """Make ``landed_users`` the warehouse's raw user table, as a view over its file; returns the name.

    Nothing is copied: the marts and scans read the file through the view, with column
    and nested-field pruning reaching the scan.
    """
    create_namespace(spark, wh.database(RAW), wh.database_location(RAW))
    register_files(spark, wh.raw_users, table_path(tables_dir, "landed_users"))
    return wh.raw_users


# Messages and records ---------------------------------------------------------


def run_decode_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User message values as text."""
    return decode_value(read_table(spark, tables_dir, "user_messages"))


def run_decode_key_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart message keys and values as text."""
    return decode_key_value(read_table(spark, tables_dir, "chart_messages"))


def run_parse_user_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User messages parsed into raw-table rows."""
    return parse_user_json(decode_value(read_table(spark, tables_dir, "user_messages")))


def run_parse_user_json_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User messages parsed as generated, with coordinates and subscription."""
    return parse_user_json_full(decode_value(read_table(spark, tables_dir, "user_messages")))


def run_parse_chart_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart messages parsed into the key and 31 chart fields."""
    return parse_chart_json(decode_key_value(read_table(spark, tables_dir, "chart_messages")))


def run_rename_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed chart entries with the title column renamed to a storable name."""
    parsed = run_parse_chart_json(spark, tables_dir)
    return rename_columns(parsed, {CHART_COLUMN_NAMES["Artist and Title"]: "artist_and_title"})


def run_extract_leading_digits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart Peak, parsed as an integer, reduced to its leading digits."""
    parsed = run_parse_chart_json(spark, tables_dir)
    return parsed.select("key", "Pos", extract_leading_digits(F.col("Peak")).alias("peak"))


def run_parse_chart_peak_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart Peak read as its JSON text, reduced to its leading digits."""
    msgs = decode_key_value(read_table(spark, tables_dir, "chart_messages"))
    parsed = parse_chart_json(msgs, peak_as_text=True)
    return parsed.select("key", "Pos", extract_leading_digits(F.col("Peak")).alias("peak"))


def run_encode_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw user rows serialized as JSON message values that keep NULL fields."""
    return encode_json(read_table(spark, tables_dir, "landed_users"))


def run_expand_struct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``uid`` and the fields of ``address``, one level deep."""
    return expand_struct(read_table(spark, tables_dir, "landed_users"), "address", keep=("uid",))


def run_derive_identity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User name and e-mail derived from the stored names."""
    users = read_table(spark, tables_dir, "landed_users")
    username = derive_username("first_name", "last_name")
    return users.select("first_name", "last_name", username.alias("username"), derive_email(username).alias("email"))


def run_title_case(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored job titles and their title-cased form."""
    users = read_table(spark, tables_dir, "landed_users")
    return users.select(F.col("employment.title").alias("title"), title_case(F.col("employment.title")).alias("title_cased"))


# Responses --------------------------------------------------------------------


def run_drop_empty_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captured responses that carry data."""
    kept = drop_empty_responses(read_table(spark, tables_dir, "api_responses"))
    return kept.select("response_id", "request_url", "status", "body")


def run_explode_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per record of the responses that carry data."""
    return explode_records(read_table(spark, tables_dir, "api_responses"))


def run_collect_and_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A collection round over the captured responses, published to a fresh user topic."""
    wh = Warehouse.fresh(spark, "collect")
    topic = Topic(USER_TOPIC, path=wh.topic_path(USER_TOPIC))
    records = collect_and_publish(read_table(spark, tables_dir, "api_responses"), topic, wh.scratch("records"))
    return records.select("response_id", "record_index", "value")


def run_republish_lost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collected records that the user topic lacks, published again."""
    wh = Warehouse.fresh(spark, "republish")
    responses, messages = (read_table(spark, tables_dir, t) for t in ("api_responses", "user_messages"))
    return republish_lost(responses, messages, Topic(USER_TOPIC, path=wh.topic_path(USER_TOPIC)), wh.scratch("lost"))


def run_collect_to_country_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole flow from captured responses to the country mart."""
    wh = Warehouse.fresh(spark, "collect-flow")
    return flows.collect_to_country_counts(spark, read_table(spark, tables_dir, "api_responses"), wh)


# Tables and marts -------------------------------------------------------------


def run_create_namespace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the raw namespace (a second call is a no-op), register the raw user table in it and read it back."""
    wh = Warehouse.fresh(spark, "namespace")
    create_namespace(spark, wh.database(RAW), wh.database_location(RAW))
    create_namespace(spark, wh.database(RAW), wh.database_location(RAW))
    return source_table_scan(spark, register_raw_users(spark, tables_dir, wh))


def run_source_table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A snapshot of the raw user table."""
    wh = Warehouse.fresh(spark, "scan")
    return source_table_scan(spark, register_raw_users(spark, tables_dir, wh))


def run_materialize_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the staging table from the raw rows and read it back."""
    wh = Warehouse.fresh(spark, "materialize")
    create_namespace(spark, wh.database(STAGING), wh.database_location(STAGING))
    return materialize_table(read_table(spark, tables_dir, "landed_users"), wh.staging)


def run_materialize_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging as a view over the raw user table."""
    wh = Warehouse.fresh(spark, "view")
    raw = register_raw_users(spark, tables_dir, wh)
    create_namespace(spark, wh.database(STAGING), wh.database_location(STAGING))
    return materialize_view(spark, wh.staging, select_all_sql(raw))


def run_stg_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staging copy of the raw user table, written and read back."""
    wh = Warehouse.fresh(spark, "staging")
    raw = register_raw_users(spark, tables_dir, wh)
    create_namespace(spark, wh.database(STAGING), wh.database_location(STAGING))
    return materialize_table(m.stg_raw(source_table_scan(spark, raw)), wh.staging)


def run_dim_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flat user dimension over the staged rows, written and read back."""
    wh = Warehouse.fresh(spark, "dim")
    create_namespace(spark, wh.database(MARTS), wh.database_location(MARTS))
    return materialize_table(m.dim_users(read_table(spark, tables_dir, "landed_users")), wh.dim_users)


def run_fct_country_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per country over the staged rows, written and read back."""
    wh = Warehouse.fresh(spark, "fct")
    create_namespace(spark, wh.database(MARTS), wh.database_location(MARTS))
    return materialize_table(m.fct_country_count(read_table(spark, tables_dir, "landed_users")), wh.country_counts)


def run_refresh_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging and both marts rebuilt from the raw user table; the country mart as written."""
    wh = Warehouse.fresh(spark, "refresh")
    register_raw_users(spark, tables_dir, wh)
    return refresh_marts(spark, wh)


def run_users_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users and rows per country of the raw user table."""
    return m.users_per_country(read_table(spark, tables_dir, "landed_users"))


def run_approx_users_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based distinct users per country of the raw user table."""
    return m.approx_users_per_country(read_table(spark, tables_dir, "landed_users"))


def run_duplicate_user_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User records found at more than one topic position."""
    return duplicate_user_records(read_table(spark, tables_dir, "user_messages"))


# Topics and streams -----------------------------------------------------------


def run_topic_stream_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Everything the user topic delivers as a stream, landed in a table and read back."""
    wh = Warehouse.fresh(spark, "topic-scan")
    create_namespace(spark, wh.database(RAW), wh.database_location(RAW))
    target = wh.table(RAW, "dev_api_data_messages")
    stream = topic_stream_scan(spark, user_topic(tables_dir))
    run_to_end(stream_append_table(stream, target, wh.checkpoint(RAW, "dev_api_data_messages")))
    return source_table_scan(spark, target)


def run_topic_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The user messages' keys and values published to topic ``dev_api_data_copy``, read back."""
    wh = Warehouse.fresh(spark, "publish")
    topic = Topic("dev_api_data_copy", path=wh.topic_path("dev_api_data_copy"))
    topic_publish(read_table(spark, tables_dir, "user_messages").select("key", "value"), topic)
    return topic_read(spark, topic).select("key", "value", "topic")


def run_stream_append_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw user rows streamed into ``raw.users_copy`` and read back."""
    wh = Warehouse.fresh(spark, "append")
    create_namespace(spark, wh.database(RAW), wh.database_location(RAW))
    target = wh.table(RAW, "users_copy")
    schema = read_table(spark, tables_dir, "landed_users").schema
    rows = spark.readStream.schema(schema).parquet(stream_path(tables_dir, "landed_users"))
    run_to_end(stream_append_table(rows, target, wh.checkpoint(RAW, "users_copy")))
    return source_table_scan(spark, target)


def run_ingest_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw user table after the user topic is drained into it."""
    wh = Warehouse.fresh(spark, "ingest-users")
    run_to_end(ingest_users(spark, user_topic(tables_dir), wh))
    return source_table_scan(spark, wh.raw_users)


def run_live_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw user table after the live ingest took up the user topic, was stopped and was started again."""
    wh = Warehouse.fresh(spark, "live-ingest")
    for _ in range(2):
        query = ingest_users(spark, user_topic(tables_dir), wh, trigger={"processingTime": "0 seconds"})
        query.processAllAvailable()
        query.stop()
    return source_table_scan(spark, wh.raw_users)


def run_ingest_users_full_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw user table, read as generated, after the user topic is drained into it."""
    wh = Warehouse.fresh(spark, "ingest-users-full")
    run_to_end(ingest_users(spark, user_topic(tables_dir), wh, full_schema=True))
    return source_table_scan(spark, wh.raw_users)


def run_ingest_chart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Table ``raw.daily`` after the chart topic is drained into it."""
    wh = Warehouse.fresh(spark, "ingest-chart")
    run_to_end(ingest_chart(spark, chart_topic(tables_dir), wh))
    return source_table_scan(spark, wh.raw_chart)


def run_ingest_chart_peak_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Table ``raw.daily`` with Peak read as text, after the chart topic is drained into it."""
    wh = Warehouse.fresh(spark, "ingest-chart-text")
    run_to_end(ingest_chart(spark, chart_topic(tables_dir), wh, peak_as_text=True))
    return source_table_scan(spark, wh.raw_chart)


def run_quarantine_user_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User messages set aside by the validating ingest, one row per topic position."""
    wh = Warehouse.fresh(spark, "quarantine-users")
    run_to_end(*ingest_users_validated(spark, user_topic(tables_dir), wh))
    bad = source_table_scan(spark, wh.table(RAW, "dev_api_data_quarantine"))
    # Copies of a position are identical messages with the same reason: distinct keeps one.
    return bad.select("partition", "offset", "reason", "json_value").distinct()


def run_quarantine_chart_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart messages set aside by the validating ingest, one row per topic position."""
    wh = Warehouse.fresh(spark, "quarantine-chart")
    run_to_end(*ingest_chart_validated(spark, chart_topic(tables_dir), wh))
    bad = source_table_scan(spark, wh.table(RAW, "daily_quarantine"))
    return bad.select("partition", "offset", "reason", "key", "json_value").distinct()


def run_stream_country_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The running country counts after the user topic is drained."""
    wh = Warehouse.fresh(spark, "stream-counts")
    run_to_end(stream_country_counts(spark, user_topic(tables_dir), wh))
    return source_table_scan(spark, wh.country_counts)


def run_stream_dim_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The user dimension appended straight from the user topic."""
    wh = Warehouse.fresh(spark, "stream-dim")
    run_to_end(stream_dim_users(spark, user_topic(tables_dir), wh))
    return source_table_scan(spark, wh.streamed_dim_users)


def run_messages_to_country_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the user topic, refresh the marts, and return the country mart."""
    return flows.messages_to_country_counts(spark, user_topic(tables_dir), Warehouse.fresh(spark, "flow-counts"))


def run_messages_to_dim_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the user topic, refresh the marts, and return the user dimension."""
    return flows.messages_to_dim_users(spark, user_topic(tables_dir), Warehouse.fresh(spark, "flow-dim"))


# Reports ----------------------------------------------------------------------


def run_late_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User messages whose broker time trails an earlier offset of their topic partition."""
    return late_messages(read_table(spark, tables_dir, "user_messages"))


def run_country_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country spellings of the raw user table that differ only in case or spaces."""
    return country_variants(read_table(spark, tables_dir, "landed_users"))


def run_artist_chart_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart entries, best position, points and titles per artist key."""
    return artist_chart_summary(read_table(spark, tables_dir, "chart_messages"))


def run_chart_country_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries, best position, top-10 entries and mean position per chart country."""
    return chart_country_reach(read_table(spark, tables_dir, "chart_messages"))


def run_field_null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and NULL counts per leaf field of the raw user table."""
    return field_null_counts(read_table(spark, tables_dir, "landed_users"))


def run_ingest_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per micro-batch and partition of the user topic: messages, positions and latest time."""
    wh = Warehouse.fresh(spark, "ingest-progress")
    run_to_end(ingest_progress(spark, user_topic(tables_dir), wh))
    return read_progress(spark, wh)


# Users over time, charts and outages --------------------------------------------


def run_current_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current profile per user after the profile topic is drained."""
    wh = Warehouse.fresh(spark, "current-users")
    run_to_end(current_users(spark, profile_topic(tables_dir), wh, buckets=8))
    return source_table_scan(spark, wh.current_users)


def run_user_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every user's profile, with the time it was valid."""
    return user_history(read_table(spark, tables_dir, "profile_messages"))


def run_daily_subscribers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active, gained and lost subscribers per day and plan."""
    return daily_subscribers(read_table(spark, tables_dir, "profile_messages"))


def run_daily_charts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's chart with every title's previous position, peak and days on chart."""
    return daily_charts(read_table(spark, tables_dir, "chart_messages"))


def run_chart_country_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which countries' charts take up titles before which others."""
    return chart_country_leads(read_table(spark, tables_dir, "chart_messages"))


def run_collection_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series of collection rounds in which an endpoint delivered no records."""
    return collection_outages(read_table(spark, tables_dir, "collector_fetches"))


# Generated values ---------------------------------------------------------------


def run_synth_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Synthetic users for every captured request, as many as it asked for."""
    return answer_requests(read_table(spark, tables_dir, "api_responses"), USERS_SEED)


def run_random_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A hundred sets of random values for every user."""
    return random_columns(read_table(spark, tables_dir, "landed_users"), DRAWS_SEED)


def run_masked_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw user table with stand-ins for personal data."""
    return masked_users(read_table(spark, tables_dir, "landed_users"), MASK_SEED)


def run_erase_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw table of the profile topic without the users who asked to be erased."""
    wh, messages = Warehouse.fresh(spark, "erase"), read_table(spark, tables_dir, "profile_messages")
    land_records(spark, messages, wh)
    return erase_users(spark, erasure_requests(messages), wh)


def run_topic_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field and type that the topics carry, and whether the ingest keeps it."""
    users, profiles, charts = (read_table(spark, tables_dir, t) for t in ("user_messages", "profile_messages", "chart_messages"))
    return topic_fields(users.unionByName(profiles).unionByName(charts))
