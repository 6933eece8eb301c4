"""End-to-end flows that chain collection, ingest and the mart refresh in one run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from recordflow.operators.marts import DIM_ADDRESS_FIELDS, DIM_USER_COLUMNS
from recordflow.operators.records import sql_field, sql_objects
from recordflow.operators.responses import RESPONSE_RECORDS_SQL
from recordflow.plans.collect import collect_and_publish
from recordflow.plans.marts import refresh_marts
from recordflow.schemas import USER_SCHEMA
from recordflow.sources.tables import source_table_scan
from recordflow.sources.topics import Topic
from recordflow.streaming.ingest import USER_TOPIC, ingest_users
from recordflow.streaming.sinks import run_to_end
from recordflow.warehouse import Warehouse


def ingest_and_refresh(spark: SparkSession, topic: Topic, wh: Warehouse) -> DataFrame:
    """Drain the user topic into the raw table, then rebuild staging and both marts; returns the country mart."""
    run_to_end(ingest_users(spark, topic, wh))
    return refresh_marts(spark, wh)


def messages_to_country_counts(spark: SparkSession, topic: Topic, wh: Warehouse) -> DataFrame:
    """Rows per country as the mart holds them after landing every message of ``topic``."""
    return ingest_and_refresh(spark, topic, wh)


def messages_to_dim_users(spark: SparkSession, topic: Topic, wh: Warehouse) -> DataFrame:
    """The flat user dimension after landing every message of ``topic`` and refreshing the marts."""
    ingest_and_refresh(spark, topic, wh)
    return source_table_scan(spark, wh.dim_users)


def collect_to_country_counts(spark: SparkSession, responses: DataFrame, wh: Warehouse) -> DataFrame:
    """The whole user flow: publish the records of ``responses``, ingest them, refresh, count per country."""
    topic = Topic(USER_TOPIC, path=wh.topic_path(USER_TOPIC))
    collect_and_publish(responses, topic, wh.scratch("records"))
    return ingest_and_refresh(spark, topic, wh)


# Reference SQL (DuckDB) of the flows: each message or record parsed by the parser's rules.

def _dim_columns_sql() -> str:
    cols = [f'{sql_field("o", [c], USER_SCHEMA[c].dataType)} AS "{c}"' for c in DIM_USER_COLUMNS]
    cols.append(f'{sql_field("o", ["employment", "title"], T.StringType())} AS "title"')
    cols += [f'{sql_field("o", ["address", f], T.StringType())} AS "{f}"' for f in DIM_ADDRESS_FIELDS]
    return ", ".join(cols)


_COUNTRY = sql_field("o", ["address", "country"], T.StringType())

MESSAGES_TO_DIM_USERS_SQL = f"WITH {sql_objects('user_messages')} SELECT {_dim_columns_sql()} FROM objects"

MESSAGES_TO_COUNTRY_COUNTS_SQL = (
    f"WITH {sql_objects('user_messages')}, countries AS (SELECT {_COUNTRY} AS country FROM objects) "
    "SELECT country, count(*) AS count_by_country FROM countries GROUP BY country"
)

COLLECT_TO_COUNTRY_COUNTS_SQL = (
    f"WITH records AS ({RESPONSE_RECORDS_SQL}), "
    "objects AS (SELECT CASE WHEN json_type(record) = 'OBJECT' THEN record END AS o FROM records), "
    f"countries AS (SELECT {_COUNTRY} AS country FROM objects) "
    "SELECT country, count(*) AS count_by_country FROM countries GROUP BY country"
)
