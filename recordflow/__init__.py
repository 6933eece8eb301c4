"""recordflow: JSON user records from their source to analytics tables, as Spark jobs.

Records are generated or fetched over HTTP, published to a topic, parsed against nested
schemas with Structured Streaming, appended to checkpointed raw tables, and rebuilt into a
staging table, a flat user dimension and per-country counts. Every transform is a plain
DataFrame function that serves batch and streaming input alike.

The names below are the usual entry points; the subpackages hold the rest.
"""

from recordflow.plans.collect import collect_and_publish, collect_round
from recordflow.sources.topics import Topic, topic_publish, topic_read, topic_stream_scan
from recordflow.streaming.counts import stream_country_counts
from recordflow.streaming.ingest import ingest_chart, ingest_chart_validated, ingest_users, ingest_users_validated
from recordflow.streaming.sinks import run_to_end, stream_append_table
from recordflow.warehouse import Warehouse

__version__ = "0.1.0"

__all__ = [
    "Topic",
    "Warehouse",
    "collect_and_publish",
    "collect_round",
    "ingest_chart",
    "ingest_chart_validated",
    "ingest_users",
    "ingest_users_validated",
    "run_to_end",
    "stream_append_table",
    "stream_country_counts",
    "topic_publish",
    "topic_read",
    "topic_stream_scan",
]
