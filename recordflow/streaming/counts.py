"""Per-country user counts kept up to date as user messages arrive.

The running counts live in the stream's state store, keyed by country, and are saved
with the consumed positions in the checkpoint; a restart resumes both, so a message is
never counted twice or lost. State holds one row per distinct country string, which
does not grow with the number of messages. Partial counts are taken in each task
before the shuffle, so a country with a large share of the messages is no hot spot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from recordflow.operators.marts import COUNTRY_SOURCE_SCHEMA, fct_country_count
from recordflow.operators.records import users_from_messages
from recordflow.sources.tables import create_namespace
from recordflow.sources.topics import Topic, topic_stream_scan
from recordflow.streaming.sinks import stream_foreach_batch
from recordflow.warehouse import MARTS, Warehouse

COUNTS_SCHEMA = "country string, count_by_country bigint"


def running_country_counts(messages: DataFrame) -> DataFrame:
    """Streaming aggregate: rows per ``address.country`` of the parsed messages, NULL as its own group.

    Only ``address.country`` is parsed.
    """
    return fct_country_count(users_from_messages(messages, COUNTRY_SOURCE_SCHEMA))


def stream_country_counts(
    spark: SparkSession,
    topic: Topic,
    wh: Warehouse,
    table: str | None = None,
    trigger: dict | None = None,
    source_options: dict | None = None,
) -> StreamingQuery:
    """Keep ``raw_marts.fct_country_count`` equal to the counts over every message consumed so far.

    After each micro-batch the current counts of all countries replace the table. A
    replayed batch writes the same counts again, so the table is right after any restart.
    """
    create_namespace(spark, wh.database(MARTS), wh.database_location(MARTS))
    target = table or wh.country_counts
    spark.sql(f"CREATE TABLE IF NOT EXISTS {target} ({COUNTS_SCHEMA}) USING parquet")

    def write_counts(batch: DataFrame, batch_id: int) -> None:
        batch.select("country", "count_by_country").write.insertInto(target, overwrite=True)

    return stream_foreach_batch(
        running_country_counts(topic_stream_scan(spark, topic, source_options)),
        write_counts,
        wh.checkpoint(MARTS, target.split(".")[-1]),
        output_mode="complete",
        trigger=trigger,
    )
