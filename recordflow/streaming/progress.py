"""What each micro-batch takes from a topic, kept as a table to watch throughput and gaps.

A stream of its own reads only the positions and times of the messages. Each batch writes
one row per topic partition under its batch id, so a batch that is run again after a
failure replaces its own rows, and no batch is ever missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from recordflow.sources.topics import Topic, topic_stream_scan
from recordflow.streaming.sinks import stream_foreach_batch
from recordflow.warehouse import RAW, Warehouse

PROGRESS_SCHEMA = (
    "topic string, partition int, messages bigint, first_offset bigint, last_offset bigint, "
    "latest_time timestamp, batch_id bigint"
)


def ingest_progress(
    spark: SparkSession, topic: Topic, wh: Warehouse, trigger: dict | None = None, source_options: dict | None = None
) -> StreamingQuery:
    """Record messages, first and last position and latest time per micro-batch and partition."""
    folder = wh.scratch("ingest_progress")

    def record(batch: DataFrame, batch_id: int) -> None:
        rows = batch.groupBy("topic", "partition").agg(
            F.count("*").alias("messages"),
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
            F.max("timestamp").alias("latest_time"),
        )
        rows.coalesce(1).write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")

    positions = topic_stream_scan(spark, topic, source_options).select("topic", "partition", "offset", "timestamp")
    return stream_foreach_batch(positions, record, wh.checkpoint(RAW, "ingest_progress"), trigger=trigger)


def read_progress(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """All rows that ``ingest_progress`` has recorded in this warehouse."""
    return spark.read.schema(PROGRESS_SCHEMA).parquet(wh.scratch("ingest_progress"))
