"""Topics: Kafka when the connector is installed, otherwise a folder of message files.

A file-backed topic is a folder of Parquet files with the message columns (key, value,
topic, partition, offset, timestamp, timestampType). The file stream source reads it
like a topic: files present at the first start are the earliest position, and the
checkpoint records which files were consumed.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.schemas import MESSAGE_SCHEMA


# Upper bounds of one micro-batch, so that a backlog drains in batches of bounded size and
# a lost executor costs one batch, not the backlog: message files per batch of a file
# topic, and offsets per batch of a Kafka topic (about 50 GB of 1 kB records).
MAX_FILES_PER_TRIGGER = "1000"
MAX_OFFSETS_PER_TRIGGER = "50000000"

# The file source skips files more than maxFileAge older than the newest it has seen, which
# would silently drop a message file copied in with its original time (exports may carry
# times from 1970). A century keeps every file; the price is that the source remembers
# every file it consumed, which suits file topics of up to millions of files.
MAX_FILE_AGE = "36500d"

# Producer settings of the collector: wait for all in-sync replicas, retry a failed send three times, gzip.
PRODUCER_SETTINGS = {"acks": "all", "retries": "3", "compression.type": "gzip"}


@dataclass(frozen=True)
class Topic:
    """A topic by name, backed by Kafka (``kafka`` options) or by the Parquet files in ``path``.

    ``path`` may be a pattern. A stream needs one to read a single exported file.
    """

    name: str
    path: str | None = None
    kafka: Mapping[str, str] = field(default_factory=dict)

    @property
    def is_kafka(self) -> bool:
        return bool(self.kafka)


def _kafka_options(topic: Topic) -> dict[str, str]:
    return {k if k.startswith("kafka.") else f"kafka.{k}": v for k, v in topic.kafka.items()}


def kafka_source_options(spark: SparkSession, topic: Topic, options: Mapping[str, str] | None = None) -> dict[str, str]:
    """Options of a Kafka stream over ``topic`` from its earliest offset, split over the cluster's cores."""
    opts = _kafka_options(topic) | {"subscribe": topic.name, "startingOffsets": "earliest"}
    opts["minPartitions"] = str(spark.sparkContext.defaultParallelism)
    opts["maxOffsetsPerTrigger"] = MAX_OFFSETS_PER_TRIGGER
    return opts | dict(options or {})


def kafka_sink_options(topic: Topic) -> dict[str, str]:
    """Options of a Kafka write to ``topic`` with the producer settings below."""
    return _kafka_options(topic) | {f"kafka.{k}": v for k, v in PRODUCER_SETTINGS.items()} | {"topic": topic.name}


def topic_stream_scan(
    spark: SparkSession, topic: Topic, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Read ``topic`` as a stream from its earliest position, with the message schema.

    ``options`` pass through to the source and override the micro-batch bounds above
    (``maxOffsetsPerTrigger`` for Kafka, ``maxFilesPerTrigger`` for files). A Kafka
    micro-batch would otherwise run one task per topic partition, which caps the parse
    at a handful of cores; ``minPartitions`` defaults to the cluster's parallelism so
    offset ranges are split across all of them, without a shuffle.
    """
    if topic.is_kafka:
        return spark.readStream.format("kafka").options(**kafka_source_options(spark, topic, options)).load()
    opts = {"maxFilesPerTrigger": MAX_FILES_PER_TRIGGER, "maxFileAge": MAX_FILE_AGE} | dict(options or {})
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    return reader.options(**opts).parquet(topic.path)


def topic_read(spark: SparkSession, topic: Topic) -> DataFrame:
    """Everything ``topic`` holds now, as a batch DataFrame."""
    if topic.is_kafka:
        return (
            spark.read.format("kafka")
            .options(**_kafka_options(topic))
            .option("subscribe", topic.name)
            .option("startingOffsets", "earliest")
            .option("endingOffsets", "latest")
            .load()
        )
    reader = spark.read.schema(MESSAGE_SCHEMA)
    return reader.parquet(topic.path)


def topic_publish(messages: DataFrame, topic: Topic) -> None:
    """Write one message per row of ``messages`` (columns ``key`` and ``value``) to ``topic``.

    On Kafka the sink sends asynchronously from every task with the producer settings
    above; delivery is at least once. On a file topic each write appends gzip-compressed
    Parquet files; the file commit makes a write visible as a whole or not at all. The
    writing task gives the partition and the offset is the write's start in milliseconds
    times 2^20 plus the row's place in its task, so positions grow with publishing order
    and later writes never reuse an earlier write's positions; the timestamp is the
    write time.
    """
    if topic.is_kafka:
        messages.select("key", "value").write.format("kafka").options(**kafka_sink_options(topic)).save()
        return
    (
        messages.select(
            F.col("key").cast("binary").alias("key"),
            F.col("value").cast("binary").alias("value"),
            F.lit(topic.name).alias("topic"),
            F.spark_partition_id().alias("partition"),
            (
                F.unix_millis(F.current_timestamp()) * F.lit(1 << 20)
                + (F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)))
            ).alias("offset"),
            F.current_timestamp().alias("timestamp"),
            F.lit(0).alias("timestampType"),
        )
        .write.mode("append")
        .option("compression", "gzip")
        .parquet(topic.path)
    )
