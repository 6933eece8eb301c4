"""The user ingest as a command that runs until it is stopped.

    spark-submit recordflow/live.py --brokers host:9092 --root hdfs:///warehouse/users

reads topic ``dev_api_data`` from Kafka and appends to the Delta table ``raw.dev_api_data``.
SIGTERM or Ctrl-C ends it. The checkpoint beside the table remembers what was read, so the
next start goes on there and every message lands once. ``--topic-path`` reads a folder of
message files in place of Kafka, and ``--format parquet`` needs no Delta connector.
"""

from __future__ import annotations

import argparse
import signal
import sys
from threading import Event

from pyspark.sql import SparkSession

from recordflow.sources.topics import Topic
from recordflow.streaming.ingest import USER_TOPIC, ingest_users
from recordflow.warehouse import Warehouse


def live_ingest(spark: SparkSession, topic: Topic, wh: Warehouse, stop: Event, fmt: str = "delta", every: str = "10 seconds") -> None:
    """Append the messages of ``topic`` to the raw user table ``every`` so often until ``stop`` is set.

    An ingest that fails raises its error, so that whoever runs the command can start it again.
    """
    query = ingest_users(spark, topic, wh, fmt=fmt, trigger={"processingTime": every})
    while not stop.is_set():
        if query.awaitTermination(1):
            return
    query.stop()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="recordflow.live", description="Ingest user messages until stopped.")
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--brokers", help="Kafka brokers, as host:port,...")
    source.add_argument("--topic-path", help="folder of message files in place of Kafka")
    parser.add_argument("--topic", default=USER_TOPIC)
    parser.add_argument("--root", required=True, help="shared folder for tables and checkpoints")
    parser.add_argument("--format", default="delta", help="table format (default delta)")
    parser.add_argument("--every", default="10 seconds", help="time between micro-batches")
    args = parser.parse_args(argv)

    stop = Event()
    for number in (signal.SIGTERM, signal.SIGINT):
        signal.signal(number, lambda *_: stop.set())
    kafka = {"bootstrap.servers": args.brokers} if args.brokers else None
    spark = SparkSession.builder.appName("recordflow-live").getOrCreate()
    live_ingest(spark, Topic(args.topic, path=args.topic_path, kafka=kafka), Warehouse(args.root), stop, args.format, args.every)
    return 0


if __name__ == "__main__":
    sys.exit(main())
