"""The command-line runner."""

from __future__ import annotations

import os
import time
from concurrent.futures import ThreadPoolExecutor
from threading import Event

from pyspark.sql import functions as F

from recordflow import jobs
from recordflow.__main__ import available, main
from recordflow.live import live_ingest
from recordflow.sources.tables import source_table_scan, table_exists
from recordflow.sources.topics import Topic
from recordflow.warehouse import Warehouse
from tests import model


def test_every_job_is_available():
    names = available()
    assert {"ingest_users", "refresh_marts", "late_messages", "messages_to_country_counts"} <= set(names)
    assert "to_end" not in names


def test_runs_a_job_to_parquet(spark, odd, scratch):
    out = os.path.join(scratch, "counts")
    assert main(["fct_country_count", odd, "--output", out]) == 0
    assert spark.read.parquet(out).columns == ["country", "count_by_country"]


def test_runs_a_job_to_the_console(spark, odd, capsys):
    assert main(["users_per_country", odd, "--show", "3"]) == 0
    assert "users" in capsys.readouterr().out


def test_live_ingest_stops_and_goes_on(spark, odd, scratch):
    """Messages that arrive while it runs, while it is stopped and after its restart land once each."""
    msgs = spark.read.parquet(f"{odd}/user_messages.parquet")
    topic, wh = Topic("dev_api_data", path=os.path.join(scratch, "topic")), Warehouse.fresh(spark, "test-live")

    def publish(n):
        msgs.filter(F.col("partition") % 3 == n).write.mode("append").parquet(topic.path)

    def landed():
        return source_table_scan(spark, wh.raw_users).count() if table_exists(spark, wh.raw_users) else 0

    publish(0)
    for n in (1, 2):
        stop = Event()
        with ThreadPoolExecutor(1) as pool:
            run = pool.submit(live_ingest, spark, topic, wh, stop, "parquet", "0 seconds")
            publish(n)
            for _ in range(120):
                if run.done() or landed() == spark.read.parquet(topic.path).count():
                    break
                time.sleep(0.5)
            stop.set()
            run.result()
    assert landed() == msgs.count()
    want = jobs.run_ingest_users(spark, odd)
    assert model.canon(source_table_scan(spark, wh.raw_users).collect()) == model.canon(want.collect())
