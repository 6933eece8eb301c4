"""Streaming ingests: stream equals batch, restarts neither lose nor repeat, guards hold."""

from __future__ import annotations

import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

from recordflow import jobs
from recordflow.operators.records import users_from_messages
from recordflow.sources.tables import create_namespace, source_table_scan
from recordflow.sources.topics import Topic, topic_publish, topic_read
from recordflow.streaming.ingest import chart_rows, ingest_users
from recordflow.streaming.progress import ingest_progress, read_progress
from recordflow.streaming.sinks import CheckpointMismatch, run_to_end, stream_append_table
from recordflow.warehouse import Warehouse
from tests import model


def test_ingest_equals_batch_parse(spark, odd):
    msgs = spark.read.parquet(f"{odd}/user_messages.parquet")
    landed = jobs.run_ingest_users(spark, odd)
    assert landed.count() == msgs.count()
    assert model.canon(landed.collect()) == model.canon(users_from_messages(msgs).collect())


def test_full_schema_ingest(spark, odd):
    landed = jobs.run_ingest_users_full_schema(spark, odd)
    assert landed.columns[-2:] == ["address", "subscription"]
    assert landed.filter(F.col("address.coordinates").isNotNull()).count() > 0


def test_chart_ingest_equals_batch(spark, odd):
    msgs = spark.read.parquet(f"{odd}/chart_messages.parquet")
    for peak_as_text, job in ((False, jobs.run_ingest_chart), (True, jobs.run_ingest_chart_peak_text)):
        landed = job(spark, odd)
        assert landed.columns[3] == "artist_and_title" and dict(landed.dtypes)["Peak"] == "string"
        assert model.canon(landed.collect()) == model.canon(chart_rows(msgs, peak_as_text).collect())


def _slices(spark, folder, topic_dir, parts=3):
    msgs = spark.read.parquet(f"{folder}/user_messages.parquet")
    cuts = msgs.select(F.unix_micros("timestamp").alias("t")).approxQuantile("t", [i / parts for i in range(1, parts)], 0.0)
    bounds = [None] + cuts + [None]
    for lo, hi in zip(bounds, bounds[1:]):
        t = F.unix_micros("timestamp")
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (t >= F.lit(int(lo)))
        if hi is not None:
            cond = cond & (t < F.lit(int(hi)))
        yield msgs.filter(cond)


def test_restarts_land_each_message_once(spark, odd):
    wh = Warehouse.fresh(spark, "test-restart")
    topic = Topic("dev_api_data", path=wh.topic_path("dev_api_data"))
    for part in _slices(spark, odd, topic.path):
        part.write.mode("append").parquet(topic.path)
        run_to_end(ingest_users(spark, topic, wh))
        n = spark.table(wh.raw_users).count()
        run_to_end(ingest_users(spark, topic, wh))
        spark.catalog.refreshTable(wh.raw_users)
        assert spark.table(wh.raw_users).count() == n
    msgs = spark.read.parquet(f"{odd}/user_messages.parquet")
    assert model.canon(spark.table(wh.raw_users).collect()) == model.canon(users_from_messages(msgs).collect())


def test_new_checkpoint_on_populated_table_is_refused(spark, odd):
    wh = Warehouse.fresh(spark, "test-guard")
    run_to_end(ingest_users(spark, jobs.user_topic(odd), wh))
    rows = spark.read.parquet(f"{odd}/landed_users.parquet")
    stream = spark.readStream.schema(rows.schema).option("pathGlobFilter", "landed_users.parquet").parquet(odd)
    with pytest.raises(CheckpointMismatch):
        stream_append_table(stream, wh.raw_users, wh.checkpoint("raw", "another"))


def test_stream_append_table_restart(spark, odd):
    first = jobs.run_stream_append_table(spark, odd)
    assert model.canon(first.collect()) == model.canon(spark.read.parquet(f"{odd}/landed_users.parquet").collect())


def test_flow_country_counts_sum_to_messages(spark, odd):
    counts = jobs.run_messages_to_country_counts(spark, odd).collect()
    assert sum(r.count_by_country for r in counts) == spark.read.parquet(f"{odd}/user_messages.parquet").count()
    assert len({r.country for r in counts}) == len(counts)


def test_topic_scan_and_publish_keep_bytes(spark, odd):
    msgs = spark.read.parquet(f"{odd}/user_messages.parquet")
    scanned = jobs.run_topic_stream_scan(spark, odd)
    assert model.canon(scanned.collect()) == model.canon(msgs.collect())
    published = jobs.run_topic_publish(spark, odd)
    assert model.canon(published.collect()) == model.canon(msgs.select("key", "value", F.lit("dev_api_data_copy")).collect())


def test_file_topic_is_gzip_parquet(spark, scratch):
    topic = Topic("t", path=f"{scratch}/t")
    # One made-up message for the test.
    topic_publish(spark.createDataFrame([(None, b"{}")], "key binary, value binary"), topic)
    files = glob.glob(f"{scratch}/t/*.parquet")
    assert files and all(".gz." in f for f in files)
    assert topic_read(spark, topic).first().topic == "t"


def test_create_namespace_is_repeatable(spark):
    wh = Warehouse.fresh(spark, "test-ns")
    create_namespace(spark, wh.database("raw"), wh.database_location("raw"))
    create_namespace(spark, wh.database("raw"), wh.database_location("raw"))
    assert spark.catalog.databaseExists(wh.database("raw"))


def test_bounded_batches_land_the_same_rows(spark, odd):
    wh = Warehouse.fresh(spark, "test-bounded")
    topic = Topic("dev_api_data", path=wh.topic_path("dev_api_data"))
    for part in _slices(spark, odd, topic.path):
        part.write.mode("append").parquet(topic.path)
    query = ingest_users(spark, topic, wh, source_options={"maxFilesPerTrigger": "1"})
    run_to_end(query)
    assert len([p for p in query.recentProgress if p["numInputRows"] > 0]) >= 3
    msgs = spark.read.parquet(f"{odd}/user_messages.parquet")
    assert model.canon(spark.table(wh.raw_users).collect()) == model.canon(users_from_messages(msgs).collect())


def test_old_message_files_are_not_skipped(spark, odd, scratch):
    wh = Warehouse.fresh(spark, "test-old-files")
    topic = Topic("dev_api_data", path=wh.topic_path("dev_api_data"))
    parts = list(_slices(spark, odd, topic.path, parts=2))
    parts[0].write.mode("append").parquet(topic.path)
    run_to_end(ingest_users(spark, topic, wh))
    staged = f"{scratch}/late-file"
    parts[1].coalesce(1).write.parquet(staged)
    src = glob.glob(f"{staged}/*.parquet")[0]
    dst = os.path.join(topic.path.replace("file:", ""), "copied-in.parquet")
    shutil.copy(src, dst)
    os.utime(dst, (86400 * 365, 86400 * 365))
    run_to_end(ingest_users(spark, topic, wh))
    spark.catalog.refreshTable(wh.raw_users)
    assert spark.table(wh.raw_users).count() == spark.read.parquet(f"{odd}/user_messages.parquet").count()


def test_scan_sees_committed_batches_only(spark, odd, scratch):
    wh = Warehouse.fresh(spark, "test-snapshot")
    run_to_end(ingest_users(spark, jobs.user_topic(odd), wh))
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {wh.raw_users}").filter("col_name = 'Location'").first().data_type
    # A file no committed micro-batch wrote, as a task of a failed batch would leave it.
    spark.read.parquet(f"{odd}/landed_users.parquet").coalesce(1).write.parquet(f"{scratch}/stray")
    stray = glob.glob(f"{scratch}/stray/*.parquet")[0]
    shutil.copy(stray, os.path.join(location.replace("file:", ""), "part-99999-uncommitted.snappy.parquet"))
    assert source_table_scan(spark, wh.raw_users).count() == spark.read.parquet(f"{odd}/user_messages.parquet").count()


def test_continuous_ingest_picks_up_new_files(spark, odd):
    wh = Warehouse.fresh(spark, "test-continuous")
    topic = Topic("dev_api_data", path=wh.topic_path("dev_api_data"))
    parts = list(_slices(spark, odd, topic.path, parts=2))
    parts[0].write.mode("append").parquet(topic.path)
    query = ingest_users(spark, topic, wh, trigger={"processingTime": "1 second"})
    try:
        query.processAllAvailable()
        parts[1].write.mode("append").parquet(topic.path)
        query.processAllAvailable()
    finally:
        query.stop()
    msgs = spark.read.parquet(f"{odd}/user_messages.parquet")
    landed = source_table_scan(spark, wh.raw_users)
    assert model.canon(landed.collect()) == model.canon(users_from_messages(msgs).collect())


def test_file_topic_positions_stay_unique_across_writes(spark, scratch):
    topic = Topic("t", path=f"{scratch}/positions")
    # Made-up messages for the test, published in three writes.
    for i in range(3):
        topic_publish(spark.createDataFrame([(None, f"m{i}-{j}".encode()) for j in range(50)], "key binary, value binary").repartition(4), topic)
    rows = topic_read(spark, topic).collect()
    assert len(rows) == 150 and len({(r.partition, r.offset) for r in rows}) == 150
    first = {r.value for r in rows if bytes(r.value).startswith(b"m0-")}
    last_offsets = [r.offset for r in rows if bytes(r.value).startswith(b"m2-")]
    assert min(last_offsets) > max(r.offset for r in rows if r.value in first)


def test_streams_read_tables_of_several_files(spark, odd, scratch):
    for name in ("user_messages", "chart_messages", "landed_users"):
        spark.read.parquet(f"{odd}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    for job in (jobs.run_ingest_users, jobs.run_ingest_chart, jobs.run_stream_append_table, jobs.run_topic_stream_scan, jobs.run_stream_dim_users):
        assert job(spark, scratch).count() == job(spark, odd).count() > 0


def test_progress_covers_every_message(spark, odd, scratch):
    messages = spark.read.parquet(f"{odd}/user_messages.parquet")
    messages.repartition(12).write.parquet(f"{scratch}/topic")
    wh = Warehouse.fresh(spark, "progress-test")
    topic = Topic("dev_api_data", path=f"{scratch}/topic")
    for _ in range(2):  # the second run finds nothing new
        run_to_end(ingest_progress(spark, topic, wh, source_options={"maxFilesPerTrigger": "1"}))
    rows = read_progress(spark, wh).collect()
    assert len({r.batch_id for r in rows}) == 12 and sum(r.messages for r in rows) == messages.count()
