"""Validating ingests: bad messages with their reasons, good ones landed, compared with the model."""

from __future__ import annotations

from pyspark.sql import functions as F

from recordflow import jobs
from recordflow.operators.records import chart_schema
from recordflow.operators.validation import classify_messages
from recordflow.schemas import USER_SCHEMA
from recordflow.streaming.ingest import ingest_users_validated
from recordflow.sources.tables import source_table_scan
from recordflow.sources.topics import Topic
from recordflow.streaming.sinks import run_to_end
from recordflow.warehouse import Warehouse
from tests import model


def _bad_positions(spark, folder, table, fields, skip=()):
    rows = spark.read.parquet(f"{folder}/{table}.parquet").select("partition", "offset", "key", "value").collect()
    want = {}
    for r in rows:
        text = None if r.value is None else bytes(r.value).decode("utf-8")
        reason = model.quarantine_reason(text, fields, skip)
        if reason:
            key = None if r.key is None else bytes(r.key).decode("utf-8")
            want[(r.partition, r.offset)] = (reason, text, key)
    return want, rows


def test_user_quarantine_matches_model(spark, odd):
    want, rows = _bad_positions(spark, odd, "user_messages", model.USER_FIELDS)
    got = jobs.run_quarantine_user_messages(spark, odd).collect()
    assert {(r.partition, r.offset): (r.reason, r.json_value) for r in got} == {k: v[:2] for k, v in want.items()}
    assert len(got) == len({(r.partition, r.offset) for r in got})
    assert {r.reason for r in got} <= {"empty", "not_object", "bad_field"}


def test_user_quarantine_lands_the_good_rest(spark, odd):
    wh = Warehouse.fresh(spark, "test-quarantine")
    run_to_end(*ingest_users_validated(spark, jobs.user_topic(odd), wh))
    landed = spark.table(wh.raw_users).count()
    bad_rows = spark.table(wh.table("raw", "dev_api_data_quarantine")).count()
    assert landed + bad_rows == spark.read.parquet(f"{odd}/user_messages.parquet").count()


def test_chart_quarantine_matches_model(spark, odd):
    want, _ = _bad_positions(spark, odd, "chart_messages", model.CHART_FIELDS, skip=("Peak",))
    got = jobs.run_quarantine_chart_messages(spark, odd).collect()
    assert {(r.partition, r.offset): (r.reason, r.json_value, r.key) for r in got} == want


def test_reasons_on_made_up_messages(spark):
    # Made-up message texts for the test, one per reason and rule.
    cases = {
        None: "empty",
        "": "empty",
        '{"id": 1': "not_object",
        "null": "not_object",
        "[{}]": "not_object",
        "7": "not_object",
        '{"id": "7"}': "bad_field",
        '{"id": 3000000000}': "bad_field",
        '{"date_of_birth": "31/12/1985"}': "bad_field",
        '{"address": "x"}': "bad_field",
        '{"address": {"coordinate": [1, 2]}}': "bad_field",
        '{"address": {"coordinate": {"lat": "north"}}}': "bad_field",
        '{"uid": {"a": 1}}': "bad_field",
        '{"email": ["a"]}': "bad_field",
        '{"address": {"zip_code": {"z": 1}}}': "bad_field",
        '{"uid": true}': None,
        '{"id": 5} {"id": 6}': "not_object",
        '{"id": 5}}': "not_object",
        "{'id': 5}": "not_object",
        '{"id": 5, "id": "x"}': "bad_field",
        "{}": None,
        '  \n{"id": 5}': None,
        '\t[{"id": 5}]': "not_object",
        '{"id": 5, "id": 6}': None,
        '{"id": 5} trailing': "not_object",
        '{"id": 5}  \n': None,
        '{"ID": "x", "unknown": {"deep": 1}}': None,
        '{"id": null, "address": null, "date_of_birth": null}': None,
        '{"address": {"zip_code": 1234, "coordinates": "x"}}': None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "json_value string")
    got = {r.json_value: r.reason for r in classify_messages(df, USER_SCHEMA).collect()}
    assert got == cases


def test_chart_peak_never_bad(spark):
    # Made-up chart entries for the test.
    cases = {'{"Peak": "3(x4)"}': None, '{"Peak": {"x": 1}}': None, '{"Pos": "7"}': "bad_field",
             '{"TPts": 6000000000}': None, '{"US": "12"}': "bad_field", '{"Pts+": 1.5}': "bad_field"}
    df = spark.createDataFrame([(k,) for k in cases], "json_value string")
    out = classify_messages(df, chart_schema(False), skip=("Peak",)).select("json_value", "reason").collect()
    assert {r.json_value: r.reason for r in out} == cases


def test_good_data_is_parsed_like_the_ingest(spark, odd):
    decoded = spark.read.parquet(f"{odd}/user_messages.parquet").select(F.col("value").cast("string").alias("json_value"))
    data = classify_messages(decoded, USER_SCHEMA).select("data.*").collect()
    texts = [r.json_value for r in decoded.collect()]
    assert model.canon(data) == model.canon(model.parse_user(t) for t in texts)


def test_validated_ingest_survives_restarts(spark, odd):
    msgs = spark.read.parquet(f"{odd}/user_messages.parquet")
    wh = Warehouse.fresh(spark, "test-quarantine-restart")
    topic = Topic("dev_api_data", path=wh.topic_path("dev_api_data"))
    low = F.col("partition") < 3
    for part in (msgs.filter(low), msgs.filter(~low)):
        part.write.mode("append").parquet(topic.path)
        run_to_end(*ingest_users_validated(spark, topic, wh))
        run_to_end(*ingest_users_validated(spark, topic, wh))
    good = source_table_scan(spark, wh.raw_users).count()
    bad = source_table_scan(spark, wh.table("raw", "dev_api_data_quarantine")).count()
    assert good + bad == msgs.count()
    once = jobs.run_quarantine_user_messages(spark, odd).count()
    assert bad >= once > 0
