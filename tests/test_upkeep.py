"""Upkeep of the topic and the raw table: lost records, erased users, and fields nobody expected."""

from __future__ import annotations

import datetime
import json

from recordflow import jobs
from recordflow.operators.fields import topic_fields
from recordflow.plans.republish import lost_records, republish_lost
from recordflow.schemas import MESSAGE_SCHEMA
from recordflow.sources.topics import Topic, topic_read

DAY = datetime.datetime(2026, 3, 1, tzinfo=datetime.timezone.utc)
RESPONSE = "response_id long, request_url string, requested_count int, fetched_at timestamp, status int, content_type string, body string, error string"


def messages(spark, values, topic="dev_api_data"):
    """Made-up messages from (key, value) texts."""
    as_bytes = lambda x: None if x is None else x.encode()
    rows = [(as_bytes(k), as_bytes(v), topic, 0, i, DAY + datetime.timedelta(hours=i), 0) for i, (k, v) in enumerate(values)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_lost_records_are_published_once(spark, scratch):
    bodies = ['[{"uid":"a","x":null},{"uid":"b"},{"id":1},{"uid":"b","id":2}]', '{"uid":"A"}', "[]"]
    responses = spark.createDataFrame([(i, "u", 1, DAY, 200, "application/json", b, None) for i, b in enumerate(bodies)], RESPONSE)
    sent = messages(spark, [(None, '{"uid":"a"}'), (None, '{"uid":"a"}'), ("b", None), (None, '{"uid":"b"')])
    topic = Topic("dev_api_data", path=f"{scratch}/topic")
    lost = republish_lost(responses, sent, topic, f"{scratch}/lost")
    assert sorted((r.response_id, r.record_index, r.uid, json.dumps(json.loads(r.value))) for r in lost.collect()) == [
        (0, 1, "b", '{"uid": "b"}'),
        (0, 3, "b", '{"uid": "b", "id": 2}'),
        (1, 0, "A", '{"uid": "A"}'),
    ]
    published = topic_read(spark, topic).select(*sent.columns)
    assert published.filter("key IS NULL").count() == 3
    assert lost_records(responses, sent.union(published)).count() == 0


def test_fields_of_topics(spark):
    values = ['{"id":1,"address":{"city":"x","coordinates":{"lat":1.5}},"tags":[1,"a",[true],{"k":null},2]}', '{"id":"7","id":8}', "[1]", '{"a":NaN}', None]
    sent = messages(spark, [(None, v) for v in values])
    found = {(r.path, r.json_type): (r.messages, r.kept) for r in topic_fields(sent.union(sent)).collect()}
    assert found == {
        ("id", "number"): (2, True),
        ("address", "object"): (1, True),
        ("address.city", "string"): (1, True),
        ("address.coordinates", "object"): (1, False),
        ("address.coordinates.lat", "number"): (1, False),
        ("tags", "array"): (1, False),
        ("tags[]", "number"): (1, False),
        ("tags[]", "string"): (1, False),
        ("tags[]", "array"): (1, False),
        ("tags[]", "object"): (1, False),
        ("tags[][]", "boolean"): (1, False),
        ("tags[].k", "null"): (1, False),
    }
    charts = topic_fields(messages(spark, [(None, '{"Pos+":"=","uid":1}')], "daily")).collect()
    assert {r.path: r.kept for r in charts} == {"Pos+": True, "uid": False}


def test_fields_of_all_topics(spark, sf001):
    found = {(r.topic, r.path, r.json_type): r for r in jobs.run_topic_fields(spark, sf001).collect()}
    assert found["dev_api_data", "address.coordinates", "object"].kept is False
    assert found["user_profiles", "subscription.plan", "string"].messages > found["user_profiles", "uid", "string"].messages / 2
    assert found["daily", "Pos", "number"].kept and all(r.first_seen <= r.last_seen for r in found.values())


def test_lost_records_of_the_tables(spark, sf001):
    lost = jobs.run_republish_lost(spark, sf001)
    assert lost.columns == ["response_id", "record_index", "uid", "value"]
    assert lost.select("response_id", "record_index").distinct().count() == lost.count()
