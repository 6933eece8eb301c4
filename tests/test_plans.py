"""Physical plans: pruned scans, no needless shuffles, one parse per message, no Python in the hot path."""

from __future__ import annotations

import re

import pytest

from recordflow import jobs
from recordflow.operators.duplicates import duplicate_user_records
from recordflow.operators.records import users_from_messages
from recordflow.operators.validation import classify_messages
from recordflow.schemas import USER_SCHEMA
from recordflow.sources.topics import Topic, kafka_sink_options, kafka_source_options
from recordflow.streaming.ingest import chart_rows


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def first_reads(df) -> int:
    """JSON parses of texts as they came; texts in doubt are rewritten first, and read again in a branch of their own."""
    return len(re.findall(r'concat\(\{"only":\[, (?!regexp_replace)', optimized(df)))


@pytest.mark.parametrize(
    "build",
    [
        lambda s, d: users_from_messages(s.read.parquet(f"{d}/user_messages.parquet")),
        lambda s, d: chart_rows(s.read.parquet(f"{d}/chart_messages.parquet")),
    ],
)
def test_ingest_plans_parse_once_without_shuffle(spark, odd, build):
    df = build(spark, odd)
    assert first_reads(df) == 1
    assert "Exchange" not in physical(df)


def test_filters_after_parse_do_not_repeat_it(spark, odd):
    msgs = spark.read.parquet(f"{odd}/user_messages.parquet")
    decoded = msgs.selectExpr("CAST(value AS STRING) AS json_value")
    good = classify_messages(decoded, USER_SCHEMA).filter("reason IS NULL").select("data")
    assert first_reads(good) == 1
    # Second reads sit only in the branches for doubtful texts, never in the row's parse.
    generate = [line for line in optimized(good).splitlines() if "Generate" in line][0]
    assert "regexp_replace" not in generate
    assert first_reads(duplicate_user_records(msgs)) == 1


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonUDF", "FlatMapGroupsInPandas")


@pytest.mark.parametrize(
    "job",
    [
        jobs.run_parse_user_json, jobs.run_parse_chart_json, jobs.run_title_case, jobs.run_encode_json,
        jobs.run_explode_records, jobs.run_duplicate_user_records, jobs.run_users_per_country,
        jobs.run_approx_users_per_country, jobs.run_extract_leading_digits, jobs.run_derive_identity,
    ],
)
def test_no_python_in_plans(spark, odd, job):
    plan = physical(job(spark, odd))
    assert not any(node in plan for node in PYTHON_NODES)


def test_kafka_options():
    topic = Topic("dev_api_data", kafka={"bootstrap.servers": "broker:9092"})
    sink = kafka_sink_options(topic)
    assert sink == {
        "kafka.bootstrap.servers": "broker:9092", "kafka.acks": "all", "kafka.retries": "3",
        "kafka.compression.type": "gzip", "topic": "dev_api_data",
    }


def test_kafka_source_options(spark):
    topic = Topic("dev_api_data", kafka={"kafka.bootstrap.servers": "b:9092"})
    opts = kafka_source_options(spark, topic, {"maxOffsetsPerTrigger": "100000"})
    assert opts["subscribe"] == "dev_api_data" and opts["startingOffsets"] == "earliest"
    assert int(opts["minPartitions"]) == spark.sparkContext.defaultParallelism
    assert opts["maxOffsetsPerTrigger"] == "100000" and opts["kafka.bootstrap.servers"] == "b:9092"
