"""Reports: late messages, country spellings and the chart summary, against their SQL."""

from __future__ import annotations

import datetime
import json
import random

import duckdb
import pytest

from recordflow import jobs
from recordflow.operators.charts import ARTIST_CHART_SUMMARY_SQL, CHART_COUNTRY_REACH_SQL
from recordflow.operators.duplicates import duplicate_user_records
from recordflow.operators.quality import COUNTRY_VARIANTS_SQL, FIELD_NULL_COUNTS_SQL, LATE_MESSAGES_SQL, late_messages
from tests import model


def duck(folder, sql, table):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    con.sql(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return con.sql(sql).fetchall()


@pytest.mark.parametrize("block", [1 << 20, 7, 1])
def test_late_messages_any_block_size(spark, odd, block):
    got = late_messages(spark.read.parquet(f"{odd}/user_messages.parquet"), block=block).collect()
    want = duck(odd, LATE_MESSAGES_SQL, "user_messages")
    assert got and model.canon(got) == model.canon(want)


def test_late_messages_made_up(spark):
    def t(minute):
        return datetime.datetime(2026, 3, 1, 0, minute)

    # Made-up positions for the test: offset 2 trails offset 1, offset 4 is a copy of a late row.
    rows = [(0, 0, t(10)), (0, 1, t(20)), (0, 2, t(15)), (0, 3, t(30)), (0, 4, t(5)), (0, 4, t(5)), (1, 0, t(50)), (1, 1, t(1))]
    df = spark.createDataFrame(rows, "partition int, offset bigint, timestamp timestamp")
    got = sorted((r.partition, r.offset, r.seconds_late) for r in late_messages(df, block=2).collect())
    assert got == [(0, 2, 300.0), (0, 4, 1500.0), (1, 1, 2940.0)]


def test_country_variants(spark, sf001):
    got = jobs.run_country_variants(spark, sf001).collect()
    assert model.canon(got) == model.canon(duck(sf001, COUNTRY_VARIANTS_SQL, "landed_users"))
    assert all(r.spellings > 1 for r in got)


def test_artist_summary(spark, odd):
    got = jobs.run_artist_chart_summary(spark, odd).collect()
    assert model.canon(got) == model.canon(duck(odd, ARTIST_CHART_SUMMARY_SQL, "chart_messages"))
    assert sum(r.entries for r in got) == duck(odd, 'SELECT count(DISTINCT ("partition", "offset")) FROM chart_messages', "chart_messages")[0][0]


def test_chart_country_reach(spark, odd):
    got = jobs.run_chart_country_reach(spark, odd).collect()
    want = duck(odd, CHART_COUNTRY_REACH_SQL, "chart_messages")
    assert len(got) == 23
    assert model.canon(got) == model.canon(want)


def _random_topic(seed, n=400):
    rng = random.Random(seed)
    base = datetime.datetime(2026, 3, 1)
    rows, uids = [], [f"u{i}" for i in range(40)]
    for part in range(3):
        clock = 0
        for offset in range(n // 3):
            clock += rng.randint(1, 60)
            ts = base + datetime.timedelta(seconds=clock - (rng.randint(60, 3600) if rng.random() < 0.08 else 0))
            # Made-up user record for the test; a few share a uid, some are cut off.
            value = json.dumps({"uid": rng.choice(uids), "n": rng.randint(0, 2)})
            if rng.random() < 0.05:
                value = value[:7]
            row = (part, offset, ts, value.encode())
            rows.append(row)
            if rng.random() < 0.1:
                rows.append(row)
    return rows


@pytest.mark.parametrize("block", [1 << 20, 5])
def test_late_messages_brute_force(spark, block):
    rows = _random_topic(3)
    df = spark.createDataFrame(rows, "partition int, offset bigint, timestamp timestamp, value binary")
    got = sorted((r.partition, r.offset, r.seconds_late) for r in late_messages(df, block=block).collect())
    want = []
    for part in {r[0] for r in rows}:
        positions = sorted({(r[1], r[2]) for r in rows if r[0] == part})
        latest = None
        for offset, ts in positions:
            if latest is not None and ts < latest:
                want.append((part, offset, (latest - ts).total_seconds()))
            latest = ts if latest is None else max(latest, ts)
    assert got == sorted(want)


def test_duplicates_brute_force(spark):
    rows = _random_topic(4)
    df = spark.createDataFrame(rows, "partition int, offset bigint, timestamp timestamp, value binary")
    got = {r.uid: (r.message_count, r.distinct_values, r.first_offset, r.last_offset) for r in duplicate_user_records(df).collect()}
    by_uid = {}
    for part, offset, _, value in {(r[0], r[1], r[2], r[3]) for r in rows}:
        obj = model.load_object(value.decode())
        if obj is None or not isinstance(obj.get("uid"), str):
            continue
        by_uid.setdefault(obj["uid"], []).append((offset, value))
    want = {
        uid: (len(msgs), len({v for _, v in msgs}), min(o for o, _ in msgs), max(o for o, _ in msgs))
        for uid, msgs in by_uid.items()
        if len(msgs) > 1
    }
    assert got == want


def test_field_null_counts(spark, odd):
    got = jobs.run_field_null_counts(spark, odd).collect()
    assert len(got) == 22 and all(0 <= r.nulls <= r.rows for r in got)
    assert model.canon(got) == model.canon(duck(odd, FIELD_NULL_COUNTS_SQL, "landed_users"))
    coordinate = {r.field: r.null_share for r in got}["address.coordinate.lat"]
    assert coordinate > 0.5
