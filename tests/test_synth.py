"""Generator properties: domains hold, and a seed gives the same rows under any partitioning."""

from __future__ import annotations

import datetime
import re

from pyspark.sql import functions as F

from recordflow.functions.text import title_case
from recordflow.schemas import USER_SCHEMA_FULL
from recordflow import jobs
from recordflow.operators.masking import masked_users
from recordflow.sources.synth import answer_requests, random_columns, synth_users
from tests import model

UUID4 = re.compile(r"[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}")


def test_synth_users_laws(spark):
    df = synth_users(spark, n=2000, seed=7)
    assert df.schema.simpleString() == USER_SCHEMA_FULL.simpleString()
    rows = df.withColumn("recased", title_case("employment.title")).collect()
    assert len(rows) == 2000
    assert len({r.uid for r in rows}) == 2000
    today = datetime.date.today()
    for r in rows:
        assert UUID4.fullmatch(r.uid)
        assert 1000 <= r.id <= 9999
        assert r.username == f"{r.first_name}.{r.last_name.lower()}" and r.email == r.username + "@email.com"
        assert r.gender in ("Male", "Female", "Non-binary")
        assert re.fullmatch(r"[0-9]{9}", r.social_insurance_number)
        assert today - datetime.timedelta(days=366 * 115) <= r.date_of_birth < today
        assert r.employment.title == r.recased
        assert all(getattr(r.address, f) for f in ("city", "street_name", "street_address", "zip_code", "state", "country"))
        assert 20 <= r.address.coordinates.lat <= 50 and -130 <= r.address.coordinates.lng <= -70
        assert r.credit_card.cc_number.isdigit()
        assert r.subscription.plan in ("Bronze", "Silver", "Gold")
        assert r.subscription.status in ("Active", "Inactive")
        assert r.subscription.payment_method in ("Paypal", "Credit Card", "Direct Debit")
        assert r.subscription.term in ("Monthly", "Annual")
        assert None not in model.to_plain(r)


def test_same_seed_any_partitioning(spark):
    a = synth_users(spark, n=500, seed=3, partitions=1).collect()
    b = synth_users(spark, n=500, seed=3, partitions=7).collect()
    assert model.canon(a) == model.canon(b)
    c = synth_users(spark, n=500, seed=4).collect()
    assert model.canon(a) != model.canon(c)


def test_random_columns_shares(spark):
    users = spark.range(2000).select(F.concat(F.lit("u"), "id").alias("uid"))
    n = 200_000
    df = random_columns(users.union(users).union(users.select(F.lit(None).cast("string"))), seed=11)
    error = 3 / n**0.5
    stats = df.agg(
        F.avg("int_value").alias("mi"), F.avg("real_value").alias("mr"),
        F.min("int_value").alias("lo"), F.max("int_value").alias("hi"),
        F.countDistinct("uuid_value").alias("uuids"), F.count("*").alias("n"), F.countDistinct("uid", "draw").alias("keys"),
        F.min("birth_date").alias("born"), F.max("birth_date").alias("youngest"),
    ).first()
    assert (stats.n, stats.keys, stats.uuids) == (n, n, n)
    assert abs(stats.mi - 5499.5) / 5499.5 < error and abs(stats.mr - 35) / 35 < error
    assert stats.lo >= 1000 and stats.hi <= 9999
    today = datetime.date.today()
    assert today - datetime.timedelta(days=366 * 115) <= stats.born and stats.youngest <= today
    shares = {r.choice_value: r["count"] / n for r in df.groupBy("choice_value").count().collect()}
    assert set(shares) == {"Male", "Female", "Non-binary"} and all(abs(s - 1 / 3) < error for s in shares.values())
    lead = {r.d: r["count"] / n for r in df.groupBy(F.substring("digits", 1, 1).alias("d")).count().collect()}
    assert len(lead) == 10 and all(abs(s - 0.1) < error for s in lead.values())


def test_draws_depend_on_the_user_alone(spark):
    users = spark.createDataFrame([("a",), ("b",), ("c",)], "uid string")
    alone = random_columns(users.filter("uid = 'b'"), seed=1).collect()
    among = random_columns(users.repartition(3), seed=1).filter("uid = 'b'").collect()
    assert model.canon(alone) == model.canon(among) and len(alone) == 100


def test_every_request_is_answered(spark):
    # Made-up requests for the test: one of many blocks, and counts that ask for one record or for none.
    df = spark.createDataFrame([(1, 25_000), (2, None), (3, 0), (4, -5), (5, 3)], "response_id long, requested_count int")
    users = answer_requests(df, seed=3, block=1000)
    got = {r.response_id: r for r in users.groupBy("response_id").agg(
        F.count("*").alias("n"), F.min("record_index").alias("low"), F.max("record_index").alias("high"), F.countDistinct("uid").alias("uids")).collect()}
    assert {k: (r.n, r.low, r.high, r.uids) for k, r in got.items()} == {1: (25_000, 0, 24_999, 25_000), 2: (1, 0, 0, 1), 5: (3, 0, 2, 3)}
    # A request of many blocks is no single task's work.
    assert users.select(F.spark_partition_id().alias("p")).distinct().count() > 4
    other = answer_requests(df.repartition(3), seed=3, block=77)
    assert model.canon(users.filter("record_index < 50").collect()) == model.canon(other.filter("record_index < 50").collect())


def test_masked_users(spark, odd):
    users = spark.read.parquet(f"{odd}/landed_users.parquet")
    before = users.withColumn("row", F.monotonically_increasing_id())
    pairs = before.join(masked_users(before, 5).select("row", F.struct("*").alias("m")), "row").collect()
    assert len(pairs) == users.count() and masked_users(users, 5).schema.simpleString() == users.schema.simpleString()
    texts = ("password", "first_name", "last_name", "username", "email", "phone_number", "social_insurance_number")
    by_user, passwords, same = {}, {}, 0
    for r in pairs:
        m = r.m
        for c in users.columns:
            if c not in (*texts, "credit_card"):
                assert r[c] == m[c]
        for c in texts:
            assert (r[c] is None) == (m[c] is None)
            if m[c] is not None:
                assert by_user.setdefault((r.uid, c), m[c]) == m[c] != ""
        card, number = r.credit_card and r.credit_card.cc_number, m.credit_card and m.credit_card.cc_number
        assert (r.credit_card is None, card is None) == (m.credit_card is None, number is None)
        assert number is None or (number.isdigit() and number != card)
        assert all(m[c] is None or m[c] != r[c] for c in ("password", "phone_number", "social_insurance_number"))
        assert m.social_insurance_number is None or re.fullmatch("[0-9]{9}", m.social_insurance_number)
        assert m.email is None or m.username is None or m.email == m.username + "@email.com"
        if None not in (m.username, m.first_name, m.last_name):
            assert m.username == f"{m.first_name}.{m.last_name.lower()}"
        if m.password is not None:
            assert passwords.setdefault(m.password, r.uid) == r.uid
        same += (m.first_name is not None and m.first_name == r.first_name) + (m.last_name is not None and m.last_name == r.last_name)
    assert same <= 0.05 * len(pairs)
    again = masked_users(users.repartition(5), 5).collect()
    assert model.canon(again) == model.canon(masked_users(users, 5).collect()) != model.canon(masked_users(users, 6).collect())


def test_generator_jobs(spark, sf001):
    requests = spark.read.parquet(f"{sf001}/api_responses.parquet").collect()
    assert jobs.run_synth_users(spark, sf001).count() == sum(1 if r.requested_count is None else max(r.requested_count, 0) for r in requests)
    uids = {r.uid for r in spark.read.parquet(f"{sf001}/landed_users.parquet").select("uid").collect()} - {None}
    assert jobs.run_random_columns(spark, sf001).count() == 100 * len(uids)
