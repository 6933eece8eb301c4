"""Randomly built messages: the parse and the validation agree with the plain-Python model."""

from __future__ import annotations

import json
import random

from pyspark.sql import functions as F

from recordflow.operators.messages import encode_json
from recordflow.operators.records import chart_schema, parse_chart_json, parse_user_json
from recordflow.operators.responses import drop_empty_responses, explode_records
from recordflow.operators.validation import classify_messages
from recordflow.schemas import USER_SCHEMA
from tests import model

# Made-up field values for the test, of every JSON kind the parser may meet.
SCALARS = [
    None, 0, 7, -12, 2**31 - 1, 2**31, -(2**31) - 1, 3000000000, 7.0, 1.5, -0.25, 1e20, True, False,
    "", "x", "7", "São Paulo", "O'Neill", 'q"uote', "back\\slash", "1990-02-30", "1988-07-14", "31/12/1985",
    "2000-02-29", "1990-2-3", "{not json}", "[1]", "true", "null", "NaN", "Infinity", "-INF",
]
NESTED = [{}, {"a": 1}, [], [1, "x"], {"title": "chef"}, {"lat": 1.5, "lng": "w"}]


def _value(rng, depth=0):
    if depth < 2 and rng.random() < 0.25:
        return _object(rng, model.USER_FIELDS[12:][rng.randrange(3)][1], depth + 1)
    return rng.choice(SCALARS + NESTED)


def _object(rng, fields, depth):
    out = {}
    for name, kind in fields:
        if rng.random() < 0.3:
            continue
        if isinstance(kind, list) and rng.random() < 0.7:
            out[name] = _object(rng, kind, depth + 1)
        else:
            out[name] = _value(rng, depth)
    if rng.random() < 0.1:
        out["ID" if rng.random() < 0.5 else "extra"] = _value(rng, depth)
    return out


def _messages(n=600, seed=11):
    rng = random.Random(seed)
    texts = []
    for _ in range(n):
        text = json.dumps(_object(rng, model.USER_FIELDS, 0), ensure_ascii=rng.random() < 0.5)
        roll = rng.random()
        if roll < 0.05:
            text = text[: rng.randrange(1, max(2, len(text)))]
        elif roll < 0.08:
            text = f"[{text}]"
        elif roll < 0.1:
            text = rng.choice(["", "null", "7", '"s"'])
        texts.append(text)
    return texts


def test_random_messages_parse_like_the_model(spark):
    texts = _messages()
    df = spark.createDataFrame([(t,) for t in texts], "json_value string")
    assert model.canon(parse_user_json(df).collect()) == model.canon(model.parse_user(t) for t in texts)


def test_random_messages_classify_like_the_model(spark):
    texts = _messages(seed=12)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, json_value string")
    got = {r.i: r.reason for r in classify_messages(df, USER_SCHEMA, keep=("i",)).collect()}
    want = {i: model.quarantine_reason(t, model.USER_FIELDS) for i, t in enumerate(texts)}
    assert got == want


def _chart_messages(n=500, seed=21):
    rng = random.Random(seed)
    peaks = [12, 0, -4, "3(x4)", "7", "NEW", None, 1.5, "", {"a": 1}, "١٢"]
    out = []
    for _ in range(n):
        obj = {}
        for name, _kind in model.CHART_FIELDS:
            if rng.random() < 0.25:
                continue
            obj[name] = rng.choice(peaks) if name == "Peak" else rng.choice(SCALARS + NESTED[:2])
        if rng.random() < 0.05:
            obj["artist and title"] = "lower-case name"
        text = json.dumps(obj, ensure_ascii=rng.random() < 0.5)
        if rng.random() < 0.06:
            text = text[: rng.randrange(1, max(2, len(text)))]
        key = rng.choice([None, "a-000-00294", " KV-0001"])
        out.append((key, text))
    return out


def test_random_chart_messages_match_the_model(spark):
    pairs = _chart_messages()
    df = spark.createDataFrame([(i, k, t) for i, (k, t) in enumerate(pairs)], "i int, key string, json_value string")
    for peak_as_text in (False, True):
        got = parse_chart_json(df.select("key", "json_value"), peak_as_text=peak_as_text).collect()
        want = [model.parse_chart(k, t, peak_as_text) for k, t in pairs]
        assert model.canon(got) == model.canon(want)
    reasons = {r.i: r.reason for r in classify_messages(df, chart_schema(False), skip=("Peak",), keep=("i",)).collect()}
    assert reasons == {i: model.quarantine_reason(t, model.CHART_FIELDS, ("Peak",)) for i, (_, t) in enumerate(pairs)}


def _bodies(n=300, seed=31):
    rng = random.Random(seed)
    out = []
    for i in range(n):
        kind = rng.random()
        if kind < 0.15:
            body = _object(rng, model.USER_FIELDS, 0)
        else:
            body = [rng.choice([_object(rng, model.USER_FIELDS, 1), *SCALARS, *NESTED]) for _ in range(rng.randrange(0, 6))]
        text = json.dumps(body, ensure_ascii=rng.random() < 0.5)
        if rng.random() < 0.08:
            text = text[: rng.randrange(1, max(2, len(text)))]
        out.append((i, rng.choice([200, 200, 200, 503]), text))
    return out


def test_random_bodies_explode_like_the_model(spark):
    rows = _bodies()
    df = spark.createDataFrame(rows, "response_id int, status int, body string").withColumn("error", F.lit(None).cast("string"))
    got = sorted(
        (r.response_id, r.record_index, json.dumps(json.loads(r.record), sort_keys=True))
        for r in explode_records(drop_empty_responses(df)).collect()
    )
    want = sorted(
        (rid, i, json.dumps(rec, sort_keys=True)) for rid, status, body in rows for i, rec in model.records_of(body, status, None)
    )
    assert got == want


def test_random_rows_round_trip_through_json(spark):
    texts = _messages(seed=41)
    rows = parse_user_json(spark.createDataFrame([(t,) for t in texts], "json_value string"))
    back = parse_user_json(encode_json(rows), text="value")
    assert model.canon(back.collect()) == model.canon(rows.collect())
