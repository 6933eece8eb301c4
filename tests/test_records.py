"""Parsing user and chart messages, compared with the plain-Python model of the rules."""

from __future__ import annotations

import datetime
import json

import pytest
from pyspark.sql import functions as F

from recordflow import jobs
from recordflow.functions.text import derive_username, extract_leading_digits, title_case
from recordflow.operators.messages import decode_key_value, decode_value, encode_json, expand_struct
from recordflow.operators.records import parse_chart_json, parse_user_json, parse_user_json_full
from recordflow.schemas import USER_SCHEMA
from tests import model

# Made-up messages for the test: each exercises one rule of the user parser.
EDGE_USER_VALUES = [
    '{"id": 7, "uid": "a"}',
    '{"ID": 7, "uid": "a"}',
    '{"id": "7", "uid": "a"}',
    '{"id": 3000000000, "uid": "a"}',
    '{"id": 7.0, "uid": "a"}',
    '{"date_of_birth": "1990-02-30", "uid": "a"}',
    '{"date_of_birth": "31/12/1985", "uid": "a"}',
    '{"date_of_birth": "1990-2-3", "uid": "a"}',
    '{"date_of_birth": "12345", "uid": "a"}',
    '{"date_of_birth": "1990", "uid": "a"}',
    '{"date_of_birth": "1988-07-14", "uid": "a"}',
    '[{"id": 7, "uid": "a"}]',
    '{"id": 7, "uid": "a',
    "null",
    "{}",
    "",
    None,
    "[]",
    "7",
    '{"address": {"zip_code": 501, "country": " Brazil "}, "uid": "a"}',
    '{"address": "12 Main St", "uid": "a"}',
    '{"address": {"city": "c", "coordinate": {"lat": 1.5, "lng": -70}}}',
    '{"address": {"city": "c", "coordinate": {"lat": "1.5", "lng": 2}}}',
    '{"address": {"city": "c", "coordinates": {"lat": 1.5, "lng": 2}}}',
    '{"password": "q\\"uo\\\\te", "first_name": "Ng\\u1ecdc", "last_name": "O\'Neill-\\u00d8st"}',
    '{"employment": {"title": "chef"}, "extra": [1, 2], "subscription": {"plan": "Gold"}}',
    '{"credit_card": {"cc_number": 4111111111111111}}',
    '{"uid": "a"} trailing text',
    '{"uid": "a"}\n',
]


def _frame(spark, values):
    return spark.createDataFrame([(v,) for v in values], "json_value string")


def test_user_edge_cases_follow_the_rules(spark):
    got = parse_user_json(_frame(spark, EDGE_USER_VALUES)).collect()
    assert len(got) == len(EDGE_USER_VALUES)
    assert model.canon(got) == model.canon(model.parse_user(v) for v in EDGE_USER_VALUES)


def test_user_full_schema_edge_cases(spark):
    got = parse_user_json_full(_frame(spark, EDGE_USER_VALUES)).collect()
    assert model.canon(got) == model.canon(model.parse_user(v, full=True) for v in EDGE_USER_VALUES)


def test_user_fields_keep_siblings(spark):
    # A made-up message for the test with two mistyped fields.
    row = parse_user_json(_frame(spark, ['{"id": "7", "uid": "u1", "date_of_birth": "1990-02-30", "gender": "Male"}'])).first()
    assert row.id is None and row.date_of_birth is None
    assert row.uid == "u1" and row.gender == "Male"


@pytest.mark.parametrize("table_dir", ["odd", "sf001", "sf01"])
def test_user_messages_match_model(spark, request, table_dir):
    folder = request.getfixturevalue(table_dir)
    msgs = spark.read.parquet(f"{folder}/user_messages.parquet")
    texts = [r.json_value for r in decode_value(msgs).collect()]
    got = parse_user_json(decode_value(msgs)).collect()
    assert len(got) == len(texts)
    assert model.canon(got) == model.canon(model.parse_user(t) for t in texts)


def test_full_schema_law(spark, odd):
    """Dropping subscription and coordinates gives parse_user_json minus coordinate."""
    msgs = decode_value(spark.read.parquet(f"{odd}/user_messages.parquet"))
    base = parse_user_json(msgs).withColumn("address", F.col("address").dropFields("coordinate"))
    full = parse_user_json_full(msgs).drop("subscription").withColumn("address", F.col("address").dropFields("coordinates"))
    cols = [c for c in base.columns]
    assert model.canon(base.collect()) == model.canon(full.select(*cols).collect())


@pytest.mark.parametrize("peak_as_text", [False, True])
@pytest.mark.parametrize("table_dir", ["odd", "sf01"])
def test_chart_messages_match_model(spark, request, table_dir, peak_as_text):
    folder = request.getfixturevalue(table_dir)
    msgs = decode_key_value(spark.read.parquet(f"{folder}/chart_messages.parquet"))
    pairs = [(r.key, r.json_value) for r in msgs.collect()]
    got = parse_chart_json(msgs, peak_as_text=peak_as_text).collect()
    assert model.canon(got) == model.canon(model.parse_chart(k, t, peak_as_text) for k, t in pairs)


def test_chart_column_names(spark, odd):
    cols = jobs.run_parse_chart_json(spark, odd).columns
    assert cols[:9] == ["key", "Pos", "Pos_plus", "Artist_and_Title", "Days", "Peak", "Pts", "Pts_plus", "TPts"]
    assert len(cols) == 32
    renamed = jobs.run_rename_columns(spark, odd).columns
    assert renamed[3] == "artist_and_title" and renamed[:3] == cols[:3] and renamed[4:] == cols[4:]


def test_peak_leading_digits(spark, odd):
    default = {(r.key, r.Pos, r.peak) for r in jobs.run_extract_leading_digits(spark, odd).collect()}
    texts = {(r.key, r.Pos, r.peak) for r in jobs.run_parse_chart_peak_text(spark, odd).collect()}
    assert all(p is None or p == "" or (p.isdigit() and (p == "0" or not p.startswith("0"))) for _, _, p in default)
    assert any(p not in (None, "") for _, _, p in texts)
    # Made-up entries for the test: the two Peak modes side by side.
    values = ['{"Pos": 1, "Peak": "3(x4)"}', '{"Pos": 2, "Peak": 12}', '{"Pos": 3, "Peak": -4}',
              '{"Pos": 4, "Peak": "7"}', '{"Pos": 5, "Peak": "NEW"}', '{"Pos": 6}', '{"Pos": 7, "Peak": 0}']
    df = spark.createDataFrame([("k", v) for v in values], "key string, json_value string")
    as_int = {r.Pos: r.peak for r in parse_chart_json(df).select("Pos", extract_leading_digits("Peak").alias("peak")).collect()}
    as_text = {r.Pos: r.peak for r in parse_chart_json(df, peak_as_text=True).select("Pos", extract_leading_digits("Peak").alias("peak")).collect()}
    assert as_int == {1: None, 2: "12", 3: "", 4: None, 5: None, 6: None, 7: "0"}
    assert as_text == {1: "3", 2: "12", 3: "", 4: "7", 5: "", 6: None, 7: "0"}


def test_decoding_keeps_bytes_as_text(spark, odd):
    msgs = spark.read.parquet(f"{odd}/chart_messages.parquet")
    raw = msgs.select("key", "value").collect()
    got = decode_key_value(msgs).collect()
    want = [(None if k is None else bytes(k).decode("utf-8"), None if v is None else bytes(v).decode("utf-8")) for k, v in raw]
    assert model.canon(got) == model.canon(want)


def test_encode_json_round_trip(spark, odd):
    users = spark.read.parquet(f"{odd}/landed_users.parquet")
    encoded = encode_json(users)
    back = parse_user_json(encoded, text="value")
    assert model.canon(back.collect()) == model.canon(users.collect())
    nulls = spark.createDataFrame([tuple([None] * len(USER_SCHEMA))], USER_SCHEMA)
    obj = json.loads(encode_json(nulls).first().value)
    assert list(obj) == USER_SCHEMA.fieldNames() and all(v is None for v in obj.values())


def test_expand_struct_one_level(spark, odd):
    out = expand_struct(spark.read.parquet(f"{odd}/landed_users.parquet"), "address", keep=("uid",))
    assert out.columns == ["uid", "city", "street_name", "street_address", "zip_code", "state", "country", "coordinate"]
    assert out.schema["coordinate"].dataType.fieldNames() == ["lat", "lng"]


def test_identity_and_title_case(spark, odd):
    ids = jobs.run_derive_identity(spark, odd).collect()
    for r in ids:
        if r.first_name is None or r.last_name is None:
            assert r.username is None and r.email is None
        else:
            assert r.username == f"{r.first_name}.{r.last_name.lower()}"
            assert r.email == r.username + "@email.com"
    titles = jobs.run_title_case(spark, odd).collect()
    for r in titles:
        if r.title is None:
            assert r.title_cased is None
        else:
            assert r.title_cased == _title_rule(r.title)
    # Made-up titles for the test.
    df = spark.createDataFrame([(t,) for t in ["editor, film/video", "children's nurse", "IT co-ordinator"]], "t string")
    got = [r[0] for r in df.select(title_case("t")).collect()]
    assert got == ["Editor, Film/Video", "Children'S Nurse", "It Co-Ordinator"]
    twice = df.select(title_case(title_case("t"))).collect()
    assert [r[0] for r in twice] == got


def _title_rule(s):
    out, prev_letter = [], False
    for ch in s:
        if ch.isalpha():
            out.append(ch.lower() if prev_letter else ch.title())
            prev_letter = True
        else:
            out.append(ch)
            prev_letter = False
    return "".join(out)


def test_dates_are_dates(spark):
    # A made-up message for the test: a leap day.
    row = parse_user_json(_frame(spark, ['{"date_of_birth": "2000-02-29"}'])).first()
    assert row.date_of_birth == datetime.date(2000, 2, 29)


def test_corrupt_record_column(spark):
    # Made-up messages for the test, one of them deliberately cut off.
    df = _frame(spark, ['{"uid": "a"}', '{"uid": "b', "", None, "[1]", "{}"])
    rows = parse_user_json(df, corrupt_col="_corrupt").collect()
    assert parse_user_json(df, corrupt_col="_corrupt").columns[-1] == "_corrupt"
    got = sorted(((r.uid, r._corrupt) for r in rows), key=repr)
    assert got == sorted([("a", None), (None, '{"uid": "b'), (None, ""), (None, ""), (None, "[1]"), (None, None)], key=repr)


def test_title_case_on_random_text(spark):
    import random

    rng = random.Random(5)
    alphabet = "abcxyzABCXYZàéîõüñçøåÆÉß ,./-'0123456789"
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 30))) for _ in range(400)]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", title_case("t").alias("once"), title_case(title_case("t")).alias("twice")).collect()
    for r in rows:
        assert r.once == r.twice
        assert r.once == _title_rule(r.t)


def test_last_names_lower_case_in_full_unicode(spark):
    # Made-up surnames for the test, chosen for their special lower-casing rules.
    names = ["İSTANBUL", "ΟΔΟΣ", "ΣΊΣΥΦΟΣ", "ǅemal", "STRAẞE", "Østergaard", "DŽ", "ΑΣ ΒΣ", "ＡＢＣ", "Σ", "García"]
    df = spark.createDataFrame([("Ana", n) for n in names], "first_name string, last_name string")
    got = [r[0] for r in df.select(derive_username("first_name", "last_name")).collect()]
    assert got == ["Ana." + n.lower() for n in names]


# Made-up messages for the test: each breaks the rule that a message is exactly one JSON object, or writes a value oddly.
STRICT_VALUES = [
    '{"uid":"a"} {"uid":"b"}', '{"uid":"a"}}', "{'uid':'a'}", '{"uid":"a"}]}', '{"uid":"a"}],"x":[1', '{"uid":"a"},"x":1',
    '{"uid":"a","address":{\'city\':"c"}}', '{"id":NaN,"uid":"a"}', '{"uid":"]"}', '{"uid":"a]}","id":[1]}',
    '{"uid":12345678.5}', '{"uid":1e2,"id":1e2}', '{"uid":-0.50}', '{"uid":true}', '{"uid":{"a":[1,"x"]}}', '{"uid":["a"]}',
    '{"id":"x","id":5}', '{"uid":"a","uid":"b"}', '{"address":{"city":1.10,"coordinate":{"lat":"NaN","lng":2}}}',
    '{"uid":"1.5 kg","first_name":"tf\\"-1","id":-3}',
]


def test_messages_are_read_strictly(spark):
    got = parse_user_json(_frame(spark, STRICT_VALUES)).collect()
    assert model.canon(got) == model.canon(model.parse_user(v) for v in STRICT_VALUES)


def test_chart_text_takes_strings_and_numbers_only(spark):
    # Made-up chart entries for the test.
    values = [f'{{"Pos": 1, "Pos+": {v}, "Artist and Title": {v}}}' for v in ('"=+2"', "7", "2.50", "true", "[1]", '{"a": 1}', '"true"', '"[1]"', "null")]
    df = spark.createDataFrame([("k", v) for v in values], "key string, json_value string")
    assert [r.Pos_plus for r in parse_chart_json(df).collect()] == ["=+2", "7", "2.50", None, None, None, "true", "[1]", None]
