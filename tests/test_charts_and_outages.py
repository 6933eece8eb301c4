"""Charts rebuilt from their messages, and collection outages, compared with plain Python models."""

from __future__ import annotations

import datetime
import os
from collections import defaultdict

import pytest

from recordflow import jobs
from recordflow.operators.outages import collection_outages
from recordflow.schemas import CHART_COUNTRIES
from tests import model

FIELDS = [n for n, _ in model.CHART_FIELDS]


def entries_of(spark, folder):
    rows = spark.read.parquet(f"{folder}/chart_messages.parquet").select("timestamp", "offset", "partition", "value").collect()
    for r in sorted(rows, key=lambda r: (r.timestamp, r.offset, r.partition)):
        entry = dict(zip(FIELDS, model.parse_chart(None, None if r.value is None else bytes(r.value).decode())[1:]))
        if entry["Artist and Title"] is not None:
            yield r.timestamp.date(), entry


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_daily_charts(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    charts = defaultdict(dict)
    for day, e in entries_of(spark, folder):
        if e["Pos"] is not None:
            charts[day][e["Pos"]] = (e["Artist and Title"], e["Pts"])
    want, previous, peaks, days = [], {}, {}, defaultdict(int)
    for day in sorted(charts):
        places = {}
        for pos, (title, _) in sorted(charts[day].items()):
            places.setdefault(title, pos)
        for title, place in places.items():
            peaks[title], days[title] = min(place, peaks.get(title, place)), days[title] + 1
        want += [(day, pos, t, pts, previous.get(t), peaks[t], days[t]) for pos, (t, pts) in charts[day].items()]
        previous = places
    assert model.canon(jobs.run_daily_charts(spark, folder).collect()) == model.canon(want)


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_chart_country_leads(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    first = defaultdict(dict)
    for day, e in entries_of(spark, folder):
        for c in CHART_COUNTRIES:
            if e[c] is not None:
                first[e["Artist and Title"]][c] = min(day, first[e["Artist and Title"]].get(c, day))
    got = {(r.leader, r.follower): r for r in jobs.run_chart_country_leads(spark, folder).collect()}
    assert len(got) == 23 * 22
    for (a, b), r in got.items():
        waits = [(d[b] - d[a]).days for d in first.values() if a in d and b in d]
        led = [w for w in waits if w > 0]
        assert (r.shared_titles, r.led_titles) == (len(waits), len(led))
        assert r.mean_days == (pytest.approx(sum(led) / len(led)) if led else None)


def outages_of(rows):
    """Round by round, as the collector would have noticed."""
    number = lambda t: int(t.replace(tzinfo=datetime.timezone.utc).timestamp()) // 600
    endpoints = defaultdict(lambda: defaultdict(list))
    for r in rows:
        endpoints[r.request_url.split("?")[0]][number(r.fetched_at)].append(r)
    final = max(number(r.fetched_at) for r in rows)
    start = lambda n: datetime.datetime.fromtimestamp(n * 600, datetime.timezone.utc).replace(tzinfo=None)
    for endpoint, rounds in endpoints.items():
        lost = []
        for n in range(min(rounds), final + 2):
            fetches = rounds.get(n, [])
            delivers = any(model.records_of(r.body, r.status, r.error) for r in fetches)
            if n <= final and not delivers:
                lost.append(n)
            elif lost:
                inside = sorted((r.fetched_at, r.fetch_id, r.error) for m in lost for r in rounds.get(m, []))
                errors = [e for *_, e in inside if e is not None]
                yield endpoint, start(lost[0]), start(n) if n <= final else None, len(lost), len(inside), errors[-1] if errors else None
                lost = []


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_collection_outages(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    fetches = spark.read.parquet(f"{folder}/collector_fetches.parquet")
    got = model.canon(jobs.run_collection_outages(spark, folder).collect())
    assert got == model.canon(outages_of(fetches.collect())) and got


def test_outages_from_the_first_round_on(spark):
    # Made-up fetches for the test: endpoint, minute, and body or error.
    made = [("a", 0, None, "timeout"), ("a", 3, "[]", None), ("a", 35, "[1]", None), ("b", 12, "[1]", None), ("b", 14, None, "refused"), ("c?x=1", 59, "{}", None)]
    rows = [(i, url, datetime.datetime(2026, 3, 1, 0, m), 200 if b else None, b, e) for i, (url, m, b, e) in enumerate(made)]
    df = spark.createDataFrame(rows, "fetch_id long, request_url string, fetched_at timestamp, status int, body string, error string")
    got = {(r.endpoint, r.outage_start.minute): (r.outage_end and r.outage_end.minute, r.rounds_lost, r.fetches, r.last_error) for r in collection_outages(df).collect()}
    assert got == {("a", 0): (30, 3, 2, "timeout"), ("a", 40): (None, 2, 0, None), ("b", 20): (None, 4, 0, None), ("c", 50): (None, 1, 1, None)}
    assert collection_outages(df.limit(0)).count() == 0
