from __future__ import annotations

from collections import Counter

from recordflow.llm import sharding


def test_every_row_has_one_slot_of_equal_shards(spark, monkeypatch):
    monkeypatch.setattr(sharding, "RANGE_ROWS", 20)
    rows = [(i % 400, "x" if i % 3 else None, i) for i in range(1003)] + [(1, "same", 7)] * 500
    out = sharding.shuffle_into_shards(spark.createDataFrame(rows, "doc_id long, text string, part int"), 7).collect()
    assert Counter((r.doc_id, r.text, r.part) for r in out) == Counter(rows)
    slots = Counter(r.shard for r in out)
    assert len(slots) == 7 and max(slots.values()) - min(slots.values()) <= 1
    for s, n in slots.items():
        assert sorted(r.slot for r in out if r.shard == s) == list(range(n))
    apart = [r.slot for r in out if r.text == "same"]
    assert 50 < sum(apart) / len(apart) < 165


def test_counts_follow_a_perfect_shuffle():
    draws = [sharding.communication_matrix([30, 70], 4, seed)[0, 0] for seed in range(2000)]
    mean = sum(draws) / len(draws)
    assert abs(mean - 7.5) < 0.2 and abs(sum((d - mean) ** 2 for d in draws) / len(draws) - 25 * 0.3 * 0.7 * 75 / 99) < 0.5


def test_no_rows(spark):
    assert sharding.shuffle_into_shards(spark.createDataFrame([], "doc_id long, text string")).count() == 0
