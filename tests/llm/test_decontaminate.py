from __future__ import annotations

import random

from recordflow.llm.decontaminate import drop_leaks, find_items


def test_leaks_equal_a_search_by_hand(spark):
    rng = random.Random(2)
    word = lambda: f"w{rng.randrange(10**6)}"
    items = [(i, " ".join(word() for _ in range(rng.choice([1, 3, 5, 6, 12, 40])))) for i in range(40)] + [(40, None), (41, "")]
    texts = [None, ""]
    for i in range(60):  # made-up documents that hold an item, some with words changed
        inside = items[i % 40][1].split()
        for _ in range(i % 4):
            inside[rng.randrange(len(inside))] = word()
        texts.append(" ".join([word() for _ in range(rng.choice([0, 30, 3000]))] + inside + [word() for _ in range(20)]).upper())
    cut = lambda t, n: {tuple(w[i : i + n]) for w in [(t or "").lower().split()] for i in range(len(w) - n + 1)}
    held = {n: [cut(t, n) for t in texts] for n in range(1, 6)}
    expected = set()
    for i, x in items:
        n = min(5, len((x or "").split()))
        expected |= {(d, i) for d in range(len(texts)) if n and len(cut(x, n) & held[n][d]) >= 0.8 * len(cut(x, n))}
    assert any(len(items[i][1].split()) < 5 for _, i in expected)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    table = spark.createDataFrame(items, "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_items(docs, table).collect()} == expected and len(expected) > 10
    assert find_items(docs, table.limit(0)).count() == find_items(docs.limit(0), table).count() == 0


def test_documents_without_leaks_stay(spark, tmp_path):
    spark.createDataFrame([(1, "one two three four five six")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(1, "so ONE two three four five six it is", 3), (2, "one two three four", 4), (None, None, None), (2, "one two three four", 4), (1, "another text", 5)]
    left = drop_leaks(spark, spark.createDataFrame(rows, "doc_id long, text string, item_id int"), str(tmp_path))
    assert left.columns == ["doc_id", "text", "item_id"] and left.count() == 4
