"""The ranked search returns what scoring every document gives."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import pytest

from recordflow.llm.search import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return TERM.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def plain_ranks(docs, items, most=10):
    counted = [(i, Counter(plain_terms(t))) for i, t in docs]
    counted = [(i, c, c.total()) for i, c in counted if c]
    n_docs, length, df = len(counted), sum(n for *_, n in counted), Counter(t for _, c, _ in counted for t in c)
    for item, text in items:
        scores = []
        for doc, tf, n in counted:
            m = 10 + 90 * n * n_docs // length
            weights = ((math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))), tf[t]) for t in set(plain_terms(text)) if t in tf)
            scores.append((-sum(w * (10**9 * f // (1000 * f + 8 * m)) for w, f in weights), doc))
        yield from ((item, rank, doc, -s) for rank, (s, doc) in enumerate(sorted(scores)[:most], 1) if s < 0)


@pytest.mark.parametrize("partitions", [1, 7])
def test_matches_scoring_every_document(spark, data_root, partitions):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    items = spark.read.parquet(f"{data_root}/sf0.01/benchmark.parquet")
    got = rank_documents(docs.repartition(partitions), items).collect()
    want = plain_ranks([(r.doc_id, r.text) for r in docs.collect()], [(r.item_id, r.text) for r in items.collect()])
    assert sorted(map(tuple, got)) == sorted(want)


def test_odd_rows(spark):
    # Made-up rows for the test: null, blank, very long and repeated texts, ties, and columns named like the operator's own.
    texts = [None, "", " .,;", "Alpha beta", "alpha BETA", "alpha beta", "gamma " * 100_000 + "alpha", "é-ß x9", "delta"] + ["beta"] * 30
    docs = spark.createDataFrame([(i, t, 5, 1) for i, t in enumerate(texts)], "doc_id long, text string, score int, query int")
    items = [("a", "ALPHA beta"), ("b", None), ("c", "nowhere"), ("d", "ß É"), ("a", "ALPHA beta"), (None, "gamma")]
    got = rank_documents(docs, spark.createDataFrame(items, "item_id string, text string"))
    key = lambda r: (r[0] or "", *r[1:])
    assert sorted(map(tuple, got.collect()), key=key) == sorted(plain_ranks(list(enumerate(texts)), items), key=key)
    assert rank_documents(docs.limit(0), spark.createDataFrame(items, "item_id string, text string")).count() == 0
    assert rank_documents(docs, spark.createDataFrame([], "item_id string, text string")).count() == 0
