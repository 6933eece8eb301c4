from __future__ import annotations

import hashlib
import random
from collections import Counter

from recordflow.llm import suffixes


def by_hand(texts, length=suffixes.LENGTH):
    """Removed bytes, runs and digest of each text, from a count of all strings of ``length`` bytes."""
    raw = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + length] for t in raw for i in range(len(t) - length + 1))
    out = []
    for t in raw:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        runs = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        out.append((len(t), sum(gone), runs, hashlib.sha256(bytes(b for b, g in zip(t, gone) if not g)).hexdigest()))
    return out


def made_up_texts():
    """Random words with passages of about the least length, copied whole, in part, changed, and within one text."""
    rng = random.Random(6)
    prose = lambda n: "".join(rng.choice("abcdefgh é\n") for _ in range(n))
    passages = [prose(n) for n in (380, 395, 400, 401, 450, 530, 700, 1500, 4000)]
    texts = [None, "", "a" * 399, "a" * 400, "ab" * 900, passages[-1], passages[-1], prose(5000)]
    for _ in range(50):
        parts = []
        for p in rng.choices(passages, k=rng.randrange(1, 4)):
            a, b = rng.randrange(1 + len(p) // 3), rng.randrange(1 + len(p) // 3)
            parts += [prose(rng.choice([0, 1, 300])), rng.choice([p, p[a : len(p) - b], p[:200] + "#" + p[200:]])]
        texts.append("".join(parts))
    return texts


def test_equals_a_count_of_all_strings(spark, tmp_path):
    texts = made_up_texts()
    rows = [*enumerate(texts), (5, texts[5]), (60, texts[7][:4000] + "x"), (60, texts[7][:4000] + "x")]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    got = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in suffixes.repeat_report(spark, str(tmp_path)).collect()]
    want = [(i, *x) for (i, _), x in zip(rows, by_hand([t for _, t in rows]))]
    assert sorted(got) == sorted(want)


def test_long_texts_are_hashed_alike_in_pieces(monkeypatch):
    raw = suffixes.np.random.default_rng(1).integers(97, 123, 20_000).astype("uint8")
    at, names = suffixes.anchors(raw)
    monkeypatch.setattr(suffixes, "PIECE", 1000)
    cut_at, cut_names = suffixes.anchors(raw)
    assert (at == cut_at).all() and (names == cut_names).all() and max(suffixes.np.diff(at)) <= suffixes.REACH


def test_cover_has_every_difference():
    assert {(a - b) % suffixes.PERIOD for a in suffixes.COVER for b in suffixes.COVER} == set(range(suffixes.PERIOD))


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, row int")
    assert suffixes.cut_repeats(docs).count() == 0
