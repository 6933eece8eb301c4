from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from recordflow.llm import bpe


@pytest.fixture(scope="module")
def plain():
    return Tokenizer.from_str(bpe.read_vocabulary())


def made_up_texts():
    """Random mixtures of what makes joins hard: runs of blanks, quotes, scripts, special tokens."""
    rng = random.Random(5)
    parts = ["don't ", "   ", "\n\n", " ", "é", "ß", "漢字かな", "1234567", "!?'", "'s", "<|endoftext|>", "<|endof", "text|>", "word", "\t", " ", "👩‍👩‍👧", "x" * 50]
    return ["".join(rng.choices(parts, k=rng.choice([0, 1, 40, 3000]))) for _ in range(60)]


def test_same_ids_as_the_tokenizer_whatever_the_cuts(plain, monkeypatch):
    texts = made_up_texts() + ["", "a" * 40_000, " " * 9_000, "<|endoftext|>" * 700]
    for mask in (0x7FF, 0x1F, 0x3):  # ever more cuts, at last one every few bytes
        monkeypatch.setattr(bpe, "MASK", bpe.np.uint32(mask))
        encoder = bpe.ChunkedEncoder(bpe.read_vocabulary(), memo_bytes=50_000)
        for text in texts:
            ids = encoder.encode(text)
            assert ids.tolist() == plain.encode(text, add_special_tokens=False).ids
            assert encoder.decode(ids) == text == plain.decode(ids.tolist(), skip_special_tokens=False)


def test_every_character_is_split_alike(plain):
    encoder = bpe.ChunkedEncoder(bpe.read_vocabulary())
    for begin in range(1, 0x30000, 0x400):
        text = "".join(f"a{chr(c)} {chr(c)}1" for c in range(begin, begin + 0x400) if not 0xD800 <= c < 0xE000)
        assert encoder.encode(text).tolist() == plain.encode(text, add_special_tokens=False).ids, hex(begin)


def test_copied_passages_share_chunks():
    rng = random.Random(3)
    passage = " ".join(str(rng.random()) for _ in range(2000))
    a, b = (set(x) for x in ([p[i:j] for i, j in zip(c, c[1:])] for p in (("x" + passage).encode(), ("yyy " + passage).encode()) for c in [[0, *bpe.cut_points(p), len(p)]]))
    assert len(a & b) >= len(a) - 2 > 5


def test_documents_with_odd_rows(spark, plain):
    rows = [(1, None, "k"), (1, "", None), (2, "Hello world", "k"), (2, "Hello world", "k")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, doc string")
    out = bpe.tokenize(spark, docs, "").collect()
    assert out[0].asDict().keys() == {"doc_id", "text", "doc", "token_ids"}
    assert sorted(r.token_ids for r in out) == [[], [], *[plain.encode("Hello world").ids] * 2]
    assert bpe.tokenize(spark, docs.limit(0), "").count() == 0
    again = bpe.tokenize(spark, spark.createDataFrame([(1, "a b", "x")], "doc_id long, text string, Token_Ids string"), "")
    assert again.columns == ["doc_id", "text", "token_ids"] and again.first().token_ids == plain.encode("a b", add_special_tokens=False).ids


def test_sample_documents_round_trip(spark, sf001, plain):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    for r in bpe.encode_documents(docs, bpe.read_vocabulary()).toLocalIterator():
        assert r.decoded == (r.text or "") and r.ids == plain.encode(r.text or "", add_special_tokens=False).ids
