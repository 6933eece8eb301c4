from __future__ import annotations

import hashlib
import random
import re

import pytest

from recordflow.llm import secret_scan
from recordflow.llm.automaton import compile_rules

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def by_hand(text):
    text = text or ""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [f"{('assign', 'access', 'hex')[k]}:{a}:{b}" for a, k, b in sorted(found)]


def made_up_texts():
    """Random strings of the parts that secrets are made of; none of them is a real one."""
    rng = random.Random(8)
    parts = ["password", "PassWd", "secret", "token", "api_key", "APIKEY", "AKIA", "ABCDEFGH12345678", "=", ":", " ", "'", '"', "abcdef", "0123456789abcdef", "é", "\n", "\r", "x-", "漢", "Z"]
    return [None, "", "secret=token:abcdefgh", "token==abcde", "f" * 3000, "AKIA" * 40] + ["".join(rng.choices(parts, k=rng.choice([3, 12, 200]))) for _ in range(600)]


def test_equals_the_expressions_run_one_by_one(spark, tmp_path):
    texts = made_up_texts()
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for r in secret_scan.secret_report(spark, str(tmp_path)).collect():
        want = by_hand(texts[r.doc_id])
        assert [s for s in r.spans.split(",") if s.split(":")[0] in ("assign", "access", "hex")] == want, texts[r.doc_id]
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(s.startswith(k) for s in want) for k in ("assign", "access", "hex"))
        assert r.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest()


def test_further_kinds(spark):
    made_up = "see ghp_" + "a1B2" * 9 + " and -----BEGIN RSA PRIVATE KEY----- or xoxb-1234567890-x"  # none is a real one
    row = secret_scan.scan_secrets(spark.createDataFrame([(1, made_up, "x")], "doc_id long, text string, secrets string")).first()
    assert [made_up[s.start : s.end].split("-")[0][:4] for s in row.secrets] == ["ghp_", "", "xoxb"]
    assert secret_scan.scan_secrets(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_long_lines_of_failed_starts(spark):
    line = "secret=abcdefgh " + "eyJ" * 700_000 + " " + "eyJab.eyJ" * 100_000  # made up
    (found,) = secret_scan.scan_secrets(spark.createDataFrame([(1, line)], "doc_id long, text string")).first().secrets
    assert (found.kind, found.start, found.end) == ("assign", 0, 15)


@pytest.mark.parametrize("pattern", ["a(b|cd)*e", "[^a-c]x{2,4}", "(ab?){3}c+", "(a|ab)(c|bcd)"])
def test_automaton_accepts_what_the_expression_does(pattern):
    table, accepts = compile_rules([pattern.encode()])
    rng = random.Random(1)
    for _ in range(3000):
        text = "".join(rng.choices("abcdex", k=rng.randrange(9)))
        state = 0
        for b in text.encode():
            state = table[state, b]
        assert accepts[state] == bool(re.fullmatch(pattern, text)), text
