"""Finds passwords, keys and tokens in texts with one automaton for all rules.

All rules are compiled into a single deterministic automaton that reads every byte once and
tells which lines hold a secret. Only these lines, a small share of the corpus, are then read
by the automaton of each single rule, which finds where its matches start and end. No rule
matches across a line break. Matches of one rule are leftmost, longest and don't overlap.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.automaton import compile_rules
from recordflow.llm.common import table

_WORDS = ["password", "passwd", "secret", "token", "api_?key"]
_EITHER_CASE = re.sub("[a-z]", lambda m: f"[{m[0]}{m[0].upper()}]", "|".join(_WORDS))
#: Kinds of secrets, in the order in which spans that start together are listed: what they look
#: like, and how many characters a match has at least. Counting in the patterns themselves would
#: multiply the states of the common automaton, so only hexadecimal numbers, whose digits are everywhere, do.
RULES = {
    "assign": (rf"""({_EITHER_CASE})["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+""", 0),
    "access": (r"AKIA[A-Z0-9]+", 20),
    "hex": (r"[0-9a-f]{24,}", 24),
    "private_key": (r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0),
    "web_token": (r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 40),
    "repository": (r"gh[pousr]_[A-Za-z0-9]+", 40),
    "chat": (r"xox[abprs]-[A-Za-z0-9-]+", 15),
    "payment": (r"[sr]k_(live|test)_[A-Za-z0-9]+", 24),
    "cloud_key": (r"AIza[A-Za-z0-9_-]+", 39),
}
#: Of an assignment, only the value counts, from this many characters on.
MIN_VALUE = 6
BEFORE_VALUE = re.compile(rb"""[^:=]*[:=]\x20*["']?""")


def _linked(table_: np.ndarray) -> list[list]:
    """An automaton as lists that hold the next list for each byte, which Python follows fastest."""
    rows = [[] for _ in table_]
    for row, after in zip(rows, table_.tolist()):
        row += [rows[i] for i in after]
    return rows


class _Rule:
    """The automaton of one rule, to find its matches in a line."""

    def __init__(self, kind: str, table_: np.ndarray, accepts: np.ndarray):
        rows = _linked(table_)
        self.kind, self.start = kind, rows[0]
        self.accepts = {id(r) for r, yes in zip(rows, accepts) if yes}
        self.dead = next(r for r, after, yes in zip(rows, table_, accepts) if not yes and (after == after[0]).all() and rows[after[0]] is r)
        first = bytes(b for b in range(256) if self.start[b] is not self.dead)
        self.first = re.compile(b"[" + re.escape(first) + b"]")

    def matches(self, line: bytes) -> Iterator[tuple[int, int]]:
        # What an earlier start read after its last match was in vain, so a later one that gets
        # into the same state at the same byte needn't go on: long lines take linear time.
        seen = [None] * len(line)
        begin = self.first.search(line)
        while begin:
            row, end = self.start, 0
            for i in range(begin.start(), len(line)):
                row = row[line[i]]
                if row is self.dead or seen[i] is row:
                    break
                seen[i] = row
                if id(row) in self.accepts:
                    end = i + 1
            if end and self._long_enough(line, begin.start(), end):
                yield begin.start(), end
            begin = self.first.search(line, end or begin.start() + 1)

    def _long_enough(self, line: bytes, begin: int, end: int) -> bool:
        if self.kind == "assign":
            return end - BEFORE_VALUE.match(line, begin).end() >= MIN_VALUE
        return end - begin >= RULES[self.kind][1]


class SecretScanner:
    """Finds the matches of compiled rules in texts."""

    def __init__(self, all_rules: tuple[np.ndarray, np.ndarray], each: dict[str, tuple[np.ndarray, np.ndarray]]):
        rows = _linked(all_rules[0])
        self.start, self.hit = rows[0], rows[int(np.flatnonzero(all_rules[1])[0])]
        self.rules = [_Rule(kind, *compiled) for kind, compiled in each.items()]

    def scan(self, text: str) -> list[tuple[str, int, int]]:
        """Kind, start and end of every secret, in characters, by start."""
        data, found, before = text.encode(), [], 0
        for line in data.split(b"\n"):
            row = self.start
            for byte in line:
                row = row[byte]
            if row is self.hit:
                found += [(before + a, n, before + b) for n, rule in enumerate(self.rules) for a, b in rule.matches(line)]
            before += len(line) + 1
        if found and len(data) > len(text):
            characters = np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)
            place = lambda at: int(characters[at - 1]) if at else 0
            found = [(place(a), n, place(b)) for a, n, b in found]
        return [(self.rules[n].kind, a, b) for a, n, b in sorted(found)]


def scan_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``secrets``, the kind, start and end of every secret in the text.

    A null or empty text has none. Places are counted in characters, the end exclusive.
    """
    patterns = {kind: pattern.encode() for kind, (pattern, _) in RULES.items()}
    all_rules, each = compile_rules(list(patterns.values()), anywhere=True), {k: compile_rules([p]) for k, p in patterns.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = SecretScanner(all_rules, each)
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end"), x)) for x in scanner.scan(t.as_py() or "")] for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, kind)], ["doc_id", "secrets"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, secrets array<struct<kind:string,start:long,end:long>>")


def secret_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts of the basic kinds, a digest of these, and all places."""
    basic = ["assign", "access", "hex"]
    of_kind = lambda *kinds: F.filter("secrets", lambda s: s.kind.isin(*kinds))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    return scan_secrets(table(spark, tables_dir, "documents")).select(
        "doc_id",
        *(F.size(of_kind(k)).cast("long").alias(f"n_{k}") for k in basic),
        F.sha2(listed(of_kind(*basic)), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )
