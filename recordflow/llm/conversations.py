"""Repairs the structure of conversations with the cheapest edits.

A conversation should hold an optional system turn, then user and assistant turns in
alternation, ending with an assistant one. Blank and repeated turns must go, cut-off ones
are better gone. Turns can be kept, given another role or deleted, and empty ones inserted.

What the rest of a conversation costs depends only on where in this order it starts, so
four costs describe it. Without their common part there are few such vectors. A table holds,
for every vector and every block of turns, the vector before the block and what it adds;
a conversation is worked off from its end, a block at a time. The edits are then read from
its start: each block is opened up backwards from the vector behind it, and of the edits
that stay cheapest the first by letter is taken.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from itertools import product

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DELETE, INSERT, KEEP, REROLE = "DIKR"
DELETE_COST, INSERT_COST, REROLE_COST, CUT_COST = 2, 5, 1, 5
#: Turns of a block.
BLOCK = 3
#: Places in the order of turns: at the start, after the system turn, after a user's, after an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The next place if a user's or assistant's turn follows as it must, and that turn's role.
NEXT = (USER, USER, ASSISTANT, USER)
ROLES = ("user", "user", "assistant", "user")
#: The place after a turn of each kind of role is kept, by place before it.
AFTER = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}, "x": {}}
#: Symbols of turns: their role's initial, upper-case if cut off, or a dash for those that must go.
SYMBOLS = "suaxSUAX-"
END = (0, 2 * INSERT_COST, INSERT_COST, 0)
SPACE = " \t\n\x0b\f\r"


def _before(symbol: str, after: tuple[int, ...]) -> tuple[int, ...]:
    """The costs before a turn, from those after it."""
    costs = [after[place] + DELETE_COST for place in range(4)]
    if symbol != "-":
        cut = CUT_COST if symbol.isupper() else 0
        for place in range(4):
            costs[place] = min(costs[place], after[NEXT[place]] + REROLE_COST + cut)
            kept = AFTER[symbol.lower()].get(place)
            if kept is not None:
                costs[place] = min(costs[place], after[kept] + cut)
    # Turns can be inserted before this one, one after another.
    for _ in range(3):
        costs = [min(c, costs[NEXT[place]] + INSERT_COST) for place, c in enumerate(costs)]
    return tuple(costs)


def _reduced(costs: tuple[int, ...]) -> tuple[tuple[int, ...], int]:
    return tuple(c - min(costs) for c in costs), min(costs)


@cache
def block_table() -> dict[tuple[tuple[int, ...], str], tuple[tuple[int, ...], int]]:
    """For every vector that can occur and every block: the vector before it, and the cost it adds to all places."""
    steps, new = {}, [END]
    while new:
        vector = new.pop()
        for symbol in SYMBOLS:
            if (vector, symbol) not in steps:
                steps[vector, symbol] = _reduced(_before(symbol, vector))
                new.append(steps[vector, symbol][0])
    table = {}
    for vector in {v for v, _ in steps}:
        for block in map("".join, product(SYMBOLS, repeat=BLOCK)):
            before, added = vector, 0
            for symbol in reversed(block):
                before, more = steps[before, symbol]
                added += more
            table[vector, block] = before, added
    return table | steps


@cache
def _edits(block: str, after: tuple[int, ...], place: int) -> tuple[str, int]:
    """The first by letter of the cheapest edits of a block from ``place`` on, and the place they lead to."""
    vectors = [after]
    for symbol in reversed(block):
        vectors.append(_before(symbol, vectors[-1]))
    edits = ""
    for symbol, before, after in zip(block, vectors[:0:-1], vectors[-2::-1]):
        cut = CUT_COST if symbol.isupper() else 0
        while before[place] != after[place] + DELETE_COST:
            if before[place] == before[NEXT[place]] + INSERT_COST:
                edits, place = edits + INSERT, NEXT[place]
                continue
            kept = AFTER[symbol.lower()].get(place) if symbol != "-" else None
            keep = kept is not None and before[place] == after[kept] + cut
            edits, place = edits + (KEEP if keep else REROLE), kept if keep else NEXT[place]
            break
        else:
            edits += DELETE
    return edits, place


def cheapest_edits(symbols: str) -> tuple[int, str]:
    """Cost and edits, as their initials in order, that repair a conversation of these turns."""
    table, head = block_table(), len(symbols) % BLOCK
    blocks = [*symbols[:head], *(symbols[i : i + BLOCK] for i in range(head, len(symbols), BLOCK))]
    vectors, cost = [END], 0
    for block in reversed(blocks):
        vector, added = table[vectors[-1], block]
        vectors.append(vector)
        cost += added
    cost, place, edits = cost + vectors.pop()[START], START, []
    for block in blocks:
        found, place = _edits(block, vectors.pop(), place)
        edits.append(found)
    return cost, "".join(edits) + INSERT * (END[place] // INSERT_COST)


class _Conversation:
    """Takes the turns of one conversation, first without and then with their texts, and holds no text."""

    def __init__(self, conv_id):
        self.conv_id, self.symbols, self.faults = conv_id, bytearray(), {"blank": 0, "duplicate": 0, "truncated": 0}
        self.turns, self.low, self.last, self.illegal = 0, None, None, 0
        self.before, self.role, self.edits = None, None, None

    def look(self, turn, digest, role, fault) -> None:
        if fault != "blank" and (turn, digest) == self.before:
            fault = "duplicate"
        self.before = turn, digest
        if fault:
            self.faults[fault] += 1
        self.symbols += (role.upper() if fault == "truncated" else "-" if fault else role).encode()
        self.illegal += self.role is not None and self.role + role not in ("su", "ua", "au")
        self.role = role
        if turn is not None and turn != self.last:
            self.turns, self.low, self.last = self.turns + 1, turn if self.low is None else self.low, turn

    def decide(self) -> None:
        self.cost, self.edits = cheapest_edits(self.symbols.decode())
        self.at, self.place, self.hash, self.begun = 0, START, hashlib.sha256(), False

    def _write(self, role: str, text: str) -> None:
        self.hash.update(f"{chr(10) if self.begun else ''}{role}:{text}".encode("utf-8", "replace"))
        self.begun = True

    def _insert(self) -> None:
        while self.edits[self.at : self.at + 1] == INSERT:
            self._write(ROLES[self.place], "")
            self.at, self.place = self.at + 1, NEXT[self.place]

    def read(self, role: str, text: str) -> None:
        self._insert()
        edit, self.at = self.edits[self.at], self.at + 1
        if edit == KEEP:
            self._write(role, text)
            self.place = AFTER[role[0]][self.place]
        elif edit == REROLE:
            self._write(ROLES[self.place], text)
            self.place = NEXT[self.place]

    def result(self) -> tuple:
        if self.edits is None:
            self.decide()
        self._insert()
        gaps = self.last - self.low + 1 - self.turns if self.turns else 0
        return (self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, self.edits, self.hash.hexdigest())


RESULT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def _fault(text: Column, repeated: Column) -> Column:
    trimmed = F.rtrim(text, F.lit(SPACE))
    cut = ~F.right(trimmed, F.lit(1)).isin(".", "!", "?")
    return F.when(trimmed == "", "blank").when(repeated, "duplicate").when(cut, "truncated")


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """What is wrong with each conversation, and the cheapest edits that repair it.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns go by number, those without
    one first, and those of equal number by role and content. Each counts under its first
    fault: ``blank``, ``duplicate`` (role and text occur earlier), ``truncated`` (doesn't end a
    sentence). ``gaps`` counts missing numbers, ``illegal`` neighbours whose roles don't follow
    each other. ``audit`` has the initials of the edits Delete, Insert, Keep and Rerole;
    ``repaired_sha256`` is the hash of the repaired turns.

    A null role or text is like an empty one, and a null ``conv_id`` names a conversation of its
    own. Conversations in ``conversations`` (``conv_id``) that have no turns are empty ones.
    Other columns are ignored.

    A conversation's turns pass through a task in order, first without their texts and then
    with them, so a very long one needs as much memory as its edits, which are a single value.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"), digest.alias("digest"))
    # Few texts occur twice in a conversation; where they do first is counted in every task before it is shuffled.
    at = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn")
    again = rows.groupBy("conv_id", "digest").agg(F.min(at).alias("first"), F.max(at).alias("last")).filter("first != last")
    again = again.select(F.col("conv_id").alias("c"), F.col("digest").alias("d"), "first")
    looked = rows.join(again, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("digest") == F.col("d")), "left")
    initial = F.when(F.left("role", F.lit(1)).isin("s", "u", "a"), F.left("role", F.lit(1))).otherwise("x")
    fault = _fault(F.col("text"), F.coalesce(at > F.col("first"), F.lit(False)))
    none = F.lit(None).cast("string")
    parts = looked.select("conv_id", F.lit(1).alias("part"), "turn", "role", "digest", initial.alias("initial"), fault.alias("fault"), none.alias("text"))
    parts = parts.union(rows.select("conv_id", F.lit(2), "turn", "role", "digest", none, none, "text"))
    if conversations is not None:
        ids = conversations.select("conv_id").distinct()
        parts = parts.union(ids.select("conv_id", F.lit(0), F.lit(None), none, F.lit(None), none, none, none))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", *(f.split()[0] for f in RESULT.split(", "))]
        current = None
        for batch in batches:
            done = []
            for conv_id, part, turn, role, digest, initial, fault, text in zip(*(c.to_pylist() for c in batch.columns)):
                if current is None or conv_id != current.conv_id:
                    if current is not None:
                        done.append(current.result())
                    current = _Conversation(conv_id)
                if part == 1:
                    current.look(turn, digest, initial, fault)
                elif part == 2:
                    if current.edits is None:
                        current.decide()
                    current.read(role, text)
            if done:
                yield _rows(done, names, batch.schema.field("conv_id").type)
            kind = batch.schema.field("conv_id").type
        if current is not None:
            yield _rows([current.result()], names, kind)

    ordered = parts.repartition("conv_id").sortWithinPartitions("conv_id", "part", "turn", "role", "digest")
    return ordered.mapInArrow(run, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, {RESULT}")


def _rows(results: list[tuple], names: list[str], kind: pa.DataType) -> pa.RecordBatch:
    types = [kind, *[pa.int64()] * 6, pa.string(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*results), types)], names)
