"""Compiles regular expressions into deterministic automata over bytes.

The expressions are read by Python's own parser and may use literals, classes, groups,
alternatives and greedy repeats. States are found by subset construction, merged where no
input tells them apart, and laid out as one transition array.
"""

from __future__ import annotations

from re import _constants as op
from re import _parser

import numpy as np


class _Parts:
    """States of a nondeterministic automaton: moves on sets of bytes, and free moves."""

    def __init__(self):
        self.moves: list[list[tuple[frozenset[int], int]]] = []
        self.free: list[list[int]] = []

    def state(self) -> int:
        self.moves.append([])
        self.free.append([])
        return len(self.moves) - 1

    def add(self, items, at: int) -> int:
        """Append a parsed expression after state ``at``; returns the state that it ends in."""
        for kind, value in items:
            if kind in (op.LITERAL, op.IN):
                after = self.state()
                self.moves[at].append((_bytes(kind, value), after))
                at = after
            elif kind is op.SUBPATTERN:
                at = self.add(value[-1], at)
            elif kind is op.BRANCH:
                after = self.state()
                for branch in value[1]:
                    self.free[self.add(branch, at)].append(after)
                at = after
            elif kind is op.MAX_REPEAT:
                at = self._repeat(*value, at)
            else:
                raise ValueError(f"not supported in a rule: {kind}")
        return at

    def _repeat(self, least: int, most: int, items, at: int) -> int:
        for _ in range(least):
            at = self.add(items, at)
        if most is op.MAXREPEAT:
            loop = self.state()
            self.free[at].append(loop)
            self.free[self.add(items, loop)].append(loop)
            return loop
        after = self.state()
        for _ in range(most - least):
            self.free[at].append(after)
            at = self.add(items, at)
        self.free[at].append(after)
        return after

    def closed(self, states: set[int]) -> frozenset[int]:
        seen, left = set(states), list(states)
        while left:
            new = set(self.free[left.pop()]) - seen
            seen |= new
            left += new
        return frozenset(seen)


def _bytes(kind, value) -> frozenset[int]:
    if kind is op.LITERAL:
        value = [(kind, value)]
    found, without = set(), False
    for part, x in value:
        if part is op.NEGATE:
            without = True
        elif part is op.LITERAL:
            found.add(x)
        elif part is op.RANGE:
            found |= set(range(x[0], x[1] + 1))
        else:
            raise ValueError(f"not supported in a class: {part}")
    return frozenset(range(256)) - found if without else frozenset(found)


def compile_rules(patterns: list[bytes], anywhere: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The transition array (state, byte) and which states accept; state 0 is the start.

    With ``anywhere``, a match may begin at any byte, and an accepting state is never left.
    """
    parts = _Parts()
    start = parts.state()
    if anywhere:
        parts.moves[start].append((frozenset(range(256)), start))
    ends = {parts.add(_parser.parse(p), start) for p in patterns}
    # Bytes that every move treats alike share a column until the end.
    sets = list({bytes_ for moves in parts.moves for bytes_, _ in moves})
    alike: dict[tuple[bool, ...], list[int]] = {}
    for b in range(256):
        alike.setdefault(tuple(b in s for s in sets), []).append(b)
    first = parts.closed({start})
    number, left, table = {first: 0}, [first], []
    for states in left:  # grows as new sets of states are met
        if anywhere and states & ends:
            table.append([number[states]] * len(alike))
            continue
        moves = [move for s in states for move in parts.moves[s]]
        table.append([])
        for b, *_ in alike.values():
            after = parts.closed({to for bytes_, to in moves if b in bytes_})
            if after not in number:
                number[after] = len(left)
                left.append(after)
            table[-1].append(number[after])
    column = np.empty(256, np.int64)
    for i, own in enumerate(alike.values()):
        column[own] = i
    table, accepts = minimised(np.array(table), np.array([bool(s & ends) for s in left]))
    return table[:, column], accepts


def minimised(table: np.ndarray, accepts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same automaton with its equivalent states merged."""
    group, count = accepts.astype(np.int64), 0
    while count != len(np.unique(group)):
        count = len(np.unique(group))
        _, first, group = np.unique(np.column_stack([group, group[table]]), axis=0, return_index=True, return_inverse=True)
        group = group.reshape(-1)
    order = np.argsort(first)  # the start state comes first again
    place = np.argsort(order)
    return place[group[table[first[order]]]], accepts[first[order]]
