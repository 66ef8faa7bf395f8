"""Byte automata: regular expressions to minimal transition tables, and table runs
over many texts at once.

`compile_starts` turns several regular expressions into one deterministic
automaton (position sets by subset construction, then partition refinement)
that reads bytes from right to left and tells where matches start;
`compile_match` gives the table that follows one match to its end.
`run_lanes` advances thousands of byte ranges through a table together, one
byte of each per step, so the work per byte is a few array reads.
"""

from __future__ import annotations

import re
import re._constants as sre
import re._parser as sre_parse
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

CATEGORIES = {
    sre.CATEGORY_DIGIT: frozenset(b"0123456789"),
    sre.CATEGORY_SPACE: frozenset(b" \t\n\r\f\v"),
    sre.CATEGORY_WORD: frozenset(
        b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789_"
    ),
}
CONTINUATION = frozenset(range(0x80, 0xC0))
#: Repeats counted higher than this are loosened when looking for starts.
COUNTED = 2


@dataclass(frozen=True)
class Automaton:
    """`table[state * width + classes[byte]]` is the next state; state 0 is the start.

    `accepts[state]` has bit k set when rule k matches what was read. `reset`
    is a byte that leads every state back to the start, or None.
    """

    table: np.ndarray
    classes: np.ndarray
    width: int
    accepts: np.ndarray
    reset: int | None


class _Positions:
    """Nondeterministic automaton under construction: byte moves and free moves."""

    def __init__(self, backward: bool) -> None:
        self.backward = backward
        self.free: list[list[int]] = []
        self.moves: list[tuple[frozenset[int], int] | None] = []

    def new(self) -> int:
        self.free.append([])
        self.moves.append(None)
        return len(self.free) - 1

    def move(self, start: int, allowed: frozenset[int], end: int) -> None:
        step = self.new()
        self.free[start].append(step)
        self.moves[step] = (allowed, end)

    def add_character(self, start: int, allowed: frozenset[int]) -> int:
        """One character; one outside ASCII is a first byte and its continuation bytes."""
        end = self.new()
        if not allowed & CONTINUATION:
            self.move(start, allowed, end)
        elif self.backward:
            rest = self.new()
            self.free[start].append(rest)
            self.move(rest, CONTINUATION, rest)
            self.move(rest, allowed - CONTINUATION, end)
        else:
            self.move(start, allowed - CONTINUATION, end)
            self.move(end, CONTINUATION, end)
            start, end = end, self.new()
            self.free[start].append(end)
        return end

    def add(self, items, start: int, fold: bool = False, loose: bool = False) -> int:
        """Append the parsed pattern after `start`; return the state where it ends."""
        for op, value in reversed(items) if self.backward else items:
            if op in (sre.LITERAL, sre.NOT_LITERAL, sre.IN, sre.ANY):
                start = self.add_character(start, _byte_set(op, value, fold))
            elif op is sre.SUBPATTERN:
                start = self.add(value[3], start, fold or bool(value[1] & re.IGNORECASE), loose)
            elif op is sre.BRANCH:
                end = self.new()
                for branch in value[1]:
                    self.free[self.add(branch, start, fold, loose)].append(end)
                start = end
            elif op in (sre.MAX_REPEAT, sre.MIN_REPEAT):
                low, high, body = value
                if loose and (low > COUNTED or COUNTED < high < sre.MAXREPEAT):
                    low, high = min(low, 1), sre.MAXREPEAT
                for _ in range(low):
                    start = self.add(body, start, fold, loose)
                if high is sre.MAXREPEAT:
                    loop = self.new()
                    self.free[start].append(loop)
                    self.free[self.add(body, loop, fold, loose)].append(loop)
                    start = loop
                else:
                    end = self.new()
                    self.free[start].append(end)
                    for _ in range(high - low):
                        start = self.add(body, start, fold, loose)
                        self.free[start].append(end)
                    start = end
            else:
                raise ValueError(f"unsupported in a byte rule: {op}")
        return start

    def closure(self, states) -> frozenset[int]:
        seen, todo = set(states), list(states)
        while todo:
            for nxt in self.free[todo.pop()]:
                if nxt not in seen:
                    seen.add(nxt)
                    todo.append(nxt)
        return frozenset(seen)


def _byte_set(op, value, fold: bool) -> frozenset[int]:
    if op is sre.ANY:
        return frozenset(range(256)) - {10}
    parts = value if op is sre.IN else [(sre.LITERAL, value)]
    found: set[int] = set()
    negate = op is sre.NOT_LITERAL
    for kind, arg in parts:
        if kind is sre.NEGATE:
            negate = True
        elif kind is sre.LITERAL:
            found.add(arg)
        elif kind is sre.RANGE:
            found.update(range(arg[0], arg[1] + 1))
        elif kind is sre.CATEGORY and arg in CATEGORIES:
            found |= CATEGORIES[arg]
        else:
            raise ValueError(f"unsupported in a byte class: {kind} {arg}")
    if fold:
        found |= {ord(chr(b).swapcase()) for b in found if b < 128}
    return frozenset(range(256)) - found if negate else frozenset(found)


def compile_starts(patterns: Sequence[str]) -> Automaton:
    """One minimal automaton for all rules that marks where their matches start.

    It reads a text from its last byte to its first. Counts in a rule that has
    other parts as well are loosened to keep the table small, so a marked place
    may turn out to start no match, but no start is missed.
    """
    parsed = [sre_parse.parse(p.encode("latin-1")) for p in patterns]
    return _compile(parsed, [len(p) > 1 for p in parsed], backward=True)


def compile_match(*patterns: str) -> Automaton:
    """A minimal automaton that follows matches from a given start, counts included.

    Once no pattern can match any more it stays in a state that only leads to itself.
    """
    parsed = [sre_parse.parse(p.encode("latin-1")) for p in patterns]
    return _compile(parsed, [False] * len(parsed), backward=False)


def _compile(parsed: list, loose: list[bool], backward: bool) -> Automaton:
    """Patterns over bytes, at most 31, of literals, classes, groups, alternation and repetition.

    A backward automaton looks for matches that end anywhere.
    """
    if len(parsed) > 31:
        raise ValueError("at most 31 rules fit one automaton")
    net = _Positions(backward)
    start, finals = net.new(), {}
    for k, items in enumerate(parsed):
        end = net.add(items, start, loose=loose[k])
        finals[end] = finals.get(end, 0) | 1 << k

    # Bytes that no rule tells apart share one column of the table.
    sets = sorted({m[0] for m in net.moves if m}, key=sorted)
    signature = [tuple(b in s for s in sets) for b in range(256)]
    order = {sig: i for i, sig in enumerate(dict.fromkeys(signature))}
    classes = np.array([order[sig] for sig in signature], np.uint8)
    examples = [signature.index(sig) for sig in order]

    first = net.closure([start])
    always = first if backward else frozenset()
    index, todo, rows, accepts = {first: 0}, [first], [], []
    for states in todo:
        accepts.append(sum({finals[s] for s in states if s in finals}))
        row = []
        for byte in examples:
            reached = {m[1] for s in states if (m := net.moves[s]) and byte in m[0]}
            target = net.closure(reached) | always
            if target not in index:
                index[target] = len(index)
                todo.append(target)
            row.append(index[target])
        rows.append(row)
    table, accept = _minimise(np.array(rows, np.int64), np.array(accepts, np.int64))
    back = [b for b in range(256) if (table[:, classes[b]] == 0).all()]
    reset = 10 if 10 in back else (back[0] if back else None)
    return Automaton(
        table.astype(np.int32).ravel(), classes, len(examples), accept.astype(np.int32), reset
    )


def _minimise(rows: np.ndarray, accepts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge states that no continuation tells apart; the start stays state 0."""
    block = np.unique(accepts, return_inverse=True)[1]
    while True:
        _, finer = np.unique(
            np.column_stack([block, block[rows]]), axis=0, return_inverse=True
        )
        finer = finer.ravel()
        if finer.max() == block.max():
            break
        block = finer
    _, first = np.unique(block, return_index=True)
    rank = np.argsort(np.argsort(first))  # blocks numbered by their first state
    merged = first[np.argsort(rank)]
    return rank[block[rows[merged]]], accepts[merged]


def run_lanes(
    table: np.ndarray,
    width: int,
    symbols: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    visit: Callable[[np.ndarray, np.ndarray, np.ndarray], None],
) -> None:
    """Run every range of `symbols` through the table from state 0, side by side.

    After each step `visit(lanes, positions, values)` gets the ranges still
    running, the positions read and the table values found. The low 24 bits
    of a value are the next state; a table may use the bits above as marks.
    """
    lanes = np.argsort(-lengths, kind="stable")
    ends = np.sort(lengths)
    at = starts[lanes].astype(np.int64)
    state = np.zeros(len(lanes), np.int64)
    longest = int(ends[-1]) if len(ends) else 0
    alive = len(ends) - np.searchsorted(ends, np.arange(longest), side="right")
    for n in alive.tolist():
        at, state = at[:n], state[:n]
        value = table[state * width + symbols[at]]
        visit(lanes[:n], at, value)
        state = value & 0xFFFFFF
        at = at + 1
