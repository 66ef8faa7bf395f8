"""Suffix arrays of byte strings by induced sorting, with queues that live on disk.

Only suffixes that start a rise after a fall are sorted by comparison. From
their order the falling suffixes follow in one scan over the bytes in ascending
order, and the rising ones in one descending scan: a suffix that has its turn
puts its predecessor at the end of the queue of that predecessor's first byte.
Long queues are files. The text, the names and the finished order stay in
memory, so a text must fit there together with several positions per byte.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable

import numpy as np

#: Bytes of a queue that wait in memory before its file is made.
WAITING = 1 << 16


class ByteQueues:
    """256 queues of positions, the long ones in temporary files that vanish when closed."""

    def __init__(self) -> None:
        self.files: dict[int, object] = {}
        self.kind = np.dtype(np.int64)

    def put(self, positions: np.ndarray, first: np.ndarray) -> None:
        """Append positions, in their order, to the queues of their first bytes."""
        if len(positions) == 0:
            return
        self.kind = positions.dtype
        order = np.argsort(first, kind="stable")
        positions, first = positions[order], first[order]
        cuts = [0, *(np.flatnonzero(first[1:] != first[:-1]) + 1).tolist(), len(first)]
        for start, end in zip(cuts, cuts[1:]):
            byte = int(first[start])
            if byte not in self.files:
                self.files[byte] = tempfile.SpooledTemporaryFile(WAITING)
            self.files[byte].write(positions[start:end].tobytes())

    def take(self, byte: int) -> np.ndarray:
        """Everything put in one queue, which is then gone."""
        file = self.files.pop(byte, None)
        if file is None:
            return np.empty(0, self.kind)
        with file:
            file.seek(0)
            return np.frombuffer(file.read(), self.kind)


def rising(data: np.ndarray) -> np.ndarray:
    """True where a suffix is smaller than the next one; the end counts as smaller than any byte."""
    last = np.flatnonzero(np.r_[data[1:] != data[:-1], True])  # of each run of one byte
    runs = data[last]
    return np.repeat(np.r_[runs[:-1] < runs[1:], False], np.diff(last, prepend=-1))


def _scan(data: np.ndarray, rises: np.ndarray, seeds: ByteQueues, want: bool, up: bool) -> Callable[[int], np.ndarray]:
    """Induce all suffixes of one kind from sorted seeds; returns them by first byte."""
    queues, done = ByteQueues(), {}
    if up and not rises[-1]:
        queues.put(np.array([len(data) - 1], seeds.kind), data[-1:])  # its successor is the empty suffix, the smallest

    def push(turn: np.ndarray) -> None:
        before = turn[turn > 0] - 1
        before = before[rises[before] == want]
        queues.put(before, data[before])

    for byte in range(256) if up else range(255, -1, -1):
        own = []
        while len(turn := queues.take(byte)):  # again as long as runs of this byte continue
            own.append(turn)
            push(turn)
        push(seeds.take(byte))
        done[byte] = np.concatenate(own) if own else np.empty(0, seeds.kind)
    return done


def induce(data: np.ndarray, rises: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the sorted suffixes that start a rise after a fall."""
    seeds = ByteQueues()
    seeds.put(starts, data[starts])
    falling = _scan(data, rises, seeds, want=False, up=True)
    seeds = ByteQueues()
    for part in falling.values():
        seeds.put(part[::-1], data[part])
    climbing = _scan(data, rises, seeds, want=True, up=False)
    return np.concatenate([p for b in range(256) for p in (falling[b], climbing[b][::-1])])


def suffix_array(data: np.ndarray, reach: int) -> np.ndarray:
    """Start positions of all suffixes of `data`, ordered by their first `reach` bytes at least."""
    if len(data) == 0:
        return np.empty(0, np.int64)
    rises = rising(data)
    starts = np.flatnonzero(rises & np.r_[False, ~rises[:-1]]).astype(np.int32 if len(data) < 1 << 31 else np.int64)
    if len(starts) == 0:
        return induce(data, rises, starts)
    # A first induction sorts these suffixes up to the next start; equal stretches share a name.
    order = induce(data, rises, starts)
    number = np.full(len(data), -1, starts.dtype)
    number[starts] = np.arange(len(starts))
    number = number[order]
    order, number = order[number >= 0], number[number >= 0]
    lengths = np.diff(starts, append=len(data) - 1)[number] + 1
    same = lengths[1:] == lengths[:-1]
    for step in range(int(lengths.max())):
        near = np.flatnonzero(same & (lengths[1:] > step))
        if len(near) == 0:
            break
        same[near] = data[order[1:][near] + step] == data[order[:-1][near] + step]
    names = np.empty(len(starts), np.int64)
    names[number] = np.r_[0, np.cumsum(~same)]
    # Names of 1, 2, 4, ... stretches of two bytes or more, until all differ or cover `reach` bytes.
    covered = 1
    while names.max() + 1 < len(names) and 2 * covered < reach:
        later = np.r_[names[covered:], np.full(min(covered, len(names)), -1)][: len(names)]
        names = np.unique(names * (len(names) + 1) + later + 1, return_inverse=True)[1]
        covered *= 2
    return induce(data, rises, starts[np.argsort(names, kind="stable")])
