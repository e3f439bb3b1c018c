"""A double-array trie (Aoe, 1989) of byte strings, with matching vectorized across start positions."""

from collections import deque
from collections.abc import Iterator, Mapping
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np

_ALPHABET_SIZE = 256


class DoubleArrayTrie(NamedTuple):
    """State `s` transitions on byte `b` to `t = base[s] + b` if `check[t] == s`. `value` is -1 for non-final states."""

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    def matches(
        self, data: np.ndarray, limits: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield `(length, starts, values)` by increasing length for keys in `data` that end by `limits[start]`."""
        starts = np.arange(len(data), dtype=np.int32)
        states = np.zeros(len(data), np.int32)
        length = 0
        while len(starts):
            next_states = self.base.take(states) + data.take(starts + length)
            length += 1
            valid = np.flatnonzero(self.check.take(next_states) == states)
            starts, states = starts[valid], next_states[valid]
            values = self.value.take(states)
            matched = np.flatnonzero(values >= 0)
            yield length, starts[matched], values[matched]
            in_bounds = np.flatnonzero(starts + length < limits.take(starts))
            starts = starts[in_bounds]
            states = states[in_bounds]


def build_trie(values: Mapping[bytes, int]) -> DoubleArrayTrie:
    """Build a trie using first-fit slot allocation for each state's children. Keys must not be empty."""
    occupied = bytearray(b"\1") + bytes(2 * _ALPHABET_SIZE)
    base, check, value = {}, {}, {}
    queue = deque([(0, 0, sorted(values))])
    # Single-child states fill the gaps left by multi-child states, so each kind has its own search cursor.
    cursors = {True: _ALPHABET_SIZE, False: _ALPHABET_SIZE}
    while queue:
        state, depth, keys = queue.popleft()
        if keys and len(keys[0]) == depth:
            value[state], keys = values[keys[0]], keys[1:]
        children = {
            byte: list(group) for byte, group in groupby(keys, itemgetter(depth))
        }
        if not children:
            continue
        min_byte, has_single_child = min(children), len(children) == 1
        slot = occupied.find(0, cursors[has_single_child])
        while any(occupied[slot - min_byte + byte] for byte in children):
            slot = occupied.find(0, slot + 1)
        cursors[has_single_child], base[state] = slot, slot - min_byte
        occupied.extend(bytes(max(slot + 3 * _ALPHABET_SIZE - len(occupied), 0)))
        for byte, group in children.items():
            child = base[state] + byte
            occupied[child], check[child] = 1, state
            queue.append((child, depth + 1, group))

    arrays = np.full((3, len(occupied)), [[0], [-1], [-1]], np.int32)
    for array, entries in zip(arrays, (base, check, value), strict=True):
        array[list(entries)] = list(entries.values())
    return DoubleArrayTrie(*arrays)
