"""Minimal acyclic transducer from words to token ids, kept in one file that workers map into memory.

States with equal continuations are shared, so endings are stored once. Each
arc carries a number; their sum along a word is the word's place in the sorted
lexicon, which gives its ids. Whole arrays of words are looked up at once, one
byte a step.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import chain

import numpy as np


def _shared_states(words: list[bytes]) -> list[tuple[bool, dict[int, int]]]:
    """States (accepting, arcs) of the minimal automaton of sorted distinct words; arcs lead to earlier states, the last state is the start."""
    states: list[tuple[bool, dict[int, int]]] = []
    known: dict[tuple, int] = {}

    def settle(open_states: list[list], keep: int) -> None:
        """Give the states below depth ``keep`` their final number, which equal ones share."""
        while len(open_states) > keep:
            accepting, arcs, byte = open_states.pop()
            key = accepting, tuple(arcs.items())
            if key not in known:
                known[key] = len(states)
                states.append((accepting, arcs))
            if open_states:
                open_states[-1][1][byte] = known[key]

    path, last = [[False, {}, None]], b""
    for word in words:
        same = next((i for i, (a, b) in enumerate(zip(word, last)) if a != b), min(len(word), len(last)))
        settle(path, same + 1)
        path += [[False, {}, b] for b in word[same:]]
        path[-1][0], last = True, word
    settle(path, 1)
    states.append((path[0][0], path[0][1]))
    return states


def compile_lexicon(entries: Iterable[tuple[bytes, list[int]]]) -> np.ndarray:
    """The transducer of (word, ids) pairs with distinct words, as one array of integers for ``Lexicon``."""
    entries = sorted(entries)
    states = _shared_states([w for w, _ in entries])
    below, keys, targets, outputs = [], [], [], []
    for state, (accepting, arcs) in enumerate(states):
        words = int(accepting)
        for byte, target in arcs.items():
            keys.append(state << 8 | byte)
            targets.append(target)
            outputs.append(words)
            words += below[target]
        below.append(words)
    ends = np.cumsum([0, *(len(ids) for _, ids in entries)])
    ids = np.fromiter(chain.from_iterable(ids for _, ids in entries), np.int64, int(ends[-1]))
    sections = [np.array(s, np.int64) for s in (keys, targets, outputs, [a for a, _ in states], ends, ids)]
    return np.concatenate([[len(s) for s in sections], *sections])


class Lexicon:
    """Looks words up in the array that ``compile_lexicon`` made."""

    def __init__(self, held: np.ndarray):
        ends = np.cumsum([6, *held[:6]])
        self.keys, self.targets, self.outputs, self.accepting, self.ends, self.ids = (held[a:b] for a, b in zip(ends[:-1], ends[1:]))

    @classmethod
    def open(cls, path: str) -> Lexicon:
        """Map a file written by ``numpy.save`` into memory."""
        return cls(np.load(path, mmap_mode="r"))

    def find(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Place of each byte range's word in the lexicon, -1 where absent."""
        out = np.full(len(starts), -1)
        left, at = np.arange(len(starts)), starts
        state, place = np.full(len(starts), len(self.accepting) - 1), np.zeros(len(starts), np.int64)
        while len(left) and len(self.keys):
            done = at == ends[left]
            hit = done & (self.accepting[state] == 1)
            out[left[hit]] = place[hit]
            left, at, state, place = left[~done], at[~done], state[~done], place[~done]
            key = state << 8 | data[at]
            arc = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            on = self.keys[arc] == key
            left, at, arc, place = left[on], at[on] + 1, arc[on], place[on]
            state, place = self.targets[arc], place + self.outputs[arc]
        return out

    def ids_of(self, place: int) -> list[int]:
        """Token ids of the word at a place."""
        return self.ids[self.ends[place]:self.ends[place + 1]].tolist()
