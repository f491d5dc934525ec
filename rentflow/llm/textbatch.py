"""Whole-batch text helpers for Arrow map functions: words, word hashes and shingles.

A batch's texts lie in one Arrow buffer, so words are found and hashed with a
few numpy passes over its bytes instead of a Python loop over words. Work is
cut into slices of bounded size, so memory does not grow with a batch; a
single long text forms a slice of its own.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.int64).astype(U64)
_SPACE = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers = {"up": np.ones(1, U64), "down": np.ones(1, U64)}


class Words(NamedTuple):
    """Words of several texts: byte ranges in ``data``, 64-bit hashes, and each text's first word (n + 1 entries)."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray
    running: np.ndarray

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hashes of any byte ranges; equal bytes have equal hashes wherever they stand."""
        return mix((self.running[ends] - self.running[starts]) * _power("down", len(self.running))[starts])


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows holding at most ``limit`` bytes of text each (or one row)."""
    ends = text_bytes(batch.column(column))[1][1:]
    row = 0
    while row < batch.num_rows:
        before = ends[row - 1] if row else 0
        stop = max(row + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(row, stop - row)
        row = stop
    give_back()


def give_back() -> None:
    """Hand freed memory back to the system, as Python workers live on through many stages and would keep it."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a string column; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, at, data = column.buffers()
    offsets = np.frombuffer(at, np.int64, len(column) + 1, column.offset * 8)
    first, last = int(offsets[0]), int(offsets[-1])
    held = np.frombuffer(data, np.uint8)[first:last] if data is not None and last > first else np.zeros(0, np.uint8)
    return held, offsets - first


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> U64(31))) * U64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> U64(29))) * U64(0x94D049BB133111EB)
    return h ^ (h >> U64(32))


def _power(kind: str, n: int) -> np.ndarray:
    if len(_powers[kind]) < n:
        steps = np.full(max(n, SLICE_BYTES), _BASE if kind == "up" else _BASE_INVERSE, U64)
        steps[0] = 1
        _powers[kind] = np.multiply.accumulate(steps)
    return _powers[kind][:n]


def words(column: pa.Array, lower: bool = True) -> Words:
    """White-space separated words of each text, A-Z folded to a-z when ``lower``."""
    data, offsets = text_bytes(column)
    if lower:
        data = _LOWER[data]
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(data, none, none, np.zeros(0, U64), np.zeros(len(offsets), np.int64), np.zeros(1, U64))
    space = _SPACE[data]
    cut = np.zeros(n + 1, bool)
    cut[offsets] = True
    before = np.empty(n, bool)
    before[0] = True
    before[1:] = space[:-1]
    starts = np.flatnonzero(~space & (before | cut[:-1]))
    after = np.empty(n, bool)
    after[-1] = True
    after[:-1] = space[1:]
    ends = np.flatnonzero(~space & (after | cut[1:])) + 1
    running = np.zeros(n + 1, U64)
    np.cumsum(_BYTE_VALUES[data] * _power("up", n), out=running[1:])
    found = Words(data, starts, ends, starts, np.searchsorted(starts, offsets), running)
    return found._replace(hashes=found.spans(starts, ends))


def shingle_sets(found: Words, size: int) -> list[np.ndarray]:
    """Each text's sorted distinct hashes of ``size`` consecutive words.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    h, out = found.hashes, []
    salts = mix(np.arange(1, size + 1, dtype=U64))
    rolled = np.zeros(max(0, len(h) - size + 1), U64)
    for k in range(size):
        rolled += mix(h[k:k + len(rolled)] + salts[k])
    rolled = mix(rolled)
    for a, b in zip(found.first[:-1].tolist(), found.first[1:].tolist()):
        if b - a >= size:
            out.append(np.unique(rolled[a:b - size + 1]))
        elif b > a:
            out.append(mix(mix(h[a:b] + salts[:b - a]).sum(keepdims=True) + U64(b - a)))
        else:
            out.append(h[:0])
    return out
