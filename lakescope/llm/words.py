"""Words of whole Arrow batches and their hashes, computed with numpy on the UTF-8 bytes.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. Hashes are 64-bit and depend on nothing but the
word, so every task of a job agrees on them. A null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BYTE = np.random.default_rng(20).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_STEP = 0xD6E8FEB86659FD93
#: Words of more bytes are hashed one by one: a polynomial modulo 2^64 is weak on very long inputs.
_LONG_WORD = 256


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of an odd factor and of its inverse modulo 2^64, grown on demand."""

    def __init__(self, factor: int):
        self.factors = [np.uint64(factor), np.uint64(pow(factor, -1, 2**64))]
        self.tables = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.tables[0]) < n:
            for i, factor in enumerate(self.factors):
                table = np.full(n, factor)
                table[0] = 1
                self.tables[i] = np.multiply.accumulate(table)
        return self.tables[0][:n], self.tables[1][:n]


_of_bytes, _of_words = _Powers(_BASE), _Powers(_STEP)


class SpanHash:
    """Hashes of any spans of a sequence of 64-bit values, each in constant time."""

    def __init__(self, values: np.ndarray, powers: _Powers = _of_words):
        up, self.down = powers.upto(len(values) + 1)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * up[:-1], out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        length = (end - start).astype(np.uint64)
        return mix((self.sums[end] - self.sums[start]) * self.down[start] + length * np.uint64(_BASE))


class Words(NamedTuple):
    """Words of several texts in a row; word i spans data[start[i]:end[i]], text t owns words first[t] to first[t+1]."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    text_at: np.ndarray

    def hashes(self) -> np.ndarray:
        out = SpanHash(_BYTE[self.data], _of_bytes)(self.start, self.end)
        for i in np.flatnonzero(self.end - self.start > _LONG_WORD):
            out[i] = xxhash.xxh3_64_intdigest(self.data[self.start[i] : self.end[i]].tobytes())
        return out


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row and the offsets at which each begins, plus the end."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64, len(texts) + 1 + texts.offset)[texts.offset :]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[at[0] : at[-1]], at - at[0]


def split_words(texts: pa.Array, fold_case: bool = False) -> Words:
    """All words of the texts; fold_case lower-cases A to Z and leaves other letters alone."""
    data, at = utf8(texts)
    if fold_case:
        data = LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[at] = True
    start = np.flatnonzero(inside[1:-1] & (edge[:-1] | ~inside[:-2]))
    end = np.flatnonzero(inside[1:-1] & (edge[1:] | ~inside[2:])) + 1
    return Words(data, start, end, np.searchsorted(start, at), at)


def pieces(batches: Iterator[pa.RecordBatch], text: str, most: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most about ``most`` bytes of text, or one row.

    Whole texts stay together; this only bounds the memory of the numpy work.
    """
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            done = sizes[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(sizes, done + most, side="right")))
            yield batch.slice(at, to - at)
            at = to
