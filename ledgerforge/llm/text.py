"""Whole Arrow text columns as NumPy arrays: words, hashes of spans, and n-grams of many documents at once.

A text column arrives as one buffer of UTF-8 bytes with the offset of each
document. Everything here works on that buffer, so no Python string is made
per word. Words are runs of bytes other than space and the controls 9 to 13.
Hashes have 64 bits, depend on the bytes alone, and are the same on every
machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

BLANK = np.zeros(256, bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly (the finishing steps of the SplitMix generator)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * BASE)


class Texts(NamedTuple):
    """``data[at[i]:at[i + 1]]`` are the UTF-8 bytes of document ``i``."""

    data: np.ndarray
    at: np.ndarray

    def sums(self, marks: np.ndarray) -> np.ndarray:
        """Per document, the sum of one value per byte."""
        total = np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])
        return total[self.at[1:]] - total[self.at[:-1]]


class Words(NamedTuple):
    """Word ``w`` covers the bytes ``start[w]`` to ``end[w]``; document ``i`` has the words ``at[i]`` to ``at[i + 1]``."""

    start: np.ndarray
    end: np.ndarray
    at: np.ndarray

    @property
    def doc(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.at) - 1), np.diff(self.at))


def texts_of(column: pa.Array, fold: bool = False) -> Texts:
    """The bytes of a string column; null counts as empty. ``fold`` lower-cases A to Z."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = pc.fill_null(column, "")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    body = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data else np.zeros(0, np.uint8)
    return Texts(LOWER[body] if fold else body, at - at[0])


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", most_bytes: int = 1_000_000, most_rows: int = 512) -> Iterator[pa.RecordBatch]:
    """Cuts Arrow batches so that each has few enough rows and bytes to work on in memory; a longer text comes alone."""
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        lo = 0
        while lo < batch.num_rows:
            before = size[lo - 1] if lo else 0
            hi = min(max(lo + 1, int(np.searchsorted(size, before + most_bytes, "right"))), lo + most_rows)
            yield batch.slice(lo, hi - lo)
            lo = hi


def words_of(texts: Texts) -> Words:
    data, at = texts
    solid = ~BLANK[data]
    filled = np.diff(at) > 0
    before = np.concatenate([[False], solid[:-1]]) if len(data) else solid
    after = np.concatenate([solid[1:], [False]]) if len(data) else solid
    before[at[:-1][filled]] = False
    after[at[1:][filled] - 1] = False
    start = np.flatnonzero(solid & ~before)
    return Words(start, np.flatnonzero(solid & ~after) + 1, np.searchsorted(start, at))


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse."""
    up, down = np.full(n, BASE, np.uint64), np.full(n, BASE_INVERSE, np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """At least the first ``n`` powers; what a usual slice needs is kept between calls."""
    return _powers(1 << 20) if n <= 1 << 20 else _powers.__wrapped__(n)


class SpanHash:
    """Hashes any span of a buffer in constant time from running sums of a polynomial over its bytes."""

    def __init__(self, data: np.ndarray):
        up, self.down = powers(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_CODES[data] * up[:len(data)], out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.down[start] + (end - start).astype(np.uint64))


def word_windows(codes: np.ndarray, words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each run of ``size`` words inside a document, and the index of its first word."""
    n = len(codes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * BASE + codes[k:k + n]
    doc = words.doc
    first = np.flatnonzero(doc[:n] == doc[size - 1:])
    return mix(total[first]), first


def byte_grams(texts: Texts, size: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Each run of ``size`` bytes inside a document as a number below ``2 ** bits``, and its document."""
    data, at = texts
    n = len(data) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    code = np.zeros(n, np.uint32)
    for k in range(size):
        code = code * np.uint32(0x01000193) + data[k:k + n]
    code = (code * np.uint32(0x9E3779B1)) >> np.uint32(32 - bits)
    counts = np.maximum(np.diff(at) - size + 1, 0)
    inside = np.ones(len(data), bool)
    for k in range(1, size):
        inside[np.maximum(at[1:] - k, at[:-1])[np.diff(at) > 0]] = False
    return code[inside[:n]].astype(np.int64), np.repeat(np.arange(len(at) - 1), counts)
