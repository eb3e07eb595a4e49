"""Word shingles of texts and their SuperMinHash signatures.

A signature has one value per slot. Each shingle visits the slots in an order
of its own and offers each the rank of its visit, with a random fraction. A
slot keeps the smallest offer. Because a shingle's ranks differ between slots,
the slots vary less together than independent hashes do, and a text is
finished as soon as every slot has an offer: later visits have higher ranks.
The share of slots in which two signatures agree estimates the similarity of
the two sets of shingles.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from ledgerforge.llm.text import BASE, SpanHash, Texts, mix, word_windows, words_of

#: A prime, so that steps of any size through the slots visit each once.
SLOTS = 127
EMPTY = np.iinfo(np.uint64).max


class Shingles(NamedTuple):
    """Distinct shingles: document ``i`` has ``codes[at[i]:at[i + 1]]``, in ascending order."""

    codes: np.ndarray
    at: np.ndarray

    @property
    def doc(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.at) - 1), np.diff(self.at))


def shingles_of(texts: Texts, size: int) -> Shingles:
    """Runs of ``size`` words; a text with fewer words has all of them as its only shingle, one without words has none."""
    words = words_of(texts)
    codes = SpanHash(texts.data)(words.start, words.end)
    found, first = word_windows(codes, words, size)
    doc = words.doc[first]
    counts = np.diff(words.at)
    short = np.flatnonzero((counts > 0) & (counts < size))
    total = np.zeros(len(short), np.uint64)
    for k in range(size - 1):
        more = counts[short] > k
        total[more] = mix(total[more] * BASE + codes[words.at[short[more]] + k])
    found, doc = np.concatenate([found, total]), np.concatenate([doc, short])
    order = np.lexsort((found, doc))
    found, doc = found[order], doc[order]
    new = np.append(True, (found[1:] != found[:-1]) | (doc[1:] != doc[:-1])) if len(found) else np.zeros(0, bool)
    return Shingles(found[new], np.searchsorted(doc[new], np.arange(len(counts) + 1)))


def signatures(shingles: Shingles) -> np.ndarray:
    """One row of ``SLOTS`` values per document; a document without shingles has only ``EMPTY``."""
    n = len(shingles.at) - 1
    values = np.full(n * SLOTS, EMPTY)
    doc, code = shingles.doc, shingles.codes
    spread = mix(code ^ BASE)
    slot = (spread % np.uint64(SLOTS)).astype(np.int64)
    stride = 1 + ((spread >> np.uint64(20)) % np.uint64(SLOTS - 1)).astype(np.int64)
    for rank in range(SLOTS):
        offer = np.uint64(rank << 48) | (mix(code ^ mix(np.array([rank], np.uint64))) >> np.uint64(16))
        np.minimum.at(values, doc * SLOTS + slot, offer)
        open_slots = (values.reshape(n, SLOTS) == EMPTY).any(axis=1)
        going = open_slots[doc]
        if not going.any():
            break
        doc, code, slot, stride = doc[going], code[going], slot[going], stride[going]
        slot = (slot + stride) % SLOTS
    return values.reshape(n, SLOTS)


def band_keys(values: np.ndarray, rows: int) -> np.ndarray:
    """Hashes of every ``rows`` neighbouring slots: texts that agree in a band have equal keys there."""
    bands = values.shape[1] // rows
    total = np.zeros((len(values), bands), np.uint64)
    for k in range(rows):
        total = mix(total * BASE + values[:, k:bands * rows:rows])
    return mix(total + np.arange(1, bands + 1, dtype=np.uint64) * BASE)
