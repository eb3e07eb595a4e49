"""Linear models over hashed word and character n-grams, trained on bounded samples and applied to whole texts.

A document's features are the shares of its n-grams: how often each occurs,
divided by the number of n-grams. Training sees one sparse row per document,
made where the document is stored, so no text reaches the driver.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerforge.llm.tables import map_arrow
from ledgerforge.llm.text import SpanHash, Texts, byte_grams, slices, texts_of, word_windows, words_of


class Grams(NamedTuple):
    """Which n-grams count, each kind hashed into ``2 ** bits`` columns.

    All runs of one word three times over share a column, the last of the single words.
    """

    characters: int = 3
    words: int = 0
    bits: int = 15

    @property
    def columns(self) -> int:
        return (1 + self.words) << self.bits

    def find(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The column of every n-gram occurrence, and its document."""
        column, doc = byte_grams(texts, self.characters, self.bits)
        if not self.words:
            return column, doc
        words = words_of(texts)
        codes, owner = SpanHash(texts.data)(words.start, words.end), words.doc
        columns, docs = [column], [doc]
        for size in range(1, self.words + 1):
            found, first = word_windows(codes, words, size)
            columns.append((found >> np.uint64(64 - self.bits)).astype(np.int64) + (size << self.bits))
            docs.append(owner[first])
        again = np.flatnonzero((codes[2:] == codes[1:-1]) & (codes[2:] == codes[:-2]) & (owner[2:] == owner[:-2]))
        columns.append(np.full(len(again), (2 << self.bits) - 1))
        docs.append(owner[again])
        return np.concatenate(columns), np.concatenate(docs)


class Rows(NamedTuple):
    """Sparse rows: row ``i`` has ``value[at[i]:at[i + 1]]`` in ``column[at[i]:at[i + 1]]``."""

    at: np.ndarray
    column: np.ndarray
    value: np.ndarray

    def take(self, chosen: np.ndarray) -> Rows:
        spans = [slice(self.at[i], self.at[i + 1]) for i in chosen]
        sizes = [s.stop - s.start for s in spans]
        column, value = ([x[s] for s in spans] or [x[:0]] for x in (self.column, self.value))
        return Rows(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64), np.concatenate(column), np.concatenate(value))

    @property
    def row(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.at) - 1), np.diff(self.at))


def training_rows(labelled: DataFrame, grams: Grams) -> tuple[Rows, list]:
    """The n-gram shares and the labels of a bounded table (text, label), in an order that depends on the rows alone."""

    def find(batches):
        for batch in slices(batches):
            column, doc = grams.find(texts_of(batch.column("text"), fold=True))
            keys, counts = np.unique(doc * grams.columns + column, return_counts=True)
            total = np.bincount(doc, minlength=len(batch))
            at = np.searchsorted(keys, np.arange(len(batch) + 1) * grams.columns).astype(np.int32)
            yield {
                "label": batch.column("label").cast(pa.string()),
                "column": pa.ListArray.from_arrays(at, pa.array((keys % grams.columns).astype(np.int32))),
                "value": pa.ListArray.from_arrays(at, pa.array((counts / total[keys // grams.columns]).astype(np.float32))),
            }

    table = map_arrow(labelled.select("text", "label"), find, "label string, column array<int>, value array<float>").toArrow()
    columns, values = table.column("column").combine_chunks(), table.column("value").combine_chunks()
    rows = Rows(columns.offsets.to_numpy().astype(np.int64), columns.values.to_numpy(), values.values.to_numpy())
    places = np.arange(len(columns.values)) - np.repeat(rows.at[:-1], np.diff(rows.at))
    checks = np.bincount(rows.row, rows.column * (places % 997 + 1.0), len(table))
    order = np.argsort(checks, kind="stable")
    labels = table.column("label").to_pylist()
    return rows.take(order), [labels[i] for i in order]


def scores(rows: Rows, weights: np.ndarray) -> np.ndarray:
    """One score per row and column of ``weights``, whose last line is the intercept."""
    row, n = rows.row, len(rows.at) - 1
    return np.stack([np.bincount(row, rows.value * w[rows.column], n) + w[-1] for w in weights.T], axis=1)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def usual(labels: np.ndarray) -> float:
    """The log odds of label 1 among ``labels``, one half where there are none."""
    return float(np.log((labels.sum() + 1) / ((len(labels) - labels.sum()) + 1)))


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def fit_logistic(rows: Rows, targets: np.ndarray, columns: int, link=sigmoid, passes: int = 12, together: int = 32, rate: float = 0.5) -> np.ndarray:
    """Weights (columns + 1, outputs) of logistic models by adaptive gradient steps over small groups of rows.

    ``targets`` holds one column of 0 and 1 per output; ``link`` is ``softmax`` for classes that exclude each other.
    """
    weights = np.zeros((columns + 1, targets.shape[1]))
    seen = np.full_like(weights, 1e-12)
    n = len(targets)
    groups = [(rows.take(np.arange(lo, min(lo + together, n))), targets[lo:lo + together]) for lo in range(0, n, together)]
    for _ in range(passes):
        for some, wanted in groups:
            error = link(scores(some, weights)) - wanted
            row = some.row
            for k in range(targets.shape[1]):
                step = np.append(np.bincount(some.column, some.value * error[row, k], columns), error[:, k].mean())
                seen[:, k] += step ** 2
                weights[:, k] -= rate * step / np.sqrt(seen[:, k])
    return weights


def fit_calibration(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and intercept that turn margins into probabilities: logistic regression with softened labels."""
    good, bad = labels.sum(), (1 - labels).sum()
    wanted = np.where(labels == 1, (good + 1) / (good + 2), 1 / (bad + 2))
    scale = margins.std() or 1.0
    x = np.stack([margins / scale, np.ones(len(margins))], axis=1)
    found = np.zeros(2)
    for _ in range(50):
        p = sigmoid(x @ found)
        slope = x.T @ (p - wanted) + 1e-3 * found
        found -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), slope)
    return float(found[0] / scale), float(found[1])


def share_scores(texts: Texts, grams: Grams, weights: np.ndarray) -> np.ndarray:
    """Scores of whole texts: the mean weight of their n-grams plus the intercept."""
    column, doc = grams.find(texts)
    n = len(texts.at) - 1
    total = np.maximum(np.bincount(doc, minlength=n), 1)
    return np.stack([np.bincount(doc, w[column], n) / total + w[-1] for w in weights.T], axis=1)
