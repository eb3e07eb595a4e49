"""Quality rules for documents: repetition and length limits, and a calibrated n-gram classifier behind a fixed threshold.

The base rules reject texts of under 10 words and texts in which over a fifth
of the words lie in runs of five that occur twice or more. What passes is
judged by a logistic regression on hashed word and character n-grams, trained
on labelled quality rows and calibrated to probabilities.

The classifier learns from at most about ``most`` labelled rows (if they lack
a class, every text gets the share of good ones); every count
and score covers whole texts. Null texts count as empty, which the base rules
reject. Repeated rows are judged each.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerforge.llm.linear import Grams, fit_calibration, fit_logistic, scores, share_scores, sigmoid, training_rows, usual
from ledgerforge.llm.tables import labelled_texts, map_arrow
from ledgerforge.llm.text import BLANK, LOWER, SpanHash, Texts, mix, slices, texts_of, word_windows, words_of

SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))


class RuleModel(NamedTuple):
    grams: Grams
    weights: np.ndarray
    slope: float
    shift: float


def fit_rules(documents: DataFrame, labels: DataFrame, label: str = "quality", most: int = 3000, grams: Grams = Grams(4, 2, 15)) -> RuleModel:
    """Learns from the documents that ``labels`` (doc_id and a 0/1 column) marks."""
    rows, found = training_rows(labelled_texts(documents, labels, label, most), grams)
    good = (np.array(found) == "1").astype(float)
    if good.all() or not good.any():
        return RuleModel(grams, np.zeros((grams.columns + 1, 1), np.float32), 0.0, usual(good))
    apart = np.arange(len(good)) % 4 == 0
    weights = fit_logistic(rows.take(np.flatnonzero(~apart)), good[~apart, None], grams.columns)
    slope, shift = fit_calibration(scores(rows.take(np.flatnonzero(apart)), weights)[:, 0], good[apart])
    return RuleModel(grams, weights.astype(np.float32), slope, shift)


def _later_copies(doc: np.ndarray, keys: np.ndarray, n: int) -> np.ndarray:
    """Per document, how many keys equal an earlier one."""
    distinct = np.unique(mix(keys + mix(doc.astype(np.uint64))), return_index=True)[1]
    return np.bincount(doc, minlength=n) - np.bincount(doc[distinct], minlength=n)


def repeated_words(codes: np.ndarray, words, n: int, size: int = 5) -> np.ndarray:
    """Per document, the words that lie in a run of ``size`` words found twice or more in that document."""
    doc = words.doc
    keys, first = word_windows(codes, words, size)
    _, which, counts = np.unique(mix(keys + mix(doc[first].astype(np.uint64))), return_inverse=True, return_counts=True)
    again = first[counts[which] > 1]
    cover = np.bincount(again, minlength=len(codes) + 1) - np.bincount(again + size, minlength=len(codes) + 1)[:len(codes) + 1]
    return np.bincount(doc[np.cumsum(cover[:len(codes)]) > 0], minlength=n)


def text_counts(texts: Texts) -> dict[str, np.ndarray]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of each text."""
    data, at = texts
    n = len(at) - 1
    words, hashed = words_of(texts), SpanHash(data)
    breaks = np.flatnonzero(data == 10)
    start = np.unique(np.concatenate([at[:-1][np.diff(at) > 0], breaks + 1]))
    start = start[start < len(data)]
    end = np.searchsorted(breaks, start)
    doc = np.searchsorted(at, start, "right") - 1
    end = np.minimum(np.append(breaks, len(data))[end], at[doc + 1])
    filled = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    return {
        "n_words": np.diff(words.at),
        "word_chars": texts.sums(~BLANK[data] & ((data & 0xC0) != 0x80)),
        "n_symbols": texts.sums(SYMBOL[data]),
        "n_dup_lines": _later_copies(doc[filled], hashed(start[filled], end[filled]), n),
        "n_repeat_words": repeated_words(hashed(words.start, words.end), words, n),
    }


def verdicts(texts: Texts, model: RuleModel, least: float) -> dict[str, np.ndarray]:
    """The counts of each text, whether the base rules fail it, its score, and whether it is kept."""
    counts = text_counts(texts)
    failed = (counts["n_words"] < 10) | (100 * counts["n_repeat_words"] > 20 * counts["n_words"])
    score = sigmoid(model.slope * share_scores(Texts(LOWER[texts.data], texts.at), model.grams, model.weights)[:, 0] + model.shift)
    return {**counts, "base_failed": failed, "score": score, "kept": ~failed & (score >= least)}


def judge(documents: DataFrame, model: RuleModel, least: float = 0.3) -> DataFrame:
    """Counts and verdict of every row; ``least`` is the probability of good quality that a kept document needs."""

    def run(batches):
        for batch in slices(batches):
            yield {"doc_id": batch.column("doc_id"), **verdicts(texts_of(batch.column("text")), model, least)}

    return map_arrow(
        documents.select("doc_id", "text"), run,
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, score double, kept boolean",
    )


def accepted(documents: DataFrame, model: RuleModel, least: float = 0.3) -> DataFrame:
    """The rows that ``judge`` keeps, with all their columns."""

    def run(batches):
        for batch in slices(batches):
            yield batch.filter(pa.array(verdicts(texts_of(batch.column("text")), model, least)["kept"]))

    return documents.mapInArrow(run, documents.schema)
