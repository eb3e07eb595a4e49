"""Scores documents for quality with a support vector machine over naive Bayes features.

Each n-gram that a document contains counts once, scaled by how much likelier
documents of class 1 are to contain it (the log-count ratio of naive Bayes).
A linear model with hinge loss is fitted to these features by dual coordinate
descent, and its margins are turned into probabilities on training rows kept
apart for that.

The model is fitted on at most about ``most`` labelled rows and scores every
whole text. If the labels lack a class, every text gets the share of class 1. Texts without an n-gram, null ones included, get the score of the
intercept alone. Repeated rows are scored each.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from ledgerforge.llm.linear import Grams, Rows, fit_calibration, sigmoid, training_rows, usual
from ledgerforge.llm.tables import labelled_texts, map_arrow
from ledgerforge.llm.text import Texts, slices, texts_of


class QualityModel(NamedTuple):
    grams: Grams
    weights: np.ndarray
    intercept: float
    slope: float
    shift: float


def log_count_ratios(rows: Rows, positive: np.ndarray, columns: int, smooth: float = 1.0) -> np.ndarray:
    """For each n-gram, the log of its share of class 1's n-grams over its share of class 0's."""
    of_one = positive[rows.row]
    one = smooth + np.bincount(rows.column[of_one], minlength=columns)
    zero = smooth + np.bincount(rows.column[~of_one], minlength=columns)
    return np.log(one / one.sum()) - np.log(zero / zero.sum())


def dual_coordinate_descent(rows: Rows, signs: np.ndarray, columns: int, cost: float = 1.0, passes: int = 20) -> np.ndarray:
    """Weights (the last is the intercept) of a linear model with hinge loss, one dual variable at a time."""
    weights, dual = np.zeros(columns + 1), np.zeros(len(signs))
    norms = 1 + np.bincount(rows.row, rows.value.astype(float) ** 2, len(signs))
    order = np.random.default_rng(0)
    for _ in range(passes):
        for i in order.permutation(len(signs)):
            span = slice(rows.at[i], rows.at[i + 1])
            column, value = rows.column[span], rows.value[span]
            slope = signs[i] * (weights[column] @ value + weights[-1]) - 1
            new = min(max(dual[i] - slope / norms[i], 0.0), cost)
            if new != dual[i]:
                step = (new - dual[i]) * signs[i]
                weights[column] += step * value
                weights[-1] += step
                dual[i] = new
    return weights


def _scaled(rows: Rows, ratios: np.ndarray) -> Rows:
    """Indicators times ratios, divided by the root of the number of distinct n-grams so that long texts don't dominate."""
    return rows._replace(value=ratios[rows.column] / np.sqrt(np.diff(rows.at))[rows.row])


def fit_quality(documents: DataFrame, labels: DataFrame, label: str = "quality", most: int = 3000, grams: Grams = Grams(4, 1, 16)) -> QualityModel:
    """Learns from the documents that ``labels`` (doc_id and a 0/1 column) marks."""
    rows, found = training_rows(labelled_texts(documents, labels, label, most), grams)
    positive = np.array(found) == "1"
    if positive.all() or not positive.any():
        return QualityModel(grams, np.zeros(grams.columns, np.float32), 0.0, 0.0, usual(positive))
    apart = np.arange(len(positive)) % 4 == 0
    learn, check = rows.take(np.flatnonzero(~apart)), rows.take(np.flatnonzero(apart))
    ratios = log_count_ratios(learn, positive[~apart], grams.columns)
    weights = dual_coordinate_descent(_scaled(learn, ratios), np.where(positive[~apart], 1.0, -1.0), grams.columns)
    held = _scaled(check, ratios)
    margins = np.bincount(held.row, held.value * weights[held.column], len(held.at) - 1) + weights[-1]
    slope, shift = fit_calibration(margins, positive[apart].astype(float))
    return QualityModel(grams, (weights[:-1] * ratios).astype(np.float32), float(weights[-1]), slope, shift)


def quality_scores(texts: Texts, model: QualityModel) -> np.ndarray:
    column, doc = model.grams.find(texts)
    n = len(texts.at) - 1
    present = np.zeros((n, model.grams.columns), bool)
    present[doc, column] = True
    distinct = np.maximum(present.sum(axis=1), 1)
    doc, column = np.nonzero(present)
    margins = np.bincount(doc, model.weights[column], n) / np.sqrt(distinct) + model.intercept
    return sigmoid(model.slope * margins + model.shift)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and the probability of class 1 for every row."""

    def score(batches):
        for batch in slices(batches, most_rows=128):
            yield {"doc_id": batch.column("doc_id"), "score": quality_scores(texts_of(batch.column("text"), fold=True), model)}

    return map_arrow(documents.select("doc_id", "text"), score, "doc_id long, score double")
