"""Identifies the language of documents with error-correcting output codes.

Every language has a codeword, and one binary n-gram classifier predicts each
bit. A text gets the language whose codeword costs least: the sum over bits
of the classifier's logistic loss against the codeword's bit, weighted by how
reliable that classifier was on rows kept apart. A wrong bit is outvoted by
the others. Texts whose two cheapest codewords cost nearly the same are
flagged as ambiguous.

Classifiers learn from at most about ``most`` rows of each language and read
whole texts. Texts that are null or have no letter get ``und`` with score 0. With no
language to learn from, all get ``und``.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerforge.llm.linear import Grams, fit_logistic, scores, share_scores, softmax, training_rows
from ledgerforge.llm.tables import bounded_sample, map_arrow
from ledgerforge.llm.text import Texts, slices, texts_of

ASCII_LETTER = np.zeros(256, bool)
ASCII_LETTER[65:91] = ASCII_LETTER[97:123] = True


class LanguageModel(NamedTuple):
    grams: Grams
    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    trust: np.ndarray


def codewords(classes: int, bits: int = 31) -> np.ndarray:
    """One row of -1 and 1 per class: every way to split few classes in two, else ``bits`` even splits drawn far apart."""
    if classes <= 5:
        splits = np.arange(1, max(2, 2 ** (classes - 1)))
        return np.where(splits[None, :] >> np.arange(classes)[:, None] & 1, 1, -1)
    draw = np.random.default_rng(7)
    found = [np.stack([draw.permutation(np.arange(classes) % 2 * 2 - 1) for _ in range(bits)], axis=1) for _ in range(50)]
    return max(found, key=lambda code: -np.max(code @ code.T - 2 * bits * np.eye(classes)))


def fit_languages(labelled: DataFrame, most: int = 800, grams: Grams = Grams(3, 0, 15)) -> LanguageModel:
    """Learns from rows (doc_id, text, lang); rows without a language are left out."""
    known = labelled.select("doc_id", "text", F.col("lang").alias("label")).where("label is not null")
    rows, found = training_rows(bounded_sample(known, most, by="label"), grams)
    languages = sorted(set(found))
    if not languages:
        return LanguageModel(grams, ["und"], np.ones((1, 1)), np.zeros((grams.columns + 1, 1), np.float32), np.ones(1))
    codes = codewords(len(languages))
    bits = codes[[languages.index(x) for x in found]]
    apart = np.arange(len(found)) % 5 == 0
    weights = fit_logistic(rows.take(np.flatnonzero(~apart)), (bits[~apart] + 1) / 2, grams.columns)
    right = (scores(rows.take(np.flatnonzero(apart)), weights) * bits[apart] > 0).mean(axis=0)
    return LanguageModel(grams, languages, codes, weights.astype(np.float32), np.maximum(2 * right - 1, 0.01))


def decode(margins: np.ndarray, model: LanguageModel) -> np.ndarray:
    """The cost of every language for every text: the weighted mean loss of the bits."""
    loss = np.logaddexp(0, -margins[:, None, :] * model.codes[None, :, :])
    return loss @ model.trust / model.trust.sum()


def has_letter(texts: Texts, column: pa.Array) -> np.ndarray:
    found = texts.sums(ASCII_LETTER[texts.data]) > 0
    for i in np.flatnonzero(~found & (texts.sums(texts.data > 127) > 0)):
        found[i] = any(map(str.isalpha, column[int(i)].as_py()))
    return found


def identify(documents: DataFrame, model: LanguageModel, narrow: float = 0.1) -> DataFrame:
    """doc_id, lang_pred, score and ambiguous for every row; ``narrow`` is the difference in score that counts as ambiguous."""

    def predict(batches):
        for batch in slices(batches):
            texts = texts_of(batch.column("text"), fold=True)
            chance = softmax(-4 * decode(share_scores(texts, model.grams, model.weights), model))
            best, lettered = chance.argmax(axis=1), has_letter(texts, batch.column("text"))
            ranked = np.sort(np.pad(chance, ((0, 0), (1, 0))), axis=1)
            yield {
                "doc_id": batch.column("doc_id"),
                "lang_pred": [model.languages[k] if ok else "und" for k, ok in zip(best, lettered, strict=True)],
                "score": np.where(lettered, ranked[:, -1], 0.0),
                "ambiguous": ~lettered | (ranked[:, -1] - ranked[:, -2] < narrow),
            }

    return map_arrow(documents.select("doc_id", "text"), predict, "doc_id long, lang_pred string, score double, ambiguous boolean")
