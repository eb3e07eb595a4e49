"""Finds how often to use each document so that a mix of domains reaches target shares.

Labelled rows teach a classifier the domains, and every document then belongs
to each domain with a probability. The rates are non-negative and make the
expected tokens per domain match the targets in the least-squares sense.
Projected gradient descent finds them: each step sums, over all documents,
the tokens that the current rates give each domain, and every rate moves
against the error of its document's domains, never below the least rate. Steps
carry on some of the last one's movement, as shares at the edge of what the
documents can reach would take hundreds of steps otherwise.

Texts are read once, for their token numbers and probabilities. A rate
depends on its document's probabilities and the errors of the steps so far
alone. So a step is one aggregation over that narrow table, the errors are all
that travels, and no rate is ever stored.

Null and empty texts have no tokens and belong to the domains by the
classifier's intercept. Very long texts count whole. Repeated rows count each,
and equal texts have equal rates. An empty table has no rates. With no
labelled row, or none with a target, every rate is 1. Other columns of the
documents may have any name.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerforge.llm.linear import Grams, fit_logistic, share_scores, softmax, training_rows
from ledgerforge.llm.tables import bounded_sample, map_arrow, stored
from ledgerforge.llm.text import Texts, slices, texts_of
from ledgerforge.llm.vocabulary import WORDS_KEPT, worker_ids


class DomainModel(NamedTuple):
    grams: Grams
    domains: list[str]
    weights: np.ndarray

    def chances(self, texts: Texts) -> np.ndarray:
        return softmax(share_scores(texts, self.grams, self.weights)) if self.domains else np.ones((len(texts.at) - 1, 1))


class Profile(NamedTuple):
    """``rows`` holds doc_id, n_tokens and chances (one per domain of the model) of every document."""

    model: DomainModel
    rows: DataFrame


class Mix(NamedTuple):
    """``errors`` has one line per step; the rates follow from it."""

    model: DomainModel
    errors: np.ndarray
    least: float

    def rates(self, chances: np.ndarray, ahead: bool = False) -> np.ndarray:
        """The rates after all steps, or the point ``ahead`` of them where the next step measures its error."""
        rate = point = np.full(len(chances), max(1.0, self.least))
        for step, error in enumerate(self.errors):
            last, rate = rate, np.maximum(point - chances @ error, self.least)
            point = rate + step / (step + 3) * (rate - last)
        return point if ahead else rate


def fit_domains(documents: DataFrame, label: str, most: int = 800, grams: Grams = Grams(3, 0, 14)) -> DomainModel:
    """A classifier of the values of ``label``, from at most about ``most`` rows of each."""
    known = documents.select("doc_id", "text", F.col(label).cast("string").alias("label")).where("label is not null")
    rows, found = training_rows(bounded_sample(known, most, by="label"), grams)
    domains = sorted(set(found))
    wanted = np.array([[x == domain for domain in domains] for x in found], float).reshape(len(found), len(domains))
    return DomainModel(grams, domains, fit_logistic(rows, wanted, grams.columns, softmax, passes=8).astype(np.float32))


def profile(documents: DataFrame, tokenizer: str, label: str = "lang", words_kept: int = WORDS_KEPT) -> Profile:
    """The tokens of every document, and its chance of belonging to each value of ``label``."""
    model = fit_domains(documents, label)

    def measure(batches):
        ids = worker_ids(tokenizer, words_kept)
        for batch in slices(batches, most_bytes=250_000):
            texts = texts_of(batch.column("text"))
            data, at = texts.data.tobytes(), texts.at.tolist()
            found = ids.of([data[lo:hi] for lo, hi in zip(at[:-1], at[1:], strict=True)])
            chances = model.chances(texts_of(batch.column("text"), fold=True))
            yield {"doc_id": batch.column("doc_id"), "n_tokens": [len(x) // 4 for x in found], "chances": chances.tolist()}

    rows = map_arrow(documents.select("doc_id", "text"), measure, "doc_id long, n_tokens long, chances array<double>")
    return Profile(model, stored(rows, "mix-profile"))


def _chances(batch) -> np.ndarray:
    return np.stack(batch.column("chances").to_numpy(zero_copy_only=False))


def fit_mix(known: Profile, targets: dict[str, float], least: float = 0.0, steps: int = 25, close: float = 1e-3) -> Mix:
    """Rates for ``targets``, the share of tokens that each domain shall have.

    With ``least`` 0 the mix has as many tokens as the documents. With a larger
    one it has as many as it takes to use every document at least so often.
    """
    model = known.model
    wanted = np.array([max(0.0, targets.get(domain, 0.0)) for domain in model.domains])
    if not wanted.sum():
        return Mix(model, np.zeros((0, max(1, len(wanted)))), least)

    def totals(mix: Mix) -> np.ndarray:
        def add(batches):
            for batch in batches:
                if batch.num_rows:
                    chances = _chances(batch)
                    used = batch.column("n_tokens").to_numpy() * mix.rates(chances, ahead=True)
                    yield {"domain": range(len(wanted)), "tokens": used @ chances}

        sums = map_arrow(known.rows, add, "domain int, tokens double").groupBy("domain").agg(F.sum("tokens")).collect()
        found = np.zeros(len(wanted))
        for domain, tokens in sums:
            found[domain] = tokens
        return found

    mix = Mix(model, np.zeros((0, len(wanted))), least)
    natural = totals(mix._replace(least=0.0))
    share = wanted / wanted.sum()
    whole = natural.sum() if not least else least * (natural[share > 0] / share[share > 0]).max()
    for _ in range(steps):
        error = (totals(mix) - share * whole) / np.maximum(natural, 1)
        mix = mix._replace(errors=np.vstack([mix.errors, error]))
        if np.abs(error * natural).max() <= close * whole:
            break
    return mix


def document_rates(known: Profile, mix: Mix) -> DataFrame:
    """doc_id, n_tokens, the most likely domain with its chance, and the rate of every row."""

    def rate(batches):
        for batch in batches:
            if batch.num_rows:
                chances = _chances(batch)
                yield {
                    "doc_id": batch.column("doc_id"), "n_tokens": batch.column("n_tokens"),
                    "domain": [(mix.model.domains or [None])[k] for k in chances.argmax(axis=1)], "chance": chances.max(axis=1),
                    "rate": mix.rates(chances),
                }

    rated = map_arrow(known.rows, rate, "doc_id long, n_tokens long, domain string, chance double, rate double")
    return rated.withColumn("copies", _copies(F.col("rate")))


def _copies(rate: F.Column) -> F.Column:
    """Whole copies: the rate rounded up or down by the hash of the document's id, so that the mean stays."""
    chance = F.pmod(F.xxhash64("doc_id", F.lit("copies")), F.lit(1 << 40)) / F.lit(float(1 << 40))
    return F.floor(rate + chance).cast("int")


def mixed(documents: DataFrame, mix: Mix) -> DataFrame:
    """The documents, each as often as its rate says, with the columns they came with."""
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema)

    def rate(batches):
        for batch in slices(batches):
            chances = mix.model.chances(texts_of(batch.column("text"), fold=True))
            yield dict(zip(batch.schema.names, batch.columns, strict=True)) | {"rate of the mix": mix.rates(chances)}

    rated = map_arrow(documents, rate, f"{fields}, `rate of the mix` double")
    repeats = F.explode(F.array_repeat(F.lit(0), _copies(F.col("rate of the mix"))))
    return rated.withColumn("rate of the mix", repeats).drop("rate of the mix")
