import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerforge.llm import language, mixing, quality, rules
from ledgerforge.llm.tables import read, remainder
from ledgerforge.llm.vocabulary import word_tokenizer
from tests.support import data_dir


@pytest.fixture(scope="module")
def stored(spark):
    return read(spark, data_dir("sf0.01"), "documents"), read(spark, data_dir("sf0.01"), "labels")


def test_quality_on_held_out_documents(stored):
    documents, labels = stored
    held = remainder("doc_id", 4) == 2
    scored = quality.score_quality(documents, quality.fit_quality(documents, labels.where(~held)))
    pairs = scored.where(held).join(labels, "doc_id").select("score", "quality").collect()
    assert np.mean([(r.score >= 0.5) == r.quality for r in pairs]) > 0.9
    assert scored.count() == documents.count()


def test_languages_on_held_out_documents(stored):
    documents, _ = stored
    held = remainder("doc_id", 3) == 1
    found = language.identify(documents, language.fit_languages(documents.where(~held)))
    pairs = found.where(held).join(documents, "doc_id").select("lang_pred", "lang").collect()
    assert np.mean([r.lang_pred == r.lang for r in pairs]) > 0.97


def test_codewords_differ_in_many_bits():
    for n in (2, 4, 12):
        code = language.codewords(n)
        distances = [(code[a] != code[b]).sum() for a in range(n) for b in range(a)]
        assert min(distances) >= code.shape[1] // 3


def test_rule_counts_equal_plain_python(spark, stored, table, odd_rows):
    documents, labels = stored
    model = rules.fit_rules(documents, labels)
    rows = [*odd_rows, (50, "a b c d e x a b c d e\nline one\n\nline one\r\nline one\n#$ é€")]
    got = {(r.doc_id, r.n_words): r for r in rules.judge(table(rows), model).collect()}
    for doc_id, text in rows:
        text = text or ""
        words = text.translate({k: " " for k in range(9, 14)}).split(" ")
        words = [w for w in words if w]
        lines = [x for x in text.split("\n") if x.strip(" \t\x0b\x0c\r")]
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        again = {w for w in set(windows) if len(windows) < 1000 and windows.count(w) > 1} or (set(windows) if len(windows) > 1000 else set())
        covered = {k + j for k, w in enumerate(windows) if w in again for j in range(5)}
        r = got[doc_id, len(words)]
        assert (r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))
        assert r.base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
    assert rules.accepted(documents, model).count() == rules.judge(documents, model).where("kept").count()


def test_rules_keep_good_and_drop_poor_documents(stored):
    documents, labels = stored
    judged = rules.judge(documents, rules.fit_rules(documents, labels)).where("not base_failed").join(labels, "doc_id")
    assert judged.where("quality = 1 and not kept").count() <= 2
    assert judged.where("quality = 0 and kept").count() <= 2


SHARES = {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2}


def test_mix_reaches_its_token_shares_and_can_keep_everything(stored):
    documents, _ = stored
    known = mixing.profile(documents, word_tokenizer())
    rated = mixing.document_rates(known, mixing.fit_mix(known, SHARES)).toPandas()
    library = Tokenizer.from_file(word_tokenizer())
    sizes = {r.doc_id: len(library.encode(r.text or "", add_special_tokens=False).ids) for r in documents.select("doc_id", "text").collect()}
    assert dict(zip(rated["doc_id"], rated["n_tokens"], strict=True)) == sizes
    used = (rated["n_tokens"] * rated["rate"]).groupby(rated["domain"]).sum()
    assert all(abs(used[k] / used.sum() - share) < 0.02 for k, share in SHARES.items())
    whole = mixing.mixed(documents, mixing.fit_mix(known, SHARES, least=1.0))
    assert whole.columns == documents.columns
    assert whole.select("doc_id").distinct().count() == documents.count()


@pytest.mark.parametrize("share", [0.3, 0.5, 0.95])
def test_rates_solve_the_least_squares_problem(spark, share):
    """Against a dense solver, one rate at a time. No document is surely of domain a, so a share of 0.95 is out of reach."""
    draw = np.random.default_rng(5)
    chance, tokens = draw.uniform(0.05, 0.8, 40), draw.integers(0, 900, 40)
    chances = np.stack([chance, 1 - chance], axis=1)
    rows = spark.createDataFrame([(i, int(n), c.tolist()) for i, (n, c) in enumerate(zip(tokens, chances, strict=True))], "doc_id long, n_tokens long, chances array<double>")
    known = mixing.Profile(mixing.DomainModel(None, ["a", "b"], None), rows)
    rated = {r.doc_id: r.rate for r in mixing.document_rates(known, mixing.fit_mix(known, {"a": share, "b": 1 - share}, steps=60)).collect()}
    per_domain = (tokens[:, None] * chances).T
    natural = per_domain.sum(axis=1)
    weighted, wanted = per_domain / np.sqrt(natural)[:, None], np.array([share, 1 - share]) * tokens.sum() / np.sqrt(natural)
    exact = np.ones(40)
    for _ in range(3000):
        for i in np.flatnonzero(tokens):
            column = weighted[:, i]
            exact[i] = max(0.0, exact[i] - column @ (weighted @ exact - wanted) / (column @ column))
    found = per_domain @ np.array([rated[i] for i in range(40)])
    assert min(rated.values()) >= 0 and np.abs(found - per_domain @ exact).max() < 0.02 * tokens.sum()


def test_odd_rows_and_missing_labels(spark, table, odd_rows):
    none = spark.createDataFrame([], "doc_id long, quality int")
    for rows in (odd_rows, []):
        documents = table(rows)
        n = len(rows)
        scores = quality.score_quality(documents, quality.fit_quality(documents, none)).collect()
        assert len(scores) == n and all(r.score == 0.5 for r in scores)
        assert rules.judge(documents, rules.fit_rules(documents, none)).count() == n
        assert {r.lang_pred for r in language.identify(documents, language.fit_languages(documents)).collect()} <= {"und"}
        known = mixing.profile(documents, word_tokenizer())
        assert [r.rate for r in mixing.document_rates(known, mixing.fit_mix(known, {"en": 1.0})).collect()] == [1.0] * n
