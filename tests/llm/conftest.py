import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, row string, kept string, key string, kinds string"


@pytest.fixture(scope="session")
def table(spark):
    """Documents from (id, text) or (id, text, lang), with extra columns named like those that the jobs add."""

    def make(rows):
        return spark.createDataFrame([(r[0], r[1], r[2] if len(r) > 2 else None, None, None, "x", "y", "z", "k", "l") for r in rows], SCHEMA).repartition(3)

    return make


@pytest.fixture
def odd_rows():
    """Made-up rows: no text, no id, blanks only, ties, a repeated row and a very long text."""
    return [(1, None), (None, "a text without an id"), (2, ""), (3, " \n\t "), (4, "same words here"), (5, "same words here"), (4, "same words here"),
            (6, "Ünïcode → 中文   x"), (7, "word " * 200_000)]
