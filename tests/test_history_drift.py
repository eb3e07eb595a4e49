import pytest

from ledgerforge.plans import drift, history
from ledgerforge.sources.dataset import read_table
from tests.support import assert_same, data_dir, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_history_matches_reference_sql(spark, folder):
    root = data_dir(folder)
    assert_same(history.run_reported_transaction_history(spark, root), history.REPORTED_TRANSACTION_HISTORY_SQL, root)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_drift_equals_counting_each_column(spark, folder):
    root = data_dir(folder)
    got = {(r.table_name, r.column_name): r for r in drift.run_distribution_drift(spark, root).collect()}
    assert len(got) == 23
    for (table, column), row in got.items():
        counts = dict(duck(f'SELECT {column}, count(*) FROM "{table}" WHERE {column} IS NOT NULL GROUP BY 1', root))
        filled, shares = sum(counts.values()), drift.DECLARED[table][column]
        top = min(counts, key=lambda v: (-counts[v], v.encode()))
        off = sum(abs(counts.get(v, 0) / filled - shares.get(v, 0)) for v in counts.keys() | shares.keys()) / 2
        assert (row.filled, row.found, row.top_value) == (filled, len(counts), top)
        assert row.drift == pytest.approx(off)


def test_drift_of_an_empty_table(spark):
    root = data_dir("sf0.001")
    tables = {name: read_table(spark, root, name).limit(0) for name in drift.DECLARED}
    rows = drift.distribution_drift(tables).collect()
    assert len(rows) == 23 and all(tuple(r)[2:] == (0, 0, None, None) for r in rows)
