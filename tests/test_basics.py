import pytest

from ledgerforge.plans import basics as bs
from tests.support import assert_same, data_dir

FOLDERS = ["sf0.01", "odd"]

CASES = [
    ("range_source", bs.run_range_source, bs.RANGE_SOURCE_SQL),
    ("sql_over_views", bs.run_sql_over_views, bs.SQL_OVER_VIEWS_SQL),
    ("project_columns", bs.run_project_columns, bs.PROJECT_COLUMNS_SQL),
    ("distinct_keys", bs.run_distinct_keys, bs.DISTINCT_KEYS_SQL),
    ("row_count", bs.run_row_count, bs.ROW_COUNT_SQL),
    ("distinct_count", bs.run_distinct_count, bs.DISTINCT_COUNT_SQL),
    ("union_all", bs.run_union_all, bs.UNION_ALL_SQL),
]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, job, sql):
    root = data_dir(folder)
    assert_same(job(spark, root), sql, root)


def test_ordinals_keep_partitions(spark):
    df = bs.ordinals(spark, 1000, 7)
    assert df.rdd.getNumPartitions() == 7
    assert sorted(r.ordinal for r in df.collect()) == list(range(1000))
