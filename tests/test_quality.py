import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from py4j.protocol import Py4JJavaError

from ledgerforge.operators import quality as qa
from ledgerforge.operators.merge import merge_batch, read_merged
from ledgerforge.plans import quality as ql
from tests.support import assert_same, data_dir

FOLDERS = ["sf0.01", "odd"]

CASES = [
    ("dedup_transactions", ql.run_dedup_transactions, ql.DEDUP_TRANSACTIONS_SQL),
    ("orphan_keys", ql.run_orphan_keys, ql.ORPHAN_KEYS_SQL),
    ("duplicate_keys", ql.run_duplicate_keys, ql.DUPLICATE_KEYS_SQL),
    ("domain_violations", ql.run_domain_violations, ql.DOMAIN_VIOLATIONS_SQL),
]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, job, sql):
    root = data_dir(folder)
    assert_same(job(spark, root), sql, root)


def test_dedup_fails_when_copies_differ(spark):
    df = spark.createDataFrame([("k1", "a"), ("k1", "b"), ("k2", None), ("k2", None), ("k3", "x")], "k string, v string")
    ok = qa.dedup_by_key(df.where("k <> 'k1'"), "k")
    assert sorted(ok.collect()) == sorted([("k2", None), ("k3", "x")])
    with pytest.raises((PySparkException, Py4JJavaError)):
        qa.dedup_by_key(df, "k").collect()


@pytest.mark.parametrize("folder", FOLDERS)
def test_merge_matches_dedup(spark, folder):
    root = data_dir(folder)
    assert_same(ql.run_merge_transactions(spark, root), ql.MERGE_TRANSACTIONS_SQL, root)


def test_merge_replaces_rows_and_can_run_again(spark, tmp_path):
    table = str(tmp_path / "t")

    def merge(*rows):
        merge_batch(spark.createDataFrame(rows, "v string, k string, day string"), table, "k")
        return sorted(map(tuple, read_merged(spark, table, "k").select("k", "v", "day").collect()))

    assert merge(("a", "k1", "1"), ("b", "k2", "1"), ("b", "k2", "1"), ("c", "k4", None), ("x", None, "1")) == [("k1", "a", "1"), ("k2", "b", "1"), ("k4", "c", None)]
    after = [("k1", "a", "1"), ("k2", None, "2"), ("k3", "d", "2"), ("k4", "A", "1")]
    batch = [(None, "k2", "2"), ("d", "k3", "2"), ("A", "k4", "1")]
    merge(*batch[:1])  # a merge that stopped after some of its files
    assert merge(*batch) == after
    assert merge(*batch) == after


def test_merging_again_stores_nothing(spark, tmp_path):
    table = str(tmp_path / "t")
    batch = spark.createDataFrame([("k1", None, "a"), ("k1", "a", None), ("k2", None, "a"), ("k2", None, "a")], "k string, v string, w string")
    for _ in range(2):
        merge_batch(batch, table, "k")
        assert spark.read.parquet(table).count() == 2
    merge_batch(spark.createDataFrame([("k2", "a", None)], batch.schema), table, "k")
    merge_batch(batch, table, "k")
    assert sorted(map(tuple, read_merged(spark, table, "k").select("k", "v", "w").collect())) == [("k1", "a", None), ("k2", None, "a")]


def test_a_merge_without_news_reads_the_batch_once_and_writes_nothing(spark, tmp_path):
    table = str(tmp_path / "t")
    seen = spark.sparkContext.accumulator(0)

    def look(key):
        seen.add(1)
        return True

    rows = spark.createDataFrame([("k1", None), ("k2", "a"), ("k2", "a"), (None, "a"), ("k3", "")], "k string, v string")
    merge_batch(rows, table, "k")
    files = spark.read.parquet(table).inputFiles()
    merge_batch(rows.where(F.udf(look, "boolean").asNondeterministic()("k")), table, "k")
    assert seen.value <= rows.count()
    assert spark.read.parquet(table).inputFiles() == files
    # one changed, one new and one old key
    merge_batch(spark.createDataFrame([("k1", ""), ("k4", None), ("k3", "")], rows.schema), table, "k")
    assert sorted(read_merged(spark, table, "k").select("k", "v").collect()) == [("k1", ""), ("k2", "a"), ("k3", ""), ("k4", None)]
    assert spark.read.parquet(table).count() == 5
