from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerforge.operators import rows
from ledgerforge.plans import sampling as sm
from tests.support import assert_same, data_dir

FOLDERS = ["sf0.01", "odd"]

CASES = [
    ("fan_out", sm.run_fan_out, sm.FAN_OUT_SQL),
    ("bernoulli_sample", sm.run_bernoulli_sample, sm.BERNOULLI_SAMPLE_SQL),
    ("assign_foreign_key", sm.run_assign_foreign_key, sm.ASSIGN_FOREIGN_KEY_SQL),
    ("resolve_ordinal", sm.run_resolve_ordinal, sm.RESOLVE_ORDINAL_SQL),
    ("key_pool", sm.run_key_pool, sm.KEY_POOL_SQL),
    ("mixed_key_pool", sm.run_mixed_key_pool, sm.MIXED_KEY_POOL_SQL),
]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, job, sql):
    root = data_dir(folder)
    assert_same(job(spark, root), sql, root)


def test_fan_out_bounds_and_zero(spark):
    df = spark.range(2000).withColumnRenamed("id", "k")
    one = rows.fan_out(df, "k", 1, 1, 7, "s")
    assert one.count() == 2000
    none = rows.fan_out(df, "k", 0, 0, 7, "s")
    assert none.count() == 0
    spread = rows.fan_out(df, "k", 0, 3, 7, "s").groupBy("k").count()
    counts = Counter(r["count"] for r in spread.collect())
    assert set(counts) == {1, 2, 3}
    # about a quarter of parents draw k = 0 and yield nothing
    assert abs((2000 - sum(counts.values())) / 2000 - 0.25) < 5 * (0.25 * 0.75 / 2000) ** 0.5


def test_sample_is_partition_independent_and_monotone(spark):
    df = spark.range(5000).select(F.col("id").cast("string").alias("key"))
    a = {r.key for r in rows.sample_rows(df.repartition(3), "key", 0.3, 11).collect()}
    b = {r.key for r in rows.sample_rows(df.repartition(7), "key", 0.3, 11).collect()}
    c = {r.key for r in rows.sample_rows(df, "key", 0.6, 11).collect()}
    assert a == b and a <= c
    assert rows.sample_rows(df, "key", 0.0, 11).count() == 0
    assert rows.sample_rows(df, "key", 1.0, 11).count() == 5000
    se = (0.3 * 0.7 / 5000) ** 0.5
    assert abs(len(a) / 5000 - 0.3) < 5 * se


def test_dense_ordinal_matches_sorted_order(spark):
    vals = ["b", "a", "c", "a", None, "B", " a", "é", "z"]
    df = spark.createDataFrame([(v,) for v in vals], "key string")
    got = [(r.ordinal, r.key) for r in rows.dense_ordinal(df, "key", partitions=3).orderBy("ordinal").collect()]
    want = sorted({v for v in vals if v is not None}, key=lambda s: s.encode())
    assert got == list(enumerate(want))


def test_empty_pool_is_an_error(spark):
    df = spark.range(3).withColumnRenamed("id", "k")
    pool = spark.createDataFrame([], "slot long, cust_id string")
    with pytest.raises(ValueError):
        rows.with_foreign_key(df, "owner", "k", 1, "s", pool, "cust_id")


def test_pools_are_numbered_in_parallel(spark):
    df = spark.range(500).select(F.format_string("k%04d", "id").alias("key"))
    pool = rows.key_pool(df, "key", 120)
    assert [tuple(r) for r in pool.orderBy("slot").collect()] == [(i, f"k{i:04d}") for i in range(120)]
    assert "TakeOrdered" not in pool._jdf.queryExecution().toString()


def test_pools_are_the_lowest_keys(spark, monkeypatch):
    from ledgerforge.operators import rows

    monkeypatch.setattr(rows, "SAMPLED", 50)
    ids = sorted(f"k{i * 7919 % 10007}" for i in range(3000))
    table = spark.createDataFrame([(k,) for k in ids + ids[:500] + [None, "é", ""]], "id string")
    want = sorted({*ids, "é", ""}, key=str.encode)
    for n in (1, 40, 900, 5000):
        got = [r.id for r in rows.key_pool(table, "id", n).orderBy("slot").collect()]
        assert got == want[:n]
    assert rows.low_keys(table, "id", 40).count() < 1000
