import math
import os
import tempfile
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerforge.functions import draws as d
from ledgerforge.operators.quality import DOMAINS
from ledgerforge.plans import banking as b
from ledgerforge.sources.dataset import read_dataset

SMALL = b.Spec(accounts=3000, corporate=500, retail=1000, transactions=4000, cases=40,
               active_customers=1000, active_accounts=2000)


def within_5se(count, n, p):
    return abs(count - n * p) <= 5 * math.sqrt(n * p * (1 - p)) + 1


def test_keyed_draw_vectors(spark):
    keys = spark.createDataFrame([(0,), (1,), (1499999999,)], "k long")
    out = keys.select(
        "k",
        d.hash52(131, "trx.trx_amt", "k").alias("h"),
        d.amount_value(131, "trx.trx_amt", "k").cast("string").alias("amt"),
        d.instant_value(131, "trx.ts", "k").cast("string").alias("ts"),
        d.id_value(131, "trx.trx_id", "k", "trx").alias("id"),
    ).orderBy("k").collect()
    assert [tuple(r)[1:] for r in out] == [
        (4266673745605299, "37456052.99", "2016-03-22 16:11:20", "trx_3fd5bba8-ddb0-4fcd-8a17-f6c92d6ade83"),
        (3675877247858521, "72478585.21", "2017-02-20 14:24:39", "trx_671e1df5-dde6-4949-84cf-0d392301af23"),
        (82394019935171, "40199351.71", "2016-11-24 18:13:24", "trx_ad424cd3-1b0a-4493-8984-e6713302beac"),
    ]


def test_tables_hold_domains_and_unique_keys(spark):
    t = b.generate(spark, SMALL)
    for name, df in t.items():
        strings = df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])
        rules = DOMAINS[name]
        for c, rule in rules.items():
            if rule in ("date", "amount"):
                continue
            bad = strings.where(F.col(c).isNull() | ~F.col(c).rlike(rule)).count()
            assert bad == 0, (name, c)
    for name, key in [("account", "account_id"), ("corporate", "cust_id"), ("retail", "cust_id"), ("trx", "trx_id")]:
        df = t[name]
        assert df.select(key).distinct().count() == df.count()
    assert t["account"].count() == SMALL.accounts and t["trx"].count() == SMALL.transactions


def test_references_resolve_and_stay_in_pools(spark):
    t = b.generate(spark, SMALL)
    trx = t["trx"]
    custs = t["corporate"].select("cust_id").unionByName(t["retail"].select("cust_id"))
    for c in ("cust_id", "target_cust_id"):
        assert trx.join(custs.withColumnRenamed("cust_id", c), c, "left_anti").count() == 0
    pool_accounts = b.accounts(spark, SMALL.active_accounts, SMALL.seed).select("account_id")
    for c in ("account_id", "target_account_id"):
        assert trx.join(pool_accounts.withColumnRenamed("account_id", c), c, "left_anti").count() == 0
    assert t["str"].join(trx.select("trx_id"), "trx_id", "left_anti").count() == 0
    corp_share = trx.where(F.col("cust_id").startswith("cust_company__")).count()
    assert within_5se(corp_share, SMALL.transactions, 0.3)


def test_case_lines_follow_the_fan_out(spark):
    spec = SMALL.with_(cases=400)
    lines = b.cases_over_generated(spark, spec)
    n = lines.count()
    # one guaranteed line plus k in 20..50 lines kept with 0.95: mean 34.25, sd per case about 9
    per_case_var = 0.95 * 0.05 * 35 + 0.95**2 * (31**2 - 1) / 12
    assert abs(n - 400 * 34.25) <= 5 * math.sqrt(400 * per_case_var)
    ones = lines.where(F.col("label") == "1").count()
    assert abs(ones / n - 0.4) < 0.1
    mixed = lines.groupBy("ins_id").agg(F.count_distinct("label").alias("k")).where("k = 2").count()
    assert 0.3 < mixed / 400 < 0.65


def test_same_rows_at_any_partitioning(spark):
    a = b.transactions(spark, SMALL.with_(partitions=3))
    c = b.transactions(spark, SMALL.with_(partitions=11))
    assert a.exceptAll(c).count() == 0 and c.exceptAll(a).count() == 0
    other = b.transactions(spark, SMALL.with_(seed=7))
    assert other.join(a, "trx_id").count() == 0


def test_category_shares(spark):
    acc = b.accounts(spark, 26000, 131)
    counts = Counter(r.account_type for r in acc.select("account_type").collect())
    assert len(counts) == 26
    assert all(within_5se(v, 26000, 1 / 26) for v in counts.values())
    closed_first = acc.where(F.col("close_date") < F.col("open_date")).count()
    assert within_5se(closed_first, 26000, 0.5)


def test_generate_dataset_writes_and_refuses_existing(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="gen-"), uuid.uuid4().hex)
    counts = {r.table_name: r.row_count for r in b.generate_dataset(spark, SMALL, root).collect()}
    assert counts["account"] == SMALL.accounts and counts["trx"] == SMALL.transactions
    back = read_dataset(spark, root)
    assert back["trx"].schema["trx_amt"].dataType.simpleString() == "decimal(18,2)"
    again = b.generate(spark, SMALL)
    assert again["str"].exceptAll(back["str"]).count() == 0
    with pytest.raises(FileExistsError):
        b.generate_dataset(spark, SMALL, root)


GENERATOR_SQL = [
    ("gen_accounts", b.run_gen_accounts, b.GEN_ACCOUNTS_SQL),
    ("gen_corporate", b.run_gen_corporate, b.GEN_CORPORATE_SQL),
    ("gen_retail", b.run_gen_retail, b.GEN_RETAIL_SQL),
    ("gen_transactions", b.run_gen_transactions, b.GEN_TRANSACTIONS_SQL),
    ("gen_cases", b.run_gen_cases, b.GEN_CASES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", GENERATOR_SQL, ids=[g[0] for g in GENERATOR_SQL])
def test_generators_match_reference_sql(spark, folder, name, job, sql):
    from tests.support import assert_same, data_dir

    root = data_dir(folder)
    assert_same(job(spark, root), sql, root)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_usage_log_generator_matches_reference_sql(spark, folder):
    from ledgerforge.plans import usage as us
    from tests.support import assert_same, data_dir

    root = data_dir(folder)
    assert_same(us.run_gen_usage_log(spark, root), us.GEN_USAGE_LOG_SQL, root)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_dataset_counts_match_reference_sql(spark, folder):
    from tests.support import assert_same, data_dir

    root = data_dir(folder)
    assert_same(b.run_gen_dataset(spark, root), b.GEN_DATASET_SQL, root)
