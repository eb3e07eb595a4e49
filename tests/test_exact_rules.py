"""Small made-up tables with written-out answers."""

import pytest
from pyspark.sql import functions as F

from ledgerforge.functions.text import amount_is_bad, decimal_text, iso_date, iso_time_ok
from ledgerforge.operators.quality import domain_violations
from ledgerforge.plans import basics, reports
from ledgerforge.plans.investigation import enriched_transactions
from ledgerforge.schemas import ACCOUNT_COLUMNS, CASE_COLUMNS, CORPORATE_COLUMNS, RETAIL_COLUMNS, TRX_COLUMNS
from ledgerforge.sources.dataset import register_views, write_dataset


def table(spark, columns, *rows):
    """Text rows given by name; other columns are null."""
    return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], ", ".join(f"{c} string" for c in columns))


@pytest.fixture
def bank(spark):
    """a pays b in t1 (stored twice) and reports name t1; b has paid in t2, c in t3."""
    trx = table(
        spark, TRX_COLUMNS,
        {"trx_id": "t1", "cust_id": "a", "target_cust_id": "b", "account_id": "x", "trx_amt": "10.5"},
        {"trx_id": "t1", "cust_id": "a", "target_cust_id": "b", "account_id": "x", "trx_amt": "10.5"},
        {"trx_id": "t2", "cust_id": "b", "account_id": "y", "trx_amt": "1"},
        {"trx_id": "t3", "cust_id": "c", "target_cust_id": "a", "account_id": "x", "trx_amt": "2"},
        {"trx_id": "t4", "account_id": "x"},
    )
    cases = table(spark, CASE_COLUMNS, {"trx_id": "t1", "ins_id": "v1"}, {"trx_id": "t1", "ins_id": "v2"}, {"trx_id": "t9", "ins_id": "v3"})
    return trx, cases


def test_blank_and_broken_values_are_bad(spark):
    row = spark.createDataFrame([("   ", "12:00:00\n", "2016-01-01\n", "", "0\n")], "a string, t string, d string, e string, n string")
    assert tuple(row.select(amount_is_bad("a"), iso_time_ok("t"), iso_date("d"), amount_is_bad("e"), decimal_text("n")).first())[:4] == (
        True, False, None, False)
    account = table(spark, ACCOUNT_COLUMNS, {"offshore": "0\n"}, {"offshore": "1"})
    assert domain_violations({"account": account}).where("column_name = 'offshore'").first().bad == 1


def test_parties_from_sql_text(spark, bank):
    register_views(dict(zip(("trx", "str"), bank, strict=True)))
    assert sorted(r.c_id for r in spark.sql(basics.PARTIES_TEXT).collect()) == ["a", "b"]


def test_party_exposure(bank):
    got = {r.cust_id: (r.own_trx, r.counterpart_trx, float(r.own_amt), r.cases) for r in reports.party_exposure(*bank).collect()}
    assert got == {"a": (1, 1, 10.5, 2), "b": (1, 1, 1.0, 2)}


def test_top_customers(bank):
    got = [(r.rank, r.cust_id, r.trx_count, r.share) for r in reports.top_customers(bank[0], 2).collect()]
    assert got == [(1, "a", 1, 0.25), (2, "b", 1, 0.25)]


def test_hot_customer_joins_once_past_the_broadcast_limit(spark, bank):
    trx, cases = bank
    retail = table(spark, RETAIL_COLUMNS, {"cust_id": "a", "job": "job_a"}, {"cust_id": "a", "job": "job_b"})
    corporate = table(spark, CORPORATE_COLUMNS, {"cust_id": "b", "own_type": "own_a"})
    account = table(spark, ACCOUNT_COLUMNS, {"account_id": "x", "offshore": "1"})
    usual = sorted(map(str, enriched_transactions(trx, cases, retail, corporate, account).collect()))
    settings = {"spark.ledgerforge.broadcastRows": "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        large = enriched_transactions(trx, cases, retail, corporate, account)
        assert sorted(map(str, large.collect())) == usual and len(usual) == 5
        plan = large._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("Join") == 2
    finally:
        for k, v in before.items():
            spark.conf.set(k, v) if v is not None else spark.conf.unset(k)


def test_a_stopped_write_leaves_no_table(spark, tmp_path):
    root = str(tmp_path / "data")
    good = spark.range(3)
    fails = spark.range(3).select(F.raise_error(F.lit("stopped")).alias("x"))
    with pytest.raises(Exception, match="stopped"):
        write_dataset({"account": good, "trx": fails}, root)
    write_dataset({"account": good, "trx": good}, root)
    assert spark.read.parquet(f"{root}/account").count() == 3
    with pytest.raises(FileExistsError):
        write_dataset({"account": good, "trx": good}, root)
