import pytest

from ledgerforge.plans import flows as fl
from tests.support import assert_same, data_dir

CASES = [
    ("country_corridors", fl.run_country_corridors, fl.COUNTRY_CORRIDORS_SQL),
    ("customer_monthly_profile", fl.run_customer_monthly_profile, fl.CUSTOMER_MONTHLY_PROFILE_SQL),
    ("funnel_accounts", fl.run_funnel_accounts, fl.FUNNEL_ACCOUNTS_SQL),
    ("rapid_movement_chains", fl.run_rapid_movement_chains, fl.RAPID_MOVEMENT_CHAINS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, job, sql):
    root = data_dir(folder)
    assert_same(job(spark, root), sql, root)


def test_funnel_on_made_up_rows(spark):
    # made-up payments: three customers reach account f in seven days, one of them through a batch transfer
    rows = [
        ("t1", "c1", "a1", "f", "10", "2016-05-01"), ("t2", "c2", "a2", "f|g|f", "20.005", "2016-05-04"),
        ("t3", "c3", "a3", "f", "no number", "2016-05-07"), ("t4", "c4", "a4", "f", "5", "2016-05-14"),
        ("t5", "c5", "f", "f", "5", "2016-05-05"), ("t6", None, "a6", "f", "5", "2016-05-05"),
        ("t1", "c1", "a1", "f", "10", "2016-05-01"), ("t7", "c7", "a7", None, "5", "2016-05-05"),
    ]
    trx = spark.createDataFrame(rows, "trx_id string, cust_id string, account_id string, target_account_id string, "
                                "trx_amt string, trx_date string")
    got = [tuple(map(str, r)) for r in fl.funnel_accounts(trx).collect()]
    assert got == [("f", "3", "2016-05-07", "3", "30.01")]


def test_funnel_payments_are_not_repeated_per_day(spark):
    """A payment is one row that comes and one that goes, however long the period is."""
    columns = "trx_id string, cust_id string, account_id string, target_account_id string, trx_amt string, trx_date string"
    # made-up payments: four customers, of whom one pays again within the period
    rows = [(f"t{n}", f"c{n % 4}", "a", "f", "1", f"2016-05-{1 + 3 * n:02}") for n in range(5)]
    report = fl.funnel_accounts(spark.createDataFrame(rows, columns), days=9)
    assert "sequence(" not in report._jdf.queryExecution().optimizedPlan().toString()
    assert [tuple(map(str, r)) for r in report.collect()] == [("f", "3", "2016-05-07", "3", "3.00")]


def test_chains_on_made_up_rows(spark):
    # made-up transfers: a to b, on to c exactly 72 hours later, and from c one second too late
    rows = [
        ("t1", "a", "b", "100", "2016-05-01", "10:00:00"), ("t2", "b", "c|d", "90", "2016-05-04", "10:00:00"),
        ("t3", "c", "e", "80", "2016-05-07", "10:00:01"), ("t4", "d", "e", None, "2016-05-05", "00:00:00"),
        ("t5", "b", "e", "1", "2016-05-01", "10:00:00"), ("t6", "b", "b", "1", "2016-05-02", "10:00:00"),
    ]
    trx = spark.createDataFrame(rows, "trx_id string, account_id string, target_account_id string, trx_amt string, "
                                "trx_date string, trx_time string")
    got = {r.trx_path: (r.transfers, r.first_account, r.last_target) for r in fl.rapid_movement_chains(trx).collect()}
    assert got == {"t1>t2": (2, "a", "c|d"), "t2>t4": (2, "b", "e"), "t1>t2>t4": (3, "a", "e")}
