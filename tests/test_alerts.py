import pytest

from ledgerforge.plans import alerts as al
from tests.support import assert_same, data_dir

FOLDERS = ["sf0.01", "odd", "sf0.1"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name,job,sql", [
    ("structuring_alerts", al.run_structuring_alerts, al.STRUCTURING_ALERTS_SQL),
    ("offshore_exposure", al.run_offshore_exposure, al.OFFSHORE_EXPOSURE_SQL),
    ("pass_through_accounts", al.run_pass_through_accounts, al.PASS_THROUGH_ACCOUNTS_SQL),
], ids=["structuring_alerts", "offshore_exposure", "pass_through_accounts"])
def test_matches_reference_sql(spark, folder, name, job, sql):
    root = data_dir(folder)
    assert_same(job(spark, root), sql, root)


def test_structuring_on_made_up_rows(spark):
    # made-up transactions: c1 splits three cash deposits under 10,000 on one day; c2 deposits once
    rows = [
        ("t1", "c1", "1", "6000.00", "2016-05-01"), ("t2", "c1", "1", "9999.99", "2016-05-01"),
        ("t3", "c1", "1", "7000", "2016-05-01"), ("t3", "c1", "1", "7000", "2016-05-01"),
        ("t4", "c1", "0", "8000", "2016-05-01"), ("t5", "c1", "1", "10000", "2016-05-01"),
        ("t6", "c2", "1", "6000", "2016-05-01"), ("t7", None, "1", "6000", "2016-05-01"),
        ("t8", "c1", "1", "4999.99", "2016-05-01"),
        ("t9", "c3", "1", "6000", "no day"), ("t10", "c3", "1", "6000", None),
    ]
    trx = spark.createDataFrame(rows, "trx_id string, cust_id string, flag_cash string, trx_amt string, trx_date string")
    got = [tuple(r) for r in al.structuring_alerts(trx).collect()]
    assert len(got) == 1 and got[0][0] == "c1" and got[0][2] == 3


def test_pass_through_on_made_up_rows(spark):
    # made-up transfers: account a receives 20,000 and sends 19,000 on one day; b only receives
    rows = [
        ("t1", "x", "a", "20000", "2016-05-01"), ("t2", "a", "y", "19000", "2016-05-01"),
        ("t2", "a", "y", "19000", "2016-05-01"), ("t3", "z", "b", "50000", "2016-05-01"),
        ("t4", "a", "y", "30000", "2016-05-02"), ("t5", "q", "a", "10000", "2016-05-02"),
        ("t6", "s", "s", "40000", "2016-05-01"), ("t7", None, "s", "10", "2016-05-01"),
    ]
    trx = spark.createDataFrame(rows, "trx_id string, account_id string, target_account_id string, "
                                "trx_amt string, trx_date string")
    got = [(r.account_id, str(r.trx_date), r.in_trx, r.out_trx) for r in al.pass_through_accounts(trx).collect()]
    assert got == [("a", "2016-05-01", 1, 1)]
