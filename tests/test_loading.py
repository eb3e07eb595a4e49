import pytest
from pyspark.sql import functions as F

from ledgerforge.plans import loading as ld
from ledgerforge.sources import typed as ty
from ledgerforge.sources.dataset import read_table
from tests.support import assert_same, data_dir

FOLDERS = ["sf0.01", "odd"]

CASES = [
    ("load_typed_transactions", ld.run_load_typed_transactions, ld.LOAD_TYPED_TRANSACTIONS_SQL),
    ("load_typed_accounts", ld.run_load_typed_accounts, ld.LOAD_TYPED_ACCOUNTS_SQL),
    ("load_typed_cases", ld.run_load_typed_cases, ld.LOAD_TYPED_CASES_SQL),
    ("load_typed_corporate", ld.run_load_typed_corporate, ld.LOAD_TYPED_CORPORATE_SQL),
]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, job, sql):
    root = data_dir(folder)
    assert_same(job(spark, root), sql, root)


def test_quarantine_partitions_input(spark):
    # Made-up rows for the test: bad date, bad time, bad amount, and one good row.
    cols = ["trx_id", "cust_id", "trx_curr", "flag_cash", "flag_crdr", "trx_amt", "balance_amt", "account_id",
            "target_cust_id", "target_account_id", "trx_code", "target_type", "target_third_pay",
            "target_offshore", "trx_date", "trx_time"]
    base = ["t", "c", "curr_0", "0", "0", "1.005", None, "a", None, None, "trx_cd_a", "tgt_a", "0", "0",
            "2016-03-13", "02:30:00"]
    rows = [base]
    for i, (col, val) in enumerate([("trx_date", "2016-02-30"), ("trx_time", "24:00:00"), ("trx_amt", "1,5"),
                                    ("balance_amt", "1e30")]):
        r = list(base)
        r[0] = f"t{i}"
        r[cols.index(col)] = val
        rows.append(r)
    raw = spark.createDataFrame(rows, "trx_id string, cust_id string, trx_curr string, flag_cash string, "
                                "flag_crdr string, trx_amt string, balance_amt string, account_id string, "
                                "target_cust_id string, target_account_id string, trx_code string, "
                                "target_type string, target_third_pay string, target_offshore string, "
                                "trx_date string, trx_time string")
    split = ty.typed_transactions(raw)
    good = split.good.collect()
    bad = {r.trx_id: r.failed_columns for r in split.bad.collect()}
    assert len(good) == 1 and str(good[0].trx_amt) == "1.01"
    assert str(good[0].event_ts) == "2016-03-13 02:30:00"
    assert bad == {"t0": "trx_date", "t1": "trx_time", "t2": "trx_amt", "t3": "balance_amt"}


def test_typed_retail_one_row_per_customer(spark):
    root = data_dir("odd")
    raw = read_table(spark, root, "retail")
    out = ty.typed_retail(raw)
    assert out.count() == raw.select("cust_id").distinct().count()
    assert out.agg(F.sum("copies")).first()[0] == raw.count()
    # the chosen attributes form one stored row
    back = out.select("cust_id", "doc_type", "doc_country", "nation", "job", "edu", "marriage")
    stored = raw.select("cust_id", "doc_type", "doc_country", "nation", "job", "edu", "marriage")
    assert back.exceptAll(stored).count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_typed_retail_matches_reference_sql(spark, folder):
    root = data_dir(folder)
    assert_same(ld.run_load_typed_retail(spark, root), ld.LOAD_TYPED_RETAIL_SQL, root)


@pytest.mark.parametrize("folder", FOLDERS)
def test_good_and_quarantined_rows_add_up(spark, folder, tmp_path):
    root = data_dir(folder)
    for name, kind in [("trx", ty.typed_transactions), ("account", ty.typed_accounts), ("str", ty.typed_cases)]:
        raw = read_table(spark, root, name)
        split = ty.write_split(kind(raw), str(tmp_path / f"{name}-good"), str(tmp_path / f"{name}-bad"))
        assert split.good.count() + split.bad.count() == raw.count(), name
        # quarantined rows are kept exactly as they arrived
        assert split.bad.drop("failed_columns").exceptAll(raw).count() == 0, name
