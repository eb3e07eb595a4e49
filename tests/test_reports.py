import pytest

from ledgerforge.plans import reports as rp
from tests.support import assert_same, data_dir

FOLDERS = ["sf0.01", "odd"]

CASES = [
    ("case_profile", rp.run_case_profile, rp.CASE_PROFILE_SQL),
    ("party_exposure", rp.run_party_exposure, rp.PARTY_EXPOSURE_SQL),
    ("top_customers", rp.run_top_customers, rp.TOP_CUSTOMERS_SQL),
    ("mixed_label_cases", rp.run_mixed_label_cases, rp.MIXED_LABEL_CASES_SQL),
    ("self_transfers", rp.run_self_transfers, rp.SELF_TRANSFERS_SQL),
    ("case_before_transaction", rp.run_case_before_transaction, rp.CASE_BEFORE_TRANSACTION_SQL),
    ("party_coverage", rp.run_party_coverage, rp.PARTY_COVERAGE_SQL),
    ("rule_label_rates", rp.run_rule_label_rates, rp.RULE_LABEL_RATES_SQL),
    ("shared_accounts", rp.run_shared_accounts, rp.SHARED_ACCOUNTS_SQL),
    ("customer_dimension", rp.run_customer_dimension, rp.CUSTOMER_DIMENSION_SQL),
    ("related_daily_volume", rp.run_related_daily_volume, rp.RELATED_DAILY_VOLUME_SQL),
]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, job, sql):
    root = data_dir(folder)
    assert_same(job(spark, root), sql, root)


def test_customer_dimension_on_made_up_rows(spark):
    # made-up customers: an age with spaces, a repeated id, an id in both tables, and an age that is no number
    retail = spark.createDataFrame([("r1", " 45 "), ("r2", "30"), ("r2", "31"), ("b", "4x")], "cust_id string, age string")
    corporate = spark.createDataFrame([("b", "50")], "cust_id string, legal_age string")
    assert {tuple(r) for r in rp.customer_dimension(retail, corporate).collect()} == {
        ("r1", "retail", 1, 0, 45, None), ("r2", "retail", 2, 0, None, None), ("b", "both", 1, 1, None, 50),
    }
