import pytest

from ledgerforge.plans import investigation as inv
from tests.support import assert_same, data_dir

FOLDERS = ["sf0.01", "odd"]

CASES = [
    ("reported_transactions", inv.run_reported_transactions, inv.REPORTED_TRANSACTIONS_SQL),
    ("involved_parties", inv.run_involved_parties, inv.INVOLVED_PARTIES_SQL),
    ("party_transactions", inv.run_party_transactions, inv.RELATED_TRANSACTIONS_SQL),
    ("related_transactions", inv.run_related_transactions, inv.RELATED_TRANSACTIONS_SQL),
    ("related_transactions_sql", inv.run_related_transactions_sql, inv.RELATED_TRANSACTIONS_SQL),
    ("enrich_retail", inv.run_enrich_retail, inv.ENRICH_RETAIL_SQL),
    ("enrich_corporate", inv.run_enrich_corporate, inv.ENRICH_CORPORATE_SQL),
    ("enrich_account", inv.run_enrich_account, inv.ENRICH_ACCOUNT_SQL),
    ("enriched_transactions", inv.run_enriched_transactions, inv.ENRICHED_TRANSACTIONS_SQL),
    ("case_counts", inv.run_case_counts, inv.CASE_COUNTS_SQL),
    ("dataset_summary", inv.run_dataset_summary, inv.DATASET_SUMMARY_SQL),
]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, job, sql):
    root = data_dir(folder)
    assert_same(job(spark, root), sql, root)


def test_enriched_column_order(spark):
    df = inv.run_enriched_transactions(spark, data_dir("sf0.001"))
    assert df.columns[:3] == ["account_id", "cust_id", "trx_id"]
    assert len(df.columns) == 32
