"""Physical plans: no Python evaluation, no shuffle in generators, no shuffle of trx in the investigation."""

import re

import pytest

from ledgerforge.plans import banking, basics, columns, investigation, quality, reports, usage
from ledgerforge.plans import sampling
from tests.support import data_dir

PYTHON_NODES = re.compile(r"BatchEvalPython|ArrowEvalPython|PythonUDF|FlatMapGroupsInPandas|MapInPandas")


def executed(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [
    investigation.run_related_transactions, investigation.run_enriched_transactions,
    investigation.run_dataset_summary, reports.run_case_profile, reports.run_party_exposure,
    reports.run_shared_accounts, quality.run_dedup_transactions, quality.run_orphan_keys,
    quality.run_domain_violations, usage.run_daily_logins, columns.run_split_timestamp,
    sampling.run_resolve_ordinal, banking.run_gen_transactions, basics.run_sql_over_views,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_evaluation(spark, job):
    assert not PYTHON_NODES.search(executed(job(spark, data_dir("sf0.01"))))


@pytest.mark.parametrize("job", [banking.run_gen_accounts, banking.run_gen_corporate, banking.run_gen_retail],
                         ids=["gen_accounts", "gen_corporate", "gen_retail"])
def test_generators_do_not_shuffle(spark, job):
    plan = executed(job(spark, data_dir("sf0.01")))
    assert "Exchange" not in plan and "Range" in plan


def test_generated_dataset_tables_do_not_shuffle(spark):
    spec = banking.Spec(3000, 500, 1000, 4000, 20, 1000, 2000)
    for name, df in banking.generate(spark, spec).items():
        assert "Exchange" not in executed(df), name


def test_related_rows_never_shuffle_trx(spark):
    plan = executed(investigation.run_related_transactions(spark, data_dir("sf0.01")))
    # both joins against trx are broadcast; the one exchange is the distinct of the party ids
    assert plan.count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan
    assert plan.count("Exchange hashpartitioning") <= 1


def test_enriched_rows_meet_accounts_without_a_forced_broadcast(spark):
    report = investigation.run_enriched_transactions(spark, data_dir("sf0.001"))
    hints = re.findall(r"strategy=broadcast", report._jdf.queryExecution().optimizedPlan().toString())
    assert len(hints) == 1  # the parties with their attributes
