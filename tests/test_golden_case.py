"""A hand-built case that pins down the investigation's rules.

All ids are made up for the test. t1 is reported twice; t2 is kept because r1
is a party; t3 because c1 is the counterparty of t1 (its account is unknown);
t4 is two hops away; t5 only targets a party; t6 is reported with label 0 and
has an unknown customer; t7 has a null customer. One case line has a null case
id and reports a transaction that does not exist.
"""

import pytest

from ledgerforge.plans import investigation as inv
from ledgerforge.schemas import ACCOUNT_COLUMNS, CASE_COLUMNS, CORPORATE_COLUMNS, RETAIL_COLUMNS, TRX_COLUMNS


def _table(spark, columns, rows):
    full = [tuple(r.get(c) for c in columns) for r in rows]
    return spark.createDataFrame(full, ", ".join(f"{c} string" for c in columns))


@pytest.fixture()
def tables(spark):
    trx = _table(spark, TRX_COLUMNS, [
        dict(trx_id="t1", cust_id="r1", target_cust_id="c1", account_id="a1"),
        dict(trx_id="t2", cust_id="r1", target_cust_id="r2", account_id="a1"),
        dict(trx_id="t3", cust_id="c1", target_cust_id="r3", account_id="a9"),
        dict(trx_id="t4", cust_id="r2", target_cust_id="r3", account_id="a2"),
        dict(trx_id="t5", cust_id="r3", target_cust_id="r1", account_id="a2"),
        dict(trx_id="t6", cust_id="x1", target_cust_id=None, account_id="a2"),
        dict(trx_id="t7", cust_id=None, target_cust_id="r1", account_id="a1"),
    ])
    cases = _table(spark, CASE_COLUMNS, [
        dict(ins_id="v1", trx_id="t1", label="1"), dict(ins_id="v2", trx_id="t1", label="0"),
        dict(ins_id="v2", trx_id="t6", label="0"), dict(ins_id=None, trx_id="t99", label="1"),
    ])
    retail = _table(spark, RETAIL_COLUMNS, [
        dict(cust_id="r1", job="job_a"), dict(cust_id="r2", job="job_b"), dict(cust_id="r3", job="job_c")])
    corporate = _table(spark, CORPORATE_COLUMNS, [dict(cust_id="c1", ind_type="ind_a")])
    account = _table(spark, ACCOUNT_COLUMNS, [dict(account_id="a1", account_type="acc_a"),
                                             dict(account_id="a2", account_type="acc_b")])
    return dict(trx=trx, cases=cases, retail=retail, corporate=corporate, account=account)


def _enriched(t):
    return inv.enriched_transactions(t["trx"], t["cases"], t["retail"], t["corporate"], t["account"])


def test_parties(spark, tables):
    got = {r.c_id for r in inv.involved_parties(tables["trx"], tables["cases"]).collect()}
    assert got == {"r1", "c1", "x1", None}


def test_enriched_rows(spark, tables):
    got = sorted(
        (r.trx_id, r.cust_id, r.job, r.ind_type, r.account_type)
        for r in _enriched(tables).collect()
    )
    assert got == [
        ("t1", "r1", "job_a", None, "acc_a"),
        ("t2", "r1", "job_a", None, "acc_a"),
        ("t3", "c1", None, "ind_a", None),
        ("t6", "x1", None, None, "acc_b"),
    ]


def test_counts_and_variants(spark, tables):
    counts = inv.case_counts(tables["cases"]).first()
    assert (counts.case_lines, counts.distinct_cases) == (4, 3)
    assert _enriched(tables).count() == 4
    doubled = dict(tables, trx=tables["trx"].unionByName(tables["trx"].where("trx_id = 't2'")))
    assert _enriched(doubled).count() == 5
    twice = dict(tables, retail=tables["retail"].unionByName(tables["retail"].where("cust_id = 'r1'")))
    assert _enriched(twice).count() == 6
    both = dict(doubled, retail=twice["retail"])
    assert _enriched(both).count() == 8
    empty = dict(tables, cases=tables["cases"].limit(0))
    assert _enriched(empty).count() == 0
    assert tuple(inv.case_counts(empty["cases"]).first()) == (0, 0, 0)


def test_sql_form_matches(spark, tables):
    a = inv.related_transactions(tables["trx"], tables["cases"])
    b = inv.related_transactions_sql(spark, tables["trx"], tables["cases"])
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)
