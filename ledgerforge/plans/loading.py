"""Loading jobs: raw text tables to typed tables, with quarantine folders for bad rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerforge.plans import sqltext as q
from ledgerforge.session import fresh_folder
from ledgerforge.sources import typed as ty
from ledgerforge.sources.dataset import read_table


def load_split(spark: SparkSession, raw: DataFrame, kind, purpose: str) -> ty.Split:
    """Runs a typed split and persists good and quarantined rows under a new folder."""
    base = fresh_folder(spark, purpose)
    return ty.write_split(kind(raw), f"{base}/typed", f"{base}/quarantine")


def run_load_typed_transactions(spark, root):
    return load_split(spark, read_table(spark, root, "trx"), ty.typed_transactions, "typed-trx").good


def run_load_typed_accounts(spark, root):
    return load_split(spark, read_table(spark, root, "account"), ty.typed_accounts, "typed-account").good


def run_load_typed_cases(spark, root):
    return load_split(spark, read_table(spark, root, "str"), ty.typed_cases, "typed-str").good


def run_load_typed_corporate(spark, root):
    return ty.typed_corporate(read_table(spark, root, "corporate"))


def run_load_typed_retail(spark, root):
    return ty.typed_retail(read_table(spark, root, "retail"))


# Reference SQL (DuckDB dialect).


def _bad_amount(c: str) -> str:
    return f"({c} IS NOT NULL AND {c} <> '' AND {q.amount(c)} IS NULL)"


LOAD_TYPED_TRANSACTIONS_SQL = f"""
SELECT trx_id, cust_id, trx_curr, flag_cash, flag_crdr, {q.amount('trx_amt')} AS trx_amt,
       {q.amount('balance_amt')} AS balance_amt, account_id, target_cust_id, target_account_id, trx_code,
       target_type, target_third_pay, target_offshore, {q.iso_date('trx_date')} AS trx_date, trx_time,
       CAST({q.iso_date('trx_date')} AS TIMESTAMP) + CAST(trx_time AS INTERVAL) AS event_ts
FROM trx
WHERE {q.iso_date('trx_date')} IS NOT NULL AND {q.iso_time_ok('trx_time')}
  AND NOT {_bad_amount('trx_amt')} AND NOT {_bad_amount('balance_amt')}
"""


def _opt_date(c: str) -> str:
    return f"(CASE WHEN {c} IS NULL OR {c} = '' THEN NULL ELSE {q.iso_date(c)} END)"


def _date_bad(c: str) -> str:
    return f"({c} IS NOT NULL AND {c} <> '' AND {q.iso_date(c)} IS NULL)"


LOAD_TYPED_ACCOUNTS_SQL = f"""
SELECT account_id, account_type, offshore, {_opt_date('open_date')} AS open_date,
       {_opt_date('close_date')} AS close_date,
       {_opt_date('close_date')} < {_opt_date('open_date')} AS closed_before_open
FROM account
WHERE NOT {_date_bad('open_date')} AND NOT {_date_bad('close_date')}
"""

LOAD_TYPED_CASES_SQL = f"""
SELECT {q.iso_date('ins_date')} AS ins_date, label, rule_id, p_flag, trx_id, ins_id
FROM str WHERE ins_id IS NOT NULL AND {q.iso_date('ins_date')} IS NOT NULL
"""

LOAD_TYPED_CORPORATE_SQL = f"""
SELECT cust_id, ind_type, own_type, reg_curr, {q.amount('reg_amt')} AS reg_amt,
       {q.integer('legal_age')} AS legal_age
FROM corporate
"""

# One row per customer id; repeated registrations keep the smallest whole row (nulls first).
LOAD_TYPED_RETAIL_SQL = f"""
SELECT cust_id, doc_type, doc_country, nation, job, edu, marriage, {q.integer('age')} AS age, copies::BIGINT AS copies
FROM (
    SELECT *, count(*) OVER (PARTITION BY cust_id) AS copies,
           row_number() OVER (PARTITION BY cust_id ORDER BY doc_type ASC NULLS FIRST, doc_country ASC NULLS FIRST,
               nation ASC NULLS FIRST, job ASC NULLS FIRST, edu ASC NULLS FIRST, marriage ASC NULLS FIRST,
               age ASC NULLS FIRST) AS rk
    FROM retail
) r WHERE rk = 1
"""
