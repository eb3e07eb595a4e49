"""The investigation: from reported transactions to everyone involved and their activity.

A case line (table ``str``) reports one transaction by id. The customers on
both sides of reported transactions are the *parties*; the related
transactions are every transaction a party made as its own customer
(``cust_id``), one hop only. Enrichment attaches the customer's retail or
corporate attributes and the own account's attributes.

Plan shape at scale: the case lines are tiny next to ``trx`` (a few hundred
thousand lines against a billion transactions), and the parties are at most
twice the number of lines. Both small sides are broadcast behind that proven
bound, so ``trx`` is scanned twice and never shuffled; a skewed hot customer
costs nothing because no shuffle is keyed by customer. Past the bound the same
plan falls back to shuffle joins that adaptive execution splits on skew.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerforge.operators.joins import broadcast_bounded, broadcast_counted, broadcast_limit
from ledgerforge.schemas import ACCOUNT_COLUMNS, CORPORATE_COLUMNS, RETAIL_COLUMNS, TRX_COLUMNS
from ledgerforge.sources.dataset import read_dataset, read_table, register_views

RETAIL_ATTRS = RETAIL_COLUMNS[1:]
CORPORATE_ATTRS = CORPORATE_COLUMNS[1:]
ACCOUNT_ATTRS = ACCOUNT_COLUMNS[1:]
ENRICHED_COLUMNS = (
    ["account_id", "cust_id"]
    + [c for c in TRX_COLUMNS if c not in ("account_id", "cust_id")]
    + RETAIL_ATTRS + CORPORATE_ATTRS + ACCOUNT_ATTRS
)


def reported_ids(cases: DataFrame) -> DataFrame:
    """Transaction ids named by case lines, repeats kept: they only feed semi joins.

    A broadcast semi join needs no distinct build side, so this saves a
    shuffle; the row count stays bounded by the number of case lines.
    """
    return cases.select("trx_id").where(F.col("trx_id").isNotNull())


def party_keys(trx: DataFrame, cases: DataFrame, case_lines: int) -> DataFrame:
    """Distinct non-null party ids as ``c_id``: at most two per case line, however often a transaction is stored."""
    reported = trx.select("trx_id", "cust_id", "target_cust_id").join(
        broadcast_bounded(reported_ids(cases), case_lines), "trx_id", "left_semi"
    )
    return reported.select(F.explode(F.array("cust_id", "target_cust_id")).alias("c_id")).where(
        F.col("c_id").isNotNull()
    ).distinct()


def reported_transactions(trx: DataFrame, cases: DataFrame, case_lines: int | None = None) -> DataFrame:
    """One row per (case line, trx row) with equal trx_id."""
    n = cases.count() if case_lines is None else case_lines
    lines = cases.select("ins_id", "label", "ins_date", "trx_id")
    t = trx.select("trx_id", "cust_id", "target_cust_id")
    return t.join(broadcast_bounded(lines, n), "trx_id", "inner").select(
        "ins_id", "label", "ins_date", "trx_id", "cust_id", "target_cust_id"
    )


def involved_parties(trx: DataFrame, cases: DataFrame, case_lines: int | None = None) -> DataFrame:
    """Distinct customer ids on either side of any reported transaction (null kept as one row)."""
    n = cases.count() if case_lines is None else case_lines
    reported = trx.select("trx_id", "cust_id", "target_cust_id").join(
        broadcast_bounded(reported_ids(cases), n), "trx_id", "left_semi"
    )
    return reported.select(F.explode(F.array("cust_id", "target_cust_id")).alias("c_id")).distinct()


def party_transactions(trx: DataFrame, parties: DataFrame, party_bound: int) -> DataFrame:
    """Every trx row (all columns, stored copies kept) whose cust_id is a non-null party."""
    keys = parties.select(F.col("c_id").alias("cust_id")).where(F.col("cust_id").isNotNull())
    return trx.join(broadcast_bounded(keys, party_bound), "cust_id", "left_semi").select(*trx.columns)


def related_transactions(trx: DataFrame, cases: DataFrame) -> DataFrame:
    """All transactions made by any party of a reported transaction, one hop, duplicates kept."""
    n = cases.count()
    return party_transactions(trx, party_keys(trx, cases, n), 2 * n)


def related_transactions_sql(spark: SparkSession, trx: DataFrame, cases: DataFrame) -> DataFrame:
    """The same query submitted as SQL text over the views ``trx`` and ``str``."""
    register_views({"trx": trx, "str": cases})
    n = cases.count()
    hint = "/*+ BROADCAST(s, p) */" if 2 * n <= broadcast_limit(cases) else ""
    text = resources.files("ledgerforge.plans").joinpath("related_transactions.sql").read_text()
    return spark.sql(text.format(hint=hint))


def party_attributes(parties: DataFrame, retail: DataFrame, corporate: DataFrame) -> DataFrame:
    """Each non-null party as cust_id with its retail and corporate attributes, once per retail registration."""
    keys = parties.select(F.col("c_id").alias("cust_id")).where(F.col("cust_id").isNotNull())
    return keys.join(retail, "cust_id", "left").join(corporate, "cust_id", "left")


def used_slice(dim: DataFrame, key: str, rows: DataFrame, unique_key: bool) -> DataFrame:
    """Rows of ``dim`` whose ``key`` occurs in ``rows``, broadcast when few enough.

    The distinct keys of ``rows`` are counted first (an aggregation that
    combines map-side, so a hot key costs one row per task). When they fit a
    broadcast, ``dim`` is cut down to them without a shuffle; the cut side
    then holds one row per key when ``key`` is the table's key, and is
    counted otherwise. Beyond the limit ``dim`` is returned whole and joins by
    a shuffle, with adaptive execution splitting a skewed key.
    """
    ids, n = broadcast_counted(rows.select(key).where(F.col(key).isNotNull()).distinct())
    if n > broadcast_limit(dim):
        return dim
    sliced = dim.join(ids, key, "left_semi")
    if unique_key:
        return broadcast_bounded(sliced, n)
    side, _ = broadcast_counted(sliced)
    return side


def enriched_transactions(
    trx: DataFrame, cases: DataFrame, retail: DataFrame, corporate: DataFrame, account: DataFrame
) -> DataFrame:
    """Related transactions with customer and own-account attributes (32 string columns).

    The parties get their customer attributes and are checkpointed once
    before they meet the transactions, so trx joins on cust_id a single time:
    by a broadcast where the parties' count allows, else by a shuffle join in
    which adaptive execution splits a hot customer's rows. Accounts,
    of which related rows use a large part, aren't sent to every task.
    """
    parties = involved_parties(trx, cases, cases.count())
    customers, _ = broadcast_counted(party_attributes(parties, retail, corporate))
    return trx.join(customers, "cust_id").join(account, "account_id", "left").select(*ENRICHED_COLUMNS)


def _enrich_one(trx: DataFrame, dim: DataFrame, key: str, attrs: list[str], unique_key: bool) -> DataFrame:
    t = trx.select("trx_id", "cust_id", "account_id", "trx_amt")
    side = used_slice(dim.select(key, *attrs), key, t, unique_key)
    return t.join(side, key, "left").select("trx_id", "cust_id", "account_id", "trx_amt", *attrs)


def enrich_retail(trx: DataFrame, retail: DataFrame) -> DataFrame:
    """Every trx row with its own customer's retail attributes (null when not retail)."""
    return _enrich_one(trx, retail, "cust_id", RETAIL_ATTRS, unique_key=False)


def enrich_corporate(trx: DataFrame, corporate: DataFrame) -> DataFrame:
    """Every trx row with its own customer's corporate attributes (null when not corporate)."""
    return _enrich_one(trx, corporate, "cust_id", CORPORATE_ATTRS, unique_key=True)


def enrich_account(trx: DataFrame, account: DataFrame) -> DataFrame:
    """Every trx row with its own account's attributes; the target account is not looked up."""
    return _enrich_one(trx, account, "account_id", ACCOUNT_ATTRS, unique_key=True)


def case_counts(cases: DataFrame) -> DataFrame:
    """Case lines, distinct cases (a null id counts as one) and cases with a '1' line."""
    return cases.agg(
        F.count(F.lit(1)).cast("long").alias("case_lines"),
        (F.count_distinct("ins_id") + F.coalesce(F.max(F.col("ins_id").isNull().cast("int")), F.lit(0)))
        .cast("long").alias("distinct_cases"),
        F.count_distinct(F.when(F.col("label") == "1", F.col("ins_id"))).cast("long").alias("labelled_cases"),
    )


SUMMARY_SQL = """
SELECT
    (SELECT count(*) FROM enriched_trx) AS relevant_trx,
    (SELECT count(*) FROM str) AS case_lines,
    (SELECT count(DISTINCT ins_id) + coalesce(max(CASE WHEN ins_id IS NULL THEN 1 ELSE 0 END), 0) FROM str)
        AS distinct_cases
"""


def dataset_summary(spark: SparkSession, root: str) -> DataFrame:
    """The check job: load the dataset, name its tables, enrich related transactions, count."""
    t = read_dataset(spark, root)
    register_views(t)
    enriched = enriched_transactions(t["trx"], t["str"], t["retail"], t["corporate"], t["account"])
    enriched.createOrReplaceTempView("enriched_trx")
    return spark.sql(SUMMARY_SQL).select(
        F.col("relevant_trx").cast("long"), F.col("case_lines").cast("long"), F.col("distinct_cases").cast("long")
    )


# Jobs over a dataset root ---------------------------------------------------------------


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def run_reported_transactions(spark: SparkSession, root: str) -> DataFrame:
    return reported_transactions(_t(spark, root, "trx"), _t(spark, root, "str"))


def run_involved_parties(spark: SparkSession, root: str) -> DataFrame:
    return involved_parties(_t(spark, root, "trx"), _t(spark, root, "str"))


def run_party_transactions(spark: SparkSession, root: str) -> DataFrame:
    trx, cases = _t(spark, root, "trx"), _t(spark, root, "str")
    n = cases.count()
    return party_transactions(trx, party_keys(trx, cases, n), 2 * n)


def run_related_transactions(spark: SparkSession, root: str) -> DataFrame:
    return related_transactions(_t(spark, root, "trx"), _t(spark, root, "str"))


def run_related_transactions_sql(spark: SparkSession, root: str) -> DataFrame:
    return related_transactions_sql(spark, _t(spark, root, "trx"), _t(spark, root, "str"))


def run_enrich_retail(spark: SparkSession, root: str) -> DataFrame:
    return enrich_retail(_t(spark, root, "trx"), _t(spark, root, "retail"))


def run_enrich_corporate(spark: SparkSession, root: str) -> DataFrame:
    return enrich_corporate(_t(spark, root, "trx"), _t(spark, root, "corporate"))


def run_enrich_account(spark: SparkSession, root: str) -> DataFrame:
    return enrich_account(_t(spark, root, "trx"), _t(spark, root, "account"))


def run_enriched_transactions(spark: SparkSession, root: str) -> DataFrame:
    t = read_dataset(spark, root)
    return enriched_transactions(t["trx"], t["str"], t["retail"], t["corporate"], t["account"])


def run_case_counts(spark: SparkSession, root: str) -> DataFrame:
    return case_counts(_t(spark, root, "str"))


def run_dataset_summary(spark: SparkSession, root: str) -> DataFrame:
    return dataset_summary(spark, root)


# Reference SQL (DuckDB dialect) stating what each query returns, over views named like the tables.

REPORTED_TRX_IDS_SQL = "SELECT trx_id FROM str"
PARTIES_SQL = f"""
SELECT DISTINCT c_id FROM (
    SELECT cust_id AS c_id FROM trx WHERE trx_id IN ({REPORTED_TRX_IDS_SQL})
    UNION ALL
    SELECT target_cust_id AS c_id FROM trx WHERE trx_id IN ({REPORTED_TRX_IDS_SQL})
) p
"""
INVOLVED_PARTIES_SQL = PARTIES_SQL
RELATED_TRANSACTIONS_SQL = f"""
SELECT t.* FROM trx t
WHERE t.cust_id IN (SELECT c_id FROM ({PARTIES_SQL}) q WHERE c_id IS NOT NULL)
"""
REPORTED_TRANSACTIONS_SQL = """
SELECT s.ins_id, s.label, s.ins_date, s.trx_id, t.cust_id, t.target_cust_id
FROM str s JOIN trx t ON s.trx_id = t.trx_id
"""
ENRICH_RETAIL_SQL = """
SELECT t.trx_id, t.cust_id, t.account_id, t.trx_amt,
       r.doc_type, r.doc_country, r.nation, r.job, r.edu, r.marriage, r.age
FROM trx t LEFT JOIN retail r ON t.cust_id = r.cust_id
"""
ENRICH_CORPORATE_SQL = """
SELECT t.trx_id, t.cust_id, t.account_id, t.trx_amt,
       c.ind_type, c.own_type, c.reg_curr, c.reg_amt, c.legal_age
FROM trx t LEFT JOIN corporate c ON t.cust_id = c.cust_id
"""
ENRICH_ACCOUNT_SQL = """
SELECT t.trx_id, t.cust_id, t.account_id, t.trx_amt,
       a.account_type, a.offshore, a.open_date, a.close_date
FROM trx t LEFT JOIN account a ON t.account_id = a.account_id
"""
ENRICHED_TRANSACTIONS_SQL = f"""
WITH rel AS ({RELATED_TRANSACTIONS_SQL})
SELECT rel.account_id, rel.cust_id, rel.trx_id, rel.trx_curr, rel.flag_cash, rel.flag_crdr, rel.trx_amt,
       rel.balance_amt, rel.target_cust_id, rel.target_account_id, rel.trx_code, rel.target_type,
       rel.target_third_pay, rel.target_offshore, rel.trx_date, rel.trx_time,
       r.doc_type, r.doc_country, r.nation, r.job, r.edu, r.marriage, r.age,
       c.ind_type, c.own_type, c.reg_curr, c.reg_amt, c.legal_age,
       a.account_type, a.offshore, a.open_date, a.close_date
FROM rel
LEFT JOIN retail r ON rel.cust_id = r.cust_id
LEFT JOIN corporate c ON rel.cust_id = c.cust_id
LEFT JOIN account a ON rel.account_id = a.account_id
"""
CASE_COUNTS_SQL = """
SELECT count(*)::BIGINT AS case_lines,
       (count(DISTINCT ins_id) + coalesce(max(CASE WHEN ins_id IS NULL THEN 1 ELSE 0 END), 0))::BIGINT
           AS distinct_cases,
       count(DISTINCT CASE WHEN label = '1' THEN ins_id END)::BIGINT AS labelled_cases
FROM str
"""
DATASET_SUMMARY_SQL = f"""
SELECT (SELECT count(*) FROM ({ENRICHED_TRANSACTIONS_SQL}) e)::BIGINT AS relevant_trx,
       (SELECT count(*) FROM str)::BIGINT AS case_lines,
       (SELECT count(DISTINCT ins_id) + coalesce(max(CASE WHEN ins_id IS NULL THEN 1 ELSE 0 END), 0)
        FROM str)::BIGINT AS distinct_cases
"""
