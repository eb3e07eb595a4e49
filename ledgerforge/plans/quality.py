"""Quality jobs over the banking dataset: redeliveries, orphans, duplicate keys, domains."""

from __future__ import annotations

from ledgerforge.operators import quality as qa
from ledgerforge.operators.merge import merge_batch, read_merged
from ledgerforge.plans import sqltext as q
from ledgerforge.schemas import TRX_COLUMNS
from ledgerforge.session import fresh_folder
from ledgerforge.sources.dataset import read_dataset, read_table


def run_dedup_transactions(spark, root):
    return qa.dedup_transactions(read_table(spark, root, "trx"))


def run_orphan_keys(spark, root):
    t = read_dataset(spark, root)
    return qa.orphan_keys(t["trx"], t["str"], t["retail"], t["corporate"], t["account"])


def run_duplicate_keys(spark, root):
    t = read_dataset(spark, root)
    return qa.duplicate_keys({
        "account": (t["account"], "account_id"),
        "corporate": (t["corporate"], "cust_id"),
        "retail": (t["retail"], "cust_id"),
        "trx": (t["trx"], "trx_id"),
    })


def run_domain_violations(spark, root):
    return qa.domain_violations(read_dataset(spark, root))


# Reference SQL (DuckDB dialect).

DEDUP_TRANSACTIONS_SQL = f"SELECT DISTINCT {', '.join(TRX_COLUMNS)} FROM trx"

ORPHAN_KEYS_SQL = """
WITH refs AS (
    SELECT 'trx' AS table_name, 'cust_id' AS column_name, 'customer' AS domain, cust_id AS value FROM trx
    UNION ALL SELECT 'trx', 'target_cust_id', 'customer', target_cust_id FROM trx
    UNION ALL SELECT 'trx', 'account_id', 'account', account_id FROM trx
    UNION ALL SELECT 'trx', 'target_account_id', 'account', target_account_id FROM trx
    UNION ALL SELECT 'str', 'trx_id', 'trx', trx_id FROM str
), keys AS (
    SELECT DISTINCT domain, value FROM (
        SELECT 'customer' AS domain, cust_id AS value FROM retail
        UNION ALL SELECT 'customer', cust_id FROM corporate
        UNION ALL SELECT 'account', account_id FROM account
        UNION ALL SELECT 'trx', trx_id FROM trx
    ) k WHERE value IS NOT NULL
)
SELECT r.table_name, r.column_name, r.value, count(*)::BIGINT AS rows
FROM refs r LEFT JOIN keys k ON r.domain = k.domain AND r.value = k.value
WHERE r.value IS NOT NULL AND k.value IS NULL
GROUP BY 1, 2, 3
"""


def _dup(table: str, key: str) -> str:
    return f"""
SELECT '{table}' AS table_name, {key} AS key_value, sum(n)::BIGINT AS copies, count(*)::BIGINT AS distinct_rows
FROM (SELECT *, count(*) AS n FROM {table} GROUP BY ALL) g
WHERE {key} IS NOT NULL GROUP BY {key} HAVING sum(n) >= 2"""


DUPLICATE_KEYS_SQL = " UNION ALL ".join(
    [_dup("account", "account_id"), _dup("corporate", "cust_id"), _dup("retail", "cust_id"), _dup("trx", "trx_id")]
)


END = r"\z"


def _duck_rule(c: str, rule: str) -> str:
    if rule == "date":
        return f"({q.iso_date(c)} IS NOT NULL)"
    if rule == "amount":
        v = f"TRY_CAST({c} AS DECIMAL(38,18))"
        pattern = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"
        return f"(regexp_full_match({c}, '{pattern}') AND {v} IS NOT NULL AND {v} >= 0 AND {v} < 100000000)"
    return f"regexp_full_match({c}, '{rule[1:].removesuffix(END)}')"


DOMAIN_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS nulls, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND NOT coalesce({_duck_rule(c, rule)}, false))::BIGINT AS bad "
    f"FROM \"{t}\""
    for t, cols in qa.DOMAINS.items() for c, rule in cols.items()
)


def run_merge_transactions(spark, root):
    """Merges the delivered trx batch into a new table twice; the rerun leaves the same rows."""
    table = fresh_folder(spark, "trx-merged")
    batch = read_table(spark, root, "trx")
    merge_batch(batch, table, "trx_id")
    merge_batch(batch, table, "trx_id")
    return read_merged(spark, table, "trx_id").select(*TRX_COLUMNS)


MERGE_TRANSACTIONS_SQL = DEDUP_TRANSACTIONS_SQL
