"""Jobs for the row operators: fan-out, sampling, drawn owners, ordinal resolution, key pools."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerforge.operators import rows
from ledgerforge.sources.dataset import read_table

SEED = 131
POOL_SIZE = 1_000


def run_fan_out(spark, root):
    corporate = read_table(spark, root, "corporate").select("cust_id", "ind_type")
    return rows.fan_out(corporate, "cust_id", 20, 50, SEED, "corporate.fan_out").select("cust_id", "child_no", "ind_type")


def run_bernoulli_sample(spark, root):
    return rows.sample_rows(read_table(spark, root, "trx"), "trx_id", 0.95, SEED, "trx.sample")


def run_assign_foreign_key(spark, root):
    pool = rows.dense_ordinal(read_table(spark, root, "retail"), "cust_id", "slot")
    account = read_table(spark, root, "account").select("account_id")
    return rows.with_foreign_key(account, "owner_cust_id", "account_id", SEED, "account.owner", pool, "cust_id")


def run_resolve_ordinal(spark, root):
    index = rows.dense_ordinal(read_table(spark, root, "trx"), "trx_id")
    draws = read_table(spark, root, "platform").select("id")
    return rows.resolve_ordinal(draws, "id", index).select(F.col("id").cast("long"), "trx_id")


def run_key_pool(spark, root):
    return rows.key_pool(read_table(spark, root, "account"), "account_id", POOL_SIZE).select("slot", "account_id")


def run_mixed_key_pool(spark, root):
    return rows.mix_pools(read_table(spark, root, "corporate"), read_table(spark, root, "retail"), POOL_SIZE)


# Reference SQL (DuckDB dialect); the keyed draw is h = CAST('0x' || substr(md5(...), 1, 13) AS BIGINT).


def _h(stream: str, key: str) -> str:
    return f"CAST('0x' || substr(md5('{SEED}:{stream}:' || {key}), 1, 13) AS BIGINT)"


FAN_OUT_SQL = f"""
SELECT cust_id, unnest(generate_series(1, k))::INTEGER AS child_no, ind_type
FROM (SELECT cust_id, ind_type, 20 + {_h('corporate.fan_out', 'cust_id')} % 31 AS k FROM corporate) x
"""

BERNOULLI_SAMPLE_SQL = f"SELECT * FROM trx WHERE {_h('trx.sample', 'trx_id')}::DOUBLE / 4503599627370496.0 < 0.95"

ASSIGN_FOREIGN_KEY_SQL = f"""
WITH pool AS (
    SELECT row_number() OVER (ORDER BY cust_id) - 1 AS slot, cust_id
    FROM (SELECT DISTINCT cust_id FROM retail WHERE cust_id IS NOT NULL) r
), n AS (SELECT count(*) AS n FROM pool)
SELECT a.account_id, pool.cust_id AS owner_cust_id
FROM account a CROSS JOIN n JOIN pool ON pool.slot = {_h('account.owner', 'a.account_id')} % n.n
"""

RESOLVE_ORDINAL_SQL = """
WITH idx AS (
    SELECT row_number() OVER (ORDER BY trx_id) - 1 AS ordinal, trx_id
    FROM (SELECT DISTINCT trx_id FROM trx WHERE trx_id IS NOT NULL) t
)
SELECT p.id::BIGINT AS id, idx.trx_id FROM platform p JOIN idx ON p.id = idx.ordinal
"""

KEY_POOL_SQL = f"""
SELECT (row_number() OVER (ORDER BY account_id) - 1)::BIGINT AS slot, account_id
FROM (SELECT DISTINCT account_id FROM account WHERE account_id IS NOT NULL) a
QUALIFY slot < {POOL_SIZE}
"""

MIXED_KEY_POOL_SQL = f"""
WITH ct AS (
    SELECT DISTINCT cust_id FROM corporate WHERE cust_id IS NOT NULL ORDER BY cust_id LIMIT {int(POOL_SIZE * 0.3)}
), n AS (SELECT count(*) AS n FROM ct),
rt AS (
    SELECT DISTINCT cust_id FROM retail
    WHERE cust_id IS NOT NULL AND cust_id NOT IN (SELECT cust_id FROM ct)
    ORDER BY cust_id LIMIT {POOL_SIZE}
)
SELECT (row_number() OVER (ORDER BY cust_id) - 1)::BIGINT AS slot, cust_id, 'corporate' AS kind FROM ct
UNION ALL
SELECT * FROM (
    SELECT (row_number() OVER (ORDER BY cust_id) - 1 + (SELECT n FROM n))::BIGINT AS slot, cust_id, 'retail' AS kind
    FROM rt
) x WHERE slot < {POOL_SIZE}
"""
