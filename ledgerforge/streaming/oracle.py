"""Reference SQL (DuckDB dialect) for the final results of the streaming jobs."""

from ledgerforge.plans import sqltext as q
from ledgerforge.plans.investigation import RELATED_TRANSACTIONS_SQL

STREAMING_CASE_COUNTS_SQL = """
SELECT count(*)::BIGINT AS case_lines,
       (count(DISTINCT ins_id) + coalesce(max(CASE WHEN ins_id IS NULL THEN 1 ELSE 0 END), 0))::BIGINT AS distinct_cases
FROM str
"""

STREAMING_USAGE_COUNTS_SQL = """
SELECT username, count(*)::BIGINT AS lines, sum(click)::BIGINT AS clicks FROM platform GROUP BY username
"""

_EVENT = (
    f"CASE WHEN {q.iso_date('trx_date')} IS NOT NULL AND {q.iso_time_ok('trx_time')} "
    f"THEN CAST({q.iso_date('trx_date')} AS TIMESTAMP) + CAST(trx_time AS INTERVAL) END"
)

STREAMING_DAILY_VOLUME_SQL = f"""
WITH t AS (SELECT DISTINCT trx_id, trx_curr, trx_amt, {_EVENT} AS event_ts FROM trx)
SELECT CAST(event_ts AS DATE) AS event_day, trx_curr, count(*)::BIGINT AS trx_count,
       coalesce(sum({q.amount('trx_amt')}), 0)::DECIMAL(28,2) AS total_amt
FROM t WHERE event_ts IS NOT NULL GROUP BY 1, 2
"""

STREAMING_CASE_ALERTS_SQL = """
SELECT s.ins_id, s.trx_id, max(t.cust_id) AS cust_id, max(t.target_cust_id) AS target_cust_id,
       max(t.trx_amt) AS trx_amt,
       CASE WHEN bool_or(s.label = '1') THEN '1' WHEN bool_or(s.label = '0') THEN '0' END AS label
FROM str s JOIN (SELECT DISTINCT trx_id, cust_id, target_cust_id, trx_amt FROM trx) t ON s.trx_id = t.trx_id
WHERE s.ins_id IS NOT NULL
GROUP BY s.ins_id, s.trx_id
"""

STREAMING_RELATED_TRANSACTIONS_SQL = RELATED_TRANSACTIONS_SQL
