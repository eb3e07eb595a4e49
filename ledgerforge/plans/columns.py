"""Column jobs: keyed draws added to a keyed table, and the feed's text reshapes.

The draws take ``account`` keyed by ``account_id`` as their row key, so each
value depends only on seed, stream and key: reruns, other partitionings and
other row orders give the same column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerforge.functions import draws as d
from ledgerforge.functions.reshape import as_strings, replace_below, split_timestamp, with_date_text
from ledgerforge.plans import sqltext as q
from ledgerforge.sources.dataset import read_table

SEED = 131


def _accounts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "account").select("account_id")


def run_synth_id(spark, root):
    return d.with_id(_accounts(spark, root), "new_id", "account_id", SEED, "acc")


def run_synth_category(spark, root):
    return d.with_category(_accounts(spark, root), "value", "account_id", SEED, d.LETTERS, "acc_", stream="account.account_type")


def run_synth_int(spark, root):
    return d.with_int(_accounts(spark, root), "value", "account_id", SEED, 20, 90, stream="retail.age")


def run_synth_amount(spark, root):
    return d.with_amount(_accounts(spark, root), "amount", "account_id", SEED, 100_000_000, stream="trx.trx_amt")


def run_synth_label(spark, root):
    return d.with_label(_accounts(spark, root), "label", "account_id", SEED, 0.4, stream="str.label")


def run_synth_timestamp(spark, root):
    return d.with_timestamp(_accounts(spark, root), "instant", "account_id", SEED, "2016-01-01", "2017-03-01", stream="trx.ts")


def run_string_schema(spark, root):
    return as_strings(read_table(spark, root, "platform"))


def run_replace_below(spark, root):
    log = read_table(spark, root, "platform").select("id", "username", "userage")
    return replace_below(log, "userage", 15, 85)


def run_date_text(spark, root):
    return with_date_text(read_table(spark, root, "trx").select("trx_id", "trx_date"), "day_text", "trx_date").select("trx_id", "day_text")


def run_split_timestamp(spark, root):
    trx = read_table(spark, root, "trx").select("trx_id", "trx_date", "trx_time")
    return split_timestamp(trx, "trx_date", "trx_time").select("trx_id", "event_ts", "event_date", "event_time")


# Reference SQL (DuckDB dialect). The keyed draw in DuckDB:
# h = CAST('0x' || substr(md5(seed || ':' || stream || ':' || key), 1, 13) AS BIGINT).


def _h(stream: str, key: str = "account_id") -> str:
    return f"CAST('0x' || substr(md5('{SEED}:{stream}:' || {key}), 1, 13) AS BIGINT)"


def _uuid(stream: str, key: str = "account_id") -> str:
    m = f"md5('{SEED}:{stream}:' || {key})"
    return (
        f"substr({m}, 1, 8) || '-' || substr({m}, 9, 4) || '-4' || substr({m}, 14, 3) || '-8' || "
        f"substr({m}, 18, 3) || '-' || substr({m}, 21, 12)"
    )


SYNTH_ID_SQL = f"SELECT account_id, 'acc_' || {_uuid('id.acc')} AS new_id FROM account"
SYNTH_CATEGORY_SQL = (
    f"SELECT account_id, 'acc_' || chr(97 + ({_h('account.account_type')} % 26)::INTEGER) AS value FROM account"
)
SYNTH_INT_SQL = f"SELECT account_id, (20 + {_h('retail.age')} % 71)::INTEGER AS value FROM account"
SYNTH_AMOUNT_SQL = (
    f"SELECT account_id, (({_h('trx.trx_amt')} % 10000000000)::DECIMAL(20,0) * 0.01)::DECIMAL(18,2) AS amount FROM account"
)
SYNTH_LABEL_SQL = (
    f"SELECT account_id, CASE WHEN {_h('str.label')}::DOUBLE / 4503599627370496.0 < 0.4 THEN '1' ELSE '0' END AS label "
    "FROM account"
)
SYNTH_TIMESTAMP_SQL = f"""
SELECT account_id, ts AS instant, CAST(ts AS DATE) AS instant_date, strftime(ts, '%H:%M:%S') AS instant_time
FROM (SELECT account_id, TIMESTAMP '2017-03-01 00:00:00' - to_seconds({_h('trx.ts')} % 36720000) AS ts FROM account) x
"""
STRING_SCHEMA_SQL = """
SELECT CAST(id AS VARCHAR) AS id, username, CAST(userage AS VARCHAR) AS userage, phone_type,
       CAST(click AS VARCHAR) AS click, login_time
FROM platform
"""
REPLACE_BELOW_SQL = "SELECT id, username, CASE WHEN userage < 15 THEN 85 ELSE userage END::INTEGER AS userage FROM platform"
DATE_TEXT_SQL = f"""
SELECT trx_id,
       CASE WHEN {q.iso_date('trx_date')} IS NOT NULL THEN
           CAST(year({q.iso_date('trx_date')}) AS VARCHAR) || '-' || CAST(month({q.iso_date('trx_date')}) AS VARCHAR)
           || '-' || CAST(day({q.iso_date('trx_date')}) AS VARCHAR)
       END AS day_text
FROM trx
"""
SPLIT_TIMESTAMP_SQL = f"""
SELECT trx_id, ts AS event_ts, CAST(ts AS DATE) AS event_date, strftime(ts, '%H:%M:%S') AS event_time
FROM (
    SELECT trx_id,
           CASE WHEN {q.iso_date('trx_date')} IS NOT NULL AND {q.iso_time_ok('trx_time')}
                THEN CAST({q.iso_date('trx_date')} AS TIMESTAMP) + CAST(trx_time AS INTERVAL) END AS ts
    FROM trx
) x
"""
