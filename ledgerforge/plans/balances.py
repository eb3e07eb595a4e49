"""What the accounts of a case last held before the case date, to see which money could be frozen."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerforge.functions.text import decimal_text, event_timestamp, iso_date
from ledgerforge.operators.asof import latest_before
from ledgerforge.operators.joins import broadcast_bounded, materialize
from ledgerforge.plans import sqltext as q
from ledgerforge.sources.dataset import read_table


def case_account_balances(trx: DataFrame, cases: DataFrame) -> DataFrame:
    """Per case, case date and account of a reported transaction: the balance that the account last showed before that date.

    Any customer's transaction shows it. Of several in one second, the one with the greatest id counts. The
    balance, its currency and its instant are null if the account showed none before, or the date is unreadable.
    """
    n = cases.count()
    lines = broadcast_bounded(cases.select("ins_id", "ins_date", "trx_id"), n)
    held = materialize(
        trx.select("trx_id", "account_id").where("account_id is not null").join(lines, "trx_id")
        .select("ins_id", "ins_date", "account_id", iso_date("ins_date").cast("timestamp_ntz").alias("at")).distinct()
    )
    asked = held.where("at is not null").select("account_id", "at").distinct()
    # each case line names one account at most
    wanted = broadcast_bounded(held.select("account_id").distinct(), n)
    shown = (
        trx.select("trx_id", "account_id", "trx_curr", "balance_amt", "trx_date", "trx_time").join(wanted, "account_id", "left_semi")
        .select("account_id", event_timestamp("trx_date", "trx_time").alias("at"), "trx_id", decimal_text("balance_amt").alias("amt"), "trx_curr")
        .where("at is not null and amt is not null")
        .select("account_id", "at", F.struct("trx_id", "amt", "trx_curr", "at").alias("value"))
    )
    return held.join(latest_before(asked, shown, "account_id"), ["account_id", "at"], "left").select(
        "ins_id", "ins_date", "account_id", F.col("value.amt").alias("balance_amt"),
        F.col("value.trx_curr").alias("balance_curr"), F.col("value.at").alias("balance_at"),
    )


def run_case_account_balances(spark, root):
    return case_account_balances(read_table(spark, root, "trx"), read_table(spark, root, "str"))


# Reference SQL (DuckDB dialect) stating what the report returns.
CASE_ACCOUNT_BALANCES_SQL = f"""
WITH asked AS (SELECT DISTINCT ins_id, ins_date, account_id FROM str JOIN trx USING (trx_id) WHERE account_id IS NOT NULL),
shown AS (
    SELECT account_id, {{'at': {q.iso_date('trx_date')} + CASE WHEN {q.iso_time_ok('trx_time')} THEN CAST(trx_time AS TIME) END,
                        'id': trx_id, 'amt': {q.amount('balance_amt')}, 'curr': trx_curr}} AS s
    FROM trx
),
last AS (
    SELECT a.ins_id, a.ins_date, a.account_id, max(s) AS s
    FROM asked a LEFT JOIN shown b ON a.account_id = b.account_id AND s.amt IS NOT NULL AND s.at < {q.iso_date('a.ins_date')}
    GROUP BY ALL
)
SELECT ins_id, ins_date, account_id, s.amt, s.curr, s.at FROM last
"""
