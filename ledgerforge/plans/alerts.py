"""Typical AML screens over the transaction feed.

* Structuring: a customer splitting cash into several deposits that each stay
  just under a reporting threshold on one day.
* Offshore exposure: how much of each involved party's activity touches an
  offshore account, its own or the counterparty's.
* Pass-through accounts: account-days where money arriving (as counterparty
  account) and money leaving (as own account) nearly cancel, a layering sign.

Both are per-key aggregations that combine map-side, so a hot customer is
reduced to one row per task before any shuffle. Transactions count once per
trx_id; only repeated ids are grouped to drop redelivered copies.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerforge.functions.text import decimal_text, iso_date
from ledgerforge.operators.joins import broadcast_bounded, materialize
from ledgerforge.operators.quality import dedup_by_key
from ledgerforge.plans import sqltext as q
from ledgerforge.plans.investigation import PARTIES_SQL, party_keys, used_slice
from ledgerforge.schemas import TOTAL
from ledgerforge.sources.dataset import read_table

# Cash reporting threshold and the band below it that counts as "just under".
THRESHOLD = 10_000
MARGIN = 0.5
MIN_DEPOSITS = 2


def structuring_alerts(trx: DataFrame, threshold: int = THRESHOLD, margin: float = MARGIN,
                       min_deposits: int = MIN_DEPOSITS) -> DataFrame:
    """Customer-days with at least ``min_deposits`` cash transactions in [threshold x (1 - margin), threshold)."""
    lo = threshold * (1 - margin)
    t = dedup_by_key(trx.select("trx_id", "cust_id", "flag_cash", "trx_amt", "trx_date"), "trx_id")
    amt = decimal_text("trx_amt")
    near = t.where(
        (F.col("flag_cash") == "1") & F.col("cust_id").isNotNull() & iso_date("trx_date").isNotNull() & (amt >= F.lit(lo)) & (amt < F.lit(threshold))
    )
    return (
        near.groupBy("cust_id", iso_date("trx_date").alias("trx_date"))
        .agg(
            F.count(F.lit(1)).cast("long").alias("deposits"),
            F.sum(amt).cast(TOTAL).alias("total_amt"),
            F.max(amt).cast(TOTAL).alias("max_amt"),
        )
        .where(F.col("deposits") >= min_deposits)
    )


def offshore_exposure(trx: DataFrame, cases: DataFrame, account: DataFrame) -> DataFrame:
    """Per involved party: own transactions, those touching an offshore account, and their amounts."""
    n = cases.count()
    parties = materialize(party_keys(trx, cases, n).select(F.col("c_id").alias("cust_id")))
    near = materialize(
        trx.select("trx_id", "cust_id", "account_id", "target_offshore", "trx_amt")
        .join(broadcast_bounded(parties, 2 * n), "cust_id", "left_semi")
    )
    own = dedup_by_key(near, "trx_id")
    used = used_slice(account.select("account_id", "offshore"), "account_id", near, unique_key=False)
    flags = used.groupBy("account_id").agg(F.min("offshore").alias("own_offshore"))
    rows = own.join(flags, "account_id", "left")
    off = (F.col("target_offshore") == "1") | (F.col("own_offshore") == "1")
    amt = decimal_text("trx_amt")
    agg = rows.groupBy("cust_id").agg(
        F.count(F.lit(1)).cast("long").alias("own_trx"),
        F.sum(F.when(off, 1).otherwise(0)).cast("long").alias("offshore_trx"),
        F.coalesce(F.sum(amt), F.lit(0)).cast(TOTAL).alias("own_amt"),
        F.coalesce(F.sum(F.when(off, amt)), F.lit(0)).cast(TOTAL).alias("offshore_amt"),
    )
    return parties.join(agg, "cust_id", "left").select(
        "cust_id",
        F.coalesce("own_trx", F.lit(0)).cast("long").alias("own_trx"),
        F.coalesce("offshore_trx", F.lit(0)).cast("long").alias("offshore_trx"),
        F.coalesce("own_amt", F.lit(0)).cast(TOTAL).alias("own_amt"),
        F.coalesce("offshore_amt", F.lit(0)).cast(TOTAL).alias("offshore_amt"),
    )


# An account-day passes money through when both sides reach PASS_MIN and differ by at most PASS_GAP.
PASS_MIN = 10_000
PASS_GAP = 0.1


def pass_through_accounts(trx: DataFrame, minimum: int = PASS_MIN, gap: float = PASS_GAP) -> DataFrame:
    """Account-days with money in and out of similar size: in and out both >= minimum, within ``gap``."""
    moved = trx.where(~F.col("account_id").eqNullSafe(F.col("target_account_id")))  # a transfer to itself moves nothing
    t = dedup_by_key(moved.select("trx_id", "account_id", "target_account_id", "trx_amt", "trx_date"), "trx_id")
    amt = decimal_text("trx_amt")
    day = iso_date("trx_date")
    sides = t.select(
        day.alias("trx_date"), amt.alias("amt"),
        F.explode(F.array(
            F.struct(F.col("account_id").alias("account"), F.lit(False).alias("incoming")),
            F.struct(F.col("target_account_id").alias("account"), F.lit(True).alias("incoming")),
        )).alias("s"),
    ).select("trx_date", "amt", "s.account", "s.incoming").where(
        F.col("account").isNotNull() & F.col("trx_date").isNotNull() & F.col("amt").isNotNull()
    )
    per = sides.groupBy(F.col("account").alias("account_id"), "trx_date").agg(
        F.sum(F.when(F.col("incoming"), 1).otherwise(0)).cast("long").alias("in_trx"),
        F.sum(F.when(~F.col("incoming"), 1).otherwise(0)).cast("long").alias("out_trx"),
        F.coalesce(F.sum(F.when(F.col("incoming"), F.col("amt"))), F.lit(0)).cast(TOTAL).alias("in_amt"),
        F.coalesce(F.sum(F.when(~F.col("incoming"), F.col("amt"))), F.lit(0)).cast(TOTAL).alias("out_amt"),
    )
    big = F.greatest("in_amt", "out_amt")
    return per.where(
        (F.col("in_amt") >= minimum) & (F.col("out_amt") >= minimum)
        & (F.abs(F.col("in_amt") - F.col("out_amt")) <= big * F.lit(Decimal(str(gap))))
    )


def run_pass_through_accounts(spark, root):
    return pass_through_accounts(read_table(spark, root, "trx"))


def run_structuring_alerts(spark, root):
    return structuring_alerts(read_table(spark, root, "trx"))


def run_offshore_exposure(spark, root):
    return offshore_exposure(read_table(spark, root, "trx"), read_table(spark, root, "str"), read_table(spark, root, "account"))


# Reference SQL (DuckDB dialect).

STRUCTURING_ALERTS_SQL = f"""
WITH t AS (SELECT DISTINCT trx_id, cust_id, flag_cash, trx_amt, trx_date FROM trx),
n AS (
    SELECT cust_id, {q.iso_date('trx_date')} AS trx_date, {q.amount('trx_amt')} AS amt FROM t
    WHERE flag_cash = '1' AND cust_id IS NOT NULL AND {q.iso_date('trx_date')} IS NOT NULL
      AND {q.amount('trx_amt')} >= {THRESHOLD * (1 - MARGIN)} AND {q.amount('trx_amt')} < {THRESHOLD}
)
SELECT cust_id, trx_date, count(*)::BIGINT AS deposits, sum(amt)::DECIMAL(28,2) AS total_amt,
       max(amt)::DECIMAL(28,2) AS max_amt
FROM n GROUP BY cust_id, trx_date HAVING count(*) >= {MIN_DEPOSITS}
"""

OFFSHORE_EXPOSURE_SQL = f"""
WITH parties AS (SELECT c_id AS cust_id FROM ({PARTIES_SQL}) x WHERE c_id IS NOT NULL),
own AS (SELECT DISTINCT trx_id, cust_id, account_id, target_offshore, trx_amt FROM trx
        WHERE cust_id IN (SELECT cust_id FROM parties)),
acc AS (SELECT account_id, min(offshore) AS own_offshore FROM account GROUP BY account_id),
r AS (
    SELECT own.cust_id, {q.amount('own.trx_amt')} AS amt,
           coalesce(own.target_offshore = '1', false) OR coalesce(acc.own_offshore = '1', false) AS off
    FROM own LEFT JOIN acc ON own.account_id = acc.account_id
),
g AS (
    SELECT cust_id, count(*) AS own_trx, sum(CASE WHEN off THEN 1 ELSE 0 END) AS offshore_trx,
           sum(amt) AS own_amt, sum(CASE WHEN off THEN amt END) AS offshore_amt
    FROM r GROUP BY cust_id
)
SELECT p.cust_id, coalesce(g.own_trx, 0)::BIGINT AS own_trx, coalesce(g.offshore_trx, 0)::BIGINT AS offshore_trx,
       coalesce(g.own_amt, 0)::DECIMAL(28,2) AS own_amt, coalesce(g.offshore_amt, 0)::DECIMAL(28,2) AS offshore_amt
FROM parties p LEFT JOIN g ON p.cust_id = g.cust_id
"""

PASS_THROUGH_ACCOUNTS_SQL = f"""
WITH t AS (SELECT DISTINCT trx_id, account_id, target_account_id, trx_amt, trx_date FROM trx
           WHERE account_id IS DISTINCT FROM target_account_id),
s AS (
    SELECT account_id AS account, false AS incoming, {q.iso_date('trx_date')} AS d, {q.amount('trx_amt')} AS amt FROM t
    UNION ALL
    SELECT target_account_id, true, {q.iso_date('trx_date')}, {q.amount('trx_amt')} FROM t
),
g AS (
    SELECT account AS account_id, d AS trx_date,
           sum(CASE WHEN incoming THEN 1 ELSE 0 END)::BIGINT AS in_trx,
           sum(CASE WHEN incoming THEN 0 ELSE 1 END)::BIGINT AS out_trx,
           coalesce(sum(CASE WHEN incoming THEN amt END), 0)::DECIMAL(28,2) AS in_amt,
           coalesce(sum(CASE WHEN incoming THEN NULL ELSE amt END), 0)::DECIMAL(28,2) AS out_amt
    FROM s WHERE account IS NOT NULL AND d IS NOT NULL AND amt IS NOT NULL GROUP BY 1, 2
)
SELECT * FROM g
WHERE in_amt >= {PASS_MIN} AND out_amt >= {PASS_MIN}
  AND abs(in_amt - out_amt) <= greatest(in_amt, out_amt) * {PASS_GAP}
"""
