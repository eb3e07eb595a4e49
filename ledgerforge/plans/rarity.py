"""How common each reported transaction's amount was around its time, to tell odd payments from everyday ones.

Two transactions are similar when their amounts differ by at most one percent
and their times by at most 48 hours, so there is no key on which they are
equal. Times fall into blocks of seconds to days. Within a block, amounts are
counted in ascending order, and a reported transaction reads the count at both
ends of its band. So pairs of transactions never meet, however many are alike,
and the work grows with the number of transactions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerforge.functions.text import decimal_text, event_timestamp
from ledgerforge.operators.intervals import DAY, HOUR, blocks_around, hours_and_days, period_blocks, second_of
from ledgerforge.operators.joins import broadcast_bounded, materialize
from ledgerforge.operators.quality import dedup_by_key
from ledgerforge.plans import sqltext as q
from ledgerforge.plans.investigation import reported_ids
from ledgerforge.schemas import AMOUNT
from ledgerforge.sources.dataset import read_table

HOURS = 48
PERCENT = 1


def reported_amount_rarity(trx: DataFrame, cases: DataFrame, hours: int = HOURS, percent: int = PERCENT) -> DataFrame:
    """Per reported transaction: others in its currency within ``hours``, those of them within ``percent`` of its amount, and their share."""
    if hours < 0 or not 0 < percent < 100:
        raise ValueError("hours must not be negative, and percent lies between 0 and 100")
    columns = dedup_by_key(trx.select("trx_id", "trx_curr", "trx_amt", "trx_date", "trx_time"), "trx_id")
    paid = materialize(
        columns.withColumn("at", event_timestamp("trx_date", "trx_time"))
        .select("trx_id", F.lower(F.trim("trx_curr")).alias("currency"), decimal_text("trx_amt").alias("amt"), second_of("at").alias("second"))
        .where("amt is not null and second is not null")
    )
    reported = materialize(paid.join(broadcast_bounded(reported_ids(cases), cases.count()), "trx_id", "left_semi").where("amt > 0"))

    # rows move once for their hour and once for their day; the smaller blocks are made where they arrive
    start, end = F.col("second") - hours * HOUR, F.col("second") + hours * HOUR + 1
    payments = paid.select("currency", "second", "amt", F.lit(False).alias("is_asked"), F.explode(F.slice(blocks_around(F.col("second")), 3, 2)).alias("b"))
    asked = reported.select("currency", "second", "amt").distinct().select("*", F.lit(True).alias("is_asked"), F.explode(hours_and_days(start, end)).alias("b"))
    # no fewer partitions than set, as many rows are made of those that moved
    partitions = int(paid.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    moved = (
        payments.unionByName(asked).select("currency", "second", "amt", "is_asked", "b.unit", (F.col("b.block") * F.col("b.unit")).alias("first"))
        .repartition(partitions, "currency", "first")
    )

    after = F.col("first") + F.col("unit")
    is_whole = (F.col("unit") == DAY) | F.col("is_asked") & (start <= F.col("first")) & (after <= end)
    blocks = (
        F.when(is_whole, F.array(F.struct("unit", F.floor(F.col("first") / F.col("unit")).alias("block"))))
        .when(F.col("is_asked"), period_blocks(F.greatest(start, F.col("first")), F.least(end, after)))
        .otherwise(F.slice(blocks_around(F.col("second")), 1, 3))
    )
    # the amounts up to the upper end of the band, less those below its lower end
    own = (F.col("amt") * 100).cast("long")
    upper, below = F.floor(F.col("amt") * (100 + percent)).cast("long"), (F.ceil(F.col("amt") * (100 - percent)) - 1).cast("long")
    cents = F.when(F.col("is_asked"), F.array(upper, below)).otherwise(F.array(own))
    rows = (
        moved.select("*", F.when(F.col("is_asked"), own).alias("own"), F.explode(cents).alias("cents"))
        .select("first", "currency", "cents", "second", "own", F.explode(blocks).alias("b")).select("b.block", "b.unit", "first", "currency", "cents", "second", "own")
    )
    block = Window.partitionBy("block", "unit", "first", "currency")
    is_asked, is_upper = F.col("own").isNotNull(), F.col("cents") >= F.col("own")
    number = F.count(F.when(~is_asked, 1))
    up_to = number.over(block.orderBy("cents", is_asked).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    counts = (
        rows.select("currency", "second", "own", "cents", up_to.alias("up_to"), number.over(block).alias("all"))
        .where(is_asked).groupBy("currency", "second", "own")
        .agg(F.sum(F.when(is_upper, F.col("all"))).alias("near"), F.sum(F.when(is_upper, F.col("up_to")).otherwise(-F.col("up_to"))).alias("similar"))
    )
    # each count holds the transaction itself
    near_trx, similar_trx = F.col("near") - 1, F.col("similar") - 1
    return reported.withColumn("own", own).join(counts, ["currency", "second", "own"]).select(
        "trx_id", near_trx.alias("near_trx"), similar_trx.alias("similar_trx"),
        F.when(near_trx > 0, similar_trx / near_trx).alias("similar_share"),
    )


def run_reported_amount_rarity(spark, root):
    return reported_amount_rarity(read_table(spark, root, "trx"), read_table(spark, root, "str"))


# Reference SQL (DuckDB dialect) stating what the report returns: a plain comparison of all pairs.
REPORTED_AMOUNT_RARITY_SQL = f"""
WITH t AS (
    SELECT DISTINCT trx_id, lower(trim(trx_curr)) AS curr, {q.amount('trx_amt')} AS amt,
           {q.iso_date('trx_date')} + CASE WHEN {q.iso_time_ok('trx_time')} THEN CAST(trx_time AS TIME) END AS ts
    FROM trx
),
v AS (SELECT * FROM t WHERE ts IS NOT NULL AND amt IS NOT NULL),
pairs AS (
    SELECT r.trx_id, count(o.trx_id) AS near,
           count(o.trx_id) FILTER (abs(o.amt - r.amt) * 100 <= r.amt * {PERCENT}) AS alike
    FROM v r LEFT JOIN v o ON o.curr = r.curr AND o.trx_id <> r.trx_id
         AND o.ts BETWEEN r.ts - INTERVAL {HOURS} HOUR AND r.ts + INTERVAL {HOURS} HOUR
    WHERE r.amt > 0 AND r.trx_id IN (SELECT trx_id FROM str) GROUP BY r.trx_id
)
SELECT trx_id, near, alike, alike / nullif(near, 0) FROM pairs
"""
