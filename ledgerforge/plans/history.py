"""What the customers of reported transactions had done before them.

A customer may hold a third of all transactions and many reported ones, so
reported transactions are never joined with all earlier ones. The customer's
transactions are summed by second, minute, hour and day instead, and each
look-back period is put together from the fewest such sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerforge.functions.text import decimal_text, event_timestamp
from ledgerforge.operators.intervals import DAY, blocks_around, period_blocks, second_of
from ledgerforge.operators.joins import broadcast_bounded, materialize
from ledgerforge.operators.quality import dedup_by_key
from ledgerforge.plans import sqltext as q
from ledgerforge.plans.investigation import reported_ids
from ledgerforge.schemas import AMOUNT
from ledgerforge.sources.dataset import read_table

LOOK_BACK_DAYS = 90


def reported_transaction_history(trx: DataFrame, cases: DataFrame, days: int = LOOK_BACK_DAYS) -> DataFrame:
    """Per reported transaction: its customer's count, mean and largest amount in the ``days`` before it,
    the hours since the last transaction, and whether the counterparty is new to the customer."""
    n = cases.count()
    columns = trx.select("trx_id", "cust_id", "target_cust_id", "trx_amt", "trx_date", "trx_time").where("cust_id is not null")
    ids = broadcast_bounded(reported_ids(cases), n)
    customers = materialize(columns.join(ids, "trx_id", "left_semi").select("cust_id").distinct())
    at = event_timestamp("trx_date", "trx_time")
    past = materialize(
        dedup_by_key(columns.join(broadcast_bounded(customers, n), "cust_id", "left_semi"), "trx_id")
        .withColumn("at", at).where("at is not null")
        .select("trx_id", "cust_id", "target_cust_id", decimal_text("trx_amt").alias("trx_amt"), second_of("at").alias("second"))
    )
    reported = materialize(past.join(ids, "trx_id", "left_semi"))

    moments = materialize(past.groupBy("cust_id", "second").agg(
        F.count(F.lit(1)).alias("n"), F.count("trx_amt").alias("readable"),
        F.sum("trx_amt").alias("amt"), F.max("trx_amt").alias("largest"),
    ))
    sums = [F.sum("n").alias("n"), F.sum("readable").alias("readable"), F.sum("amt").alias("amt"), F.max("largest").alias("largest")]
    blocks = F.explode(blocks_around(F.col("second")))
    by_block = moments.withColumn("b", blocks).groupBy("cust_id", "b.unit", "b.block").agg(*sums)
    asked = reported.select("cust_id", "second").distinct()
    before = (
        asked.withColumn("b", F.explode(period_blocks(F.col("second") - days * DAY, F.col("second"))))
        .select("cust_id", "second", "b.*").join(by_block, ["cust_id", "unit", "block"])
        .groupBy("cust_id", "second").agg(*sums)
    )

    # the last moment before: on the same day, or else the end of the customer's last active day
    day = F.floor(F.col("second") / DAY)
    active = moments.groupBy("cust_id", day.alias("day")).agg(F.max("second").alias("end")).select(
        "cust_id", "day", F.lag("end").over(Window.partitionBy("cust_id").orderBy("day")).alias("day_before")
    )
    last = (
        moments.select("cust_id", "second", day.alias("day"))
        .withColumn("same_day", F.lag("second").over(Window.partitionBy("cust_id", "day").orderBy("second")))
        .join(asked, ["cust_id", "second"], "left_semi").join(active, ["cust_id", "day"])
        .select("cust_id", "second", F.coalesce("same_day", "day_before").alias("last"))
    )
    met = past.where("target_cust_id is not null").groupBy("cust_id", "target_cust_id").agg(F.min("second").alias("met"))
    return (
        reported.join(before, ["cust_id", "second"], "left").join(last, ["cust_id", "second"], "left")
        .join(met, ["cust_id", "target_cust_id"], "left").select(
            "trx_id", "cust_id", "trx_amt",
            F.coalesce("n", F.lit(0)).cast("long").alias("prior_trx"),
            F.when(F.col("readable") > 0, F.col("amt").cast("double") / F.col("readable")).alias("prior_mean_amt"),
            F.col("largest").cast(AMOUNT).alias("prior_max_amt"),
            ((F.col("second") - F.col("last")) / 3600).alias("hours_since_last"),
            (F.col("met") >= F.col("second")).alias("new_target"),
        )
    )


def run_reported_transaction_history(spark, root):
    return reported_transaction_history(read_table(spark, root, "trx"), read_table(spark, root, "str"))


# Reference SQL (DuckDB dialect) stating what the report returns.
REPORTED_TRANSACTION_HISTORY_SQL = f"""
WITH t AS (
    SELECT DISTINCT trx_id, cust_id, target_cust_id, {q.amount('trx_amt')} AS amt,
           {q.iso_date('trx_date')} + CASE WHEN {q.iso_time_ok('trx_time')} THEN CAST(trx_time AS TIME) END AS ts
    FROM trx WHERE cust_id IS NOT NULL
),
v AS (SELECT * FROM t WHERE ts IS NOT NULL)
SELECT r.trx_id, r.cust_id, r.amt,
       count(p.trx_id) FILTER (p.ts >= r.ts - INTERVAL {LOOK_BACK_DAYS} DAY),
       (sum(p.amt) FILTER (p.ts >= r.ts - INTERVAL {LOOK_BACK_DAYS} DAY))::DOUBLE
           / nullif(count(p.amt) FILTER (p.ts >= r.ts - INTERVAL {LOOK_BACK_DAYS} DAY), 0),
       max(p.amt) FILTER (p.ts >= r.ts - INTERVAL {LOOK_BACK_DAYS} DAY),
       date_diff('second', max(p.ts), r.ts) / 3600,
       CASE WHEN r.target_cust_id IS NOT NULL THEN count(*) FILTER (p.target_cust_id = r.target_cust_id) = 0 END
FROM v r LEFT JOIN v p ON p.cust_id = r.cust_id AND p.ts < r.ts
WHERE r.trx_id IN (SELECT trx_id FROM str)
GROUP BY r.trx_id, r.cust_id, r.amt, r.ts, r.target_cust_id
"""
