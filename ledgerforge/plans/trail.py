"""Where the money of reported transactions went next, from customer to customer across all the accounts they own.

A transfer is on the trail if money on the trail arrived at its holder some
time before it, but not too long ago. The search goes step by step and has no
limit on their number.

Time is cut into periods as long as money may rest. An arrival then concerns
the departures of its own period that come later, and those of the next period
that come soon enough. So the first and the last arrival of each holder and
period tell everything, and the search only keeps those: one row per holder
and period, however many transfers a busy holder has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerforge.functions.text import decimal_text, event_timestamp
from ledgerforge.operators.intervals import second_of
from ledgerforge.operators.joins import broadcast_bounded, broadcast_counted, materialize
from ledgerforge.operators.quality import dedup_by_key
from ledgerforge.plans.investigation import reported_ids
from ledgerforge.sources.dataset import read_table

HOURS = 168
CELL = ["holder", "period"]


def holders(owners: DataFrame) -> DataFrame:
    """account_id and owner of the accounts that have one; of several the first by name."""
    named = owners.where("account_id <> '' and owner_cust_id <> ''")
    return named.groupBy("account_id").agg(F.min("owner_cust_id").alias("owner"))


def _held(rows: DataFrame, account: str, owners: DataFrame, name: str) -> DataFrame:
    """``rows`` with the holder of ``account``: its owner, or the account itself if nobody is known to own it."""
    known = owners.select(F.col("account_id").alias(account), "owner")
    return rows.join(known, account, "left").withColumn(name, F.coalesce("owner", F.nullif(F.col(account), F.lit("")))).drop("owner")


def _reaches(first: Column, last: Column) -> Column:
    """Whether a departure follows the first arrival of its period, or comes in time after the last of the period before."""
    return F.coalesce(F.col("second") > first, F.lit(False)) | F.coalesce(F.col("second") <= last, F.lit(False))


def _arrivals(moves: DataFrame, span: int) -> DataFrame:
    """Per receiver and period: departures later than ``new_first``, or not later than ``new_last``, are reached."""
    period = F.floor(F.col("second") / span)
    return (
        moves.groupBy(F.col("receiver").alias("holder"), period.alias("at")).agg(F.min("second").alias("lo"), F.max("second").alias("hi"))
        .select("holder", F.explode(F.array(
            F.struct(F.col("at").alias("period"), F.col("lo").alias("new_first"), F.lit(None).cast("long").alias("new_last")),
            F.struct((F.col("at") + 1).alias("period"), F.lit(None).cast("long").alias("new_first"), (F.col("hi") + span).alias("new_last")),
        )).alias("c")).select("holder", "c.*")
    )


def _reached_periods(moves: DataFrame, reported: DataFrame, span: int) -> DataFrame:
    """holder, period and ``steps``: which departures each step reaches there, as structs of step, first and last."""
    none = F.lit(None).cast("long")
    kind = "array<struct<step:int,first:bigint,last:bigint>>"
    arrived = _arrivals(reported, span)
    known = arrived.select(*CELL, none.alias("first"), none.alias("last"), F.array().cast(kind).alias("steps")).limit(0)
    step = 1
    while True:
        both = known.select(*CELL, "first", "last", none.alias("new_first"), none.alias("new_last"), "steps").unionByName(
            arrived.select(*CELL, none.alias("first"), none.alias("last"), "new_first", "new_last", F.lit(None).cast(kind).alias("steps"))
        )
        merged = both.groupBy(CELL).agg(
            F.min("first").alias("old_first"), F.max("last").alias("old_last"),
            F.least(F.min("first"), F.min("new_first")).alias("first"), F.greatest(F.max("last"), F.max("new_last")).alias("last"),
            F.coalesce(F.max("steps"), F.array().cast(kind)).alias("steps"),
        )
        grown = ~(F.col("first").eqNullSafe(F.col("old_first")) & F.col("last").eqNullSafe(F.col("old_last")))
        entry = F.array(F.struct(F.lit(step).alias("step"), "first", "last"))
        known = materialize(merged.withColumn("grown", grown).withColumn("steps", F.when(grown, F.concat("steps", entry)).otherwise(F.col("steps"))))
        changed = known.where("grown").drop("steps", "grown")
        count = changed.count()
        if not count:
            return known.select(*CELL, "steps")
        met = moves.join(broadcast_bounded(changed, count), CELL)
        newly = _reaches(F.col("first"), F.col("last")) & ~_reaches(F.col("old_first"), F.col("old_last"))
        arrived = _arrivals(met.where(newly), span)
        step += 1


def reported_money_trail(trx: DataFrame, cases: DataFrame, owners: DataFrame, hours: int = HOURS) -> DataFrame:
    """Every transfer that money of reported transactions may have gone on with, and after how many steps.

    Reported transfers have step 0. Any other follows an arrival at its holder
    in an earlier second, at most ``hours`` before, and is one step further
    than the least such arrival.
    """
    if hours <= 0:
        raise ValueError("hours must be positive")
    span = hours * 3600
    columns = dedup_by_key(trx.select("trx_id", "account_id", "target_account_id", "trx_amt", "trx_date", "trx_time"), "trx_id")
    owned, _ = broadcast_counted(holders(owners))
    timed = columns.withColumn("moved_at", event_timestamp("trx_date", "trx_time")).where("moved_at is not null")
    marked = timed.join(broadcast_bounded(reported_ids(cases).distinct().withColumn("reported", F.lit(True)), cases.count()), "trx_id", "left")
    transfers = materialize(
        _held(marked, "account_id", owned, "holder").withColumn("second", second_of("moved_at"))
        .select("trx_id", "holder", "target_account_id", "moved_at", "second", F.floor(F.col("second") / span).alias("period"),
                decimal_text("trx_amt").alias("trx_amt"), F.coalesce("reported", F.lit(False)).alias("reported"))
    )
    targets = transfers.withColumn("target", F.explode(F.array_distinct(F.split("target_account_id", "[|]"))))
    moves = materialize(
        _held(targets, "target", owned, "receiver").where("receiver is not null")
        .groupBy("holder", "second", "period", "receiver").agg(F.max("reported").alias("reported"))
    )
    reached = _reached_periods(moves, moves.where("reported"), span)
    steps = F.filter("steps", lambda s: _reaches(s["first"], s["last"]))
    step = F.when(F.col("reported"), 0).otherwise(F.array_min(F.transform(steps, lambda s: s["step"])))
    side, _ = broadcast_counted(reached)
    return transfers.join(side, CELL, "left").withColumn("step", step).where("step is not null").select("trx_id", "step", "holder", "moved_at", "trx_amt")


def run_reported_money_trail(spark, root):
    return reported_money_trail(read_table(spark, root, "trx"), read_table(spark, root, "str"), read_table(spark, root, "account_owner"))
