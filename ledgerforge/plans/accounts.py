"""The account base over the years, and what changed between two deliveries of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerforge.functions.text import iso_date
from ledgerforge.operators.joins import broadcast_bounded, materialize
from ledgerforge.plans import sqltext as q
from ledgerforge.sources.dataset import read_table

#: Key ranges whose checksums are compared before any row is.
RANGES = 65_536


def open_accounts_history(account: DataFrame) -> DataFrame:
    """Per account type and day on which one opens or closes: how many did, how many are open, and whether that is the type's first peak.

    Openings and closings are summed per type and day before they are put in order, so a type has no more rows there than days.
    """
    opened, closed = iso_date("open_date"), iso_date("close_date")
    endless = F.col("close_date").isNull() | (F.col("close_date") == "")
    moves = F.array(
        F.struct(opened.alias("day"), F.lit(1).alias("opened"), F.lit(0).alias("closed")),
        F.struct(closed.alias("day"), F.lit(0).alias("opened"), F.lit(1).alias("closed")),
    )
    days = (
        account.where(opened.isNotNull() & (endless | (closed >= opened))).select("account_type", F.explode(moves).alias("m")).where("m.day is not null")
        .groupBy("account_type", "m.day").agg(F.sum("m.opened").alias("opened"), F.sum("m.closed").alias("closed"))
    )
    kind = Window.partitionBy("account_type")
    counted = days.withColumn("open_accounts", F.sum(F.col("opened") - F.col("closed")).over(kind.orderBy("day")))
    first_peak = F.row_number().over(kind.orderBy(F.desc("open_accounts"), "day")) == 1
    return counted.withColumn("is_peak", first_peak).select("account_type", "day", "opened", "closed", "open_accounts", "is_peak")


def delivery_changes(before: DataFrame, after: DataFrame, key: str, ranges: int = RANGES) -> DataFrame:
    """Rows that only one of two deliveries has or that differ: the key, ``change`` and ``changed_columns``. Keys are unique in each.

    Keys fall into ranges by their hash. Only ranges whose checksums differ are compared row by row, so the
    shuffled rows follow the size of the difference.
    """
    columns = before.columns
    if set(after.columns) != set(columns):
        raise ValueError(f"the deliveries have different columns: {columns} and {after.columns}")
    part = F.pmod(F.xxhash64(key), F.lit(ranges)).alias("part")
    # hashes skip nulls, so where they are is hashed as well
    row = [*[F.col(c) for c in columns], *[F.col(c).isNull() for c in columns]]

    def checksums(df: DataFrame, name: str) -> DataFrame:
        total = F.sum(F.xxhash64(*row).cast("decimal(20,0)"))
        return df.groupBy(part).agg(F.struct(F.count(F.lit(1)), total, F.bit_xor(F.xxhash64(F.lit(1), *row))).alias(name))

    sums = checksums(before, "old").join(checksums(after, "new"), "part", "full_outer")
    differing = broadcast_bounded(materialize(sums.where(~F.col("old").eqNullSafe(F.col("new"))).select("part")), ranges)

    def suspects(df: DataFrame, name: str) -> DataFrame:
        return df.select("*", part).join(differing, "part", "left_semi").select(key, F.struct(*columns).alias(name))

    old, new = F.col("old"), F.col("new")
    names = F.concat_ws(",", *[F.when(~old[c].eqNullSafe(new[c]), F.lit(c)) for c in columns if c != key])
    return (
        suspects(before, "old").join(suspects(after, "new"), key, "full_outer")
        .withColumn("change", F.when(old.isNull(), "added").when(new.isNull(), "removed").when(names != "", "changed"))
        .where("change is not null").select(key, "change", F.when(F.col("change") == "changed", names).alias("changed_columns"))
    )


def run_open_accounts_history(spark, root):
    return open_accounts_history(read_table(spark, root, "account"))


def run_account_delivery_changes(spark, root):
    return delivery_changes(read_table(spark, root, "account"), read_table(spark, root, "account_next"), "account_id")


# Reference SQL (DuckDB dialect) stating what the reports return.
OPEN_ACCOUNTS_HISTORY_SQL = f"""
WITH a AS (
    SELECT account_type, {q.iso_date('open_date')} AS o, {q.iso_date('close_date')} AS c FROM account
    WHERE {q.iso_date('open_date')} IS NOT NULL AND (coalesce(close_date, '') = '' OR {q.iso_date('close_date')} >= {q.iso_date('open_date')})
),
d AS (SELECT account_type, o AS day FROM a UNION SELECT account_type, c FROM a WHERE c IS NOT NULL),
n AS (
    SELECT d.account_type, d.day, count(*) FILTER (a.o = d.day) AS opened, count(*) FILTER (a.c = d.day) AS closed,
           count(*) FILTER (a.o <= d.day AND (a.c IS NULL OR a.c > d.day)) AS open_accounts
    FROM d JOIN a ON a.account_type IS NOT DISTINCT FROM d.account_type GROUP BY ALL
)
SELECT * EXCLUDE (most), day = min(day) FILTER (open_accounts = most) OVER (PARTITION BY account_type)
FROM (SELECT *, max(open_accounts) OVER (PARTITION BY account_type) AS most FROM n)
"""
ACCOUNT_DELIVERY_CHANGES_SQL = """
SELECT coalesce(a.account_id, b.account_id),
       CASE WHEN a.account_id IS NULL THEN 'added' WHEN b.account_id IS NULL THEN 'removed' ELSE 'changed' END,
       CASE WHEN a.account_id IS NOT NULL AND b.account_id IS NOT NULL THEN concat_ws(',',
           CASE WHEN a.account_type IS DISTINCT FROM b.account_type THEN 'account_type' END,
           CASE WHEN a.offshore IS DISTINCT FROM b.offshore THEN 'offshore' END,
           CASE WHEN a.open_date IS DISTINCT FROM b.open_date THEN 'open_date' END,
           CASE WHEN a.close_date IS DISTINCT FROM b.close_date THEN 'close_date' END) END
FROM account a FULL JOIN account_next b ON a.account_id = b.account_id
WHERE a IS DISTINCT FROM b
"""
