"""Approximate profiles for quick looks at very large transaction tables.

* Distinct counts use HyperLogLog++ (``approx_count_distinct``): a fixed-size
  sketch per group, merged map-side, so no distinct set is ever shuffled.
* Quantiles use the Greenwald-Khanna summary behind ``percentile_approx``;
  each returned amount is one of the input values.
* Heavy customers use a frequent-items summary (Misra-Gries style counters,
  at most 1/support of them) to find candidates in one pass, then count only
  those candidates exactly through a broadcast of that bounded set.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerforge.functions.text import decimal_text
from ledgerforge.operators.joins import broadcast_bounded
from ledgerforge.operators.quality import dedup_by_key


def approx_distinct_customers(trx: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per currency as stored: estimated distinct customers and accounts."""
    return trx.groupBy("trx_curr").agg(
        F.approx_count_distinct("cust_id", rsd).cast("long").alias("approx_customers"),
        F.approx_count_distinct("account_id", rsd).cast("long").alias("approx_accounts"),
    )


QUANTILES = [0.5, 0.9, 0.99, 0.999]


def approx_amount_quantiles(trx: DataFrame, quantiles: list[float] = QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """Quantiles of readable trx_amt values as stored, one value per distinct trx_id."""
    amounts = (
        dedup_by_key(trx.select("trx_id", "trx_amt"), "trx_id")
        .select(F.when(decimal_text("trx_amt").isNotNull(), F.trim("trx_amt").try_cast("double")).alias("amount"))
        .where(F.col("amount").isNotNull())
    )
    est = amounts.agg(F.percentile_approx("amount", quantiles, accuracy).alias("qs"))
    return est.select(F.posexplode(F.array(*[F.lit(float(x)) for x in quantiles])).alias("pos", "quantile"), "qs").select(
        F.col("quantile").cast("double"),
        F.try_element_at(F.col("qs"), (F.col("pos") + 1).cast("int")).cast("double").alias("amount"),
    )


def approx_heavy_customers(trx: DataFrame, share: float = 0.01, slack: float = 0.1) -> DataFrame:
    """Customers holding at least ``share`` of transactions (stored copies counted).

    The frequent-items pass at support ``share * (1 - slack)`` returns every
    customer above it, plus some below; at most 1/support candidates survive,
    which bounds the broadcast used to count them exactly. The reported
    counts are therefore exact, and so is the threshold test (decimal
    arithmetic).
    """
    rows = trx.select("cust_id").where(F.col("cust_id").isNotNull())
    support = share * (1.0 - slack)
    candidates = rows.freqItems(["cust_id"], support).select(F.explode("cust_id_freqItems").alias("cust_id"))
    bound = int(1.0 / support) + 1
    total = rows.agg(F.count(F.lit(1))).scalar()
    counted = (
        rows.join(broadcast_bounded(candidates, bound), "cust_id", "left_semi")
        .groupBy("cust_id").agg(F.count(F.lit(1)).cast("long").alias("approx_count"))
    )
    return counted.where(F.col("approx_count") >= total * F.lit(Decimal(str(share))))
