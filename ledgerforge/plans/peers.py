"""Groups of customers who transact alike, so that each can be compared with its peers.

Customers are reduced to four measures by aggregations that combine
map-side, then grouped with Spark's distributed k-means.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerforge.functions.text import decimal_text
from ledgerforge.operators.joins import materialize
from ledgerforge.operators.quality import dedup_by_key
from ledgerforge.sources.dataset import read_table

GROUPS = 8
SEED = 131
MEASURES = ["trx_count", "mean_amt", "cash_share", "counterparties"]


def customer_measures(trx: DataFrame) -> DataFrame:
    """Transactions, mean readable amount, cash share and other counterparties of each customer."""
    t = dedup_by_key(trx.select("trx_id", "cust_id", "target_cust_id", "flag_cash", "trx_amt"), "trx_id")
    amt = decimal_text("trx_amt")
    by_target = t.where("cust_id is not null").groupBy("cust_id", "target_cust_id").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("flag_cash") == "1", 1)).alias("cash"),
        F.count(amt).alias("readable"), F.sum(amt).alias("amt"),
    )
    return by_target.groupBy("cust_id").agg(
        F.sum("n").alias("trx_count"),
        F.coalesce(F.sum("amt").cast("double") / F.nullif(F.sum("readable"), F.lit(0)), F.lit(0.0)).alias("mean_amt"),
        (F.sum("cash") / F.sum("n")).alias("cash_share"),
        F.count(F.when(F.col("target_cust_id") != F.col("cust_id"), 1)).alias("counterparties"),
    )


def _distance(a: list[str], b: list[str]) -> Column:
    return F.sqrt(sum(((F.col(x) - F.col(y)) ** 2 for x, y in zip(a, b, strict=True)), F.lit(0.0)))


def customer_peer_groups(trx: DataFrame, k: int = GROUPS) -> DataFrame:
    """Each customer's group of peers, distance to the group's mean, and measures.

    Counts and amounts are compared by their logarithms, and every measure is
    scaled to a mean of 0 and a deviation of 1. A net reversal (a mean amount
    below 0) compares as 0. Customers of ``k`` or fewer different kinds get a
    group for each kind.
    """
    measures = materialize(customer_measures(trx))
    raw = {m: F.col(m) if m == "cash_share" else F.log1p(F.greatest(F.col(m).cast("double"), F.lit(0.0))) for m in MEASURES}
    stats = measures.agg(*[f(c).alias(f"{name}_{m}") for m, c in raw.items()
                           for name, f in (("mean", F.avg), ("dev", F.stddev_pop), ("lo", F.min), ("hi", F.max))]).first()
    scaled = {
        f"z_{m}": (c - stats[f"mean_{m}"]) / stats[f"dev_{m}"] if stats[f"lo_{m}"] != stats[f"hi_{m}"] else F.lit(0.0)
        for m, c in raw.items()
    }
    z, centre = list(scaled), [f"mean_{c}" for c in scaled]
    points = materialize(measures.withColumns(scaled))
    kinds = points.select(z).distinct().limit(k + 1).collect()
    if len(kinds) <= k:  # a group for each kind of customer
        numbered = points.sparkSession.createDataFrame(
            [(number, *kind) for number, kind in enumerate(kinds)], "peer_group int, " + ", ".join(f"{c} double" for c in z)
        )
        grouped = points.join(F.broadcast(numbered), z)
    else:
        vectors = VectorAssembler(inputCols=z, outputCol="features").transform(points)
        model = KMeans(k=k, seed=SEED, initSteps=10, maxIter=200, tol=1e-5, predictionCol="peer_group").fit(vectors)
        grouped = materialize(model.transform(vectors).drop("features"))
    means = grouped.groupBy("peer_group").agg(*[F.avg(c).alias(m) for c, m in zip(z, centre, strict=True)])
    return grouped.join(F.broadcast(means), "peer_group").select(  # k rows
        "cust_id", "peer_group", _distance(z, centre).alias("distance"), *MEASURES
    )


def run_customer_peer_groups(spark, root):
    return customer_peer_groups(read_table(spark, root, "trx"))
