"""Transaction networks: reach from the parties by hops, connected components, and the spread of suspicion.

All run as a short loop of DataFrame joins on an edge table of distinct
undirected customer pairs. Each round's state is checkpointed to the shared
checkpoint folder, which keeps the plan small and lets a lost executor
resume from the last round instead of from the raw tables. Hubs (a customer
with a third of all transactions) meet their neighbours through
aggregations that combine map-side, and through broadcasts of the frontier
while its counted size allows.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerforge.operators.joins import broadcast_bounded, materialize
from ledgerforge.operators.quality import dedup_by_key
from ledgerforge.operators.rows import dense_ordinal


def customer_edges(trx: DataFrame) -> DataFrame:
    """Distinct directed pairs (src, dst) for every trx row with both customers, in both directions."""
    both = trx.where(F.col("cust_id").isNotNull() & F.col("target_cust_id").isNotNull()).select(
        F.explode(F.array(
            F.struct(F.col("cust_id").alias("src"), F.col("target_cust_id").alias("dst")),
            F.struct(F.col("target_cust_id").alias("src"), F.col("cust_id").alias("dst")),
        )).alias("e")
    ).select("e.src", "e.dst")
    return both.where(F.col("src") != F.col("dst")).distinct()


def k_hop(seeds: DataFrame, edges: DataFrame, k: int) -> DataFrame:
    """Customers within k hops of ``seeds`` (column cust_id), with the first hop reaching each."""
    if k < 0:
        raise ValueError("k must be >= 0")
    reached = materialize(seeds.select("cust_id").where(F.col("cust_id").isNotNull()).distinct()
                          .withColumn("hop", F.lit(0)))
    frontier = reached.select("cust_id")
    size = frontier.count()
    if k > 0 and size > 0:
        edges = materialize(edges)
    for hop in range(1, k + 1):
        if size == 0:
            break
        step = edges.join(broadcast_bounded(frontier.withColumnRenamed("cust_id", "src"), size), "src", "left_semi")
        new = (
            step.select(F.col("dst").alias("cust_id")).distinct()
            .join(reached.select("cust_id"), "cust_id", "left_anti")
        )
        new = materialize(new)
        size = new.count()
        reached = materialize(reached.unionByName(new.withColumn("hop", F.lit(hop))))
        frontier = new
    return reached.select("cust_id", F.col("hop").cast("int"))


def components(trx: DataFrame) -> DataFrame:
    """Every customer node with the smallest id of its connected component and the component size.

    Customers are first numbered 0..n-1 in ascending byte order of their ids
    (``dense_ordinal``), so the smallest number in a component is its
    smallest id, and every round joins and aggregates narrow long pairs with
    hash aggregation instead of strings.

    Min-label propagation with pointer jumping: each round a node takes the
    smallest label among itself and its neighbours, then the label of its
    label. Labels only decrease and stay inside the component, so the loop
    ends, after roughly logarithmically many rounds, with every node labelled
    by its component's minimum.
    """
    nodes = trx.select(F.explode(F.array("cust_id", "target_cust_id")).alias("node")).where(F.col("node").isNotNull())
    index = dense_ordinal(nodes, "node", "id")
    named = customer_edges(trx)
    edges = materialize(
        named.join(index.select(F.col("node").alias("src"), F.col("id").alias("s")), "src")
        .join(index.select(F.col("node").alias("dst"), F.col("id").alias("d")), "dst")
        .select("s", "d")
    )
    labels = materialize(index.select("id", F.col("id").alias("label")))
    while True:
        via_edges = (
            edges.join(labels.select(F.col("id").alias("d"), F.col("label").alias("nl")), "d", "inner")
            .groupBy(F.col("s").alias("id")).agg(F.min("nl").alias("nl"))
        )
        stepped = labels.join(via_edges, "id", "left").select(
            "id", F.col("label").alias("old"), F.least("label", F.coalesce("nl", "label")).alias("label")
        )
        jumped = stepped.join(
            stepped.select(F.col("id").alias("label"), F.col("label").alias("ll")), "label", "left"
        ).select("id", "old", F.least("label", F.coalesce("ll", "label")).alias("label"))
        labels = materialize(jumped)
        if labels.where(F.col("label") != F.col("old")).isEmpty():
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).cast("long").alias("component_size"))
    return (
        labels.join(sizes, "label")
        .join(index.select("id", F.col("node").alias("cust_id")), "id")
        .join(index.select(F.col("id").alias("label"), F.col("node").alias("component_id")), "label")
        .select("cust_id", "component_id", "component_size")
    )


def spread_suspicion(trx: DataFrame, cases: DataFrame, restart: float = 0.15, precision: float = 0.01) -> DataFrame:
    """Every customer's reported transactions and closeness to reported customers (PageRank with restart there).

    Two customers are linked by the transactions between them. In each round
    a customer passes on what it last received, by the weights of its links,
    and keeps a sum. What is still to come is bounded from both sides: if no
    customer's gain of two rounds is more than ``high`` or less than ``low``
    times that of the two rounds before, this holds for all later rounds too,
    as a gain is a sum of earlier ones with fixed weights. The loop ends when
    the bounds lie close together, or the gains no longer matter. Rounds come in
    twos because in a network of two sides gains swing between them.

    The links stay where they are from round to round, as numbers, and only
    gains travel.
    """
    spark = trx.sparkSession
    t = materialize(dedup_by_key(trx.select("trx_id", "cust_id", "target_cust_id"), "trx_id"))
    sides = F.explode(F.array_distinct(F.array("cust_id", "target_cust_id"))).alias("cust_id")
    ids = broadcast_bounded(cases.select("trx_id").distinct(), cases.count())
    reported = t.join(ids, "trx_id", "left_semi").select(sides).groupBy("cust_id").agg(F.count(F.lit(1)).alias("reported_trx"))
    customers = materialize(
        t.select(sides).where("cust_id is not null").distinct().join(reported, "cust_id", "left")
        .select("cust_id", F.coalesce("reported_trx", F.lit(0)).cast("long").alias("reported_trx"), F.monotonically_increasing_id().alias("id"))
    )
    total = customers.agg(F.sum("reported_trx")).first()[0]
    if not total:
        return customers.select("cust_id", "reported_trx", F.lit(0.0).alias("score"))

    pairs = t.where("cust_id != target_cust_id").groupBy("cust_id", "target_cust_id").agg(F.count(F.lit(1)).alias("w"))
    numbered = (
        pairs.join(customers.select("cust_id", F.col("id").alias("a")), "cust_id")
        .join(customers.select(F.col("cust_id").alias("target_cust_id"), F.col("id").alias("b")), "target_cust_id")
    )
    both = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("link")
    links = materialize(numbered.select(both, "w").groupBy("link").agg(F.sum("w").alias("w")).select("link.*", "w"))
    strength = links.groupBy("a").agg(F.sum("w").alias("all"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = links.join(strength, "a").select("a", "b", (F.col("w") / F.col("all") * (1 - restart)).alias("share"))
    shares = shares.repartition(parts, "a").persist(StorageLevel.DISK_ONLY)

    gains = ["gain", "gain1", "gain2", "gain3"]  # the last one first
    latest, earlier = F.col("gain") + F.col("gain1"), F.col("gain2") + F.col("gain3")
    growth = F.when(earlier > 0, latest / earlier).when(latest > 0, F.lit(float("inf")))
    start = F.col("reported_trx") * (restart / total)
    scores = materialize(
        customers.where("reported_trx > 0").select("id", start.alias("score"), start.alias("gain"), *[F.lit(0.0).alias(g) for g in gains[1:]])
    )
    while True:
        low, high, weight, last = scores.agg(F.min(growth), F.max(growth), F.max(latest / F.col("score")), F.max(F.col("gain") / F.col("score"))).first()
        if last <= precision * restart / 5:
            to_come = 0.0
            break
        if high < 1:
            least, most = low / (1 - low), high / (1 - high)
            if (most - least) / 2 * weight <= precision / 5:
                to_come = (least + most) / 2
                break
        passed = (
            shares.join(scores.where("gain > 0").select(F.col("id").alias("a"), "gain"), "a")
            .groupBy(F.col("b").alias("id")).agg(F.sum(F.col("share") * F.col("gain")).alias("new"))
        )
        new, old = F.coalesce("new", F.lit(0.0)), [F.coalesce(g, F.lit(0.0)) for g in gains[:-1]]
        scores = materialize(
            scores.join(passed, "id", "full").select(
                "id", (F.coalesce("score", F.lit(0.0)) + new).alias("score"), new.alias("gain"),
                *[value.alias(g) for value, g in zip(old, gains[1:], strict=True)],
            )
        )
    shares.unpersist()
    return customers.join(scores.select("id", (F.col("score") + latest * to_come).alias("score")), "id", "left").select(
        "cust_id", "reported_trx", F.coalesce("score", F.lit(0.0)).alias("score")
    )
