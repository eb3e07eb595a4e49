"""Row-level operators: fan-out, reproducible sampling, dense ordinals, key pools, drawn foreign keys.

``dense_ordinal`` numbers distinct keys 0..n-1 in ascending byte order
without ever putting all keys in one task: it range-partitions and sorts the
keys, counts each partition (one small row per partition), turns those counts
into offsets, and numbers rows within their partition. The result depends
only on the keys, never on the partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerforge.functions.draws import hash52, int_value, unit
from ledgerforge.operators.joins import broadcast_bounded, materialize


def fan_out(df: DataFrame, key, lo: int, hi: int, seed: int, stream: str, child: str = "child_no") -> DataFrame:
    """Each row yields k children numbered 1..k, k uniform in [lo, hi] per key; k = 0 yields none."""
    if lo < 0 or hi < lo:
        raise ValueError("bounds must satisfy 0 <= lo <= hi")
    k = int_value(seed, stream, key, lo, hi)
    children = F.when(k >= 1, F.sequence(F.lit(1), k)).otherwise(F.array().cast("array<int>"))
    return df.withColumn(child, F.explode(children))


def sample_rows(df: DataFrame, key, fraction: float, seed: int, stream: str = "sample") -> DataFrame:
    """Keeps each key independently with probability ``fraction``; same seed, same rows at any partitioning.

    A larger fraction with the same seed keeps a superset, and rows sharing a
    key are kept or dropped together.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    return df.where(unit(seed, stream, key) < F.lit(float(fraction)))


def dense_ordinal(keys: DataFrame, key: str, ordinal: str = "ordinal", partitions: int | None = None) -> DataFrame:
    """Distinct non-null values of ``key`` numbered 0..n-1 in ascending order, computed in parallel.

    The range-partitioned, sorted keys are checkpointed with their partition
    number and position, so the per-partition sizes and the numbering read
    the same rows even if a stage is retried.
    """
    distinct = keys.select(key).where(F.col(key).isNotNull()).distinct()
    n_parts = partitions or int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    part = F.spark_partition_id()
    placed = materialize(
        distinct.repartitionByRange(n_parts, F.col(key)).sortWithinPartitions(key).select(
            F.col(key), part.alias("_part"),
            (F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33)).alias("_pos"),
        )
    )
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    return placed.join(broadcast_bounded(offsets, n_parts), "_part", "inner").select(
        (F.col("_offset") + F.col("_pos")).cast("long").alias(ordinal), F.col(key)
    )


#: Keys drawn to guess how far a pool reaches.
SAMPLED = 10_000


def low_keys(df: DataFrame, key: str, n: int) -> DataFrame:
    """The distinct keys up to some bound, at least ``n`` of them if there are so many.

    The bound is guessed from a sample and raised until enough keys lie below it, so for a small pool most keys
    are neither shuffled nor sorted.
    """
    keys = df.select(key).where(F.col(key).isNotNull())
    rows = keys.count()
    chance = F.pmod(F.xxhash64(key, F.lit("pool")), F.lit(1 << 40)) / F.lit(float(1 << 40))
    sample = keys.where(chance * rows < SAMPLED).distinct().limit(4 * SAMPLED).toArrow().column(0).to_pylist() if rows > SAMPLED else []
    ordered = sorted(sample, key=lambda k: k.encode() if isinstance(k, str) else k)
    place = int(2 * n * len(ordered) / max(rows, 1)) + 10
    while place < len(ordered):
        low = materialize(keys.where(F.col(key) <= F.lit(ordered[place])).distinct())
        if low.count() >= n:
            return low
        place *= 4
    return keys


def key_pool(df: DataFrame, key: str, n: int, slot: str = "slot") -> DataFrame:
    """The first min(n, keys) distinct non-null keys in ascending byte order, numbered by slot.

    The lowest keys are numbered in parallel and those below n kept, so no task ever holds the pool.
    """
    if n < 1:
        raise ValueError("a pool needs n >= 1")
    return dense_ordinal(low_keys(df, key, n), key, slot).where(F.col(slot) < n)


def mix_pools(corporate: DataFrame, retail: DataFrame, size: int, corporate_share: float = 0.3) -> DataFrame:
    """Pool of ``size`` customer ids: floor(share x size) corporate ids first, then retail ids to fill."""
    if size < 1:
        raise ValueError("a pool needs size >= 1")
    want_corp = int(size * corporate_share)
    if want_corp > 0:
        corp = key_pool(corporate, "cust_id", want_corp).withColumn("kind", F.lit("corporate"))
        taken = corp.count()
    else:
        corp, taken = None, 0
    rest = size - taken
    parts = [corp] if corp is not None else []
    if rest > 0:
        candidates = retail if corp is None else retail.join(corp.select("cust_id"), "cust_id", "left_anti")
        ret = key_pool(candidates, "cust_id", rest).select(
            (F.col("slot") + F.lit(taken)).alias("slot"), "cust_id", F.lit("retail").alias("kind")
        )
        parts.append(ret)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(F.col("slot").cast("long"), "cust_id", "kind")


def with_foreign_key(
    df: DataFrame, name: str, key, seed: int, stream: str, pool: DataFrame, pool_key: str, pool_size: int | None = None
) -> DataFrame:
    """Adds ``name``: a pool member drawn uniformly with replacement per row key.

    ``pool`` must hold dense slots 0..size-1 (as ``key_pool`` or
    ``dense_ordinal`` give). Draws are uniform, so the slot join never skews;
    the pool is broadcast when its counted size allows.
    """
    size = pool.count() if pool_size is None else pool_size
    if size == 0:
        raise ValueError("cannot draw from an empty pool")
    slot_col = "_slot_" + name
    drawn = df.withColumn(slot_col, hash52(seed, stream, key) % F.lit(size))
    p = pool.select(F.col(pool.columns[0]).alias(slot_col), F.col(pool_key).alias(name))
    return drawn.join(broadcast_bounded(p, size), slot_col, "inner").drop(slot_col)


def resolve_ordinal(draws: DataFrame, draw_col: str, index: DataFrame, ordinal: str = "ordinal") -> DataFrame:
    """Joins drawn row numbers to an ordinal index; numbers matching no ordinal are dropped."""
    return draws.join(index.withColumnRenamed(ordinal, draw_col), draw_col, "inner")
