"""Deals documents into shards of nearly equal bytes while documents with equal texts stay together.

Groups of equal texts cannot be split, so plain dealing leaves gaps. The
differencing method of Karmarkar and Karp closes them: it starts with one
partial partition per group, and again and again joins the two with the
largest spread, putting the heaviest part of one on the lightest of the other.

The method runs twice. First, groups are dealt into lots by their hash, and
each lot is differenced by one task into as many parts as there are shards.
Then the lots' parts, one row per lot, are differenced the same way, which
decides the shard of each part. A lot holds about ``lot`` groups, or the
square root of their number where that is more; so neither a task nor the
last step ever sees more than that order of groups.

Null texts count as empty ones. Rows that repeat are dealt each, beside their
equals. An empty table gives an empty result.
"""

from __future__ import annotations

import heapq
from math import isqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerforge.operators.joins import materialize


def difference(parts: np.ndarray) -> np.ndarray:
    """Karmarkar-Karp differencing of partial partitions.

    ``parts[i]`` holds the sizes of partial partition ``i``, one per shard.
    Returns, for each of them, the shard that each of its parts goes to.
    """
    n, shards = parts.shape
    if n == 0:
        return np.zeros((0, shards), np.int64)
    # A node is one partial partition, its parts in ascending order; joining two keeps for each joined part the pair it came from.
    order = np.argsort(parts, axis=1, kind="stable")
    sizes = np.take_along_axis(parts, order, axis=1).tolist()
    heap = [(row[0] - row[-1], i, row) for i, row in enumerate(sizes)]
    heapq.heapify(heap)
    joins = []
    while len(heap) > 1:
        _, left, a = heapq.heappop(heap)
        _, right, b = heap[0]
        joined = sorted((x + y, k) for k, (x, y) in enumerate(zip(a, reversed(b), strict=True)))
        joins.append((left, right, [k for _, k in joined]))
        low = joined[0][0]
        row = [x - low for x, _ in joined]
        heapq.heapreplace(heap, (row[0] - row[-1], n + len(joins) - 1, row))
    places = {n + len(joins) - 1 if joins else 0: list(range(shards))}
    for k in range(len(joins) - 1, -1, -1):
        left, right, came = joins[k]
        at = places.pop(n + k)
        mine = [0] * shards
        for part, shard in zip(came, at, strict=True):
            mine[part] = shard
        places[left], places[right] = mine, mine[::-1]
    found = np.zeros((n, shards), np.int64)
    np.put_along_axis(found, order, np.array([places[i] for i in range(n)]), axis=1)
    return found


def shard_groups(groups: DataFrame, shards: int, lot: int = 20_000) -> DataFrame:
    """The shard of each group: from (group, bytes) to (group, shard)."""
    groups = materialize(groups)
    n = groups.count()
    lots = -(-n // max(lot, isqrt(n))) or 1

    def within(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["bytes", "group"], ascending=[False, True], ignore_index=True)
        single = np.zeros((len(rows), shards), np.int64)
        single[:, -1] = rows["bytes"]
        return pd.DataFrame({"lot": rows["lot"], "group": rows["group"], "bytes": rows["bytes"], "part": difference(single)[:, -1]})

    parted = materialize(
        groups.withColumn("lot", F.pmod(F.xxhash64("group"), F.lit(lots)))
        .groupBy("lot").applyInPandas(within, "lot long, group string, bytes long, part int")
    )
    sums = parted.groupBy("lot", "part").agg(F.sum("bytes").alias("bytes")).toPandas()
    table = sums.pivot_table(index="lot", columns="part", values="bytes", fill_value=0).reindex(columns=range(shards), fill_value=0).sort_index()
    found = difference(table.to_numpy().astype(np.int64))
    placed = pd.DataFrame({
        "lot": np.repeat(table.index.to_numpy(np.int64), shards), "part": np.tile(np.arange(shards), len(table)), "shard": found.ravel(),
    })
    placed = groups.sparkSession.createDataFrame(placed, "lot long, part int, shard int")
    return parted.join(F.broadcast(placed), ["lot", "part"]).select("group", "shard")


def number_rows(rows: DataFrame, within: str, order: str, block: int = 200_000) -> DataFrame:
    """Adds ``slot``: 0, 1, 2 and so on within each value of ``within``, however many rows it has.

    Rows are dealt into blocks by the hash of ``order``, numbered within their block, and moved up by the blocks before.
    """
    rows = materialize(rows)
    blocks = -(-rows.count() // block) or 1
    blocked = rows.withColumn("block", F.pmod(F.xxhash64(order, F.lit("block")), F.lit(blocks)))
    sizes = blocked.groupBy(within, "block").agg(F.count(F.lit(1)).alias("rows"))
    before = Window.partitionBy(within).orderBy("block")
    starts = sizes.select(within, "block", (F.sum("rows").over(before) - F.col("rows")).alias("begin"))
    place = F.row_number().over(Window.partitionBy(within, "block").orderBy(order)) - 1
    return blocked.withColumn("place", place).join(F.broadcast(starts), [within, "block"]).withColumn(
        "slot", (F.col("begin") + F.col("place")).cast("long")
    ).drop("block", "place", "begin")


def balanced_shards(documents: DataFrame, shards: int) -> DataFrame:
    """doc_id, size (bytes of the text plus one), text_crc32, shard and slot of every row."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    sized = materialize(documents.select(
        "doc_id", F.sha2(text, 256).alias("group"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    ))
    groups = sized.groupBy("group").agg(F.sum("size").alias("bytes"))
    dealt = sized.join(shard_groups(groups, shards), "group").drop("group")
    return number_rows(dealt, "shard", "doc_id")
