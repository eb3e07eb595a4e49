"""Connected groups of a graph of any size by union-find in parts.

Each task joins the nodes of its share of the links and reports every node
with the root of its group. Nodes with different roots in different tasks
become links between those roots, a smaller graph that is treated the same
way until one task can hold it. Which node becomes a root depends on a hash
that changes from level to level, so even long chains shrink by a constant
factor.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerforge.llm.tables import map_arrow
from ledgerforge.llm.text import BASE, mix
from ledgerforge.operators.joins import materialize


def union_find(a: np.ndarray, b: np.ndarray, level: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """All nodes of the links a-b, and the root of each one's group."""
    nodes, places = np.unique(np.concatenate([a, b]), return_inverse=True)
    priority = np.argsort(np.argsort(mix(nodes.view(np.uint64) + np.uint64(level + 1) * BASE))).tolist()
    parent = list(range(len(nodes)))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for x, y in zip(places[:len(a)].tolist(), places[len(a):].tolist(), strict=True):
        x, y = root(x), root(y)
        if x != y:
            x, y = (x, y) if priority[x] < priority[y] else (y, x)
            parent[y] = x
    return nodes, nodes[[root(x) for x in range(len(nodes))]]


def connected_groups(links: DataFrame, most: int = 1_000_000) -> DataFrame:
    """(node, group) for each node of the links (a, b); a group is named by its smallest node.

    ``most``: about as many links as one task holds.
    """
    tables = []
    while True:
        links = materialize(links)
        parts = -(-links.count() // most) or 1
        level = len(tables)

        def find(batches, level=level):
            pairs = [(batch.column("a").to_numpy(), batch.column("b").to_numpy()) for batch in batches if batch.num_rows]
            if pairs:
                nodes, roots = union_find(*(np.concatenate(side) for side in zip(*pairs, strict=True)), level)
                yield {"node": nodes, "root": roots}

        # what fits one task has to be in one, however many partitions the session gives to keyed shuffles
        dealt = links.repartition(parts, "a", "b") if parts > 1 else links.coalesce(1)
        found = map_arrow(dealt, find, "node long, root long")
        if parts == 1:
            break
        found = materialize(found)
        best = found.groupBy("node").agg(F.min_by("root", F.xxhash64("root", F.lit(level))).alias("best"))
        tables.append(best)
        links = found.join(best, "node").where("root != best").select(F.col("root").alias("a"), F.col("best").alias("b")).distinct()
    for best in reversed(tables):
        above = found.select(F.col("node").alias("best"), F.col("root").alias("top"))
        found = best.join(above, "best", "left").select("node", F.coalesce("top", "best").alias("root"))
    found = materialize(found)
    return found.join(found.groupBy("root").agg(F.min("node").alias("group")), "root").select("node", "group")
