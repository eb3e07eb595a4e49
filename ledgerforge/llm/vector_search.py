"""Exact search for the vectors with the highest inner products, on whole-number components.

Each component x becomes floor(256 x), so scores are exact whole numbers and
never depend on the order of additions. A vector is summed up at several
resolutions by the mean and the deviation of each of its segments. These give
a lower bound of the distance between two vectors, and with the lengths of
both an upper bound of their inner product. Candidates that cannot reach a
query's best scores so far drop out from the coarsest resolution to the
finest; those left get their exact distance.

Queries are cut into blocks and candidates into parts of bounded size, and each
pair of a block and a part is one task's work. A task reports at most k
results per query, so none depends on how often a vector occurs.

Vectors that are null or empty, or hold a null or a component that is not
finite, take no part, and neither do rows without an id. Only vectors of equal length are
compared. A query is not compared with rows of its own id; if queries share an
id, the least vector counts. Components are cut off at the range of 32-bit
numbers, scores at that of 64-bit ones. An empty table has no results.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerforge.llm.tables import map_arrow, stored

#: Components per segment, from coarse to fine.
RESOLUTIONS = (16, 4)
#: Queries in a block and candidates in a part, at most about.
BLOCK, PART = 100_000, 400_000


def whole_numbers(vectors: DataFrame) -> DataFrame:
    """vec_id, size, and the components as little-endian 32-bit numbers of every usable vector."""
    usable = (F.size("embedding") > 0) & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))

    def pack(batches):
        for batch in batches:
            column = batch.column("embedding")
            at = np.append(0, np.cumsum(column.value_lengths().to_numpy(zero_copy_only=False))).astype(np.int32)
            values = np.floor(256 * column.flatten().to_numpy().astype(float)).clip(-(2 ** 31), 2 ** 31 - 1).astype("<i4")
            packed = pa.Array.from_buffers(pa.binary(), len(batch), [None, pa.py_buffer(4 * at), pa.py_buffer(values)])
            yield {"vec_id": batch.column("vec_id"), "size": np.diff(at), "vector": packed}

    return map_arrow(vectors.where(F.col("vec_id").isNotNull() & usable).select("vec_id", "embedding"), pack, "vec_id long, size int, vector binary")


def segment_statistics(vectors: np.ndarray, width: int) -> np.ndarray:
    """Means and deviations of the segments of each vector, scaled so that their inner products bound those of the vectors."""
    starts = np.arange(0, vectors.shape[1], width)
    sizes = np.diff(np.append(starts, vectors.shape[1]))
    mean = np.add.reduceat(vectors, starts, axis=1) / sizes
    square = np.add.reduceat(vectors ** 2, starts, axis=1) / sizes
    return np.hstack([mean, np.sqrt(np.maximum(square - mean ** 2, 0))]) * np.sqrt(np.append(sizes, sizes))


def _exact(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers (rows of ``a`` with rows of ``b``) without rounding."""
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < 2 ** 53:
        return a @ b.T
    return (a.astype(np.int64).astype(object) @ b.astype(np.int64).astype(object).T).clip(-(2 ** 63), 2 ** 63 - 1)


def best_of(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int, tile: tuple[int, int] = (256, 8192)):
    """(query, id, score) arrays of the k highest scores of each query, ties to the smaller id."""
    found = []
    for lo in range(0, len(queries), tile[0]):
        asked, own = queries[lo:lo + tile[0]].astype(float), query_ids[lo:lo + tile[0]]
        asked_stats = [segment_statistics(asked, width) for width in RESOLUTIONS]
        slack = 1e-9 * (1 + np.linalg.norm(asked, axis=1))
        least = np.full(len(asked), -np.inf)
        best = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, object))
        for at in range(0, len(vectors), tile[1]):
            some, names = vectors[at:at + tile[1]].astype(float), ids[at:at + tile[1]]
            alive = names[None, :] != own[:, None]
            norm = 1 + np.linalg.norm(some, axis=1)
            for stats, width in zip(asked_stats, RESOLUTIONS, strict=True):
                reach = stats @ segment_statistics(some, width).T + slack[:, None] * norm
                alive &= reach >= least[:, None]
            left = np.flatnonzero(alive.any(axis=0))
            scores = np.where(alive[:, left], _exact(asked, some[left]), -np.inf)
            if len(left) > k:
                high = np.partition(scores, len(left) - k, axis=1)[:, len(left) - k]
                least = np.maximum(least, high.astype(float))
            row, column = np.nonzero(alive[:, left] & (scores >= least[:, None]))
            row, name, score = (np.concatenate(pair) for pair in zip(best, (row, names[left][column], scores[row, column]), strict=True))
            order = np.lexsort([name, -score, row])
            place = np.arange(len(row)) - np.searchsorted(row[order], row[order])
            kept = order[place < k]
            best = row[kept], name[kept], score[kept]
        found.append((own[best[0]], best[1], best[2]))
    return [np.concatenate(column) for column in zip(*found, strict=True)]


def highest_products(vectors: DataFrame, asked: Column, k: int, block: int = BLOCK, part: int = PART) -> DataFrame:
    """query_id, rank (from 1), vec_id, score: for each row where ``asked`` is true, the k highest inner products with all other rows."""
    rows = stored(whole_numbers(vectors), "vectors")
    queries = stored(whole_numbers(vectors.where(asked)).groupBy("vec_id").agg(F.min(F.struct("size", "vector")).alias("v")).select("vec_id", "v.*"), "queries")
    blocks = -(-queries.count() // block) or 1
    parts = max(-(-rows.count() // part), 2 * vectors.sparkSession.sparkContext.defaultParallelism)

    def dealt(name: str, count: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int").alias(name)

    def everywhere(name: str, count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias(name)

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(left) or not len(right):
            return pa.table({name: pa.array([], pa.int64()) for name in ("query_id", "vec_id", "score")})
        sides = []
        for table in (left, right):
            data = b"".join(table.column("vector").to_pylist())
            sides += [np.frombuffer(data, "<i4").reshape(len(table), -1), table.column("vec_id").to_numpy()]
        query, name, score = best_of(*sides, k)
        return pa.table({"query_id": query, "vec_id": name, "score": pa.array([int(s) for s in score], pa.int64())})

    found = queries.select("*", dealt("block", blocks), everywhere("part", parts)).groupBy("size", "block", "part").cogroup(
        rows.select("*", dealt("part", parts), everywhere("block", blocks)).groupBy("size", "block", "part")
    ).applyInArrow(compare, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
