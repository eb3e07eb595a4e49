"""A Merkle manifest of a document table, and proofs that single documents belong to it.

Every document is a leaf: the digest of its columns. Leaves form one binary
tree per language, in order of doc_id, and the roots of these trees form one
more tree, whose root stands for the whole table. The manifest stores what
each inner digest was made of, addressed by digest alone. A proof descends
from a root by the binary digits of the leaf's rank and collects the children
that it leaves aside; reversed, they lead from the leaf back to the root.

Records are stored in bundles of ``DIGITS`` levels, so a bundle has at most 4096
entries below its root, and a table needs one join for every 12 levels of its
trees. All requests of a bundle descend in it together: the bundles near the
root, which every proof passes, are read once per request from below, not
once per document.

Null columns have a form of their own, apart from empty text. Rows without
doc_id come first. Repeated rows are leaves each. Columns beyond those of
``LEAF`` take no part, whatever their names. An empty table has no proofs.
"""

from __future__ import annotations

from functools import reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerforge.llm.tables import map_arrow, stored
from ledgerforge.operators.joins import broadcast_counted, materialize

LEAF = ("doc_id", "source", "lang", "n_chars", "text")
#: Levels of a tree in one bundle of records.
DIGITS = 12
PATH = "array<struct<left: string, right: string>>"


def leaf_digest(**changed: Column) -> Column:
    """The digest of a document; ``changed`` replaces columns by other values."""
    def part(name: str) -> Column:
        value = changed.get(name, F.col(name)).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*[part(name) for name in LEAF]).cast("binary"), 256)


def ranked(leaves: DataFrame) -> DataFrame:
    """Adds each leaf's rank in its tree by doc_id, and the leaves of that tree, without gathering a tree in one task."""
    placed = materialize(
        leaves.repartitionByRange("tree", "doc_id", "digest").sortWithinPartitions("tree", "doc_id", "digest")
        .select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row"))
    )
    runs = placed.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("size"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("size").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts, _ = broadcast_counted(runs.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("size").over(tree).alias("leaves")))
    return placed.join(starts, ["tree", "part"]).withColumn("rank", F.col("row") + F.col("shift")).drop("part", "row", "shift")


def levels_above(leaves: int) -> int:
    """How often pairs must be joined until one node is left."""
    return (leaves - 1).bit_length()


def _bundles(nodes: DataFrame) -> DataFrame:
    """Joins nodes (tree, rank, leaves, digest) in pairs, up to ``DIGITS`` times: one row per node that this leaves.

    ``records`` maps every digest made on the way to its children.
    """

    def join(table: pa.Table) -> pa.Table:
        rows = table.sort_by("rank")
        level, records = rows.column("digest").to_pylist(), {}
        for _ in range(min(DIGITS, levels_above(rows.column("leaves")[0].as_py()))):
            pairs = [level[i:i + 2] for i in range(0, len(level), 2)]
            level = [sha256("".join(pair).encode()).hexdigest() for pair in pairs]
            records.update(zip(level, pairs, strict=True))
        return pa.table({
            "tree": rows.column("tree")[:1], "rank": pa.array([rows.column("rank")[0].as_py() >> DIGITS], pa.int64()),
            "leaves": pa.array([-(-rows.column("leaves")[0].as_py() >> DIGITS)], pa.int64()), "digest": level,
            "records": pa.array([list(records.items())], pa.map_(pa.string(), pa.list_(pa.string()))),
        })

    return nodes.select("tree", "rank", "leaves", "digest").groupBy("tree", F.shiftright("rank", DIGITS)).applyInArrow(
        join, "tree string, rank long, leaves long, digest string, records map<string, array<string>>"
    )


def build(leaves: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """From leaves (tree, rank, leaves, digest): the manifest (digest, records), the root of each tree, and the levels of bundles.

    A root has its ``level``: that of the bundle it heads, or -1 for a tree of a single leaf.
    """
    nodes, parts, roots, level = leaves, [], [], -1
    while True:
        roots.append(nodes.where("leaves = 1").select("tree", "digest", F.lit(level).alias("level")))
        nodes = nodes.where("leaves > 1")
        if nodes.isEmpty():
            break
        nodes, level = stored(_bundles(nodes), "manifest"), level + 1
        parts.append(nodes.select("digest", "records"))
    if not parts:
        parts.append(leaves.limit(0).select("digest", F.create_map().cast("map<string, array<string>>").alias("records")))
    return reduce(DataFrame.unionAll, parts).dropDuplicates(["digest"]), reduce(DataFrame.unionAll, roots), level


def _descend(entries: DataFrame) -> DataFrame:
    """Follows the digits of each asked rank from the digest of its bundle; the path grows by what is left aside."""

    def walk(batches):
        for batch in batches:
            for n in range(batch.num_rows):
                entry = batch.slice(n, 1)
                records = dict(entry.column("records")[0].as_py())
                top, above, asked = entry.column("digest")[0].as_py(), entry.column("path")[0].as_py(), entry.column("asked").flatten()
                height, node = 0, top
                while node in records:
                    height, node = height + 1, records[node][0]
                found, paths = [], []
                for rank in asked.field("rank").to_pylist():
                    node, path = top, []
                    for shift in reversed(range(height)):
                        children, right = records[node], rank >> shift & 1
                        node = children[right]
                        path.append({"left": children[0], "right": ""} if right else {"left": "", "right": "".join(children[1:])})
                    found.append(node)
                    paths.append(path[::-1] + above)
                yield {
                    "tree": entry.column("tree").take(pa.array([0] * len(asked))), "rank": asked.field("rank"), "digest": found,
                    "path": paths, "item": asked.field("item"),
                }

    item = entries.schema["asked"].dataType.elementType["item"].dataType.simpleString()
    return map_arrow(entries.select("tree", "digest", "path", "records", "asked"), walk, f"tree string, rank long, digest string, path {PATH}, item {item}")


def prove(manifest: DataFrame, roots: DataFrame, levels: int, requests: DataFrame) -> DataFrame:
    """For each request (tree, rank, item): the digest of that leaf and its ``path``, from its sibling up to the root.

    ``roots`` may bring a path of their own (from a tree above), which then continues each path. ``item`` is passed through.
    """
    requests = requests.select("tree", "rank", "item")
    single = roots.where("level = -1").join(requests, "tree").select("tree", "rank", "digest", "path", "item")
    visited = None
    for level in reversed(range(levels + 1)):
        heads = roots.where(F.col("level") == level).select("tree", F.lit(0).cast("long").alias("bundle"), "digest", "path")
        if visited is not None:
            heads = heads.unionByName(visited.select("tree", F.col("rank").alias("bundle"), "digest", "path"))
        rank = F.shiftright("rank", DIGITS * level)
        asked = requests.select("tree", rank.alias("rank"), "item") if level == 0 else (
            requests.select("tree", rank.alias("rank")).distinct().withColumn("item", F.lit(0))
        )
        together = asked.groupBy("tree", F.shiftright("rank", DIGITS).alias("bundle")).agg(F.collect_list(F.struct("rank", "item")).alias("asked"))
        visited = _descend(heads.join(together, ["tree", "bundle"]).join(manifest, "digest"))
        if level:
            visited = materialize(visited)
    return single if visited is None else visited.unionByName(single)


def certify(documents: DataFrame, **kept: Column) -> DataFrame:
    """doc_id, leaf, subroot, root and ``path`` of every document; ``kept`` are further values to return beside them.

    ``folded`` turns a leaf and its path back into a root.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col("lang").cast("string")), F.lit(""))
    item = F.struct("doc_id", *[value.alias(name) for name, value in kept.items()])
    leaves = stored(ranked(documents.select(tree.alias("tree"), "doc_id", leaf_digest().alias("digest"), item.alias("item"))), "leaves")
    manifest, subroots, levels = build(leaves)
    subroots = materialize(subroots)

    # the trees in order are the leaves of one more tree
    table = F.struct("tree", "level")
    tops = ranked(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("doc_id"), "digest", table.alias("item")))
    tops = materialize(tops)
    above, roots, height = build(tops)
    known = materialize(prove(above, roots.withColumn("path", F.array().cast(PATH)), height, tops))
    root = roots.first()
    entries = known.select("item.tree", "item.level", "digest", "path")
    named, _ = broadcast_counted(entries.select("tree", F.col("digest").alias("subroot"), F.lit(root and root["digest"]).cast("string").alias("root")))
    return (
        prove(manifest, entries, levels, leaves.select("tree", "rank", "item")).join(named, "tree")
        .select("item.*", F.col("digest").alias("leaf"), "subroot", "root", "path")
    )


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its path lead to."""
    return F.aggregate(path, leaf, lambda node, side: F.sha2(F.concat(side["left"], node, side["right"]).cast("binary"), 256))


def siblings_digest(path: Column) -> Column:
    """One digest for all siblings of a path, in order."""
    return F.sha2(F.array_join(F.transform(path, lambda side: F.concat(side["left"], side["right"])), "").cast("binary"), 256)
