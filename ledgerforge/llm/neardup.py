"""Groups near-duplicate documents: SuperMinHash signatures, banding, verification on full sets, union-find.

Two documents are linked when their sets of word shingles overlap by at least
a given share of their union; groups are what links connect. Letters A to Z
count as lower case.

1. One pass over the texts makes a signature, band keys and a checksum of each
   set. Documents with equal sets form a class, and only the document of
   lowest id of each class goes on.
2. In each band, documents with equal keys meet their smallest id, the hub. So a
   document is listed once per hub, not once per partner, and all documents
   that share a key also share a hub.
3. The documents around a hub are dealt to tiles of bounded size, each with the
   hub, and compared there on their full sets, by matrix products over the
   shingles they share. What a tile connects with the hub is in one group and
   needs no more comparison. Only the documents left over are compared with
   all others around the hub, so a million near copies of one text cost about
   a million rows, not their square.
4. Union-find joins the links into groups, and every document takes the group
   of its class.

With 5 slots to a band, a pair of similarity 0.85 is overlooked once in two
million times, one of 0.8 once in twenty thousand; what is linked is exact.

Texts without words have empty sets and are linked with nothing, as are rows
without an id. Repeated rows are each other's copies.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerforge.llm.groups import connected_groups
from ledgerforge.llm.superminhash import band_keys, shingles_of, signatures
from ledgerforge.llm.tables import map_arrow
from ledgerforge.llm.text import BASE, mix, slices, texts_of
from ledgerforge.operators.joins import broadcast_counted, materialize


def sketch(documents: DataFrame, size: int, rows: int) -> DataFrame:
    """doc_id, n_shingles, set_key (a checksum of the set) and the band keys of every row."""

    def run(batches):
        for batch in slices(batches):
            shingles = shingles_of(texts_of(batch.column("text"), fold=True), size)
            bands = band_keys(signatures(shingles), rows)
            sums = [np.append(np.uint64(0), np.cumsum(mix(shingles.codes ^ salt))) for salt in (BASE, ~BASE)]
            checks = np.stack([s[shingles.at[1:]] - s[shingles.at[:-1]] for s in sums], axis=1)
            yield {
                "doc_id": batch.column("doc_id"), "n_shingles": np.diff(shingles.at),
                "set_key": pa.FixedSizeBinaryArray.from_buffers(pa.binary(16), len(batch), [None, pa.py_buffer(checks.tobytes())]),
                "bands": pa.ListArray.from_arrays(
                    np.arange(len(batch) + 1, dtype=np.int32) * bands.shape[1], pa.array(bands.ravel().view(np.int64))
                ),
            }

    return map_arrow(documents.select("doc_id", "text"), run, "doc_id long, n_shingles long, set_key binary, bands array<long>")


def around_hubs(sketches: DataFrame) -> DataFrame:
    """(hub, node) for documents that share a band key with a smaller id, and for the hubs themselves."""
    keyed = sketches.select(F.col("doc_id").alias("node"), F.explode("bands").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub < last").select("key", "hub")
    shared, _ = broadcast_counted(shared)
    return keyed.join(shared, "key").select("hub", "node").distinct()


def linked_sets(sets: list[np.ndarray], percent: int, width: int = 4096) -> np.ndarray:
    """Which sets (sorted distinct codes) overlap by at least ``percent`` of their union, as a square matrix."""
    sizes = np.array([len(s) for s in sets])
    _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts > 1
    row, column = np.repeat(np.arange(len(sets)), sizes)[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)))
    for lo in range(0, int(shared.sum()), width):
        span = slice(*np.searchsorted(column, [lo, lo + width]))
        block = np.zeros((len(sets), width), np.float32)
        block[row[span], column[span] - lo] = 1
        common += block @ block.T
    return 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)


def first_of_group(linked: np.ndarray) -> np.ndarray:
    """For each member the first member of its connected group."""
    group = np.full(len(linked), -1)
    for first in range(len(linked)):
        reached = np.array([first]) if group[first] < 0 else np.array([], int)
        while len(reached):
            group[reached] = first
            reached = np.flatnonzero(linked[reached].any(axis=0) & (group < 0))
    return group


def compared(documents: DataFrame, tiles: DataFrame, size: int, percent: int) -> DataFrame:
    """(hub, first, node) for each row (tile, hub, node): the smallest document that the node is connected with inside the tile."""
    tiles, _ = broadcast_counted(tiles)
    needed, _ = broadcast_counted(tiles.select(F.col("node").alias("doc_id")).distinct())

    def full_sets(batches):
        for batch in slices(batches):
            codes, at = shingles_of(texts_of(batch.column("text"), fold=True), size)
            data = codes.tobytes()
            yield {"node": batch.column("doc_id"), "codes": [data[8 * a:8 * b] for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)]}

    def compare(batches):
        tile, hub, nodes, sets = None, None, [], []

        def groups() -> dict:
            return {"hub": [hub] * len(nodes), "first": [nodes[k] for k in first_of_group(linked_sets(sets, percent))], "node": nodes}

        for batch in batches:
            for at, center, node, codes in zip(*(batch.column(c).to_pylist() for c in ("tile", "hub", "node", "codes")), strict=True):
                if at != tile:
                    if nodes:
                        yield groups()
                    tile, hub, nodes, sets = at, center, [], []
                nodes.append(node)
                sets.append(np.frombuffer(codes, np.uint64))
        if nodes:
            yield groups()

    sets = map_arrow(documents.select("doc_id", "text").join(needed, "doc_id", "left_semi"), full_sets, "node long, codes binary")
    gathered = sets.join(tiles, "node").select("tile", "hub", "node", "codes").repartition("tile").sortWithinPartitions("tile", "node")
    return map_arrow(gathered, compare, "hub long, first long, node long")


def parts_of(rows: DataFrame, most: int, name: str) -> DataFrame:
    """hub and ``name``: into how many parts of about ``most`` rows its rows go."""
    counted, _ = broadcast_counted(rows.groupBy("hub").agg(F.ceil(F.count(F.lit(1)) / most).cast("int").alias(name)))
    return counted


def part(parts: str) -> F.Column:
    return F.pmod(F.xxhash64("node"), F.col(parts)).cast("int")


def each(parts: str) -> F.Column:
    return F.explode(F.sequence(F.lit(0), F.col(parts) - 1))


def hub_tiles(members: DataFrame) -> DataFrame:
    """(tile, hub, node) that puts each member into one tile of its hub, and the hub into all of them."""
    others = members.where("node != hub").withColumn("chunk", part("chunks"))
    hubs = members.where("node = hub").withColumn("chunk", each("chunks"))
    return others.unionByName(hubs).select(F.xxhash64("hub", "chunk").alias("tile"), "hub", "node")


def leftover_tiles(members: DataFrame, left: DataFrame, most: int) -> DataFrame:
    """(tile, hub, node) in which each of the nodes ``left`` over meets all members around its hub."""
    both = members.join(parts_of(left, most, "lots"), "hub")
    everyone = both.withColumn("chunk", part("chunks")).withColumn("lot", each("lots"))
    leftovers = both.join(left, ["hub", "node"], "left_semi").withColumn("lot", part("lots")).withColumn("chunk", each("chunks"))
    return everyone.unionByName(leftovers.select(everyone.columns)).select(F.xxhash64("hub", "chunk", "lot").alias("tile"), "hub", "node").distinct()


def verified_links(documents: DataFrame, hubs: DataFrame, size: int, percent: int, tile: int = 512) -> DataFrame:
    """Links (a, b) that connect all documents around a common hub that are similar enough."""
    hubs = materialize(hubs)
    members = hubs.join(parts_of(hubs, tile, "chunks"), "hub")
    found = materialize(compared(documents, hub_tiles(members), size, percent))
    large = members.where("chunks > 1")
    left = materialize(found.where("first != hub").join(large, ["hub", "node"], "left_semi").select("hub", "node"))
    if not left.isEmpty():
        found = found.unionByName(compared(documents, leftover_tiles(large, left, tile), size, percent))
    return found.where("first != node").select(F.col("first").alias("a"), F.col("node").alias("b"))


def near_duplicates(documents: DataFrame, size: int = 5, percent: int = 80, rows: int = 5) -> DataFrame:
    """doc_id, n_shingles, component_id (the smallest id of the group) and kept (that document itself) of every row.

    A row without an id has no component and is kept.
    """
    sketches = materialize(sketch(documents, size, rows))
    filled = sketches.where("n_shingles > 0 and doc_id is not null")
    classes = materialize(filled.groupBy("set_key").agg(F.min("doc_id").alias("node")))
    alone = filled.join(classes.select(F.col("node").alias("doc_id"), "set_key"), ["doc_id", "set_key"], "left_semi")
    groups = connected_groups(verified_links(documents, around_hubs(alone), size, percent))
    named = classes.join(groups, "node", "left").select("set_key", F.coalesce("group", "node").alias("group"))
    return (
        sketches.select("doc_id", "n_shingles", F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("set_key")).alias("set_key"))
        .join(named, "set_key", "left")
        .withColumn("component_id", F.coalesce("group", "doc_id"))
        .select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))
    )


def one_of_each(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The documents without their near duplicates: of each group the one with the smallest id, once.

    Documents without words and rows without an id all stay.
    """
    found = materialize(near_duplicates(documents, size, percent))
    dropped, _ = broadcast_counted(found.where(~F.col("kept")).select("doc_id").distinct())
    repeated, _ = broadcast_counted(found.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"))
    left = documents.join(dropped, "doc_id", "left_anti")
    once = left.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return left.join(repeated, "doc_id", "left_anti").unionByName(once).select(documents.columns)
