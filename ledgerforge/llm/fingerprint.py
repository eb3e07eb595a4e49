"""Fingerprints of texts from locally consistent parsing, and how alike two fingerprints are.

A text is cut into short phrases, the phrases into phrases of phrases, and so
on. Where a cut falls depends on a few symbols around it and not on the
offset: deterministic coin tossing turns each symbol, by the lowest bit in
which it differs from the one before, into a small label, and cuts fall on
the labels that are larger than both neighbours. So equal passages have
equal phrases inside, wherever they stand. A phrase is named by the hash of
what it holds.

The fingerprint keeps, for each of 128 classes of third-level phrase names
(passages of some 30 bytes), the smallest name in one byte. The share of equal
bytes estimates how much two texts have in common.

Null texts count as empty. Equal texts have equal fingerprints.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerforge.llm.tables import map_arrow
from ledgerforge.llm.text import BASE, BYTE_CODES, mix, powers, slices, texts_of

CLASSES = 128
LOWEST_BIT = np.array([(x & -x).bit_length() - 1 if x else 0 for x in range(256)], np.uint8)


def _toss(symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A label below 8 for each symbol; neighbours that differ get labels that differ."""
    for _ in range(4 if symbols.dtype == np.uint64 else 3):
        before = np.empty_like(symbols)
        before[1:] = symbols[:-1]
        before[first] = ~symbols[first]
        unlike = symbols ^ before
        if symbols.dtype == np.uint64:
            low = np.log2((unlike & (~unlike + np.uint64(1))).astype(float)).astype(np.uint8)
        else:
            low = LOWEST_BIT[unlike]
        symbols = 2 * low + ((symbols >> low.astype(symbols.dtype)) & symbols.dtype.type(1)).astype(np.uint8)
    return symbols


def _phrases(symbols: np.ndarray, codes: np.ndarray | None, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One level of parsing: the names of the phrases, and where each document's phrases begin.

    ``codes`` gives the hash of each byte; later levels are hashes already.
    """
    if not len(symbols):
        return np.zeros(0, np.uint64), np.zeros_like(at)
    first = np.zeros(len(symbols), bool)
    first[at[:-1][np.diff(at) > 0]] = True
    run = np.append(True, symbols[1:] != symbols[:-1]) | first  # a run of one symbol counts as one
    start = np.flatnonzero(run)
    lengths = np.diff(np.append(start, len(symbols))).astype(np.uint64)
    symbols, first, at = symbols[start], first[start], np.searchsorted(start, at)
    label = _toss(symbols, first).astype(np.int8)
    left, right = np.append(np.int8(-1), label[:-1]), np.append(label[1:], np.int8(-1))
    left[first] = -1
    right[np.flatnonzero(first[1:])] = -1
    cuts = np.flatnonzero(first | ((label > left) & (label > right)))
    up, down = powers(len(symbols))
    content = mix((codes[symbols] if codes is not None else symbols) + lengths * BASE)
    sums = np.append(np.uint64(0), np.cumsum(content * up[:len(symbols)]))
    return mix((sums[np.append(cuts[1:], len(symbols))] - sums[cuts]) * down[cuts]), np.searchsorted(cuts, at)


def fingerprints(column: pa.Array, levels: int = 3) -> np.ndarray:
    """One row of bytes per text; 0 marks a class without a phrase."""
    data, at = texts_of(column)
    names, at = _phrases(data, BYTE_CODES, at)
    for _ in range(levels - 1):
        names, at = _phrases(names, None, at)
    doc = np.repeat(np.arange(len(column)), np.diff(at))
    least = np.full(len(column) * CLASSES, np.iinfo(np.uint64).max)
    np.minimum.at(least, doc * CLASSES + (names % CLASSES).astype(np.int64), names)
    kept = (mix(least) % np.uint64(255) + np.uint64(1)).astype(np.uint8)
    return np.where(least == np.iinfo(np.uint64).max, 0, kept).astype(np.uint8).reshape(-1, CLASSES)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Of the classes that either fingerprint has, the share in which they agree (1 for two empty texts)."""
    either = (a | b) > 0
    return np.where(either.any(axis=1), ((a == b) & either).sum(axis=1) / np.maximum(either.sum(axis=1), 1), 1.0)


def in_descending_order(documents: DataFrame, ranges: int) -> DataFrame:
    """Rows by falling doc_id in parts that one task reads in order.

    Each part ends with a copy of the first row of the part after it (the
    last part: of the first part of all), marked ``borrowed``, so every row
    has its successor in the same part.
    """
    ids = documents.select("doc_id")
    bounds = ids.approxQuantile("doc_id", [k / ranges for k in range(1, ranges)], 0.1 / ranges) if ranges > 1 else []
    bounds = sorted({int(x) for x in bounds})
    part = F.lit(0)
    if bounds:
        part = F.size(F.filter(F.array(*[F.lit(x) for x in bounds]), lambda x: x >= F.coalesce("doc_id", F.lit(-(1 << 63)))))
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("part", part)
    heads = sorted((r[0], r[1]) for r in rows.groupBy("part").agg(F.max("doc_id")).collect())
    if not heads:
        return rows.withColumn("borrowed", F.lit(False))
    goes = {head: heads[k - 1][0] for k, (_, head) in enumerate(heads) if head is not None}
    borrowed = (
        documents.where(F.col("doc_id").isin(list(goes))).dropDuplicates(["doc_id"])
        .select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.create_map(*[F.lit(x) for kv in goes.items() for x in kv])[F.col("doc_id")].alias("part"))
    )
    both = rows.withColumn("borrowed", F.lit(False)).unionByName(borrowed.withColumn("borrowed", F.lit(True)))
    return both.repartition("part").sortWithinPartitions("part", "borrowed", F.desc_nulls_last("doc_id"), F.xxhash64("text"))


def compare_edited(documents: DataFrame) -> DataFrame:
    """Fingerprints of all texts and of edited forms of them, to see how well likeness follows shared text.

    The edited text has its last third replaced by the beginning of the next
    document's text. Next means the next lower doc_id; after the lowest
    comes the highest.
    """
    ranges = 4 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def compare(batches):
        held = None
        for batch in slices(batches):
            table = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
            held = table.slice(table.num_rows - 1).to_batches()[0]
            if table.num_rows > 1:
                yield pairs(table)
        if held is not None and not held.column("borrowed")[0].as_py():  # only rows without an id lie here alone
            yield pairs(pa.concat_tables([pa.Table.from_batches([held])] * 2))

    def pairs(table: pa.Table) -> dict:
        column = table.column("text").combine_chunks()
        texts = column.to_pylist()
        own = np.flatnonzero(~table.column("borrowed").to_numpy()[:-1])
        edited = [texts[i][:len(texts[i]) - len(texts[i]) // 3] + texts[i + 1][:len(texts[i]) // 3] for i in own]
        marks, changed = fingerprints(column), fingerprints(pa.array(edited, pa.large_string()))
        return {
            "doc_id": table.column("doc_id").combine_chunks().take(pa.array(own)), "n_chars": [len(texts[i]) for i in own],
            "edited_sha256": [hashlib.sha256(x.encode()).hexdigest() for x in edited],
            "fingerprint": [x.tobytes().hex() for x in marks[own]], "edited_fingerprint": [x.tobytes().hex() for x in changed],
            "near_edited": likeness(marks[own], changed), "near_next": likeness(marks[own], marks[own + 1]),
        }

    return map_arrow(
        in_descending_order(documents, ranges), compare,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double",
    )
