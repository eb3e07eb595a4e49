"""Packs tokenized documents into sequences of bounded length, with few sequences and little padding.

Every document becomes its token ids and one end token. Documents longer
than a sequence are cut into full pieces and a shorter last one; no other
document is cut. Pieces then go into sequences by vector best fit: a
sequence has a room for tokens, for pieces and for attention cost (the sum of
squared lengths), and a piece goes where it fits in all three and leaves the
smallest weighted residual. Pieces are placed longest first, in lots of
bounded size that are packed independently of each other, so only the last
sequences of a lot can stay partly empty.

Null texts count as empty and yield their end token; repeated rows are packed
as often as they occur; an empty table gives an empty result.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerforge.llm.tables import map_arrow, stored
from ledgerforge.llm.text import slices
from ledgerforge.llm.vocabulary import WORDS_KEPT, worker_ids
from ledgerforge.operators.joins import materialize


class Room(NamedTuple):
    """What one sequence can hold, and how much each kind of room weighs in the choice of a sequence."""

    tokens: int = 4096
    pieces: int = 4096
    attention: int = 4096 ** 2
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)


def token_pieces(documents: DataFrame, tokenizer: str, length: int, end_id: int = 1, words_kept: int = WORDS_KEPT) -> DataFrame:
    """One row per piece of at most ``length`` ids: doc_id, piece, start, length, ids."""

    def cut(batches):
        encode = worker_ids(tokenizer, words_kept)
        end = np.array([end_id], "<u4").tobytes()
        for batch in slices(batches):
            found = [ids + end for ids in encode.of([(text or "").encode() for text in batch.column("text").to_pylist()])]
            sizes = np.array([len(ids) // 4 for ids in found])
            pieces = -(-sizes // length)
            doc = np.repeat(np.arange(len(found)), pieces)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            lengths = np.minimum(sizes[doc] - piece * length, length)
            at = np.append(0, np.cumsum(lengths)).astype(np.int32)
            yield {
                "doc_id": batch.column("doc_id").take(pa.array(doc)), "piece": piece, "start": piece * length, "length": lengths,
                "ids": pa.ListArray.from_arrays(at, pa.array(np.frombuffer(b"".join(found), "<i4"))),
            }

    return map_arrow(documents.select("doc_id", "text"), cut, "doc_id long, piece int, start long, length long, ids array<int>")


def best_fit(lengths: np.ndarray, room: Room) -> tuple[np.ndarray, np.ndarray]:
    """For each piece its sequence (from 0) and its token offset there."""
    whole = np.array([room.tokens, room.pieces, room.attention], float)
    if len(lengths) and max(lengths) > min(room.tokens, room.attention ** 0.5) or room.pieces < 1:
        raise ValueError("a piece does not fit into an empty sequence")
    weights = np.array(room.weights)
    need = np.stack([lengths, np.ones(len(lengths)), lengths.astype(float) ** 2], axis=1) / whole
    left = np.ones((max(len(lengths), 1), 3))
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    slack = 1e-12
    opened = 0
    usable = np.zeros(0, np.int64)
    for n, k in enumerate(np.argsort(-lengths, kind="stable")):
        if n % 256 == 0:  # sequences without room for the token that any piece has
            usable = usable[left[usable].min(axis=1) > slack] if len(usable) else usable
        after = left[usable] - need[k]
        fits = np.flatnonzero((after >= -slack).all(axis=1))
        if len(fits):
            chosen = usable[fits[np.argmin((after[fits] ** 2) @ weights)]]
        else:
            chosen, opened = opened, opened + 1
            usable = np.append(usable, chosen)
        sequence[k], offset[k] = chosen, round((1 - left[chosen, 0]) * room.tokens)
        left[chosen] -= need[k]
    return sequence, offset


def pack(pieces: DataFrame, room: Room = Room(), lot: int = 20_000) -> DataFrame:
    """Adds sequence_id and offset to pieces with a ``length``; about ``lot`` pieces are packed together."""
    pieces = materialize(pieces)
    lots = -(-pieces.count() // lot) or 1
    dealt = pieces.withColumn("lot", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(lots)))

    def place(rows: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = best_fit(rows["length"].to_numpy(), room)
        return rows.drop(columns="lot").assign(sequence_id=sequence + (int(rows["lot"].iloc[0]) << 32), offset=offset)

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return dealt.groupBy("lot").applyInPandas(place, f"{columns}, sequence_id long, offset long")


def pack_documents(documents: DataFrame, tokenizer: str, room: Room = Room(), words_kept: int = WORDS_KEPT) -> DataFrame:
    """The pieces of all documents with their token ids and places: doc_id, piece, start, length, ids, sequence_id, offset.

    The ids of a sequence are those of its pieces by offset. Only lengths are packed; the ids, stored once, are joined to
    the places by row, since a document may occur more than once.
    """
    cut = token_pieces(documents, tokenizer, room.tokens, words_kept=words_kept)
    pieces = stored(cut.withColumn("row", F.monotonically_increasing_id()), "token-pieces")
    return pieces.join(pack(pieces.select("row", "length"), room).drop("length"), "row").drop("row")
