"""Aligns the token ids that two tokenizers give the same text, and counts which ids meet.

Both tokenizers cut a text into runs of bytes. Where runs of both end at the
same byte, the text can be cut for both at once; between two such places lies a
group of ids from each side that spell the same bytes. Ids whose bytes overlap
are linked.

Neither tokenizer joins characters across a space that follows a visible
character. So the words between such spaces are aligned one by one, each
distinct word once per worker while memory allows, and a text has the groups
and links of its words.

Texts that are null or empty have no groups, and neither have those that a
tokenizer doesn't give back byte by byte. Repeated rows are aligned each; for
the counts they are documents of their own. A very long text is aligned whole.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache
from itertools import accumulate, count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerforge.llm.tables import map_arrow, stored
from ledgerforge.llm.text import slices
from ledgerforge.operators.joins import broadcast_bounded

#: A space after a visible character: no token of either side reaches across it.
CUT = re.compile(r"(?<=\S) ")
#: How the second tokenizer writes a space.
SPACE = "\u2581"
#: Id pairs whose counts every task holds, at most; all rarer ones meet their counts in a join.
HEAD = 4_000_000
#: Links that a task gathers before it passes on their counts.
GATHERED = 4_000_000


class Word(NamedTuple):
    """The alignment of one word: ids on both sides, groups as text, and links as packed id pairs."""

    n_a: int
    n_b: int
    n_groups: int
    groups: str
    links: bytes


def byte_of() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary: printable ones stand for themselves, the others follow from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(hidden)}


def aligned_groups(a: list[bytes], b: list[bytes]) -> list[tuple[int, int]]:
    """The places where the tokens of both sides end at the same byte: how many of each side lie before."""
    ends_a = dict(zip(accumulate(map(len, a)), count(1)))
    ends_b = dict(zip(accumulate(map(len, b)), count(1)))
    return [(ends_a[end], ends_b[end]) for end in sorted(ends_a.keys() & ends_b.keys())]


def linked_tokens(a: list[bytes], b: list[bytes]) -> list[tuple[int, int]]:
    """The places of all pairs of tokens in one group whose bytes overlap."""
    links, i, j, end_a, end_b = [], 0, 0, len(a[0]), len(b[0])
    while True:
        links.append((i, j))
        step_a, step_b = end_a <= end_b, end_b <= end_a
        if step_a:
            i += 1
        if step_b:
            j += 1
        if i == len(a) or j == len(b):
            return links
        end_a, end_b = end_a + len(a[i]) * step_a, end_b + len(b[j]) * step_b


class Aligner(dict):
    """Maps a word to its alignment, or to None where a tokenizer loses its bytes."""

    def __init__(self, file_a: str, file_b: str, most: int = 800_000):
        """``file_a``: a byte-level tokenizer; ``file_b``: a sentence-piece model that puts a space in front. ``most``: words kept in memory."""
        super().__init__()
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.most, self.a, self.b = most, Tokenizer.from_file(file_a), SentencePieceProcessor(model_file=file_b)
        self.a.encode_special_tokens = True
        code, names = byte_of(), {i: token for token, i in self.a.get_vocab().items()}
        self.bytes_a = [bytes(code.get(c, 0) for c in names.get(i, "")) for i in range(max(names) + 1)]
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(p[1:-1], 16)]) if self.b.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]
        self.starts = [np.array([token.startswith(b" ") for token in side]) for side in (self.bytes_a, self.bytes_b)]

    def learn(self, words: set[str], together: int = 500) -> None:
        """Aligns new words. Those without white space go many to a call: each begins with the next token that begins with a space."""
        if len(self) + len(words) > self.most:
            self.clear()
        solid, other = [], []
        for word in words:
            if word not in self:
                (solid if word.split() == [word] and SPACE not in word else other).append(word)
        for lo in range(0, len(solid), together):
            some = solid[lo:lo + together]
            text = " ".join(some)
            sides = []
            for ids, starts in zip((self.a.encode(" " + text, add_special_tokens=False).ids, self.b.encode(text)), self.starts, strict=True):
                places = [*np.flatnonzero(starts[ids]).tolist(), len(ids)]
                sides.append([ids[i:j] for i, j in pairwise(places)])
            for word, a, b in zip(some, *sides, strict=True):
                self[word] = self.align(word, a, b)
        for word in other:
            # a text that ends in a space ends in an empty word, to which the second tokenizer gives no id of its own
            b = self.b.encode(word) or [self.b.piece_to_id(SPACE)]
            self[word] = self.align(word, self.a.encode(" " + word, add_special_tokens=False).ids, b)

    def align(self, word: str, ids_a: list[int], ids_b: list[int]) -> Word | None:
        """The alignment of a word and the space before it."""
        text, a, b = (" " + word).encode(), [self.bytes_a[i] for i in ids_a], [self.bytes_b[i] for i in ids_b]
        if b"".join(a) != text or b"".join(b) != text:
            return None
        groups, links, i, j = [], array("q"), 0, 0
        for next_i, next_j in aligned_groups(a, b):
            if next_i == i + 1 and next_j == j + 1:
                groups.append(f"{ids_a[i]}|{ids_b[j]}")
                links.append(ids_a[i] << 32 | ids_b[j])
            else:
                groups.append(",".join(map(str, ids_a[i:next_i])) + "|" + ",".join(map(str, ids_b[j:next_j])))
                links.extend([ids_a[i + x] << 32 | ids_b[j + y] for x, y in linked_tokens(a[i:next_i], b[j:next_j])])
            i, j = next_i, next_j
        return Word(len(a), len(b), len(groups), ";".join(groups), links.tobytes())

    def of(self, texts: list[str | None]) -> list[list[Word]]:
        """The aligned words of each whole text; none if a tokenizer loses bytes of it."""
        split = [CUT.split(text) if text else [] for text in texts]
        self.learn(set().union(*split))
        found = [[self[word] for word in words] for words in split]
        return [[] if None in words else words for words in found]


@lru_cache(maxsize=1)
def worker_aligner(file_a: str, file_b: str) -> Aligner:
    """One per Python worker, so that later tasks find the words of earlier ones."""
    return Aligner(file_a, file_b)


def tokenizer_files(folder: str | None = None) -> tuple[str, str]:
    """The byte-level tokenizer and the sentence-piece model in ``folder`` (default: the folder named by TOKENIZER_DIR)."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def align(documents: DataFrame, file_a: str, file_b: str) -> DataFrame:
    """The alignment of every text: doc_id, n_a, n_b, n_groups, ``groups`` and links.

    ``groups`` has the ids of both sides as text: ``a1,a2|b1;a3|b2,b3`` are two groups. Links are the distinct pairs
    of overlapping ids, ``link_a`` with ``link_b``, and how often the text has each (``times``).
    """

    def run(batches):
        words = worker_aligner(file_a, file_b)
        for batch in slices(batches):
            found = words.of(batch.column("text").to_pylist())
            links = [np.unique(np.frombuffer(b"".join([w.links for w in some]), "<i8"), return_counts=True) for some in found]
            at = pa.array(np.append(0, np.cumsum([len(codes) for codes, _ in links])), pa.int32())
            codes, times = np.concatenate([c for c, _ in links]), np.concatenate([t for _, t in links])
            yield {
                "doc_id": batch.column("doc_id"), "n_a": [sum(w.n_a for w in some) for some in found],
                "n_b": [sum(w.n_b for w in some) for some in found], "n_groups": [sum(w.n_groups for w in some) for some in found],
                "groups": [";".join([w.groups for w in some]) for some in found],
                "link_a": pa.ListArray.from_arrays(at, pa.array((codes >> 32).astype(np.int32))),
                "link_b": pa.ListArray.from_arrays(at, pa.array((codes & 0xFFFFFFFF).astype(np.int32))),
                "times": pa.ListArray.from_arrays(at, pa.array(times.astype(np.int32))),
            }

    return map_arrow(
        documents.select("doc_id", "text"), run,
        "doc_id long, n_a long, n_b long, n_groups long, groups string, link_a array<int>, link_b array<int>, times array<int>",
    )


def _codes(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("link_a").flatten().to_numpy().astype(np.int64) << 32 | batch.column("link_b").flatten().to_numpy()


def pair_counts(aligned: DataFrame) -> DataFrame:
    """In how many texts two ids are linked: code (both ids), n, and whether no other partner of the first id has more."""

    def sums(batches):
        waiting, size = [], 0
        for batch in batches:
            waiting.append(_codes(batch))
            size += len(waiting[-1])
            if size > GATHERED:
                codes, n = np.unique(np.concatenate(waiting), return_counts=True)
                yield {"code": codes, "n": n}
                waiting, size = [], 0
        if size:
            codes, n = np.unique(np.concatenate(waiting), return_counts=True)
            yield {"code": codes, "n": n}

    counts = stored(map_arrow(aligned.select("link_a", "link_b"), sums, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")), "pairs")
    first = F.shiftright("code", 32)
    highest = counts.groupBy(first.alias("a")).agg(F.max("n").alias("most"))
    # no more rows than the first tokenizer has ids
    return counts.join(broadcast_bounded(highest, highest.count()), first == F.col("a")).select("code", "n", (F.col("n") == F.col("most")).alias("best"))


def common_from(counts: DataFrame, room: int) -> int:
    """The least count from which on there are at most ``room`` pairs, as a power of two."""
    sizes = dict(counts.groupBy(F.floor(F.log2("n"))).count().toArrow().to_pandas().to_numpy().tolist())
    least, pairs = 1, sum(sizes.values())
    for power in sorted(sizes):
        if pairs > room:
            least, pairs = 2 ** (power + 1), pairs - sizes[power]
    return least


def link_strength(aligned: DataFrame) -> DataFrame:
    """Adds to each aligned text n_links, n_best (links to the first id's most usual partner) and count_sum (their counts summed).

    ``aligned`` must be stored, since it is read twice.
    """
    counts = stored(pair_counts(aligned), "pair-counts")
    least = common_from(counts, HEAD)
    head = counts.where(F.col("n") >= least).toArrow().sort_by("code")
    known, n, best = (head.column(name).to_numpy(zero_copy_only=False) for name in ("code", "n", "best"))
    kept = [f for f in aligned.schema if f.name not in ("link_a", "link_b", "times")]

    def look_up(batches):
        for batch in batches:
            codes, times = _codes(batch), batch.column("times").flatten().to_numpy().astype(np.int64)
            text = np.repeat(np.arange(len(batch)), batch.column("times").value_lengths().to_numpy())
            place = np.minimum(np.searchsorted(known, codes), max(len(known) - 1, 0))
            found = known[place] == codes if len(known) else np.zeros(len(codes), bool)
            at = pa.array(np.searchsorted(text[~found], np.arange(len(batch) + 1)), pa.int32())
            weight, where, place = times[found], text[found], place[found]
            yield {f.name: batch.column(f.name) for f in kept} | {
                "n_links": np.bincount(text, times, len(batch)).astype(np.int64),
                "n_best": np.bincount(where, weight * best[place], len(batch)).astype(np.int64),
                "count_sum": np.bincount(where, weight * n[place], len(batch)).astype(np.int64),
                "rare": pa.ListArray.from_arrays(at, pa.array(codes[~found])), "rare_times": pa.ListArray.from_arrays(at, pa.array(times[~found])),
            }

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    found = map_arrow(aligned, look_up, f"{columns}, n_links long, n_best long, count_sum long, rare array<long>, rare_times array<long>")
    if least == 1:
        return found.drop("rare", "rare_times")
    found = stored(found.withColumn("row", F.monotonically_increasing_id()), "links")
    times = F.col("link.rare_times")
    rare = (
        found.select("row", F.explode(F.arrays_zip("rare", "rare_times")).alias("link"))
        .join(counts.where(F.col("n") < least), F.col("link.rare") == F.col("code"))
        .groupBy("row").agg(F.sum(times * F.col("best").cast("long")).alias("more_best"), F.sum(times * F.col("n")).alias("more_sum"))
    )
    return found.join(rare, "row", "left").select(
        *[f.name for f in kept], "n_links", (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more_sum", F.lit(0))).alias("count_sum"),
    )
