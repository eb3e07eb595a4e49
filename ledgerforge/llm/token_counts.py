"""Counts the tokens of whole documents without encoding any document.

White space never belongs to a token, so a text has as many tokens as its
words together. The tokenizer sees each distinct word of the corpus once, and
the counts are joined to how often each document has the word. Words that
hold at least one in ``HEAD`` of all occurrences are at most ``HEAD``: they
go to every executor. The other words are too rare to be hot keys, and meet
their counts in a shuffle join.

Null texts count as empty. Repeated rows are counted each, and rows without
an id as well.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerforge.llm.tables import map_arrow, stored
from ledgerforge.llm.text import SpanHash, mix, slices, texts_of, words_of
from ledgerforge.llm.vocabulary import worker_tokenizer

#: Most words whose token counts every executor holds (10 bytes each). Texts have far fewer words as frequent as that.
HEAD = 4_000_000
#: Words that a task gathers before it passes them on.
GATHERED = 150_000


def _grouped(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One position of each distinct key, and how often it occurs."""
    _, first, counts = np.unique(keys, return_index=True, return_counts=True)
    return first, counts


def _keys(words: list[bytes]) -> np.ndarray:
    """The hashes of separate words, as those of words inside a text."""
    end = np.cumsum([len(word) for word in words])
    return SpanHash(np.frombuffer(b"".join(words), np.uint8))(np.append(0, end[:-1]), end)


def corpus_words(documents: DataFrame) -> DataFrame:
    """The words of all texts with their occurrences, packed: bucket, words (parted by blanks), counts.

    Each task reports a word about once, and a word is always in the same bucket.
    """
    buckets = 4 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def packed(counts: dict[bytes, int]) -> dict:
        words = sorted(counts)
        bucket = (_keys(words) % np.uint64(buckets)).astype(int)
        order = np.argsort(bucket, kind="stable").tolist()
        full, begin = np.unique(bucket, return_counts=True)
        spans = [order[end - n:end] for n, end in zip(begin.tolist(), np.cumsum(begin).tolist(), strict=True)]
        return {
            "bucket": full, "words": [b" ".join([words[i] for i in span]) for span in spans],
            "counts": [[counts[words[i]] for i in span] for span in spans],
        }

    def find(batches):
        counts = {}
        for batch in slices(batches):
            texts = texts_of(batch.column("text"))
            words = words_of(texts)
            first, found = _grouped(SpanHash(texts.data)(words.start, words.end))
            data = texts.data.tobytes()
            for n, lo, hi in zip(found.tolist(), words.start[first].tolist(), words.end[first].tolist(), strict=True):
                word = data[lo:hi]
                counts[word] = counts.get(word, 0) + n
            if len(counts) > GATHERED:
                yield packed(counts)
                counts = {}
        if counts:
            yield packed(counts)

    return map_arrow(documents.select("text"), find, "bucket int, words binary, counts array<long>")


def word_pieces(packed: DataFrame, tokenizer: str) -> DataFrame:
    """How many tokens each distinct word has: key (its hash), n (occurrences), pieces."""

    def count(batches):
        total = {}
        for batch in batches:
            for words, counts in zip(batch.column("words").to_pylist(), batch.column("counts").to_pylist(), strict=True):
                for word, n in zip(words.split(), counts, strict=True):
                    total[word] = total.get(word, 0) + n
        encoder, words = worker_tokenizer(tokenizer), list(total)
        for lo in range(0, len(words), 2000):
            some = words[lo:lo + 2000]
            found = encoder.encode_batch_fast([word.decode() for word in some], add_special_tokens=False)
            yield {
                "key": _keys(some).view(np.int64), "n": [total[word] for word in some],
                "pieces": [len(x) for x in found],
            }

    return map_arrow(packed.repartition("bucket").select("words", "counts"), count, "key long, n long, pieces int")


def count_tokens(documents: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id, n_bytes and n_tokens of every row."""
    vocabulary = stored(word_pieces(corpus_words(documents), tokenizer), "vocabulary")
    occurrences = vocabulary.agg(F.sum("n")).first()[0] or 0
    common = F.col("n") * HEAD >= occurrences
    head = vocabulary.where(common).select("key", "pieces").toArrow().sort_by("key")
    head_keys, head_pieces = head.column("key").to_numpy(), head.column("pieces").to_numpy()

    def frequencies(batches):
        for batch in slices(batches):
            texts = texts_of(batch.column("text"))
            words = words_of(texts)
            keys, doc = SpanHash(texts.data)(words.start, words.end), words.doc
            first, counts = _grouped(mix(keys + mix(doc.astype(np.uint64))))
            order = np.argsort(doc[first], kind="stable")
            keys, doc, counts = keys[first][order].view(np.int64), doc[first][order], counts[order]
            place = np.minimum(np.searchsorted(head_keys, keys), max(len(head_keys) - 1, 0))
            known = head_keys[place] == keys if len(head_keys) else np.zeros(len(keys), bool)
            total = np.bincount(doc[known], counts[known] * head_pieces[place[known]], len(batch)).astype(np.int64)
            at = np.searchsorted(doc[~known], np.arange(len(batch) + 1)).astype(np.int32)
            yield {
                "doc_id": batch.column("doc_id"), "n_bytes": np.diff(texts.at), "common": total,
                "rare": pa.ListArray.from_arrays(at, pa.array(keys[~known])), "times": pa.ListArray.from_arrays(at, pa.array(counts[~known])),
            }

    counted = map_arrow(
        documents.select("doc_id", "text"), frequencies, "doc_id long, n_bytes long, common long, rare array<long>, times array<int>"
    )
    counted = stored(counted.withColumn("row", F.monotonically_increasing_id()), "word-frequencies")
    rare = (
        counted.select("row", F.explode(F.arrays_zip("rare", "times")).alias("word"))
        .select("row", F.col("word.rare").alias("key"), F.col("word.times").alias("times"))
        .join(vocabulary.where(~common).select("key", "pieces"), "key")
        .groupBy("row").agg(F.sum(F.col("times") * F.col("pieces")).alias("rest"))
    )
    return counted.join(rare, "row", "left").select("doc_id", "n_bytes", (F.col("common") + F.coalesce("rest", F.lit(0))).alias("n_tokens"))
