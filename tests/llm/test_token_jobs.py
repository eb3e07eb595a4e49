import os
import tracemalloc
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerforge.llm.jobs import run_packing
from ledgerforge.llm.packing import Room, best_fit, pack_documents
from ledgerforge.llm.token_counts import count_tokens
from ledgerforge.llm.vocabulary import WordIds, word_tokenizer


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(word_tokenizer())


#: Made-up texts that mix contractions, special strings, accents and unusual spaces.
TEXTS = ["it's DON'T'll !'re 'sx", "a<|endoftext|>b <|ENDOFTEXT|> <| c", "x²½ İstanbul ΣΑΣ é", "a\x1cb\x85c\xa0d", "42nd 3.14", "ŒUVRE naïve"]


def test_word_ids_equal_the_library(library):
    words = WordIds(word_tokenizer(), most=5)
    for text in TEXTS:
        assert np.frombuffer(words.of([text.encode()])[0], "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_signs_and_long_texts_equal_the_library(library):
    """Made-up text of signs that look like letters by their bytes, long enough to be cut into parts."""
    text = "İx 3×4÷2 L'ÉTÉ é́ ſŉ <|startoftext|>! \x00a " * 40_000
    assert np.frombuffer(WordIds(word_tokenizer()).of([text.encode()])[0], "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_known_words_take_little_memory():
    """A worker has to keep the words of many texts, or it encodes them again and again."""
    words = WordIds(word_tokenizer())
    words.of([b"first words"])
    letters = "abcdefghijklmnopqrstuvwxyz"
    text = " ".join(a + b + c + "ing" for a in letters for b in letters for c in letters).encode()
    tracemalloc.start()
    try:
        words.of([text])
        assert tracemalloc.get_traced_memory()[0] < 100 * 26 ** 3
    finally:
        tracemalloc.stop()


def test_counts_equal_the_library(spark, table, odd_rows, library):
    rows = odd_rows + list(enumerate(TEXTS, 10))
    got = sorted((r.doc_id or 0, r.n_bytes, r.n_tokens) for r in count_tokens(table(rows), word_tokenizer()).collect())
    want = sorted((i or 0, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in rows)
    assert got == want
    assert count_tokens(table(rows[:0]), word_tokenizer()).count() == 0


def test_pieces_rebuild_every_document(table, odd_rows, library):
    got = pack_documents(table(odd_rows), word_tokenizer(), Room(tokens=100, attention=10_000)).collect()
    want = {}
    for i, t in set(odd_rows):
        ids = np.array([*library.encode(t or "", add_special_tokens=False).ids, 1], "<u4")
        for k in range(0, len(ids), 100):
            want[i, k // 100] = (k, len(ids[k:k + 100]), ids[k:k + 100].tolist())
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids) for r in got} == want
    ends = {}
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 100
    assert len(got) == sum(-(-(len(library.encode(t or "", add_special_tokens=False).ids) + 1) // 100) for _, t in odd_rows)
    assert pack_documents(table([]), word_tokenizer()).count() == 0


def test_packing_job_sums_up_the_ids(spark, table, library, tmp_path):
    rows = list(enumerate(TEXTS))
    table(rows).write.parquet(f"{tmp_path}/documents.parquet")
    got = run_packing(spark, str(tmp_path))
    assert got.columns == ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    want = {i: crc32(np.array([*library.encode(t, add_special_tokens=False).ids, 1], "<u4").tobytes()) for i, t in rows}
    assert {r.doc_id: r.ids_crc32 for r in got.collect()} == want


def test_best_fit_respects_every_room():
    lengths = np.random.default_rng(1).integers(1, 60, 500)
    room = Room(tokens=100, pieces=3, attention=5000)
    sequence, _ = best_fit(lengths, room)
    for k in range(sequence.max() + 1):
        inside = lengths[sequence == k]
        assert inside.sum() <= 100 and len(inside) <= 3 and (inside ** 2).sum() <= 5000
    few, _ = best_fit(lengths, Room(tokens=100, pieces=100, attention=10_000))
    assert few.max() + 1 <= -(-lengths.sum() // 100) * 1.02 + 1
    with pytest.raises(ValueError, match="does not fit"):
        best_fit(np.array([101]), Room(tokens=100))


def test_tokenizer_folder_is_a_parameter():
    assert word_tokenizer("/a") == os.path.join("/a", "word_bpe_49k.json")
