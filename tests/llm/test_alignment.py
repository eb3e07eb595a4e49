from collections import Counter
from hashlib import sha256

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerforge.llm import alignment
from ledgerforge.llm.jobs import run_alignment

#: Made-up texts with unusual spaces, special strings, byte pieces and characters that one side cannot give back.
TEXTS = [None, "", " ", "   two  spaces   ", "line\n\n  next\t x", "a\x1cb \x1c c\x85 d\xa0 e", "x<|endoftext|> <s> </s> <0x41>", "plain words, plain words!",
         "▁ under ▁x", "naïve ＡＢ ﬁ 中文字 🙂🙂 é", "it's 42nd DON'T", "a\0b", "-----  ====   ====", "word " * 30_000, "plain words, plain words!", "　wide   x"]


def tokens(tables, text):
    a, b, code = tables
    ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    bytes_a = [bytes(code[c] for c in a.id_to_token(i)) for i in ids_a]
    bytes_b = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in ((i, b.id_to_piece(i)) for i in ids_b)]
    if not text or b"".join(bytes_a) != b"".join(bytes_b) or b"".join(bytes_b) != (" " + text).encode():
        return [], []
    spans = []
    for ids, parts in ((ids_a, bytes_a), (ids_b, bytes_b)):
        end, side = 0, []
        for i, part in zip(ids, parts, strict=True):
            side.append((i, end, end + len(part)))
            end += len(part)
        spans.append(side)
    return spans


def plain_alignment(texts):
    """Each text's counts, links and groups, by comparing every token with those around it."""
    files = alignment.tokenizer_files()
    a = Tokenizer.from_file(files[0])
    a.encode_special_tokens = True
    tables = a, SentencePieceProcessor(model_file=files[1]), alignment.byte_of()
    rows, counts = [], Counter()
    for text in texts:
        side_a, side_b = tokens(tables, text or "")
        links, first = [], 0
        for i, lo, hi in side_a:
            while side_b[first][2] <= lo:
                first += 1
            for j, start, end in side_b[first:first + hi - lo + 1]:
                if start < hi and end > lo:
                    links.append((i, j))
        common = sorted({hi for _, _, hi in side_a} & {hi for _, _, hi in side_b})
        groups, ia, ib = [], iter(side_a), iter(side_b)
        for end in common:
            parts = []
            for side in (ia, ib):
                ids = []
                for i, _, hi in side:
                    ids.append(str(i))
                    if hi == end:
                        break
                parts.append(",".join(ids))
            groups.append("|".join(parts))
        counts.update(set(links))
        rows.append((len(side_a), len(side_b), len(groups), links, ";".join(groups)))
    most = {}
    for (i, _), n in counts.items():
        most[i] = max(most.get(i, 0), n)
    return [
        (n_a, n_b, n_groups, len(links), sum(counts[x] == most[x[0]] for x in links), sum(counts[x] for x in links), sha256(groups.encode()).hexdigest() if groups else "")
        for n_a, n_b, n_groups, links, groups in rows
    ]


@pytest.mark.parametrize("head", [alignment.HEAD, 40, 0])
def test_job_equals_a_plain_alignment(spark, table, tmp_path, monkeypatch, head):
    monkeypatch.setattr(alignment, "HEAD", head)
    table(list(enumerate(TEXTS))).write.parquet(f"{tmp_path}/documents.parquet")
    got = run_alignment(spark, str(tmp_path))
    assert got.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert {r.doc_id: tuple(r)[1:] for r in got.collect()} == dict(enumerate(plain_alignment(TEXTS)))


def test_groups_spell_the_text(table):
    a = Tokenizer.from_file(alignment.tokenizer_files()[0])
    rows = alignment.align(table([(1, "unlikely words"), (None, "x"), (1, "unlikely words")]), *alignment.tokenizer_files()).collect()
    assert len(rows) == 3
    ids = [int(i) for group in rows[0].groups.split(";") for i in group.split("|")[0].split(",")]
    assert a.decode(ids).strip() in ("unlikely words", "x")
    assert alignment.align(table([]), *alignment.tokenizer_files()).count() == 0


def test_memory_of_words_is_bounded():
    words = alignment.Aligner(*alignment.tokenizer_files(), most=3)
    for text in ("one two", "three four", "one two"):
        assert len(words.of([text])[0]) == 2 and len(words) <= 3
