from hashlib import sha256
from zlib import crc32

import pytest

from ledgerforge.llm import merkle
from ledgerforge.llm.jobs import run_manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string, rank string, digest string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def grow(level):
    """The root over digests, and the siblings of each up to it (before and after)."""
    paths, groups = [[] for _ in level], [[i] for i in range(len(level))]
    while len(level) > 1:
        pairs = [range(i, min(i + 2, len(level))) for i in range(0, len(level), 2)]
        for pair in pairs:
            for n in pair:
                for i in groups[n]:
                    paths[i].append(("".join(level[m] for m in pair if m < n), "".join(level[m] for m in pair if m > n)))
        groups = [[i for n in pair for i in groups[n]] for pair in pairs]
        level = [digest(*[level[n] for n in pair]) for pair in pairs]
    return level[0], paths


def plain_manifest(rows):
    trees = {}
    for row in sorted(rows, key=lambda r: r[0]):
        trees.setdefault(row[2], []).append(row)
    names = sorted(trees, key=lambda t: (t is not None, (t or "").encode()))
    subroots = {t: grow([leaf(r) for r in trees[t]]) for t in names}
    root, above = grow([subroots[t][0] for t in names])
    found = set()
    for t, upper in zip(names, above, strict=True):
        for row, path in zip(trees[t], subroots[t][1], strict=True):
            altered = crc32(str(row[0]).encode()) % 7 == 0 and row[3] is not None
            node = leaf((*row[:3], row[3] + 1, row[4])) if altered else leaf(row)
            for left, right in path + upper:
                node = digest(left, node, right)
            proof = digest(*[left + right for left, right in path + upper])
            found.add((row[0], leaf(row), subroots[t][0], root, proof, node, node == root))
    return found


# made-up documents: trees of 1, 2, 7 and 90 leaves, nulls, empty and long texts
ROWS = [(i, "s", "en", i, f"text {i}") for i in range(90)] + [(i, None, None, None, None) for i in range(100, 107)]
ROWS += [(200, "é", "", 0, ""), (201, "", "", 5, "ü" * 5), (300, "s", "zh", 1, "文" * 100_000)]


@pytest.mark.parametrize("digits", [12, 2])
def test_job_equals_a_plain_tree(spark, tmp_path, monkeypatch, digits):
    monkeypatch.setattr(merkle, "DIGITS", digits)
    spark.createDataFrame([(*r, "x", "y", "z") for r in ROWS], SCHEMA).repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    got = run_manifest(spark, str(tmp_path))
    assert got.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    got = {tuple(r) for r in got.collect()}
    assert got == plain_manifest(ROWS)
    assert any(not r[-1] for r in got)


def test_odd_tables(spark):
    def table(rows):
        return spark.createDataFrame([(*r, "x", "y", "z") for r in rows], SCHEMA)

    assert merkle.certify(table([])).count() == 0
    one = merkle.certify(table(ROWS[:1])).first()
    assert one.leaf == one.subroot == one.root == leaf(ROWS[0]) and one.path == []
    repeated = merkle.certify(table(ROWS[:3] * 2 + [(None, None, "en", None, "no id")])).withColumn("again", merkle.folded(merkle.F.col("leaf"), merkle.F.col("path")))
    assert repeated.count() == 7 and repeated.where("again = root").count() == 7
