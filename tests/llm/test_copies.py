import random
import re

import numpy as np
import pyarrow as pa

from ledgerforge.llm import fingerprint
from ledgerforge.llm.groups import connected_groups
from ledgerforge.llm.neardup import hub_tiles, near_duplicates, one_of_each, parts_of, verified_links


def brute_force(rows, size, percent):
    """The smallest id of each row's group, by comparing all pairs."""
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({k: k + 32 for k in range(65, 91)}))
        sets[i] = {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_groups_equal_brute_force(table):
    draw = random.Random(5)
    rows = [(0, None), (1, ""), (2, "two words"), (3, "TWO words"), (4, " two\twords "), (5, "word")]
    for family in range(12):
        words = [f"w{draw.randrange(500)}" for _ in range(60)]
        for _ in range(12):
            changed = list(words)
            for _ in range(draw.randrange(4)):
                changed[draw.randrange(60)] = f"x{draw.randrange(10 ** 6)}"
            rows.append((len(rows), " ".join(changed)))
    draw.shuffle(rows)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(table(rows), 3, 85).collect()}
    assert got == brute_force(rows, 3, 85)


def test_many_tiles_around_one_hub_equal_brute_force(spark, table):
    draw = random.Random(8)
    rows, last = [], [f"w{k}" for k in range(60)]
    for i in range(120):
        # each third text changes the one before it, so that chains lead away from the hub; the others change the first
        changed = [f"w{k}" for k in range(60)] if i % 3 else list(last)
        changed[draw.randrange(60)] = f"x{i}"
        last = changed if i % 3 == 0 else last
        rows.append((i, " ".join(changed)))
    hubs = spark.range(120).selectExpr("0L as hub", "id as node")
    links = verified_links(table(rows), hubs, 3, 85, tile=10)
    got = {r.node: r.group for r in connected_groups(links).collect()}
    want = brute_force(rows, 3, 85)
    assert {i: got.get(i, i) for i in range(120)} == {i: group for i, (_, group) in want.items()}
    assert len(set(got.values())) < len(got)


def test_rows_compared_grow_with_the_copies(spark):
    for copies in (1000, 16000):
        hubs = spark.range(copies).selectExpr("0L as hub", "id as node")
        assert hub_tiles(hubs.join(parts_of(hubs, 512, "chunks"), "hub")).count() < 1.01 * copies


def test_odd_rows(table, odd_rows):
    got = near_duplicates(table(odd_rows)).collect()
    assert len(got) == len(odd_rows)
    assert {r.component_id for r in got if r.doc_id in (4, 5)} == {4}
    assert all(r.kept for r in got if r.doc_id != 5)
    left = one_of_each(table(odd_rows))
    assert sorted(r.doc_id or 0 for r in left.collect()) == [0, 1, 2, 3, 4, 6, 7]
    assert near_duplicates(table([])).count() == 0


def test_long_chains_become_one_group(spark):
    links = spark.range(3000).selectExpr("id + 1 as a", "id as b").unionByName(spark.createDataFrame([(9001, 9000)], "a long, b long"))
    got = {r.node: r.group for r in connected_groups(links, most=200).collect()}
    assert got == {**dict.fromkeys(range(3001), 0), 9000: 9000, 9001: 9000}


def test_likeness_follows_shared_text_at_any_offset():
    draw = random.Random(1)
    text = lambda n: " ".join("".join(draw.choices("abcdefgh", k=draw.randrange(2, 9))) for _ in range(n))
    body, other = text(600), text(600)
    marks = fingerprint.fingerprints(pa.array([body, "shifted by this " + body, body[:len(body) // 2] + other, other, "", "", "aaaa" * 500]))
    near = lambda a, b: fingerprint.likeness(marks[[a]], marks[[b]])[0]
    assert near(0, 0) == near(4, 5) == 1
    assert near(0, 1) > 0.9
    assert 0.2 < near(0, 2) < 0.6
    assert near(0, 3) < 0.1
    alone = np.concatenate([fingerprint.fingerprints(pa.array([x])) for x in (body, "shifted by this " + body, other)])
    assert (alone == marks[[0, 1, 3]]).all()


def test_edited_texts(spark, table, odd_rows):
    import hashlib

    rows = [(k, "wörter und " * (k % 5) + str(k)) for k in range(60)]
    got = {r.doc_id: r for r in fingerprint.compare_edited(table(rows)).collect()}
    for k, text in rows:
        following = rows[k - 1][1]
        cut = len(text) // 3
        assert got[k].edited_sha256 == hashlib.sha256((text[:len(text) - cut] + following[:cut]).encode()).hexdigest()
        assert got[k].n_chars == len(text)
    assert fingerprint.compare_edited(table(odd_rows)).count() == len(odd_rows)
    assert fingerprint.compare_edited(table(odd_rows[:1])).count() == 1
    assert fingerprint.compare_edited(table([])).count() == 0
