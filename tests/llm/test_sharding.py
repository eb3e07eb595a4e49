from collections import defaultdict

import numpy as np

from ledgerforge.llm.sharding import balanced_shards, difference, number_rows


def test_equal_texts_stay_together_and_bytes_are_even(table, odd_rows):
    rows = odd_rows[:-1] + [(100 + k, "w" * (k % 97)) for k in range(900)]
    got = balanced_shards(table(rows), 4).collect()
    assert len(got) == len(rows)
    places, sizes, slots = defaultdict(set), defaultdict(int), defaultdict(list)
    for r in got:
        places[r.text_crc32, r["size"]].add(r.shard)
        sizes[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
    assert max(map(len, places.values())) == 1
    assert max(sizes.values()) - min(sizes.values()) < 10  # a tenth of the largest group
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert balanced_shards(table([]), 4).count() == 0


def test_differencing_beats_the_largest_first_rule():
    sizes = np.array([8, 7, 6, 5, 4])
    parts = np.zeros((5, 2), np.int64)
    parts[:, 1] = sizes
    shard = difference(parts)[:, 1]
    assert abs(sizes[shard == 0].sum() - sizes[shard == 1].sum()) == 2  # largest first leaves 4


def test_differencing_keeps_every_part_of_a_row_apart():
    parts = np.random.default_rng(3).integers(0, 100, (50, 6))
    found = difference(parts)
    assert (np.sort(found, axis=1) == np.arange(6)).all()
    totals = np.bincount(found.ravel(), parts.ravel(), 6)
    assert totals.max() - totals.min() <= 10


def test_numbers_run_on_over_blocks(spark):
    rows = spark.range(1000).selectExpr("id", "id % 3 = 0 as third")
    got = number_rows(rows, "third", "id", block=50).collect()
    for side in (True, False):
        slots = sorted(r.slot for r in got if r.third == side)
        assert slots == list(range(len(slots)))
