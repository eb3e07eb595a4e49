import math

import numpy as np

from ledgerforge.llm.jobs import run_vector_search
from ledgerforge.llm.vector_search import RESOLUTIONS, best_of, highest_products, segment_statistics

SCHEMA = "vec_id long, embedding array<float>, score string, part string"


def brute_force(rows, k):
    usable = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = set()
    for q, a in {i: v for i, v in usable if i % 50 == 0}.items():
        scores = sorted((-sum(x * y for x, y in zip(a, b, strict=True)), i) for i, b in usable if i != q and len(a) == len(b))
        found |= {(q, n, i, -s) for n, (s, i) in enumerate(scores[:k], 1)}
    return found


def test_job_equals_brute_force(spark, tmp_path):
    random = np.random.default_rng(5)
    near = random.normal(size=(6, 20))
    rows = [(i, (near[i % 6] + 0.1 * random.normal(size=20)).astype(np.float32).tolist()) for i in range(400)]
    # made-up odd vectors: missing, with a gap, not finite, one shape of its own, and many equal ones
    rows += [(400, None), (401, [None] * 20), (402, [float("nan")] * 20), (450, [float("inf")] * 20), (500, [1.0]), (501, [2.0]), (550, []), (None, [1.0])]
    rows += [(i, [0.25] * 20) for i in range(600, 700)]
    spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA).repartition(3).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = run_vector_search(spark, str(tmp_path))
    assert got.columns == ["query_id", "rank", "vec_id", "score"]
    assert {tuple(r) for r in got.collect()} == brute_force(rows, 5)


def test_blocks_and_parts_change_nothing(spark):
    rows = [(i, [math.sin(i), math.cos(3 * i), i / 200]) for i in range(200)]
    vectors = spark.createDataFrame([(*r, None, None) for r in rows], SCHEMA)
    got = highest_products(vectors, vectors.vec_id % 50 == 0, 3, block=2, part=20)
    assert {tuple(r) for r in got.collect()} == brute_force([(i, np.float32(v).tolist()) for i, v in rows], 3)
    assert highest_products(vectors.limit(0), vectors.vec_id % 50 == 0, 3).count() == 0


def test_statistics_bound_the_products():
    a, b = np.random.default_rng(2).normal(size=(2, 50, 18))
    for width in RESOLUTIONS:
        assert (segment_statistics(a, width) @ segment_statistics(b, width).T >= a @ b.T - 1e-9).all()


def test_huge_components_stay_exact():
    one = np.array([[2 ** 31 - 1, 3]])
    assert best_of(one, np.array([0]), np.array([[2 ** 31 - 1, 5]]), np.array([1]), 5)[2][0] == (2 ** 31 - 1) ** 2 + 15
