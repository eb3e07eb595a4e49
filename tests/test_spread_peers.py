from collections import Counter, defaultdict

import numpy as np
import pytest

from ledgerforge.operators.graph import spread_suspicion
from ledgerforge.plans import network, peers
from tests.support import data_dir, duck


def solved(transfers: set[tuple], reported: set[str]) -> dict[str, tuple[int, float]]:
    """Reported transactions and exact scores, by solving the linear equations of all customers."""
    names = sorted({c for _, *pair in transfers for c in pair if c is not None})
    at = {c: i for i, c in enumerate(names)}
    hits = Counter(c for t, *pair in transfers if t in reported for c in set(pair) if c is not None)
    links = defaultdict(int)
    for _, a, b in transfers:
        if a is not None and b is not None and a != b:
            links[at[a], at[b]] += 1
            links[at[b], at[a]] += 1
    w = np.zeros((len(names), len(names)))
    for pair, n in links.items():
        w[pair] = n
    start = np.array([hits[c] for c in names]) / max(sum(hits.values()), 1)
    scores = np.linalg.solve(np.eye(len(names)) - 0.85 * w / np.maximum(w.sum(axis=0), 1), 0.15 * start)
    return {c: (hits[c], scores[i]) for c, i in at.items()}


def same_scores(df, want) -> None:
    got = {r.cust_id: r for r in df.collect()}
    assert got.keys() == want.keys()
    for c, (hits, score) in want.items():
        assert got[c].reported_trx == hits and got[c].score == pytest.approx(score, rel=0.01, abs=1e-15)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_spread_equals_the_exact_solution(spark, folder):
    root = data_dir(folder)
    transfers = set(duck("SELECT trx_id, cust_id, target_cust_id FROM trx", root))
    reported = {r[0] for r in duck("SELECT trx_id FROM str", root)}
    same_scores(network.run_suspicion_spread(spark, root), solved(transfers, reported))


def test_spread_along_a_chain(spark):
    # made-up transfers: a chain of twelve customers, reported at one end, and a pair apart from it
    rows = [(f"t{i}", f"c{i:02}", f"c{i + 1:02}") for i in range(11)] + [("t0", "c00", "c01"), ("s", "c00", "c00"), ("x", "x", "y")]
    trx = spark.createDataFrame(rows, "trx_id string, cust_id string, target_cust_id string")
    same_scores(spread_suspicion(trx, spark.createDataFrame([("s",), ("s",)], "trx_id string")), solved(set(rows), {"s"}))
    none = spread_suspicion(trx, spark.createDataFrame([("other",)], "trx_id string"))
    assert {r.score for r in none.collect()} == {0.0}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_peers_are_near_their_mean(spark, folder):
    rows = peers.run_customer_peer_groups(spark, data_dir(folder)).toPandas()
    ids = {r[0] for r in duck("SELECT DISTINCT cust_id FROM trx WHERE cust_id IS NOT NULL", data_dir(folder))}
    assert len(rows) == len(ids) and set(rows.cust_id) == ids
    z = np.column_stack([np.log1p(rows.trx_count), np.log1p(rows.mean_amt), rows.cash_share, np.log1p(rows.counterparties)])
    z = (z - z.mean(axis=0)) / z.std(axis=0)
    assert set(rows.peer_group) == set(range(8))
    means = np.array([z[rows.peer_group == g].mean(axis=0) for g in range(8)])
    away = np.linalg.norm(z[:, None] - means[None], axis=2)
    own = away[np.arange(len(z)), rows.peer_group]
    assert np.allclose(own, rows.distance)
    assert (away.min(axis=1) * 1.01 >= own).mean() >= 0.99


def test_peers_of_few_customers(spark):
    # made-up transactions: two customers alike and one apart, and none at all
    trx = spark.createDataFrame([("t1", "a", None, "1", "5"), ("t2", "b", None, "1", "5"), ("t3", "c", "a", "0", "5")],
                                "trx_id string, cust_id string, target_cust_id string, flag_cash string, trx_amt string")
    rows = {r.cust_id: r for r in peers.customer_peer_groups(trx).collect()}
    assert rows["a"].peer_group == rows["b"].peer_group != rows["c"].peer_group
    assert all(r.distance == pytest.approx(0) for r in rows.values())
    assert peers.customer_peer_groups(trx.limit(0)).collect() == []
