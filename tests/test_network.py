from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerforge.functions.text import decimal_text
from ledgerforge.operators import approx, graph
from ledgerforge.plans import network as nw
from ledgerforge.sources.dataset import read_table
from tests.support import assert_same, data_dir

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_k_hop_matches_recursive_sql(spark, folder):
    root = data_dir(folder)
    assert_same(nw.run_k_hop_parties(spark, root), nw.K_HOP_PARTIES_SQL, root)


def _brute_components(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb, key=str.encode)] = min(ra, rb, key=str.encode)
    members = defaultdict(list)
    for n in nodes:
        members[find(n)].append(n)
    out = {}
    for group in members.values():
        m = min(group, key=str.encode)
        for n in group:
            out[n] = (m, len(group))
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_components_match_union_find(spark, folder):
    root = data_dir(folder)
    trx = read_table(spark, root, "trx")
    rows = trx.select("cust_id", "target_cust_id").collect()
    nodes = {v for r in rows for v in r if v is not None}
    pairs = [(r[0], r[1]) for r in rows if r[0] is not None and r[1] is not None]
    want = _brute_components(pairs, nodes)
    got = {r.cust_id: (r.component_id, r.component_size) for r in nw.run_party_components(spark, root).collect()}
    assert got == want


def test_components_on_a_long_chain(spark):
    # a path of 40 made-up customers: worst case for plain label propagation
    chain = [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(40)]
    df = spark.createDataFrame(chain, "cust_id string, target_cust_id string")
    got = {r.cust_id: (r.component_id, r.component_size) for r in graph.components(df).collect()}
    assert set(got.values()) == {("c000", 41)}


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_distinct_within_tolerance(spark, folder):
    trx = read_table(spark, data_dir(folder), "trx")
    exact = {
        r.trx_curr: (r.c, r.a)
        for r in trx.groupBy("trx_curr").agg(F.count_distinct("cust_id").alias("c"), F.count_distinct("account_id").alias("a")).collect()
    }
    for r in approx.approx_distinct_customers(trx).collect():
        for est, true in ((r.approx_customers, exact[r.trx_curr][0]), (r.approx_accounts, exact[r.trx_curr][1])):
            assert abs(est - true) <= (1 if true < 20 else 0.05 * true)
    assert set(exact) == {r.trx_curr for r in approx.approx_distinct_customers(trx).collect()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_quantile_ranks(spark, folder):
    trx = read_table(spark, data_dir(folder), "trx")
    vals = sorted(
        float(r.trx_amt) for r in trx.select("trx_id", "trx_amt").distinct().where(decimal_text("trx_amt").isNotNull()).collect()
    )
    n = len(vals)
    got = approx.approx_amount_quantiles(trx).orderBy("quantile").collect()
    assert [r.quantile for r in got] == approx.QUANTILES
    prev = -1.0
    for r in got:
        assert r.amount in vals and r.amount >= prev
        lo = sum(v < r.amount for v in vals)
        hi = sum(v <= r.amount for v in vals)
        target = r.quantile * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n
        prev = r.amount


def test_quantiles_of_empty_input_are_null(spark):
    empty = spark.createDataFrame([], "trx_id string, trx_amt string")
    got = approx.approx_amount_quantiles(empty).collect()
    assert len(got) == 4 and all(r.amount is None for r in got)


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_customers(spark, folder):
    trx = read_table(spark, data_dir(folder), "trx")
    counts = Counter(r.cust_id for r in trx.select("cust_id").collect() if r.cust_id is not None)
    n = sum(counts.values())
    got = {r.cust_id: r.approx_count for r in approx.approx_heavy_customers(trx).collect()}
    for c, k in counts.items():
        if k >= 0.01 * n:
            assert c in got
        if k < 0.009 * n:
            assert c not in got
    for c, est in got.items():
        assert abs(est - counts[c]) <= 0.001 * n
    top = counts.most_common(1)[0][0]
    assert top in got


@pytest.mark.parametrize("folder", FOLDERS)
def test_components_match_closure_sql(spark, folder):
    root = data_dir(folder)
    assert_same(nw.run_party_components(spark, root), nw.PARTY_COMPONENTS_SQL, root)


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_customers_match_exact_sql(spark, folder):
    root = data_dir(folder)
    assert_same(nw.run_approx_heavy_customers(spark, root), nw.APPROX_HEAVY_CUSTOMERS_SQL, root)
