"""Network and profiling jobs: hop reach, components, spread of suspicion and approximate profiles."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerforge.operators import approx, graph
from ledgerforge.plans.investigation import involved_parties
from ledgerforge.sources.dataset import read_table

HOPS = 3


def k_hop_parties(trx, cases, k: int = HOPS):
    """Customers within k transaction hops of the involved parties, with their first hop."""
    parties = involved_parties(trx, cases).select(F.col("c_id").alias("cust_id"))
    return graph.k_hop(parties, graph.customer_edges(trx), k)


def run_k_hop_parties(spark, root):
    return k_hop_parties(read_table(spark, root, "trx"), read_table(spark, root, "str"), HOPS)


def run_party_components(spark, root):
    return graph.components(read_table(spark, root, "trx"))


def run_suspicion_spread(spark, root):
    return graph.spread_suspicion(read_table(spark, root, "trx"), read_table(spark, root, "str"))


def run_approx_distinct_customers(spark, root):
    return approx.approx_distinct_customers(read_table(spark, root, "trx"))


def run_approx_amount_quantiles(spark, root):
    return approx.approx_amount_quantiles(read_table(spark, root, "trx"))


def run_approx_heavy_customers(spark, root):
    return approx.approx_heavy_customers(read_table(spark, root, "trx"))


# Reference SQL (DuckDB dialect) for the exact graph queries.

K_HOP_PARTIES_SQL = f"""
WITH RECURSIVE e AS (
    SELECT DISTINCT cust_id AS src, target_cust_id AS dst FROM trx
    WHERE cust_id IS NOT NULL AND target_cust_id IS NOT NULL AND cust_id <> target_cust_id
    UNION
    SELECT DISTINCT target_cust_id, cust_id FROM trx
    WHERE cust_id IS NOT NULL AND target_cust_id IS NOT NULL AND cust_id <> target_cust_id
), seeds AS (
    SELECT DISTINCT c AS cust_id FROM (
        SELECT cust_id AS c FROM trx WHERE trx_id IN (SELECT trx_id FROM str)
        UNION ALL SELECT target_cust_id FROM trx WHERE trx_id IN (SELECT trx_id FROM str)
    ) x WHERE c IS NOT NULL
), walk(cust_id, hop) AS (
    SELECT cust_id, 0 FROM seeds
    UNION
    SELECT e.dst, walk.hop + 1 FROM walk JOIN e ON e.src = walk.cust_id WHERE walk.hop < {HOPS}
)
SELECT cust_id, min(hop)::INTEGER AS hop FROM walk GROUP BY cust_id
"""

# Transitive closure of the customer graph; fine for small tables, quadratic in component size.
PARTY_COMPONENTS_SQL = """
WITH RECURSIVE e AS (
    SELECT cust_id AS src, target_cust_id AS dst FROM trx WHERE cust_id IS NOT NULL AND target_cust_id IS NOT NULL
    UNION
    SELECT target_cust_id, cust_id FROM trx WHERE cust_id IS NOT NULL AND target_cust_id IS NOT NULL
), nodes AS (
    SELECT DISTINCT c AS node FROM (SELECT cust_id AS c FROM trx UNION ALL SELECT target_cust_id FROM trx) x
    WHERE c IS NOT NULL
), reach(start, node) AS (
    SELECT node, node FROM nodes
    UNION
    SELECT r.start, e.dst FROM reach r JOIN e ON e.src = r.node
)
SELECT start AS cust_id, min(node) AS component_id, count(*)::BIGINT AS component_size FROM reach GROUP BY start
"""

# The heavy-customer counts are exact (candidates are counted exactly), so they can be stated.
APPROX_HEAVY_CUSTOMERS_SQL = """
WITH t AS (SELECT cust_id FROM trx WHERE cust_id IS NOT NULL)
SELECT cust_id, count(*)::BIGINT AS approx_count FROM t GROUP BY cust_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM t)
"""
