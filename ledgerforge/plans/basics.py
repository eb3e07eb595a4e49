"""Single-call building blocks of the jobs, exposed as queries of their own.

Ordinals from ``range``, SQL over named views with chained named subqueries,
projections that reorder and rename, distinct values, row counts, exact
distinct counts with null as a value, and bag unions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerforge.plans.investigation import INVOLVED_PARTIES_SQL
from ledgerforge.schemas import TRX_COLUMNS
from ledgerforge.sources.dataset import read_dataset, read_table, register_views


def ordinals(spark: SparkSession, n: int, partitions: int | None = None) -> DataFrame:
    """Ordinals 0..n-1 in ``partitions`` slices; the starting point of every generator."""
    df = spark.range(0, n, 1, partitions) if partitions else spark.range(0, n)
    return df.select(F.col("id").alias("ordinal"))


def project(df: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """Selects, reorders and renames: ``columns`` lists (source, target) pairs."""
    return df.select(*[F.col(src).alias(dst) for src, dst in columns])


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Each value of ``column`` once; null is one value."""
    return df.select(column).distinct()


def distinct_count(df: DataFrame, column: str) -> DataFrame:
    """Exact number of distinct values, a null counting as one value when present."""
    return df.agg(
        (F.count_distinct(column) + F.coalesce(F.max(F.col(column).isNull().cast("int")), F.lit(0)))
        .cast("long").alias("distinct_count")
    )


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [df.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
             for n, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


PARTIES_TEXT = """
WITH reported AS (
    SELECT cust_id, target_cust_id FROM trx WHERE trx_id IN (SELECT trx_id FROM str)
), sides AS (
    SELECT explode(array(cust_id, target_cust_id)) AS c_id FROM reported
)
SELECT c_id FROM sides GROUP BY c_id
"""


def run_range_source(spark, root):
    """One ordinal per stored transaction, as the transaction generator starts."""
    return ordinals(spark, read_table(spark, root, "trx").count())


def run_sql_over_views(spark, root):
    """Registers the five tables as views and finds the parties with chained named subqueries in SQL."""
    register_views(read_dataset(spark, root))
    return spark.sql(PARTIES_TEXT)


KEY_FIRST = [("account_id", "account_id"), ("cust_id", "cust_id")] + [
    (c, c) for c in TRX_COLUMNS if c not in ("account_id", "cust_id")
]


def run_project_columns(spark, root):
    """Transactions with the join keys moved to the front, the order a join by column names gives."""
    return project(read_table(spark, root, "trx"), KEY_FIRST)


def run_distinct_keys(spark, root):
    return distinct_values(read_table(spark, root, "str"), "ins_id")


def run_row_count(spark, root):
    return row_counts(read_dataset(spark, root))


def run_distinct_count(spark, root):
    return distinct_count(read_table(spark, root, "str"), "ins_id")


def run_union_all(spark, root):
    """All customer ids as a bag: retail rows then corporate rows, with their kind."""
    r = read_table(spark, root, "retail").select("cust_id", F.lit("retail").alias("kind"))
    c = read_table(spark, root, "corporate").select("cust_id", F.lit("corporate").alias("kind"))
    return r.unionByName(c)


# Reference SQL (DuckDB dialect).

RANGE_SOURCE_SQL = "SELECT unnest(generate_series(0, (SELECT count(*) FROM trx) - 1))::BIGINT AS ordinal"
SQL_OVER_VIEWS_SQL = INVOLVED_PARTIES_SQL
PROJECT_COLUMNS_SQL = "SELECT " + ", ".join(src for src, _ in KEY_FIRST) + " FROM trx"
DISTINCT_KEYS_SQL = "SELECT DISTINCT ins_id FROM str"
ROW_COUNT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*)::BIGINT AS row_count FROM \"{t}\"" for t in ["account", "corporate", "retail", "trx", "str"]
)
DISTINCT_COUNT_SQL = """
SELECT (count(DISTINCT ins_id) + coalesce(max(CASE WHEN ins_id IS NULL THEN 1 ELSE 0 END), 0))::BIGINT AS distinct_count
FROM str
"""
UNION_ALL_SQL = "SELECT cust_id, 'retail' AS kind FROM retail UNION ALL SELECT cust_id, 'corporate' AS kind FROM corporate"
