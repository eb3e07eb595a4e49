"""Regular returns: transactions by all totals and subtotals, and customers active in the last days.

Active customers are counted from one summary per day and currency, a sketch
of a few kilobytes in which customers leave their mark once. Summaries of any
days can be merged, so no later period needs the transactions again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerforge.functions.text import decimal_text, iso_date
from ledgerforge.operators.quality import dedup_by_key
from ledgerforge.plans import sqltext as q
from ledgerforge.schemas import TOTAL
from ledgerforge.session import fresh_folder
from ledgerforge.sources.dataset import read_table

#: Sketches of 2 ** 14 cells: a standard error of 0.8 percent.
SKETCH_BITS = 14
ACTIVE_DAYS = 30
GROUPS = ["currency", "trx_code", "country"]


def transaction_totals(trx: DataFrame, retail: DataFrame) -> DataFrame:
    """Transactions, amounts and customers by currency, code and customer country, with every subtotal.

    ``grouped_by`` names the columns of a row's subset, which tells a null value from a total. Transactions are summed
    per customer first, so a hot customer is a few rows when the subtotals are made.
    """
    place = F.coalesce(F.lower(F.trim("doc_country")), F.lit(""))
    countries = retail.groupBy("cust_id").agg(F.min(place).alias("first"), F.max(place).alias("last")).select(
        "cust_id", F.when((F.col("first") == F.col("last")) & (F.col("first") != ""), F.col("first")).alias("country")
    )
    once = dedup_by_key(trx.select("trx_id", "cust_id", "trx_curr", "trx_code", "trx_amt"), "trx_id")
    per_customer = once.groupBy("cust_id", F.lower(F.trim("trx_curr")).alias("currency"), "trx_code").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.coalesce(decimal_text("trx_amt"), F.lit(0))).alias("amt")
    )
    subset = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in GROUPS])
    return per_customer.join(countries, "cust_id", "left").cube(*GROUPS).agg(
        subset.alias("grouped_by"), F.sum("n").alias("trx_count"), F.sum("amt").cast(TOTAL).alias("total_amt"),
        F.count_distinct("cust_id").alias("customers"),
    ).select("grouped_by", *GROUPS, "trx_count", "total_amt", "customers")


def daily_summaries(trx: DataFrame) -> DataFrame:
    """One sketch of the active customers per currency and day."""
    day = iso_date("trx_date")
    return (
        trx.where(day.isNotNull() & F.col("cust_id").isNotNull())
        .groupBy(F.lower(F.trim("trx_curr")).alias("currency"), day.alias("day"))
        .agg(F.hll_sketch_agg("cust_id", SKETCH_BITS).alias("customers"))
    )


def active_customers(summaries: DataFrame, days: int = ACTIVE_DAYS) -> DataFrame:
    """For each currency and day with a summary: about how many customers were active in the ``days`` that end on it."""
    if days < 1:
        raise ValueError("a period has at least one day")
    known = summaries.select("currency", "day")
    reach = F.explode(F.sequence("day", F.date_add("day", days - 1))).alias("day")
    return (
        summaries.select("currency", reach, "customers").join(known, ["currency", "day"], "left_semi")
        .groupBy("currency", "day").agg(F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("active_customers"))
    )


def run_transaction_totals(spark, root):
    return transaction_totals(read_table(spark, root, "trx"), read_table(spark, root, "retail"))


def run_rolling_active_customers(spark, root):
    """Writes the daily summaries to a folder of this run, and answers from them."""
    folder = fresh_folder(spark, "daily-customers")
    daily_summaries(read_table(spark, root, "trx")).write.parquet(folder)
    return active_customers(spark.read.parquet(folder))


# Reference SQL (DuckDB dialect) stating what the totals are. The active customers are exact here, and approximate in the report.
TRANSACTION_TOTALS_SQL = f"""
WITH c AS (
    SELECT cust_id, CASE WHEN count(DISTINCT lower(trim(doc_country))) = 1 THEN nullif(min(lower(trim(doc_country))), '') END AS country
    FROM retail GROUP BY cust_id
),
t AS (
    SELECT DISTINCT trx_id, cust_id, lower(trim(trx_curr)) AS currency, trx_code, coalesce({q.amount('trx_amt')}, 0) AS amt FROM trx
)
SELECT concat_ws(',', CASE WHEN grouping(currency) = 0 THEN 'currency' END, CASE WHEN grouping(trx_code) = 0 THEN 'trx_code' END,
                 CASE WHEN grouping(country) = 0 THEN 'country' END),
       currency, trx_code, country, count(*), sum(amt)::DECIMAL(28,2), count(DISTINCT cust_id)
FROM t LEFT JOIN c USING (cust_id) GROUP BY CUBE (currency, trx_code, country) HAVING count(*) > 0
"""
EXACT_ACTIVE_CUSTOMERS_SQL = f"""
WITH t AS (
    SELECT DISTINCT lower(trim(trx_curr)) AS currency, {q.iso_date('trx_date')} AS day, cust_id
    FROM trx WHERE cust_id IS NOT NULL AND {q.iso_date('trx_date')} IS NOT NULL
)
SELECT a.currency, a.day, count(DISTINCT b.cust_id)
FROM (SELECT DISTINCT currency, day FROM t) a JOIN t b ON a.currency = b.currency AND b.day BETWEEN a.day - {ACTIVE_DAYS - 1} AND a.day
GROUP BY ALL
"""
