"""Case, party and customer reports over the banking tables.

Each report reduces a large table to a small result with aggregations that
combine on the map side before they shuffle, so a hot customer or account
(a third of all rows) is summed locally first and never lands whole in one
task. Joins against the case lines use their counted size as the broadcast
bound, since every such side is derived from ``str``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerforge.functions.text import decimal_text, integer_text, iso_date
from ledgerforge.operators.joins import broadcast_bounded, materialize
from ledgerforge.operators.quality import dedup_by_key
from ledgerforge.plans import sqltext as q
from ledgerforge.plans.investigation import (
    PARTIES_SQL,
    RELATED_TRANSACTIONS_SQL,
    involved_parties,
    party_transactions,
    related_transactions,
    reported_ids,
)
from ledgerforge.schemas import TOTAL
from ledgerforge.sources.dataset import read_table


def _count_if(cond) -> F.Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def case_profile(trx: DataFrame, cases: DataFrame) -> DataFrame:
    """Per case: lines, distinct and matched transactions, parties, labels and date range."""
    n = cases.count()
    lines = cases.where(F.col("ins_id").isNotNull())
    base = lines.groupBy("ins_id").agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.count_distinct("trx_id").cast("long").alias("distinct_trx"),
        _count_if(F.col("label") == "1").alias("label_ones"),
        _count_if(F.col("label") == "0").alias("label_zeros"),
        F.min(iso_date("ins_date")).alias("first_date"),
        F.max(iso_date("ins_date")).alias("last_date"),
    )
    reported = (
        trx.select("trx_id", "cust_id", "target_cust_id")
        .join(broadcast_bounded(reported_ids(cases), n), "trx_id", "left_semi")
        .distinct()
    )
    pairs = lines.select("ins_id", "trx_id").distinct()
    matched = (
        pairs.join(broadcast_bounded(reported.select("trx_id").distinct(), n), "trx_id", "left_semi")
        .groupBy("ins_id").agg(F.count(F.lit(1)).cast("long").alias("matched_trx"))
    )
    parties = (
        pairs.join(broadcast_bounded(reported, n), "trx_id", "inner")
        .select("ins_id", F.explode(F.array("cust_id", "target_cust_id")).alias("party"))
        .where(F.col("party").isNotNull())
        .groupBy("ins_id").agg(F.count_distinct("party").cast("long").alias("parties"))
    )
    return (
        base.join(matched, "ins_id", "left").join(parties, "ins_id", "left")
        .select(
            "ins_id", "lines", "distinct_trx",
            F.coalesce("matched_trx", F.lit(0)).cast("long").alias("matched_trx"),
            F.coalesce("parties", F.lit(0)).cast("long").alias("parties"),
            "label_ones", "label_zeros", "first_date", "last_date",
        )
    )


def party_exposure(trx: DataFrame, cases: DataFrame) -> DataFrame:
    """Per involved party: own and counterpart transactions, own amount, cases it appears in."""
    n = cases.count()
    reported = materialize(
        trx.select("trx_id", "cust_id", "target_cust_id").join(broadcast_bounded(reported_ids(cases), n), "trx_id", "left_semi").distinct()
    )
    both = F.explode(F.array("cust_id", "target_cust_id")).alias("party")
    parties = materialize(reported.select(both).where(F.col("party").isNotNull()).distinct())
    sides = trx.select(
        "trx_id", "trx_amt",
        F.explode(F.array(
            F.struct(F.lit(True).alias("own"), F.col("cust_id").alias("party")),
            F.struct(F.lit(False).alias("own"), F.col("target_cust_id").alias("party")),
        )).alias("side"),
    ).select("trx_id", "trx_amt", "side.own", "side.party")
    # keep the parties' sides first (broadcast, no shuffle), then drop stored copies among those only
    near = materialize(
        sides.join(broadcast_bounded(parties, 2 * n), "party", "left_semi")
        .withColumn("side_key", F.concat_ws("|", F.col("trx_id"), F.col("own").cast("string")))
    )
    touched = dedup_by_key(near, "side_key")
    activity = touched.groupBy("party").agg(
        _count_if(F.col("own")).alias("own_trx"),
        _count_if(~F.col("own")).alias("counterpart_trx"),
        F.sum(F.when(F.col("own"), decimal_text("trx_amt"))).alias("own_amt"),
    )
    case_parties = (
        cases.where(F.col("ins_id").isNotNull()).select("ins_id", "trx_id").distinct()
        .join(reported, "trx_id", "inner")
        .select("ins_id", both)
        .where(F.col("party").isNotNull())
        .groupBy("party").agg(F.count_distinct("ins_id").cast("long").alias("cases"))
    )
    return (
        parties.join(activity, "party", "left").join(case_parties, "party", "left")
        .select(
            F.col("party").alias("cust_id"),
            F.coalesce("own_trx", F.lit(0)).cast("long").alias("own_trx"),
            F.coalesce("counterpart_trx", F.lit(0)).cast("long").alias("counterpart_trx"),
            F.coalesce("own_amt", F.lit(0)).cast(TOTAL).alias("own_amt"),
            F.coalesce("cases", F.lit(0)).cast("long").alias("cases"),
        )
    )


def top_customers(trx: DataFrame, k: int = 10) -> DataFrame:
    """The k customers with most distinct transactions as cust_id; ties by smallest id."""
    # stored copies are equal, so distinct pairs hold each transaction once; null customers only add to the total
    once = trx.where(F.col("trx_id").isNotNull()).select("trx_id", "cust_id").distinct()
    counts = materialize(once.groupBy("cust_id").agg(F.count(F.lit(1)).cast("long").alias("trx_count")))
    total = counts.agg(F.sum("trx_count")).scalar()
    per = counts.where(F.col("cust_id").isNotNull())
    order = [F.col("trx_count").desc(), F.col("cust_id").asc()]
    top = per.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "cust_id", "trx_count",
        (F.col("trx_count") / total).cast("double").alias("share"),
    )


def mixed_label_cases(cases: DataFrame) -> DataFrame:
    """Cases holding both a '1' and a '0' line, with the count of each."""
    return (
        cases.where(F.col("ins_id").isNotNull())
        .groupBy("ins_id").agg(_count_if(F.col("label") == "1").alias("ones"), _count_if(F.col("label") == "0").alias("zeros"))
        .where((F.col("ones") > 0) & (F.col("zeros") > 0))
    )


def self_transfers(trx: DataFrame) -> DataFrame:
    """Distinct transactions whose own and counterparty customer are the same."""
    return (
        trx.where(F.col("cust_id") == F.col("target_cust_id"))
        .select(
            "trx_id", "cust_id", "account_id", "target_account_id",
            (F.col("account_id") == F.col("target_account_id")).alias("same_account"),
        )
        .distinct()
    )


def case_before_transaction(trx: DataFrame, cases: DataFrame) -> DataFrame:
    """Case lines dated before the transaction they report, with the gap in days."""
    n = cases.count()
    dated = (
        trx.select("trx_id", "trx_date")
        .join(broadcast_bounded(reported_ids(cases), n), "trx_id", "left_semi")
        .distinct()
        .select("trx_id", iso_date("trx_date").alias("trx_day"))
    )
    lines = cases.select("ins_id", "trx_id", iso_date("ins_date").alias("ins_day"))
    return (
        lines.join(broadcast_bounded(dated, n), "trx_id", "inner")
        .where(F.col("ins_day") < F.col("trx_day"))
        .select(
            "ins_id", "trx_id",
            F.col("ins_day").alias("ins_date"), F.col("trx_day").alias("trx_date"),
            F.datediff("trx_day", "ins_day").cast("int").alias("days_before"),
        )
    )


def party_coverage(trx: DataFrame, cases: DataFrame) -> DataFrame:
    """Share of active customers that are parties, and share of transactions that are related."""
    n = cases.count()
    active = (
        trx.select(F.explode(F.array("cust_id", "target_cust_id")).alias("c"))
        .where(F.col("c").isNotNull())
        .agg(F.count_distinct("c")).scalar()
    )
    parties_df = involved_parties(trx, cases, n)
    parties = parties_df.where(F.col("c_id").isNotNull()).agg(F.count(F.lit(1))).scalar()
    trx_rows = trx.agg(F.count(F.lit(1))).scalar()
    related = party_transactions(trx, parties_df, 2 * n).agg(F.count(F.lit(1))).scalar()
    one = trx.sparkSession.range(1)
    return one.select(
        active.cast("long").alias("active_customers"),
        parties.cast("long").alias("parties"),
        F.when(active > 0, parties / active).cast("double").alias("party_share"),
        trx_rows.cast("long").alias("trx_rows"),
        related.cast("long").alias("related_rows"),
        F.when(trx_rows > 0, related / trx_rows).cast("double").alias("related_share"),
    )


def rule_label_rates(cases: DataFrame) -> DataFrame:
    """Per detection rule: lines, labelled lines, '1' lines, their rate and distinct cases."""
    out = cases.groupBy("rule_id").agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        _count_if(F.col("label").isin("0", "1")).alias("labelled"),
        _count_if(F.col("label") == "1").alias("ones"),
        F.count_distinct("ins_id").cast("long").alias("cases"),
    )
    return out.select(
        "rule_id", "lines", "labelled", "ones",
        F.when(F.col("labelled") > 0, F.col("ones") / F.col("labelled")).cast("double").alias("one_rate"),
        "cases",
    )


def shared_accounts(trx: DataFrame) -> DataFrame:
    """Accounts used as own account by two or more customers, with the dominant customer."""
    pairs = (
        dedup_by_key(trx.select("trx_id", "cust_id", "account_id"), "trx_id")
        .where(F.col("cust_id").isNotNull() & F.col("account_id").isNotNull())
        .groupBy("account_id", "cust_id").agg(F.count(F.lit(1)).alias("n"))
    )
    per = pairs.groupBy("account_id").agg(
        F.count(F.lit(1)).cast("long").alias("customers"),
        F.sum("n").cast("long").alias("trx_count"),
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("cust_id"))).alias("top"),
    )
    return per.where(F.col("customers") >= 2).select(
        "account_id", "customers", "trx_count",
        F.col("top.cust_id").alias("top_customer"),
        (-F.col("top.neg") / F.col("trx_count")).cast("double").alias("top_customer_share"),
    )


def customer_dimension(retail: DataFrame, corporate: DataFrame) -> DataFrame:
    """One row per customer id across retail and corporate, with kind and row counts.

    Ages are read as the typed loads read them: spaces around the number don't matter.
    """
    none = F.lit(None).cast("int")
    r = retail.select("cust_id", F.lit(1).alias("r"), F.lit(0).alias("c"), integer_text("age").alias("age"), none.alias("legal_age"))
    c = corporate.select("cust_id", F.lit(0).alias("r"), F.lit(1).alias("c"), none.alias("age"), integer_text("legal_age").alias("legal_age"))
    g = r.unionByName(c).groupBy("cust_id").agg(
        F.sum("r").cast("long").alias("retail_rows"),
        F.sum("c").cast("long").alias("corporate_rows"),
        F.max("age").alias("age"),
        F.max("legal_age").alias("legal_age"),
    )
    return g.select(
        "cust_id",
        F.when((F.col("retail_rows") > 0) & (F.col("corporate_rows") > 0), "both")
        .when(F.col("retail_rows") > 0, "retail").otherwise("corporate").alias("kind"),
        "retail_rows", "corporate_rows",
        F.when(F.col("retail_rows") == 1, F.col("age")).cast("int").alias("age"),
        F.when(F.col("corporate_rows") == 1, F.col("legal_age")).cast("int").alias("legal_age"),
    )


def related_daily_volume(trx: DataFrame, cases: DataFrame) -> DataFrame:
    """Daily count and amount of distinct related transactions per currency."""
    related = materialize(related_transactions(trx, cases).select("trx_id", "trx_date", "trx_curr", "trx_amt"))
    rel = dedup_by_key(related, "trx_id")
    amt = decimal_text("trx_amt")
    return (
        rel.groupBy(iso_date("trx_date").alias("trx_date"), F.col("trx_curr"))
        .agg(
            F.count(F.lit(1)).cast("long").alias("trx_count"),
            F.coalesce(F.sum(amt), F.lit(0)).cast(TOTAL).alias("total_amt"),
            _count_if(amt.isNull()).alias("missing_amt"),
        )
    )


# Jobs over a dataset root ---------------------------------------------------------------


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def run_case_profile(spark, root):
    return case_profile(_t(spark, root, "trx"), _t(spark, root, "str"))


def run_party_exposure(spark, root):
    return party_exposure(_t(spark, root, "trx"), _t(spark, root, "str"))


def run_top_customers(spark, root):
    return top_customers(_t(spark, root, "trx"), 10)


def run_mixed_label_cases(spark, root):
    return mixed_label_cases(_t(spark, root, "str"))


def run_self_transfers(spark, root):
    return self_transfers(_t(spark, root, "trx"))


def run_case_before_transaction(spark, root):
    return case_before_transaction(_t(spark, root, "trx"), _t(spark, root, "str"))


def run_party_coverage(spark, root):
    return party_coverage(_t(spark, root, "trx"), _t(spark, root, "str"))


def run_rule_label_rates(spark, root):
    return rule_label_rates(_t(spark, root, "str"))


def run_shared_accounts(spark, root):
    return shared_accounts(_t(spark, root, "trx"))


def run_customer_dimension(spark, root):
    return customer_dimension(_t(spark, root, "retail"), _t(spark, root, "corporate"))


def run_related_daily_volume(spark, root):
    return related_daily_volume(_t(spark, root, "trx"), _t(spark, root, "str"))


# Reference SQL (DuckDB dialect) stating what each report returns.

CASE_PROFILE_SQL = f"""
WITH l AS (SELECT * FROM str WHERE ins_id IS NOT NULL),
rep AS (SELECT DISTINCT trx_id, cust_id, target_cust_id FROM trx WHERE trx_id IN (SELECT trx_id FROM str)),
pairs AS (SELECT DISTINCT ins_id, trx_id FROM l),
m AS (SELECT ins_id, count(*) AS matched_trx FROM pairs WHERE trx_id IN (SELECT trx_id FROM trx) GROUP BY ins_id),
p AS (
    SELECT ins_id, count(DISTINCT c) AS parties FROM (
        SELECT pairs.ins_id, rep.cust_id AS c FROM pairs JOIN rep ON pairs.trx_id = rep.trx_id
        UNION ALL
        SELECT pairs.ins_id, rep.target_cust_id AS c FROM pairs JOIN rep ON pairs.trx_id = rep.trx_id
    ) x WHERE c IS NOT NULL GROUP BY ins_id
),
b AS (
    SELECT ins_id, count(*) AS lines, count(DISTINCT trx_id) AS distinct_trx,
           sum(CASE WHEN label = '1' THEN 1 ELSE 0 END) AS label_ones,
           sum(CASE WHEN label = '0' THEN 1 ELSE 0 END) AS label_zeros,
           min({q.iso_date('ins_date')}) AS first_date, max({q.iso_date('ins_date')}) AS last_date
    FROM l GROUP BY ins_id
)
SELECT b.ins_id, b.lines::BIGINT, b.distinct_trx::BIGINT, coalesce(m.matched_trx, 0)::BIGINT,
       coalesce(p.parties, 0)::BIGINT, b.label_ones::BIGINT, b.label_zeros::BIGINT, b.first_date, b.last_date
FROM b LEFT JOIN m ON b.ins_id = m.ins_id LEFT JOIN p ON b.ins_id = p.ins_id
"""

PARTY_EXPOSURE_SQL = f"""
WITH parties AS (SELECT c_id AS party FROM ({PARTIES_SQL}) x WHERE c_id IS NOT NULL),
own AS (
    SELECT cust_id AS party, count(*) AS own_trx, sum({q.amount('trx_amt')}) AS own_amt
    FROM (SELECT DISTINCT trx_id, cust_id, trx_amt FROM trx) t GROUP BY cust_id
),
ctr AS (SELECT target_cust_id AS party, count(DISTINCT trx_id) AS counterpart_trx FROM trx GROUP BY target_cust_id),
rep AS (SELECT DISTINCT trx_id, cust_id, target_cust_id FROM trx WHERE trx_id IN (SELECT trx_id FROM str)),
cs AS (
    SELECT party, count(DISTINCT ins_id) AS cases FROM (
        SELECT s.ins_id, r.cust_id AS party FROM str s JOIN rep r ON s.trx_id = r.trx_id
        UNION ALL
        SELECT s.ins_id, r.target_cust_id AS party FROM str s JOIN rep r ON s.trx_id = r.trx_id
    ) x WHERE ins_id IS NOT NULL AND party IS NOT NULL GROUP BY party
)
SELECT p.party AS cust_id, coalesce(own.own_trx, 0)::BIGINT AS own_trx,
       coalesce(ctr.counterpart_trx, 0)::BIGINT AS counterpart_trx,
       coalesce(own.own_amt, 0)::DECIMAL(28,2) AS own_amt, coalesce(cs.cases, 0)::BIGINT AS cases
FROM parties p LEFT JOIN own ON p.party = own.party LEFT JOIN ctr ON p.party = ctr.party
LEFT JOIN cs ON p.party = cs.party
"""

TOP_CUSTOMERS_SQL = """
WITH per AS (SELECT cust_id, count(DISTINCT trx_id) AS trx_count FROM trx WHERE cust_id IS NOT NULL GROUP BY cust_id),
ranked AS (SELECT row_number() OVER (ORDER BY trx_count DESC, cust_id ASC) AS rank, cust_id, trx_count FROM per)
SELECT rank::INTEGER AS rank, cust_id, trx_count::BIGINT AS trx_count,
       (trx_count / (SELECT count(DISTINCT trx_id) FROM trx))::DOUBLE AS share
FROM ranked WHERE rank <= 10
"""

MIXED_LABEL_CASES_SQL = """
SELECT ins_id, ones::BIGINT, zeros::BIGINT FROM (
    SELECT ins_id, sum(CASE WHEN label = '1' THEN 1 ELSE 0 END) AS ones,
           sum(CASE WHEN label = '0' THEN 1 ELSE 0 END) AS zeros
    FROM str WHERE ins_id IS NOT NULL GROUP BY ins_id
) x WHERE ones > 0 AND zeros > 0
"""

SELF_TRANSFERS_SQL = """
SELECT DISTINCT trx_id, cust_id, account_id, target_account_id, (account_id = target_account_id) AS same_account
FROM trx WHERE cust_id = target_cust_id
"""

CASE_BEFORE_TRANSACTION_SQL = f"""
WITH t AS (SELECT DISTINCT trx_id, {q.iso_date('trx_date')} AS trx_day FROM trx)
SELECT s.ins_id, s.trx_id, {q.iso_date('s.ins_date')} AS ins_date, t.trx_day AS trx_date,
       (t.trx_day - {q.iso_date('s.ins_date')})::INTEGER AS days_before
FROM str s JOIN t ON s.trx_id = t.trx_id
WHERE {q.iso_date('s.ins_date')} < t.trx_day
"""

PARTY_COVERAGE_SQL = f"""
WITH a AS (SELECT count(DISTINCT c) AS n FROM (SELECT cust_id AS c FROM trx UNION ALL SELECT target_cust_id FROM trx) x
           WHERE c IS NOT NULL),
p AS (SELECT count(*) AS n FROM ({PARTIES_SQL}) x WHERE c_id IS NOT NULL),
t AS (SELECT count(*) AS n FROM trx),
r AS (SELECT count(*) AS n FROM ({RELATED_TRANSACTIONS_SQL}) x)
SELECT a.n::BIGINT AS active_customers, p.n::BIGINT AS parties,
       CASE WHEN a.n > 0 THEN p.n / a.n END::DOUBLE AS party_share,
       t.n::BIGINT AS trx_rows, r.n::BIGINT AS related_rows,
       CASE WHEN t.n > 0 THEN r.n / t.n END::DOUBLE AS related_share
FROM a, p, t, r
"""

RULE_LABEL_RATES_SQL = """
SELECT rule_id, count(*)::BIGINT AS lines,
       sum(CASE WHEN label IN ('0', '1') THEN 1 ELSE 0 END)::BIGINT AS labelled,
       sum(CASE WHEN label = '1' THEN 1 ELSE 0 END)::BIGINT AS ones,
       CASE WHEN sum(CASE WHEN label IN ('0', '1') THEN 1 ELSE 0 END) > 0
            THEN sum(CASE WHEN label = '1' THEN 1 ELSE 0 END) / sum(CASE WHEN label IN ('0', '1') THEN 1 ELSE 0 END)
       END::DOUBLE AS one_rate,
       count(DISTINCT ins_id)::BIGINT AS cases
FROM str GROUP BY rule_id
"""

SHARED_ACCOUNTS_SQL = """
WITH t AS (SELECT DISTINCT trx_id, cust_id, account_id FROM trx WHERE cust_id IS NOT NULL AND account_id IS NOT NULL),
pc AS (SELECT account_id, cust_id, count(*) AS n FROM t GROUP BY account_id, cust_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY n DESC, cust_id ASC) AS rk FROM pc),
agg AS (SELECT account_id, count(*) AS customers, sum(n) AS trx_count FROM pc GROUP BY account_id)
SELECT agg.account_id, agg.customers::BIGINT, agg.trx_count::BIGINT, ranked.cust_id AS top_customer,
       (ranked.n / agg.trx_count)::DOUBLE AS top_customer_share
FROM agg JOIN ranked ON agg.account_id = ranked.account_id AND ranked.rk = 1
WHERE agg.customers >= 2
"""

CUSTOMER_DIMENSION_SQL = f"""
WITH u AS (
    SELECT cust_id, 1 AS r, 0 AS c, {q.integer('age')} AS age, NULL::INTEGER AS legal_age FROM retail
    UNION ALL
    SELECT cust_id, 0, 1, NULL::INTEGER, {q.integer('legal_age')} FROM corporate
), g AS (
    SELECT cust_id, sum(r) AS retail_rows, sum(c) AS corporate_rows, max(age) AS age, max(legal_age) AS legal_age
    FROM u GROUP BY cust_id
)
SELECT cust_id,
       CASE WHEN retail_rows > 0 AND corporate_rows > 0 THEN 'both' WHEN retail_rows > 0 THEN 'retail'
            ELSE 'corporate' END AS kind,
       retail_rows::BIGINT, corporate_rows::BIGINT,
       (CASE WHEN retail_rows = 1 THEN age END)::INTEGER AS age,
       (CASE WHEN corporate_rows = 1 THEN legal_age END)::INTEGER AS legal_age
FROM g
"""

RELATED_DAILY_VOLUME_SQL = f"""
WITH rel AS (SELECT DISTINCT trx_id, trx_date, trx_curr, trx_amt FROM ({RELATED_TRANSACTIONS_SQL}) x)
SELECT {q.iso_date('trx_date')} AS trx_date, trx_curr, count(*)::BIGINT AS trx_count,
       coalesce(sum({q.amount('trx_amt')}), 0)::DECIMAL(28,2) AS total_amt,
       sum(CASE WHEN {q.amount('trx_amt')} IS NULL THEN 1 ELSE 0 END)::BIGINT AS missing_amt
FROM rel GROUP BY 1, 2
"""
