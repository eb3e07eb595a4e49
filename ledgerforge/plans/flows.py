"""Where money goes: between countries, month by month, into funnel accounts, and on through chains of accounts.

A hot customer or account may hold a third of all transactions. The reports
therefore sum by key, which combines map-side, and count distinct partners in
two steps. Windows only run over months of a customer or days of an account or payer,
whose number does not grow with the data. Every transaction counts once, however often it was
delivered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerforge.functions.text import decimal_text, event_timestamp, iso_date
from ledgerforge.operators.joins import materialize
from ledgerforge.operators.quality import dedup_by_key
from ledgerforge.plans import sqltext as q
from ledgerforge.schemas import TOTAL
from ledgerforge.sources.dataset import read_table

FUNNEL_DAYS = 7
FUNNEL_CUSTOMERS = 3
CHAIN_HOURS = 72
CHAIN_LENGTH = 4


def _amount() -> Column:
    return F.coalesce(decimal_text("trx_amt"), F.lit(0)).cast(TOTAL)


def _other_accounts() -> Column:
    """The accounts a transaction arrives at (several are joined by '|'), each once, without the one it left."""
    listed = F.array_distinct(F.split("target_account_id", "[|]"))
    return F.filter(listed, lambda a: (a != "") & ~a.eqNullSafe(F.col("account_id")))


def country_corridors(trx: DataFrame, retail: DataFrame) -> DataFrame:
    """Transactions, amount and payers per country of payer, country of receiver, and currency.

    A customer has a country if all their registrations that name one agree.
    """
    country = F.nullif(F.lower(F.trim("doc_country")), F.lit(""))
    countries = retail.groupBy("cust_id").agg(F.min(country).alias("lo"), F.max(country).alias("hi")).where("lo = hi")
    t = dedup_by_key(trx.select("trx_id", "cust_id", "target_cust_id", "trx_curr", "trx_amt"), "trx_id")
    pairs = t.groupBy("cust_id", "target_cust_id", F.lower(F.trim("trx_curr")).alias("currency")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(_amount()).alias("amt")
    )
    placed = pairs.join(countries.select("cust_id", F.col("lo").alias("from_country")), "cust_id", "left").join(
        countries.select(F.col("cust_id").alias("target_cust_id"), F.col("lo").alias("to_country")), "target_cust_id", "left"
    )
    corridor = ["from_country", "to_country", "currency"]
    return (
        placed.groupBy(*corridor, "cust_id").agg(F.sum("n").alias("n"), F.sum("amt").alias("amt"))
        .groupBy(*corridor).agg(
            F.sum("n").cast("long").alias("trx_count"),
            F.sum("amt").cast(TOTAL).alias("total_amt"),
            F.count("cust_id").alias("payers"),
        )
    )


def customer_monthly_profile(trx: DataFrame) -> DataFrame:
    """Money out and in, cash and counterparties per customer and month, beside the mean of the three months before."""
    t = dedup_by_key(trx.select("trx_id", "cust_id", "target_cust_id", "flag_cash", "trx_amt", "trx_date"), "trx_id")
    cash = F.when(F.col("flag_cash") == "1", 1).otherwise(0)
    none, nothing = F.lit(0), F.lit(0).cast(TOTAL)

    def side(customer: str, other: str, out_trx, out_amt, in_trx, in_amt, cash_trx) -> Column:
        return F.struct(
            F.col(customer).alias("cust_id"), F.col(other).alias("other"), out_trx.alias("out_trx"),
            out_amt.alias("out_amt"), in_trx.alias("in_trx"), in_amt.alias("in_amt"), cash_trx.alias("cash_trx"),
        )

    sums = ["out_trx", "out_amt", "in_trx", "in_amt", "cash_trx"]
    partners = materialize(
        t.select(F.trunc(iso_date("trx_date"), "month").alias("month"), F.explode(F.array(
            side("cust_id", "target_cust_id", F.lit(1), _amount(), none, nothing, cash),
            side("target_cust_id", "cust_id", none, nothing, F.lit(1), _amount(), none),
        )).alias("s")).select("month", "s.*")
        .where(F.col("cust_id").isNotNull() & F.col("month").isNotNull())
        .groupBy("cust_id", "month", "other").agg(*[F.sum(c).alias(c) for c in sums])
    )
    is_partner = F.col("other") != F.col("cust_id")
    first_met = partners.where(is_partner).groupBy("cust_id", "other").agg(F.min("month").alias("month"))
    met = first_met.groupBy("cust_id", "month").agg(F.count(F.lit(1)).alias("new_counterparties"))
    months = partners.groupBy("cust_id", "month").agg(
        *[F.sum(c).alias(c) for c in sums], F.count(F.when(is_partner, 1)).alias("counterparties")
    ).join(met, ["cust_id", "month"], "left")
    number = F.year("month") * 12 + F.month("month")
    own = Window.partitionBy("cust_id")
    before = F.sum("out_amt").over(own.orderBy("number").rangeBetween(-3, -1))
    return months.withColumn("number", number).select(
        "cust_id", "month",
        F.col("out_trx").cast("long"), F.col("out_amt").cast(TOTAL), F.col("in_trx").cast("long"),
        F.col("in_amt").cast(TOTAL), F.col("cash_trx").cast("long"), "counterparties",
        F.coalesce("new_counterparties", F.lit(0)).cast("long").alias("new_counterparties"),
        F.when(F.col("number") - F.min("number").over(own) >= 3, F.coalesce(before, nothing).cast("double") / 3)
        .alias("usual_out_amt"),
    )


def funnel_accounts(trx: DataFrame, days: int = FUNNEL_DAYS, customers: int = FUNNEL_CUSTOMERS) -> DataFrame:
    """Accounts that ``customers`` or more different customers pay into within ``days`` days, with the peak.

    A payer counts from the day of a payment until ``days`` days later, or
    until the payer's next one if that comes first. So an account's payers are
    a running sum of those who come and go, over its days instead of its payments.
    """
    t = dedup_by_key(
        trx.select("trx_id", "cust_id", "account_id", "target_account_id", "trx_amt", "trx_date"), "trx_id"
    ).where(F.col("cust_id").isNotNull() & iso_date("trx_date").isNotNull())
    paid = (
        t.select("cust_id", iso_date("trx_date").alias("day"), _amount().alias("amt"), F.explode(_other_accounts()).alias("account_id"))
        .groupBy("account_id", "cust_id", "day").agg(F.count(F.lit(1)).alias("n"), F.sum("amt").alias("amt"))
    )
    payer = Window.partitionBy("account_id", "cust_id").orderBy("day")
    until = F.least(F.date_add("day", days), F.lead("day").over(payer))
    comes = F.struct("day", F.lit(1).alias("payers"), "n", "amt")
    goes = F.struct(F.col("until").alias("day"), F.lit(-1).alias("payers"), F.lit(0).cast("long").alias("n"), F.lit(0).cast("decimal(38,2)").alias("amt"))
    daily = (
        paid.withColumn("until", until).select("account_id", F.explode(F.array(comes, goes)).alias("change")).select("account_id", "change.*")
        .groupBy("account_id", "day").agg(*[F.sum(c).alias(c) for c in ("payers", "n", "amt")])
        .withColumn("number", F.unix_date("day"))
    )
    account = Window.partitionBy("account_id").orderBy("number")
    period = account.rangeBetween(1 - days, Window.currentRow)
    periods = daily.select(
        "account_id", "day", F.sum("payers").over(account).alias("payers"), F.sum("n").over(period).alias("n"), F.sum("amt").over(period).alias("amt"),
    ).where(F.col("payers") >= customers)
    peak = F.min(F.struct((-F.col("payers")).alias("fewer"), "day", "n", "amt")).alias("p")
    return periods.groupBy("account_id").agg(peak).select(
        "account_id", (-F.col("p.fewer")).alias("payers"), F.col("p.day").alias("peak_day"),
        F.col("p.n").cast("long").alias("peak_trx"), F.col("p.amt").cast(TOTAL).alias("peak_amt"),
    )


def rapid_movement_chains(trx: DataFrame, hours: int = CHAIN_HOURS, longest: int = CHAIN_LENGTH) -> DataFrame:
    """Chains of 2 to ``longest`` transfers, each leaving an account within ``hours`` of the one before arriving there.

    Arrivals and departures meet by account and period of ``hours``, so an
    account's transfers spread over as many tasks as it has periods.
    """
    span = hours * 3600
    at = event_timestamp("trx_date", "trx_time")
    t = dedup_by_key(
        trx.select("trx_id", "account_id", "target_account_id", "trx_amt", "trx_date", "trx_time"), "trx_id"
    ).select("trx_id", "account_id", "target_account_id", decimal_text("trx_amt").alias("amt"), at.alias("at"),
             _other_accounts().alias("arrives"))
    second = F.unix_date(F.col("at").cast("date")).cast("long") * 86400 + F.hour("at") * 3600 + F.minute("at") * 60 + F.second("at")
    transfers = t.where((F.col("account_id") != "") & F.col("at").isNotNull() & (F.size("arrives") > 0)).withColumn("second", second)
    period = F.floor(F.col("second") / span)
    arrivals = transfers.select(
        F.col("trx_id").alias("before"), F.col("second").alias("arrived"), F.col("account_id").alias("first_account"),
        F.col("at").alias("started"), F.col("amt").alias("first_amt"),
        F.explode("arrives").alias("account_id"), F.array(period, period + 1).alias("periods"),
    ).withColumn("period", F.explode("periods")).drop("periods")
    departures = transfers.select(
        "trx_id", "account_id", "second", period.alias("period"),
        F.col("target_account_id").alias("last_target"), F.col("at").alias("ended"), F.col("amt").alias("last_amt"),
    )
    wait = F.col("second") - F.col("arrived")
    steps = materialize(arrivals.join(departures, ["account_id", "period"]).where((wait > 0) & (wait <= span)))
    start, end = ["first_account", "started", "first_amt"], ["last_target", "ended", "last_amt"]
    chains = steps.select(F.concat_ws(">", "before", "trx_id").alias("trx_path"), F.lit(2).alias("transfers"), "trx_id", *start, *end)
    found = chains
    onward = steps.select("before", F.col("trx_id").alias("next"), *end)
    for length in range(3, longest + 1):
        chains = materialize(
            chains.drop(*end).join(onward, F.col("trx_id") == F.col("before")).select(
                F.concat_ws(">", "trx_path", "next").alias("trx_path"), F.lit(length).alias("transfers"),
                F.col("next").alias("trx_id"), *start, *end,
            )
        )
        found = found.unionByName(chains)
    return found.select("trx_path", "transfers", "first_account", "last_target", "started", "ended", "first_amt", "last_amt")


def run_country_corridors(spark, root):
    return country_corridors(read_table(spark, root, "trx"), read_table(spark, root, "retail"))


def run_customer_monthly_profile(spark, root):
    return customer_monthly_profile(read_table(spark, root, "trx"))


def run_funnel_accounts(spark, root):
    return funnel_accounts(read_table(spark, root, "trx"))


def run_rapid_movement_chains(spark, root):
    return rapid_movement_chains(read_table(spark, root, "trx"))


# Reference SQL (DuckDB dialect) stating what each report returns.

_ONCE = f"t AS (SELECT DISTINCT *, coalesce({q.amount('trx_amt')}, 0) AS amt, {q.iso_date('trx_date')} AS day FROM trx)"

COUNTRY_CORRIDORS_SQL = f"""
WITH {_ONCE},
c AS (
    SELECT cust_id, min(nullif(lower(trim(doc_country)), '')) AS country FROM retail GROUP BY cust_id
    HAVING count(DISTINCT nullif(lower(trim(doc_country)), '')) = 1
)
SELECT f.country, r.country, lower(trim(trx_curr)), count(*), sum(amt)::DECIMAL(28,2), count(DISTINCT t.cust_id)
FROM t LEFT JOIN c f ON t.cust_id = f.cust_id LEFT JOIN c r ON t.target_cust_id = r.cust_id
GROUP BY 1, 2, 3
"""

CUSTOMER_MONTHLY_PROFILE_SQL = f"""
WITH {_ONCE},
s AS (
    SELECT cust_id AS c, target_cust_id AS o, date_trunc('month', day)::DATE AS m, 1 AS outgoing, amt, flag_cash FROM t
    UNION ALL
    SELECT target_cust_id, cust_id, date_trunc('month', day)::DATE, 0, amt, '0' FROM t
),
v AS (SELECT *, min(m) OVER (PARTITION BY c, o) AS met FROM s WHERE c IS NOT NULL AND m IS NOT NULL),
p AS (
    SELECT c, m, sum(outgoing) AS out_trx, sum(amt * outgoing) AS out_amt, sum(1 - outgoing) AS in_trx,
           sum(amt * (1 - outgoing)) AS in_amt, count(*) FILTER (flag_cash = '1') AS cash,
           count(DISTINCT o) FILTER (o <> c) AS others, count(DISTINCT o) FILTER (o <> c AND met = m) AS fresh
    FROM v GROUP BY c, m
)
SELECT c, m, out_trx::BIGINT, out_amt::DECIMAL(28,2), in_trx::BIGINT, in_amt::DECIMAL(28,2), cash, others, fresh,
       CASE WHEN m >= (SELECT min(b.m) FROM p b WHERE b.c = p.c) + INTERVAL 3 MONTH THEN
           coalesce((SELECT sum(b.out_amt) FROM p b WHERE b.c = p.c AND b.m < p.m AND b.m >= p.m - INTERVAL 3 MONTH), 0)::DOUBLE / 3
       END
FROM p
"""

_ARRIVALS = """a AS (
    SELECT * FROM (SELECT *, unnest(list_distinct(string_split(target_account_id, '|'))) AS account FROM t)
    WHERE account <> '' AND account IS DISTINCT FROM account_id
)"""

FUNNEL_ACCOUNTS_SQL = f"""
WITH {_ONCE}, {_ARRIVALS},
p AS (SELECT * FROM a WHERE cust_id IS NOT NULL AND day IS NOT NULL),
w AS (
    SELECT e.account, e.day, count(DISTINCT p.cust_id) AS payers, count(*) AS n, sum(p.amt) AS amt
    FROM (SELECT DISTINCT account, day FROM p) e
    JOIN p ON p.account = e.account AND p.day <= e.day AND p.day > e.day - {FUNNEL_DAYS}
    GROUP BY 1, 2
)
SELECT account, payers, day, n, amt::DECIMAL(28,2) FROM w WHERE payers >= {FUNNEL_CUSTOMERS}
QUALIFY row_number() OVER (PARTITION BY account ORDER BY payers DESC, day) = 1
"""

RAPID_MOVEMENT_CHAINS_SQL = f"""
WITH RECURSIVE {_ONCE}, {_ARRIVALS},
l AS (
    SELECT trx_id, account_id, account, target_account_id, {q.amount('trx_amt')} AS cents,
           day + CAST(trx_time AS TIME) AS ts
    FROM a WHERE account_id <> '' AND day IS NOT NULL AND {q.iso_time_ok('trx_time')}
),
s AS (
    SELECT DISTINCT x.trx_id AS a, x.account_id AS first, x.ts AS t0, x.cents AS c0,
           y.trx_id AS b, y.target_account_id AS target, y.ts AS t1, y.cents AS c1
    FROM l x JOIN l y ON x.account = y.account_id AND y.ts > x.ts AND y.ts <= x.ts + INTERVAL {CHAIN_HOURS} HOUR
),
r AS (
    SELECT a || '>' || b AS path, 2 AS n, first, target, t0, t1, c0, c1, b FROM s
    UNION ALL
    SELECT r.path || '>' || s.b, r.n + 1, r.first, s.target, r.t0, s.t1, r.c0, s.c1, s.b
    FROM r JOIN s ON s.a = r.b WHERE r.n < {CHAIN_LENGTH}
)
SELECT path, n, first, target, t0, t1, c0, c1 FROM r
"""
