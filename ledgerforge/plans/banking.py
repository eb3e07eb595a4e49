"""Generation of the banking dataset: accounts, customers, transactions and case files.

Every value is a keyed draw on the row's ordinal (see ``functions.draws``), so
a table is a ``range`` followed by one projection: no shuffle, no cache and
no Python worker, and any task can be recomputed after a lost executor with
the same rows. An id depends only on its table's stream and its ordinal, so a
transaction that draws customer slot ``k`` computes that customer's id
directly instead of joining to a pool; the same holds for accounts and for
the transactions that case lines report.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerforge.functions import draws as d
from ledgerforge.operators.joins import broadcast_bounded
from ledgerforge.operators.rows import dense_ordinal, key_pool, mix_pools, with_foreign_key
from ledgerforge.schemas import CASE_COLUMNS, TRX_COLUMNS
from ledgerforge.session import fresh_folder
from ledgerforge.sources.dataset import count_report, read_table, write_dataset

ACCOUNT_WINDOW = ("1998-01-01", "2017-03-01")
TRX_WINDOW = ("2016-01-01", "2017-03-01")


@dataclass(frozen=True)
class Spec:
    """Sizes and draw parameters of one generated dataset."""

    accounts: int
    corporate: int
    retail: int
    transactions: int
    cases: int
    active_customers: int
    active_accounts: int
    seed: int = 131
    corporate_share: float = 0.3
    extra_lines: tuple[int, int] = (20, 50)
    keep_fraction: float = 0.95
    label_rate: float = 0.4
    partitions: int | None = None

    def with_(self, **kw) -> "Spec":
        return replace(self, **kw)

    @property
    def active_corporate(self) -> int:
        """Corporate part of the customer pool, capped by the table."""
        return min(int(self.active_customers * self.corporate_share), self.corporate)

    @property
    def active_retail(self) -> int:
        return min(self.active_customers - self.active_corporate, self.retail)

    @property
    def active_account_count(self) -> int:
        return min(self.active_accounts, self.accounts)


# Sizes of the named generator profiles.
PROFILES: dict[str, Spec] = {
    "smoke": Spec(3_000, 500, 1_000, 2_000, 5, 1_000, 2_000),
    "check": Spec(30_000, 2_000, 6_000, 20_000, 20, 5_000, 10_000),
    "bench": Spec(1_500_000, 30_000, 300_000, 1_000_000, 200, 50_000, 100_000),
    "full": Spec(1_500_000_000, 3_000_000, 300_000_000, 1_000_000_000, 10_000, 10_000, 20_000),
}


def _range(spark: SparkSession, n: int, partitions: int | None) -> DataFrame:
    return (spark.range(0, n, 1, partitions) if partitions else spark.range(0, n)).withColumnRenamed("id", "k")


def account_id_at(seed: int, k: Column | str) -> Column:
    return d.id_value(seed, "account.account_id", k, "acc")


def corporate_id_at(seed: int, k: Column | str) -> Column:
    return d.id_value(seed, "corporate.cust_id", k, "cust_company_")


def retail_id_at(seed: int, k: Column | str) -> Column:
    return d.id_value(seed, "retail.cust_id", k, "cust_persion_")


def trx_id_at(seed: int, k: Column | str) -> Column:
    return d.id_value(seed, "trx.trx_id", k, "trx")


def _day(seed: int, stream: str, key, window: tuple[str, str]) -> Column:
    return d.instant_value(seed, stream, key, *window).cast("date")


def accounts(spark: SparkSession, n: int, seed: int = 131, partitions: int | None = None) -> DataFrame:
    """n accounts: id, type, offshore flag and two independent days in (1998-01-01, 2017-03-01]."""
    k = F.col("k")
    return _range(spark, n, partitions).select(
        account_id_at(seed, k).alias("account_id"),
        d.category_value(seed, "account.account_type", k, d.LETTERS, "acc_").alias("account_type"),
        d.category_value(seed, "account.offshore", k, d.FLAGS).alias("offshore"),
        _day(seed, "account.open_date", k, ACCOUNT_WINDOW).alias("open_date"),
        _day(seed, "account.close_date", k, ACCOUNT_WINDOW).alias("close_date"),
    )


def corporate_customers(spark: SparkSession, n: int, seed: int = 131, partitions: int | None = None) -> DataFrame:
    """n business customers with uniformly drawn attributes."""
    k = F.col("k")
    return _range(spark, n, partitions).select(
        corporate_id_at(seed, k).alias("cust_id"),
        d.category_value(seed, "corporate.ind_type", k, d.LETTERS, "ind_").alias("ind_type"),
        d.category_value(seed, "corporate.own_type", k, d.LETTERS, "own_").alias("own_type"),
        d.category_value(seed, "corporate.reg_curr", k, d.CURRENCIES, "curr_").alias("reg_curr"),
        d.amount_value(seed, "corporate.reg_amt", k).alias("reg_amt"),
        d.int_value(seed, "corporate.legal_age", k, 20, 90).alias("legal_age"),
    )


def retail_customers(spark: SparkSession, n: int, seed: int = 131, partitions: int | None = None) -> DataFrame:
    """n individual customers with uniformly drawn attributes."""
    k = F.col("k")
    return _range(spark, n, partitions).select(
        retail_id_at(seed, k).alias("cust_id"),
        d.category_value(seed, "retail.doc_type", k, d.LETTERS, "doc_").alias("doc_type"),
        F.concat(F.lit("country_"), d.int_value(seed, "retail.doc_country", k, 0, 199).cast("string")).alias("doc_country"),
        d.category_value(seed, "retail.nation", k, d.LETTERS, "nation_").alias("nation"),
        d.category_value(seed, "retail.job", k, d.LETTERS, "job_").alias("job"),
        d.category_value(seed, "retail.edu", k, d.LETTERS, "edu_").alias("edu"),
        d.category_value(seed, "retail.marriage", k, d.FLAGS).alias("marriage"),
        d.int_value(seed, "retail.age", k, 20, 90).alias("age"),
    )


def _transaction_attributes(base: DataFrame, seed: int) -> DataFrame:
    """All non-key transaction columns drawn on ordinal ``k``; keeps ``k``."""
    k = F.col("k")
    ts = d.instant_value(seed, "trx.ts", k, *TRX_WINDOW)
    return base.select(
        "k",
        trx_id_at(seed, k).alias("trx_id"),
        d.category_value(seed, "trx.trx_curr", k, d.CURRENCIES, "curr_").alias("trx_curr"),
        d.category_value(seed, "trx.flag_cash", k, d.FLAGS).alias("flag_cash"),
        d.category_value(seed, "trx.flag_crdr", k, d.FLAGS).alias("flag_crdr"),
        d.amount_value(seed, "trx.trx_amt", k).alias("trx_amt"),
        d.amount_value(seed, "trx.balance_amt", k).alias("balance_amt"),
        d.category_value(seed, "trx.trx_code", k, d.LETTERS, "trx_cd_").alias("trx_code"),
        d.category_value(seed, "trx.target_type", k, d.LETTERS, "tgt_").alias("target_type"),
        d.category_value(seed, "trx.target_third_pay", k, d.FLAGS).alias("target_third_pay"),
        d.category_value(seed, "trx.target_offshore", k, d.FLAGS).alias("target_offshore"),
        ts.cast("date").alias("trx_date"),
        d.instant_time(ts).alias("trx_time"),
    )


def transactions(spark: SparkSession, spec: Spec) -> DataFrame:
    """Transactions whose keys are computed from drawn slots of the generated tables (no join)."""
    seed, pc, pr, q = spec.seed, spec.active_corporate, spec.active_retail, spec.active_account_count
    if pc + pr == 0 or q == 0:
        raise ValueError("transactions need a non-empty customer pool and account pool")
    k = F.col("k")

    def customer(stream: str) -> Column:
        slot = d.hash52(seed, stream, k) % (pc + pr)
        return F.when(slot < pc, corporate_id_at(seed, slot)).otherwise(retail_id_at(seed, slot - pc))

    def account(stream: str) -> Column:
        return account_id_at(seed, d.hash52(seed, stream, k) % q)

    out = _transaction_attributes(_range(spark, spec.transactions, spec.partitions), seed).select(
        "*",
        customer("trx.cust_id").alias("cust_id"),
        customer("trx.target_cust_id").alias("target_cust_id"),
        account("trx.account_id").alias("account_id"),
        account("trx.target_account_id").alias("target_account_id"),
    )
    return out.select(*TRX_COLUMNS)


def transactions_from_pools(
    spark: SparkSession, n: int, seed: int, customers: DataFrame, account_pool: DataFrame,
    partitions: int | None = None,
) -> DataFrame:
    """Transactions drawing keys from given pools of (slot, id); pools broadcast within their size."""
    base = _transaction_attributes(_range(spark, n, partitions), seed)
    nc, na = customers.count(), account_pool.count()
    cust = customers.select("slot", "cust_id")
    acc = account_pool.select("slot", "account_id")
    out = with_foreign_key(base, "cust_id", "k", seed, "trx.cust_id", cust, "cust_id", nc)
    out = with_foreign_key(out, "target_cust_id", "k", seed, "trx.target_cust_id", cust, "cust_id", nc)
    out = with_foreign_key(out, "account_id", "k", seed, "trx.account_id", acc, "account_id", na)
    out = with_foreign_key(out, "target_account_id", "k", seed, "trx.target_account_id", acc, "account_id", na)
    return out.select(*TRX_COLUMNS)


def _case_lines(spark: SparkSession, cases: int, seed: int, extra: tuple[int, int], keep: float, label_rate: float,
                partitions: int | None) -> DataFrame:
    """Case lines with a drawn 52-bit ``pick`` for the reported transaction; no trx_id yet.

    Line 0 of a case is always kept; lines 1..k (k uniform in ``extra``) are
    kept with probability ``keep``. Label and date are drawn once for line 0
    and once for all other lines of the case; rule and flag per line.
    """
    lo, hi = extra
    c = F.col("k")
    base = _range(spark, cases, partitions).select(
        "k",
        d.id_value(seed, "str.ins_id", c, "vol").alias("ins_id"),
        d.int_value(seed, "str.extra_lines", c, lo, hi).alias("extra"),
    )
    lines = base.select("k", "ins_id", F.explode(F.sequence(F.lit(0), F.col("extra"))).alias("line"))
    line_key = [F.col("k"), F.col("line")]
    group_key = [F.col("k"), F.least(F.col("line"), F.lit(1))]
    kept = lines.where((F.col("line") == 0) | (d.unit(seed, "str.keep", line_key) < F.lit(float(keep))))
    return kept.select(
        d.instant_value(seed, "str.ins_date", group_key, *TRX_WINDOW).cast("date").alias("ins_date"),
        d.label_value(seed, "str.label", group_key, label_rate).alias("label"),
        d.category_value(seed, "str.rule_id", line_key, d.LETTERS, "rule_").alias("rule_id"),
        d.category_value(seed, "str.p_flag", line_key, d.FLAGS).alias("p_flag"),
        d.hash52(seed, "str.trx", line_key).alias("pick"),
        "ins_id",
    )


def cases_over_generated(spark: SparkSession, spec: Spec) -> DataFrame:
    """Case lines reporting transactions of the generated trx table, ids computed from ordinals."""
    lines = _case_lines(spark, spec.cases, spec.seed, spec.extra_lines, spec.keep_fraction, spec.label_rate, spec.partitions)
    return lines.withColumn("trx_id", trx_id_at(spec.seed, F.col("pick") % spec.transactions)).select(*CASE_COLUMNS)


def cases_over(trx: DataFrame, cases: int, seed: int = 131, extra: tuple[int, int] = (20, 50), keep: float = 0.95,
               label_rate: float = 0.4) -> DataFrame:
    """Case lines reporting transactions drawn uniformly from the distinct trx_id values of ``trx``."""
    spark = trx.sparkSession
    index = dense_ordinal(trx, "trx_id")
    m = index.count()
    if m == 0:
        raise ValueError("cannot report transactions from an empty table")
    lines = _case_lines(spark, cases, seed, extra, keep, label_rate, None).withColumn("ordinal", F.col("pick") % m)
    bound = cases * (extra[1] + 1)
    return index.join(broadcast_bounded(lines, bound), "ordinal", "inner").select(*CASE_COLUMNS)


def generate(spark: SparkSession, spec: Spec) -> dict[str, DataFrame]:
    """The five tables of one dataset as lazy DataFrames with consistent keys."""
    p = spec.partitions
    return {
        "account": accounts(spark, spec.accounts, spec.seed, p),
        "corporate": corporate_customers(spark, spec.corporate, spec.seed, p),
        "retail": retail_customers(spark, spec.retail, spec.seed, p),
        "trx": transactions(spark, spec),
        "str": cases_over_generated(spark, spec),
    }


def generate_dataset(spark: SparkSession, spec: Spec, root: str) -> DataFrame:
    """Writes the five tables under ``root`` (refusing existing paths); returns counts read back."""
    tables = generate(spark, spec)
    write_dataset(tables, root)
    return count_report(spark, root, list(tables))


# Jobs over a dataset root: sizes default to those of the stored tables. ------------------

SEED = 131
ACTIVE_CUSTOMERS = 10_000
ACTIVE_ACCOUNTS = 20_000


def _count(spark, root, name) -> int:
    return read_table(spark, root, name).count()


def run_gen_accounts(spark, root):
    return accounts(spark, _count(spark, root, "account"), SEED)


def run_gen_corporate(spark, root):
    return corporate_customers(spark, _count(spark, root, "corporate"), SEED)


def run_gen_retail(spark, root):
    return retail_customers(spark, _count(spark, root, "retail"), SEED)


def run_gen_transactions(spark, root):
    corporate = read_table(spark, root, "corporate")
    retail = read_table(spark, root, "retail")
    account = read_table(spark, root, "account")
    n = _count(spark, root, "trx")
    customers = mix_pools(corporate, retail, ACTIVE_CUSTOMERS)
    pool = key_pool(account, "account_id", ACTIVE_ACCOUNTS)
    return transactions_from_pools(spark, n, SEED, customers, pool)


def run_gen_cases(spark, root):
    cases = read_table(spark, root, "str").select("ins_id").where(F.col("ins_id").isNotNull()).distinct().count()
    return cases_over(read_table(spark, root, "trx"), cases, SEED)


def dataset_spec(spark: SparkSession, root: str) -> Spec:
    """A spec sized like the stored tables of ``root``."""
    cases = read_table(spark, root, "str").select("ins_id").where(F.col("ins_id").isNotNull()).distinct().count()
    return Spec(
        accounts=_count(spark, root, "account"), corporate=_count(spark, root, "corporate"),
        retail=_count(spark, root, "retail"), transactions=_count(spark, root, "trx"), cases=cases,
        active_customers=ACTIVE_CUSTOMERS, active_accounts=ACTIVE_ACCOUNTS, seed=SEED,
    )


def run_gen_dataset(spark, root):
    return generate_dataset(spark, dataset_spec(spark, root), fresh_folder(spark, "dataset"))


# Reference SQL (DuckDB dialect). Every draw is reproduced exactly:
# h = CAST('0x' || substr(md5('<seed>:<stream>:<key>'), 1, 13) AS BIGINT).


def _h(stream: str, key: str = "k") -> str:
    return f"CAST('0x' || substr(md5('{SEED}:{stream}:' || CAST({key} AS VARCHAR)), 1, 13) AS BIGINT)"


def _uuid(stream: str, key: str = "k") -> str:
    m = f"md5('{SEED}:{stream}:' || CAST({key} AS VARCHAR))"
    return (
        f"substr({m}, 1, 8) || '-' || substr({m}, 9, 4) || '-4' || substr({m}, 14, 3) || '-8' || "
        f"substr({m}, 18, 3) || '-' || substr({m}, 21, 12)"
    )


def _letter(stream: str, prefix: str, key: str = "k") -> str:
    return f"'{prefix}' || chr(97 + ({_h(stream, key)} % 26)::INTEGER)"


def _flag(stream: str, key: str = "k") -> str:
    return f"CAST({_h(stream, key)} % 2 AS VARCHAR)"


def _int(stream: str, lo: int, hi: int, key: str = "k") -> str:
    return f"({lo} + {_h(stream, key)} % {hi - lo + 1})::INTEGER"


def _amount(stream: str, key: str = "k") -> str:
    return f"(({_h(stream, key)} % 10000000000)::DECIMAL(20,0) * 0.01)::DECIMAL(18,2)"


def _instant(stream: str, window: tuple[str, str], key: str = "k") -> str:
    span = d.span_seconds(*window)
    return f"(TIMESTAMP '{window[1]} 00:00:00' - to_seconds({_h(stream, key)} % {span}))"


def _ordinals(table: str) -> str:
    return f"SELECT unnest(generate_series(0, (SELECT count(*) FROM {table}) - 1)) AS k"


GEN_ACCOUNTS_SQL = f"""
WITH o AS ({_ordinals('account')})
SELECT 'acc_' || {_uuid('account.account_id')} AS account_id,
       {_letter('account.account_type', 'acc_')} AS account_type,
       {_flag('account.offshore')} AS offshore,
       CAST({_instant('account.open_date', ACCOUNT_WINDOW)} AS DATE) AS open_date,
       CAST({_instant('account.close_date', ACCOUNT_WINDOW)} AS DATE) AS close_date
FROM o
"""

GEN_CORPORATE_SQL = f"""
WITH o AS ({_ordinals('corporate')})
SELECT 'cust_company__' || {_uuid('corporate.cust_id')} AS cust_id,
       {_letter('corporate.ind_type', 'ind_')} AS ind_type,
       {_letter('corporate.own_type', 'own_')} AS own_type,
       'curr_' || CAST({_h('corporate.reg_curr')} % 3 AS VARCHAR) AS reg_curr,
       {_amount('corporate.reg_amt')} AS reg_amt,
       {_int('corporate.legal_age', 20, 90)} AS legal_age
FROM o
"""

GEN_RETAIL_SQL = f"""
WITH o AS ({_ordinals('retail')})
SELECT 'cust_persion__' || {_uuid('retail.cust_id')} AS cust_id,
       {_letter('retail.doc_type', 'doc_')} AS doc_type,
       'country_' || CAST({_h('retail.doc_country')} % 200 AS VARCHAR) AS doc_country,
       {_letter('retail.nation', 'nation_')} AS nation,
       {_letter('retail.job', 'job_')} AS job,
       {_letter('retail.edu', 'edu_')} AS edu,
       {_flag('retail.marriage')} AS marriage,
       {_int('retail.age', 20, 90)} AS age
FROM o
"""

_CUSTOMER_POOL = f"""
SELECT (row_number() OVER (ORDER BY cust_id) - 1) AS slot, cust_id FROM (
    SELECT DISTINCT cust_id FROM corporate WHERE cust_id IS NOT NULL ORDER BY cust_id LIMIT {int(ACTIVE_CUSTOMERS * 0.3)}
) c
UNION ALL
SELECT * FROM (
    SELECT (row_number() OVER (ORDER BY cust_id) - 1 + (
        SELECT count(*) FROM (SELECT DISTINCT cust_id FROM corporate WHERE cust_id IS NOT NULL
                              ORDER BY cust_id LIMIT {int(ACTIVE_CUSTOMERS * 0.3)}) x
    )) AS slot, cust_id
    FROM (SELECT DISTINCT cust_id FROM retail WHERE cust_id IS NOT NULL AND cust_id NOT IN (
              SELECT cust_id FROM (SELECT DISTINCT cust_id FROM corporate WHERE cust_id IS NOT NULL
                                   ORDER BY cust_id LIMIT {int(ACTIVE_CUSTOMERS * 0.3)}) y)
          ORDER BY cust_id LIMIT {ACTIVE_CUSTOMERS}) r
) z WHERE slot < {ACTIVE_CUSTOMERS}
"""

_ACCOUNT_POOL = f"""
SELECT (row_number() OVER (ORDER BY account_id) - 1) AS slot, account_id
FROM (SELECT DISTINCT account_id FROM account WHERE account_id IS NOT NULL ORDER BY account_id LIMIT {ACTIVE_ACCOUNTS}) a
"""

_TS = _instant("trx.ts", TRX_WINDOW)

GEN_TRANSACTIONS_SQL = f"""
WITH o AS ({_ordinals('trx')}),
cp AS ({_CUSTOMER_POOL}),
ap AS ({_ACCOUNT_POOL}),
nc AS (SELECT count(*) AS n FROM cp),
na AS (SELECT count(*) AS n FROM ap),
t AS (
    SELECT k,
           {_h('trx.cust_id')} % (SELECT n FROM nc) AS cs,
           {_h('trx.target_cust_id')} % (SELECT n FROM nc) AS ts_slot,
           {_h('trx.account_id')} % (SELECT n FROM na) AS acs,
           {_h('trx.target_account_id')} % (SELECT n FROM na) AS tas
    FROM o
)
SELECT 'trx_' || {_uuid('trx.trx_id')} AS trx_id, c1.cust_id,
       'curr_' || CAST({_h('trx.trx_curr')} % 3 AS VARCHAR) AS trx_curr,
       {_flag('trx.flag_cash')} AS flag_cash, {_flag('trx.flag_crdr')} AS flag_crdr,
       {_amount('trx.trx_amt')} AS trx_amt, {_amount('trx.balance_amt')} AS balance_amt,
       a1.account_id, c2.cust_id AS target_cust_id, a2.account_id AS target_account_id,
       {_letter('trx.trx_code', 'trx_cd_')} AS trx_code, {_letter('trx.target_type', 'tgt_')} AS target_type,
       {_flag('trx.target_third_pay')} AS target_third_pay, {_flag('trx.target_offshore')} AS target_offshore,
       CAST({_TS} AS DATE) AS trx_date, strftime({_TS}, '%H:%M:%S') AS trx_time
FROM t
JOIN cp c1 ON c1.slot = t.cs JOIN cp c2 ON c2.slot = t.ts_slot
JOIN ap a1 ON a1.slot = t.acs JOIN ap a2 ON a2.slot = t.tas
"""

_LINE = "CAST(k AS VARCHAR) || ':' || CAST(line AS VARCHAR)"
_GROUP = "CAST(k AS VARCHAR) || ':' || CAST(least(line, 1) AS VARCHAR)"

GEN_CASES_SQL = f"""
WITH idx AS (
    SELECT row_number() OVER (ORDER BY trx_id) - 1 AS ordinal, trx_id
    FROM (SELECT DISTINCT trx_id FROM trx WHERE trx_id IS NOT NULL) t
),
m AS (SELECT count(*) AS n FROM idx),
c AS ({_ordinals('(SELECT DISTINCT ins_id FROM str WHERE ins_id IS NOT NULL)')}),
cases AS (SELECT k, 'vol_' || {_uuid('str.ins_id')} AS ins_id, {_int('str.extra_lines', 20, 50)} AS extra FROM c),
lines AS (SELECT k, ins_id, unnest(generate_series(0, extra)) AS line FROM cases),
kept AS (
    SELECT * FROM lines
    WHERE line = 0 OR {_h('str.keep', _LINE)}::DOUBLE / 4503599627370496.0 < 0.95
)
SELECT CAST({_instant('str.ins_date', TRX_WINDOW, _GROUP)} AS DATE) AS ins_date,
       CASE WHEN {_h('str.label', _GROUP)}::DOUBLE / 4503599627370496.0 < 0.4 THEN '1' ELSE '0' END AS label,
       {_letter('str.rule_id', 'rule_', _LINE)} AS rule_id,
       {_flag('str.p_flag', _LINE)} AS p_flag,
       idx.trx_id, kept.ins_id
FROM kept JOIN idx ON idx.ordinal = {_h('str.trx', _LINE)} % (SELECT n FROM m)
"""

_KEPT_LINES = f"""
WITH c AS ({_ordinals('(SELECT DISTINCT ins_id FROM str WHERE ins_id IS NOT NULL)')}),
cases AS (SELECT k, {_int('str.extra_lines', 20, 50)} AS extra FROM c),
lines AS (SELECT k, unnest(generate_series(0, extra)) AS line FROM cases)
SELECT count(*) FROM lines WHERE line = 0 OR {_h('str.keep', _LINE)}::DOUBLE / 4503599627370496.0 < 0.95
"""

GEN_DATASET_SQL = (
    " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, (SELECT count(*) FROM \"{t}\")::BIGINT AS row_count"
        for t in ("account", "corporate", "retail", "trx")
    )
    + f" UNION ALL SELECT 'str' AS table_name, ({_KEPT_LINES})::BIGINT AS row_count"
)
