"""Data-quality operators: redelivery removal, orphan references, duplicate keys, domain checks.

Only keys that repeat need a shuffle of whole rows. ``dedup_transactions``
finds repeated ids with a one-column aggregation (combined map-side), lets
unique rows pass through a broadcast anti join, and groups only the repeated
rows. Reference checks aggregate each reference value before the anti join,
so a hot customer becomes one row before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerforge.functions.text import DECIMAL, ISO_TIME, iso_date
from ledgerforge.operators.joins import broadcast_bounded, broadcast_limit, materialize

UUID = "[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}"


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Key values held by two or more rows, with their row count."""
    return (
        df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def split_repeated(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Rows whose key occurs once (or is null), and rows whose key repeats.

    The repeated keys come from a one-column aggregation, are checkpointed
    once, and are broadcast when their counted size allows, so the unique
    rows (nearly all of them) are never shuffled.
    """
    dup = materialize(repeated_keys(df, key).select(key))
    side = broadcast_bounded(dup, dup.count())
    return df.join(side, key, "left_anti"), df.join(side, key, "left_semi")


def dedup_by_key(df: DataFrame, key: str) -> DataFrame:
    """One row per key; the job fails if two rows with one key differ in any column.

    Only the repeated keys are grouped, and their copies must compare equal
    (nulls equal to nulls).
    """
    cols = df.columns
    unique, repeated = split_repeated(df, key)
    rows = F.struct(*[F.col(c) for c in cols])
    grouped = repeated.groupBy(key).agg(F.min(rows).alias("lo"), F.max(rows).alias("hi"))
    checked = grouped.select(
        F.when(
            F.col("lo").eqNullSafe(F.col("hi")), F.col("lo")
        ).otherwise(F.raise_error(F.concat(F.lit("copies differ for key "), F.col(key).cast("string")))).alias("row")
    ).select("row.*")
    return unique.select(*cols).unionByName(checked.select(*cols))


def dedup_transactions(trx: DataFrame) -> DataFrame:
    """Each trx_id once, all 16 columns as stored; fails if stored copies ever differ."""
    return dedup_by_key(trx, "trx_id")


def orphan_keys(trx: DataFrame, cases: DataFrame, retail: DataFrame, corporate: DataFrame, account: DataFrame) -> DataFrame:
    """Reference values that equal no key of the table they refer to, with their row counts."""
    def ref(column: str, domain: str):
        return F.struct(F.lit(column).alias("column_name"), F.lit(domain).alias("domain"), F.col(column).alias("value"))

    refs = trx.select(F.explode(F.array(
        ref("cust_id", "customer"), ref("target_cust_id", "customer"),
        ref("account_id", "account"), ref("target_account_id", "account"),
    )).alias("r")).select(F.lit("trx").alias("table_name"), "r.*")
    refs = refs.unionByName(
        cases.select(F.lit("str").alias("table_name"), F.lit("trx_id").alias("column_name"),
                     F.lit("trx").alias("domain"), F.col("trx_id").alias("value"))
    )
    counted = materialize(
        refs.where(F.col("value").isNotNull()).groupBy("table_name", "column_name", "domain", "value")
        .agg(F.count(F.lit(1)).cast("long").alias("rows"))
    )
    keys = (
        retail.select(F.lit("customer").alias("domain"), F.col("cust_id").alias("value"))
        .unionByName(corporate.select(F.lit("customer").alias("domain"), F.col("cust_id").alias("value")))
        .unionByName(account.select(F.lit("account").alias("domain"), F.col("account_id").alias("value")))
        .unionByName(trx.select(F.lit("trx").alias("domain"), F.col("trx_id").alias("value")))
        .where(F.col("value").isNotNull())
    )
    n = counted.count()
    if n <= broadcast_limit(counted):
        # referenced values are few next to the key tables: find the ones that exist by a
        # broadcast semi join, so the key tables are filtered where they are read
        wanted = counted.select("domain", "value").distinct()
        keys = keys.join(broadcast_bounded(wanted, n), ["domain", "value"], "left_semi")
    return counted.join(keys, ["domain", "value"], "left_anti").select("table_name", "column_name", "value", "rows")


def duplicate_keys(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Per table and repeated key value: copies and the number of different full rows."""
    parts = []
    for name, (df, key) in tables.items():
        _, rows = split_repeated(df, key)
        distinct_rows = rows.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
        per = distinct_rows.groupBy(key).agg(
            F.sum("n").cast("long").alias("copies"), F.count(F.lit(1)).cast("long").alias("distinct_rows")
        )
        parts.append(per.select(F.lit(name).alias("table_name"), F.col(key).alias("key_value"), "copies", "distinct_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _id(prefix: str) -> str:
    return f"^{prefix}{UUID}\\z"


CUSTOMER_ID = f"^cust_(company|persion)__{UUID}\\z"


def _code(prefix: str) -> str:
    return f"^{prefix}[a-z]\\z"


FLAG = r"^[01]\z"
CURRENCY = r"^curr_[012]\z"
COUNTRY = r"^country_(0|[1-9][0-9]?|1[0-9][0-9])\z"
AGE = r"^([2-8][0-9]|90)\z"

# Documented domain of every banking column: a pattern, or "amount", "date" for parsed checks.
DOMAINS: dict[str, dict[str, str]] = {
    "account": {
        "account_id": _id("acc_"), "account_type": _code("acc_"), "offshore": FLAG,
        "open_date": "date", "close_date": "date",
    },
    "corporate": {
        "cust_id": CUSTOMER_ID, "ind_type": _code("ind_"), "own_type": _code("own_"), "reg_curr": CURRENCY,
        "reg_amt": "amount", "legal_age": AGE,
    },
    "retail": {
        "cust_id": CUSTOMER_ID, "doc_type": _code("doc_"), "doc_country": COUNTRY, "nation": _code("nation_"),
        "job": _code("job_"), "edu": _code("edu_"), "marriage": FLAG, "age": AGE,
    },
    "trx": {
        "trx_id": _id("trx_"), "cust_id": CUSTOMER_ID, "trx_curr": CURRENCY, "flag_cash": FLAG, "flag_crdr": FLAG,
        "trx_amt": "amount", "balance_amt": "amount", "account_id": _id("acc_"), "target_cust_id": CUSTOMER_ID,
        "target_account_id": _id("acc_"), "trx_code": _code("trx_cd_"), "target_type": _code("tgt_"),
        "target_third_pay": FLAG, "target_offshore": FLAG, "trx_date": "date", "trx_time": ISO_TIME,
    },
    "str": {
        "ins_date": "date", "label": FLAG, "rule_id": _code("rule_"), "p_flag": FLAG, "trx_id": _id("trx_"),
        "ins_id": _id("vol_"),
    },
}


def _in_domain(c: str, rule: str):
    col = F.col(c)
    if rule == "date":
        return iso_date(col).isNotNull()
    if rule == "amount":
        v = col.try_cast("decimal(38,18)")
        return col.rlike(DECIMAL) & v.isNotNull() & (v >= 0) & (v < F.lit(100_000_000))
    return col.rlike(rule)


def domain_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: null values and non-null values outside the documented domain.

    One scan and one global aggregate per table; no shuffle beyond the
    partial counts.
    """
    parts = []
    for name, df in tables.items():
        rules = DOMAINS[name]
        aggs = []
        for c, rule in rules.items():
            aggs.append(F.sum(F.when(F.col(c).isNull(), 1).otherwise(0)).cast("long").alias(f"{c}__nulls"))
            aggs.append(
                F.sum(F.when(F.col(c).isNotNull() & ~F.coalesce(_in_domain(c, rule), F.lit(False)), 1).otherwise(0))
                .cast("long").alias(f"{c}__bad")
            )
        wide = df.agg(*aggs)
        stacked = wide.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"),
                     F.coalesce(F.col(f"{c}__nulls"), F.lit(0)).cast("long").alias("nulls"),
                     F.coalesce(F.col(f"{c}__bad"), F.lit(0)).cast("long").alias("bad"))
            for c in rules
        ])).alias("s")).select(F.lit(name).alias("table_name"), "s.*")
        parts.append(stacked)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
