"""Typed loads of the raw text tables, with rows that cannot be typed set aside.

Each loader splits the raw rows into a typed table of good rows and a
quarantine of bad rows kept exactly as they arrived, plus the names of the
columns that failed. Good and bad rows partition the input: nothing is
dropped. Both outputs are lazy; ``write_split`` persists them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerforge.functions.text import amount_is_bad, decimal_text, event_timestamp, integer_text, iso_date, iso_time_ok
from ledgerforge.operators.quality import split_repeated
from ledgerforge.schemas import ACCOUNT_COLUMNS, CASE_COLUMNS, TRX_COLUMNS

FAILED = "failed_columns"


@dataclass
class Split:
    good: DataFrame
    bad: DataFrame


def _split(raw: DataFrame, checks: dict[str, Column], typed: list[Column]) -> Split:
    """``checks`` maps a column name to a Column that is true when that column is bad."""
    failed = F.array_compact(F.array(*[F.when(bad, F.lit(name)) for name, bad in checks.items()]))
    flagged = raw.withColumn(FAILED, failed)
    good = flagged.where(F.size(FAILED) == 0).select(*typed)
    bad = flagged.where(F.size(FAILED) > 0).select(*raw.columns, F.concat_ws(",", FAILED).alias(FAILED))
    return Split(good, bad)


def _date_bad(c: str) -> Column:
    """Non-empty text that is not a valid 'YYYY-MM-DD' date."""
    col = F.col(c)
    return col.isNotNull() & (col != "") & iso_date(col).isNull()


def _optional_date(c: str) -> Column:
    col = F.col(c)
    return F.when(col.isNull() | (col == ""), F.lit(None).cast("date")).otherwise(iso_date(col)).alias(c)


def typed_transactions(raw: DataFrame) -> Split:
    """Dates, times and both amounts must be readable; amounts become cents, plus event_ts."""
    checks = {
        "trx_date": iso_date("trx_date").isNull(),
        "trx_time": ~iso_time_ok("trx_time"),
        "trx_amt": amount_is_bad("trx_amt"),
        "balance_amt": amount_is_bad("balance_amt"),
    }
    typed = []
    for c in TRX_COLUMNS:
        if c in ("trx_amt", "balance_amt"):
            typed.append(decimal_text(c).alias(c))
        elif c == "trx_date":
            typed.append(iso_date(c).alias(c))
        else:
            typed.append(F.col(c))
    typed.append(event_timestamp("trx_date", "trx_time").alias("event_ts"))
    return _split(raw.select(*TRX_COLUMNS), checks, typed)


def typed_accounts(raw: DataFrame) -> Split:
    """Dates typed (null or '' is a missing date); closed_before_open flags reversed dates."""
    checks = {"open_date": _date_bad("open_date"), "close_date": _date_bad("close_date")}
    o, c = _optional_date("open_date"), _optional_date("close_date")
    typed = [
        "account_id", "account_type", "offshore", o, c,
    ]
    split = _split(raw.select(*ACCOUNT_COLUMNS), checks, [F.col(x) if isinstance(x, str) else x for x in typed])
    good = split.good.withColumn("closed_before_open", F.col("close_date") < F.col("open_date"))
    return Split(good, split.bad)


def typed_cases(raw: DataFrame) -> Split:
    """A line needs a case id and a valid case date."""
    checks = {"ins_id": F.col("ins_id").isNull(), "ins_date": iso_date("ins_date").isNull()}
    typed = [iso_date("ins_date").alias("ins_date")] + [F.col(c) for c in CASE_COLUMNS[1:]]
    return _split(raw.select(*CASE_COLUMNS), checks, typed)


def typed_corporate(raw: DataFrame) -> DataFrame:
    """reg_amt as cents and legal_age as an integer; unreadable values become null."""
    return raw.select(
        "cust_id", "ind_type", "own_type", "reg_curr",
        decimal_text("reg_amt").alias("reg_amt"), integer_text("legal_age").alias("legal_age"),
    )


def typed_retail(raw: DataFrame) -> DataFrame:
    """One row per cust_id with its integer age and the number of stored copies.

    Repeated registrations keep the attributes of one whole row (the smallest
    by value, so the choice is deterministic), never a mix of rows. Customers
    registered once are not shuffled.
    """
    attrs = ["doc_type", "doc_country", "nation", "job", "edu", "marriage", "age"]
    unique, repeated = split_repeated(raw.select("cust_id", *attrs), "cust_id")
    once = unique.select("cust_id", *attrs, F.lit(1).cast("long").alias("copies"))
    g = repeated.groupBy("cust_id").agg(
        F.min(F.struct(*attrs)).alias("row"), F.count(F.lit(1)).cast("long").alias("copies")
    ).select("cust_id", *[F.col(f"row.{a}").alias(a) for a in attrs], "copies")
    both = once.unionByName(g)
    return both.select("cust_id", *attrs[:-1], integer_text("age").alias("age"), "copies")


def write_split(split: Split, good_path: str, bad_path: str) -> Split:
    """Writes the typed rows and the quarantine as Parquet and returns both read back."""
    split.good.write.mode("errorifexists").parquet(good_path)
    split.bad.write.mode("errorifexists").parquet(bad_path)
    spark = split.good.sparkSession
    return Split(spark.read.parquet(good_path), spark.read.parquet(bad_path))
