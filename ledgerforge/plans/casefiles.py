"""Case files: one self-contained JSON document per case, to hand over to investigators or authorities.

A document holds the case's lines, the transactions they report, and the
customers on either side of those with all their stored rows. Only rows that
some case needs are shuffled; the transactions and customer tables are cut
down to them where they are read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerforge.operators.joins import broadcast_bounded, materialize
from ledgerforge.plans.investigation import reported_ids
from ledgerforge.schemas import CASE_COLUMNS, CORPORATE_COLUMNS, RETAIL_COLUMNS, TRX_COLUMNS
from ledgerforge.session import fresh_folder
from ledgerforge.sources.dataset import read_table


def _rows(columns: list[str]) -> str:
    return "array<struct<" + ", ".join(f"{c}: string" for c in columns) + ">>"


PARTIES = f"array<struct<cust_id: string, retail: {_rows(RETAIL_COLUMNS)}, corporate: {_rows(CORPORATE_COLUMNS)}>>"
DOCUMENT = f"ins_id string, lines {_rows(CASE_COLUMNS)}, transactions {_rows(TRX_COLUMNS)}, parties {PARTIES}, unreadable string"


def case_documents(trx: DataFrame, cases: DataFrame, retail: DataFrame, corporate: DataFrame) -> DataFrame:
    """ins_id and ``document``, the case as JSON text, for every case with an id. Null columns are left out of it."""
    n = cases.count()
    filed = cases.where("ins_id is not null")

    def listed(df: DataFrame, key: str, columns: list[str], name: str) -> DataFrame:
        return df.groupBy(key).agg(F.collect_list(F.struct(*columns)).alias(name))

    # copies of a transaction are equal, so any of them will do
    reported = trx.join(broadcast_bounded(reported_ids(filed), n), "trx_id", "left_semi").dropDuplicates(["trx_id"])
    held = materialize(filed.select("ins_id", "trx_id").distinct().join(reported, "trx_id"))
    involved = materialize(
        held.select("ins_id", F.explode(F.array("cust_id", "target_cust_id")).alias("cust_id")).where("cust_id is not null").distinct()
    )
    # each case line names at most two customers
    wanted = broadcast_bounded(involved.select("cust_id").distinct(), 2 * n)
    known = [
        listed(table.join(wanted, "cust_id", "left_semi"), "cust_id", columns, name)
        for table, columns, name in ((retail, RETAIL_COLUMNS, "retail"), (corporate, CORPORATE_COLUMNS, "corporate"))
    ]
    parties = reduce(lambda df, rows: df.join(rows, "cust_id", "left"), known, involved).withColumns(
        {name: F.coalesce(name, F.array()) for name in ("retail", "corporate")}
    )
    parts = [
        listed(filed, "ins_id", CASE_COLUMNS, "lines"), listed(held, "ins_id", TRX_COLUMNS, "transactions"),
        listed(parties, "ins_id", ["cust_id", "retail", "corporate"], "parties"),
    ]
    whole = reduce(lambda df, part: df.join(part, "ins_id", "left"), parts).withColumns(
        {name: F.coalesce(name, F.array()) for name in ("transactions", "parties")}
    )
    return whole.select("ins_id", F.to_json(F.struct("ins_id", "lines", "transactions", "parties")).alias("document"))


def write_case_files(documents: DataFrame, folder: str) -> None:
    """Writes one document per line to a new folder."""
    documents.select("document").write.text(folder)


def read_case_files(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The readable documents with the lengths of their lists, and the text of those that cannot be read."""
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "unreadable"}
    read = spark.read.text(folder).select(F.col("value").alias("document"), F.from_json("value", DOCUMENT, options).alias("d"))
    good = F.col("d.unreadable").isNull() & F.col("d.ins_id").isNotNull() & F.col("d.lines").isNotNull()
    sizes = [F.size(f"d.{part}").cast("long").alias(name) for part, name in (("lines", "line_count"), ("transactions", "trx_count"), ("parties", "party_count"))]
    return read.where(good).select("d.ins_id", "document", *sizes), read.where(~good).select("document")


def run_case_files(spark, root):
    folder = fresh_folder(spark, "case-files")
    write_case_files(case_documents(*[read_table(spark, root, name) for name in ("trx", "str", "retail", "corporate")]), folder)
    return read_case_files(spark, folder)[0]
