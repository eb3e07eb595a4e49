"""The banking dataset as five Parquet tables under one root.

``read_dataset`` binds ``root/<table>`` (or ``root/<table>.parquet``) for each
of account, corporate, retail, trx and str and checks the stored column names
and order; ``write_dataset`` writes each table under ``root/<table>`` and
refuses to touch a root where any table path already exists.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerforge.schemas import BANKING_TABLES
from ledgerforge.sources.paths import exists, move


def table_path(spark: SparkSession, root: str, name: str) -> str:
    """``root/name`` when it exists, else ``root/name.parquet``."""
    root = root.rstrip("/")
    plain = f"{root}/{name}"
    if exists(spark, plain):
        return plain
    suffixed = f"{plain}.parquet"
    if exists(spark, suffixed):
        return suffixed
    raise FileNotFoundError(f"table {name!r} not found under {root}")


def read_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """One stored table; when ``columns`` is given, its names and order must match exactly."""
    df = spark.read.parquet(table_path(spark, root, name))
    if columns is not None and df.columns != list(columns):
        raise ValueError(f"table {name!r} has columns {df.columns}, expected {list(columns)}")
    return df


def read_dataset(spark: SparkSession, root: str, tables: dict[str, list[str]] | None = None) -> dict[str, DataFrame]:
    """The five banking tables with their stored schemas, checked against the declared layout."""
    tables = tables or BANKING_TABLES
    return {name: read_table(spark, root, name, cols) for name, cols in tables.items()}


def register_views(tables: dict[str, DataFrame]) -> None:
    """Makes every table queryable by its name in SQL."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def write_dataset(tables: dict[str, DataFrame], root: str) -> dict[str, str]:
    """Writes each table as Parquet under ``root/<name>``; fails before writing if any path exists.

    Tables are written to a staging folder of this run and moved into place
    when all are complete. A run that is stopped leaves no table behind, and the
    next one writes all of them.
    """
    if not tables:
        return {}
    spark = next(iter(tables.values())).sparkSession
    root = root.rstrip("/")
    targets = {name: f"{root}/{name}" for name in tables}
    taken = [p for p in targets.values() if exists(spark, p)]
    if taken:
        raise FileExistsError(f"refusing to overwrite existing table paths: {taken}")
    staging = f"{root}/_staging-{uuid.uuid4().hex}"
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{staging}/{name}")
    for name, target in targets.items():
        move(spark, f"{staging}/{name}", target)
    return targets


def scan_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: row count, column count and the stored column names joined by commas."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"),
            F.col("row_count").cast("long"),
            F.lit(len(df.columns)).cast("int").alias("column_count"),
            F.lit(",".join(df.columns)).alias("column_names"),
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def count_report(spark: SparkSession, root: str, names: list[str]) -> DataFrame:
    """Row counts read back from ``root/<name>`` for each name."""
    parts = [
        spark.read.parquet(f"{root.rstrip('/')}/{n}").agg(F.count(F.lit(1)).cast("long").alias("row_count"))
        .select(F.lit(n).alias("table_name"), "row_count")
        for n in names
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

