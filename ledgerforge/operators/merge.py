"""Upserting delivered batches into a stored table by key.

A merge appends the rows that are new or changed, with the time of the merge,
and readers take the row of each key that was merged last. Stored files are
never changed or removed. So a merge may run again, also after it stopped
halfway: it then only adds what is missing. Keys stored once, nearly all, are
read without a shuffle of whole rows.

To drop what later merges replaced, write ``read_merged`` to a new folder and
merge into that one from then on.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from ledgerforge.operators.joins import materialize
from ledgerforge.operators.quality import split_repeated
from ledgerforge.sources.paths import exists

MERGED_AT = "_merged_at"
DIGESTS = ["_digest", "_digest2"]


def _last_rows(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """One row per key: the greatest by ``order``, then by the other columns."""
    single, repeated = split_repeated(df, key)
    columns = [*order, *[c for c in single.columns if c not in (key, *order)]]
    last = repeated.groupBy(key).agg(F.max(F.struct(*columns)).alias("row")).select(key, "row.*")
    return single.unionByName(last)


def _digests(columns: list[str]) -> list[Column]:
    """128 bits that tell rows apart; hashes skip nulls, so these are hashed as flags of their own."""
    values = [*[F.col(c) for c in columns], *[F.col(c).isNull() for c in columns]]
    return [F.xxhash64(*values).alias(DIGESTS[0]), F.xxhash64(F.lit("second"), *values).alias(DIGESTS[1])]


def _compared(batch: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Per key of ``batch``: the digest of its last stored row, null if there is none, and whether every row of the batch equals that one."""
    digests, not_merged = _digests(batch.columns), F.lit(None).cast("timestamp").alias(MERGED_AT)
    rows = batch.select(key, not_merged, *digests).unionByName(stored.select(key, MERGED_AT, *digests))
    is_new = F.col(MERGED_AT).isNull()
    last = [F.max_by(d, MERGED_AT).alias(d) for d in DIGESTS]
    ends = [end(F.when(is_new, F.col(d))).alias(f"{name}{d}") for d in DIGESTS for name, end in (("least", F.min), ("greatest", F.max))]
    is_same = [F.col(d).eqNullSafe(F.col(f"{name}{d}")) for d in DIGESTS for name in ("least", "greatest")]
    found = rows.groupBy(key).agg(*last, *ends).where(F.col(f"least{DIGESTS[0]}").isNotNull())
    return found.select(key, *DIGESTS, reduce(Column.__and__, is_same).alias("is_same"))


def merge_batch(batch: DataFrame, table: str, key: str) -> None:
    """Adds the rows of ``batch`` to the Parquet folder ``table``; they replace stored rows with their key.

    Rows without a key are left out. Of several rows with one key in a batch the greatest counts.
    Rows that the table already holds as they are aren't stored again. They are found by digests, with one look at
    the batch and one at the table; a batch without news ends there.
    """
    spark = batch.sparkSession
    keyed, in_table = batch.where(F.col(key).isNotNull()), None
    if exists(spark, table):
        schema = StructType([*batch.schema.fields, StructField(MERGED_AT, TimestampType())])
        compared = materialize(_compared(keyed, spark.read.schema(schema).parquet(table), key))
        if compared.where("not is_same").isEmpty():
            return
        in_table = compared.where(F.col(DIGESTS[0]).isNotNull()).drop("is_same")
    rows = _last_rows(keyed, key, []).select(*batch.columns)
    if in_table is not None and not in_table.isEmpty():
        rows = rows.select("*", *_digests(batch.columns)).join(in_table, [key, *DIGESTS], "left_anti").select(*batch.columns)
    rows.withColumn(MERGED_AT, F.current_timestamp()).write.mode("append").parquet(table)


def read_merged(spark: SparkSession, table: str, key: str) -> DataFrame:
    """One row per key: the one merged last, with the columns of the batches."""
    return _last_rows(spark.read.parquet(table), key, [MERGED_AT]).drop(MERGED_AT)
