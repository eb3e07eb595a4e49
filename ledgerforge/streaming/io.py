"""Streaming sources over stored tables and the exactly-once epoch log."""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ledgerforge.sources.paths import exists, has_file, list_dirs


PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def state_on_disk(spark: SparkSession):
    """Streams started inside keep their state in RocksDB instead of the executors' heaps, unless the session names a provider."""
    if PROVIDER in spark.conf.getAll:
        yield
        return
    spark.conf.set(PROVIDER, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.unset(PROVIDER)


def table_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files at ``path`` read as a stream with the stored schema.

    A folder is watched for new files; a single-file table is read through a
    one-file pattern, since a stream needs a folder or a pattern.
    """
    schema = spark.read.parquet(path).schema
    source = f"{path[:-1]}[{path[-1]}]" if has_file(spark, path) else path
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def epoch_writer(out: str):
    """foreachBatch function writing each micro-batch under ``out/epoch=N/attempt=<id>``."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("errorifexists").parquet(f"{out}/epoch={epoch_id}/attempt={uuid.uuid4().hex}")

    return write


def read_epochs(spark: SparkSession, out: str, schema: StructType | str) -> DataFrame:
    """All committed micro-batches of an epoch log, one attempt per epoch, with an ``epoch`` column.

    The committed attempts are found by listing; they are then read as one
    scan, with ``epoch`` taken from the folder names.
    """
    paths = []
    for e in list_dirs(spark, out):
        if not e.startswith("epoch="):
            continue
        done = [a for a in list_dirs(spark, f"{out}/{e}") if exists(spark, f"{out}/{e}/{a}/_SUCCESS")]
        if done:
            paths.append(f"{out}/{e}/{done[0]}")
    base = spark.createDataFrame([], schema).schema
    if not paths:
        return spark.createDataFrame([], base).withColumn("epoch", F.lit(0).cast("long"))
    full = StructType(list(base.fields) + [StructField("epoch", LongType()), StructField("attempt", StringType())])
    return spark.read.option("basePath", out).schema(full).parquet(*paths).drop("attempt").withMetadata("epoch", {"epochs": len(paths)})


def latest(updates: DataFrame, keys: list[str]) -> DataFrame:
    """For each key, the values from the newest epoch that updated it.

    An epoch has each key once. So the log of a single one, as reading a whole
    table leaves it, is returned as it is, without a shuffle.
    """
    values = [c for c in updates.columns if c not in keys and c != "epoch"]
    if updates.schema["epoch"].metadata.get("epochs") == 1:
        return updates.select(*keys, *values)
    return updates.groupBy(*keys).agg(*[F.max_by(c, "epoch").alias(c) for c in values])


def run_available(query: StreamingQuery) -> StreamingQuery:
    """Waits for a query started with ``trigger(availableNow=True)`` and raises its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
