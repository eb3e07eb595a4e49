"""Reading the document tables, bounded training samples, and small conveniences for Arrow jobs."""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerforge.session import fresh_folder


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` under a data root.

    Also lets Python workers on this machine import the package from where it was imported here.
    """
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(__file__).parents[2]))
    return spark.read.parquet(f"{root}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared folder as Parquet and read again: computed once, and smaller than a checkpoint."""
    folder = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def remainder(doc_id: str, parts: int) -> F.Column:
    """The fold of a document: the checksum of its id as text, modulo ``parts``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts


def bounded_sample(rows: DataFrame, most: int, by: str | None = None, key: str = "doc_id") -> DataFrame:
    """About ``most`` rows at most (with ``by``: of each of its values), the same ones on every run.

    Rows are taken whose hashed key is low enough, so no task gathers them.
    """
    chance = F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1 << 40)) / F.lit(float(1 << 40))
    if by is None:
        return rows.where(chance * rows.count() < most)
    sizes = rows.groupBy(by).agg(F.count(F.lit(1)).alias("rows_of_value"))
    return rows.join(F.broadcast(sizes), by).where(chance * F.col("rows_of_value") < most).drop("rows_of_value")


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """Texts with their label for at most about ``most`` labelled documents.

    Labels are sampled first, so the side sent to every executor is bounded
    by ``most``. Null labels and repeated label rows are left out.
    """
    known = bounded_sample(labels.select("doc_id", F.col(label).alias("label")).dropna().dropDuplicates(["doc_id"]), most)
    return documents.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("text", "label")


def map_arrow(df: DataFrame, function: Callable, schema: str) -> DataFrame:
    """``mapInArrow`` for functions that yield dictionaries of columns.

    Values may be Arrow arrays or anything Arrow can turn into the column type.
    """
    fields = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches):
        for out in function(batches):
            yield pa.RecordBatch.from_arrays([
                out[f.name].cast(f.type) if isinstance(out[f.name], pa.Array) else pa.array(out[f.name], f.type) for f in fields
            ], schema=fields)

    return df.mapInArrow(run, schema)
