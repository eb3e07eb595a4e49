"""The usage log as headerless comma-separated text.

Appending writes new part files next to what a folder already holds, so a
second run adds its lines without touching the first run's files. Reading
applies the declared six-column schema instead of inferring one, and fails on
lines that do not have it.

Values come back as they were: white space, quotes and line breaks stay, and
a missing value is written as ``\\N`` to differ from an empty one. Text that
begins with a backslash is written with one more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerforge.schemas import USAGE_COLUMNS, USAGE_SCHEMA

TEXT = [field.name for field in USAGE_SCHEMA if field.dataType.simpleString() == "string"]
FORMAT = {
    "header": "false", "nullValue": r"\N", "emptyValue": "", "escape": '"',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def append_csv(df: DataFrame, folder: str) -> None:
    """Appends every row as comma-separated text, no header, columns in table order."""
    text = {c: F.when(F.startswith(c, F.lit("\\")), F.concat(F.lit("\\"), c)).otherwise(F.col(c)) for c in TEXT}
    df.select(*USAGE_COLUMNS).withColumns(text).write.mode("append").options(**FORMAT).option("quoteAll", "true").csv(folder)


def read_usage_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Reads headerless usage-log text with the declared schema."""
    lines = spark.read.schema(USAGE_SCHEMA).options(**FORMAT).option("multiLine", "true").option("mode", "FAILFAST").csv(folder)
    return lines.withColumns({c: F.when(F.startswith(c, F.lit("\\\\")), F.substr(c, F.lit(2))).otherwise(F.col(c)) for c in TEXT})
