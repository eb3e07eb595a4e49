"""Small reshapes of whole tables: all-string form, instant split, threshold replacement, date text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerforge.functions.text import day_text, event_timestamp, iso_date


def as_strings(df: DataFrame) -> DataFrame:
    """Every column cast to string, names and order kept; nulls stay null."""
    return df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])


def split_timestamp(df: DataFrame, date_col: str, time_col: str, prefix: str = "event") -> DataFrame:
    """Adds ``<prefix>_ts`` (local timestamp of date and time text), ``_date`` and ``_time``."""
    ts = event_timestamp(date_col, time_col)
    return (
        df.withColumn(f"{prefix}_ts", ts)
        .withColumn(f"{prefix}_date", F.col(f"{prefix}_ts").cast("date"))
        .withColumn(f"{prefix}_time", F.substring(F.col(f"{prefix}_ts").cast("string"), 12, 8))
    )


def replace_below(df: DataFrame, column: str, threshold, value) -> DataFrame:
    """Values below ``threshold`` become ``value``; others (and nulls) are kept."""
    c = F.col(column)
    return df.withColumn(column, F.when(c < F.lit(threshold), F.lit(value)).otherwise(c).cast(df.schema[column].dataType))


def with_date_text(df: DataFrame, name: str, date_col: str) -> DataFrame:
    """Unpadded 'Y-M-D' text of a 'YYYY-MM-DD' column; null when that text is not a date."""
    return df.withColumn(name, day_text(iso_date(date_col)))
