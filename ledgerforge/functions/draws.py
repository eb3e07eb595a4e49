"""Keyed random draws: every value is a pure function of (seed, stream, row key).

Spark's ``rand`` and ``uuid`` depend on partitioning and task order, so a
retried task or a different cluster would produce other rows. Here each draw
hashes ``seed:stream:key`` with MD5 and keeps 52 bits, which are exact both as
a long and as a double. ``stream`` names the column being drawn (for example
``trx.trx_amt``) so that different columns of one row are independent.

    digest = md5(concat_ws(':', seed, stream, key))
    h      = first 13 hex digits of digest, as a 52-bit integer
    u      = h / 2^52, uniform in [0, 1)

All functions return Columns; the ``with_*`` helpers add one to a DataFrame.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerforge.schemas import AMOUNT

TWO_52 = float(2**52)

# The 26 lowercase letters that code columns draw from (acc_a .. acc_z and similar).
LETTERS = list("abcdefghijklmnopqrstuvwxyz")
# The two flag values.
FLAGS = ["0", "1"]
# Currency suffixes: curr_0, curr_1, curr_2.
CURRENCIES = ["0", "1", "2"]


def _key(key: Column | str | list) -> Column:
    if isinstance(key, (list, tuple)):
        return F.concat_ws(":", *[_key(k) for k in key])
    c = F.col(key) if isinstance(key, str) else key
    return c.cast("string")


def digest(seed: int, stream: str, key) -> Column:
    """Hex MD5 of ``seed:stream:key``; ``key`` is a column name, Column or list of them."""
    return F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(stream), _key(key)))


def hash52(seed: int, stream: str, key) -> Column:
    """52-bit non-negative integer draw."""
    return F.conv(F.substring(digest(seed, stream, key), 1, 13), 16, 10).cast("bigint")


def unit(seed: int, stream: str, key) -> Column:
    """Uniform double in [0, 1)."""
    return hash52(seed, stream, key).cast("double") / F.lit(TWO_52)


def uuid_text(d: Column) -> Column:
    """Lowercase 8-4-4-4-12 uuid from a hex digest, with version 4 and variant 8 digits."""
    return F.concat_ws(
        "-",
        F.substring(d, 1, 8),
        F.substring(d, 9, 4),
        F.concat(F.lit("4"), F.substring(d, 14, 3)),
        F.concat(F.lit("8"), F.substring(d, 18, 3)),
        F.substring(d, 21, 12),
    )


def id_value(seed: int, stream: str, key, prefix: str) -> Column:
    """``prefix_uuid`` surrogate key."""
    return F.concat(F.lit(prefix + "_"), uuid_text(digest(seed, stream, key)))


def category_value(seed: int, stream: str, key, values: list[str], prefix: str = "") -> Column:
    """Uniform pick from ``values``, with an optional prefix."""
    if not values:
        raise ValueError("a category needs at least one value")
    n = len(values)
    pick = F.element_at(F.array(*[F.lit(v) for v in values]), (hash52(seed, stream, key) % n + 1).cast("int"))
    return F.concat(F.lit(prefix), pick) if prefix else pick


def int_value(seed: int, stream: str, key, lo: int, hi: int) -> Column:
    """Uniform integer in [lo, hi], both included."""
    if hi < lo:
        raise ValueError("hi must not be below lo")
    return (F.lit(lo) + hash52(seed, stream, key) % (hi - lo + 1)).cast("int")


def amount_value(seed: int, stream: str, key, maximum: int = 100_000_000) -> Column:
    """Uniform whole-cent amount in [0, maximum), as decimal(18,2)."""
    cents = hash52(seed, stream, key) % (int(maximum) * 100)
    return (cents.cast("decimal(20,0)") * F.lit(Decimal("0.01"))).cast(AMOUNT)


def label_value(seed: int, stream: str, key, p: float = 0.4) -> Column:
    """'1' with probability p, else '0'."""
    return F.when(unit(seed, stream, key) < F.lit(float(p)), F.lit("1")).otherwise(F.lit("0"))


def span_seconds(start: str, end: str) -> int:
    from datetime import date

    s = date.fromisoformat(start)
    e = date.fromisoformat(end)
    span = (e - s).days * 86400
    if span <= 0:
        raise ValueError("end must be after start")
    return span


def instant_value(seed: int, stream: str, key, start: str = "2016-01-01", end: str = "2017-03-01") -> Column:
    """Uniform whole-second local timestamp in (start, end], counted back from end at midnight."""
    span = span_seconds(start, end)
    back = hash52(seed, stream, key) % span
    return F.timestamp_add("SECOND", -back, F.lit(end).cast("timestamp_ntz"))


def instant_date(ts: Column) -> Column:
    return ts.cast("date")


def instant_time(ts: Column) -> Column:
    """'HH:mm:ss' of a zone-free timestamp; taken from its text, so no time zone applies."""
    return F.substring(ts.cast("string"), 12, 8)


# DataFrame-level helpers --------------------------------------------------------------


def with_id(df: DataFrame, name: str, key, seed: int, prefix: str, stream: str | None = None) -> DataFrame:
    return df.withColumn(name, id_value(seed, stream or f"id.{prefix}", key, prefix))


def with_category(df: DataFrame, name: str, key, seed: int, values: list[str], prefix: str = "", stream: str | None = None) -> DataFrame:
    return df.withColumn(name, category_value(seed, stream or name, key, values, prefix))


def with_int(df: DataFrame, name: str, key, seed: int, lo: int, hi: int, stream: str | None = None) -> DataFrame:
    return df.withColumn(name, int_value(seed, stream or name, key, lo, hi))


def with_amount(df: DataFrame, name: str, key, seed: int, maximum: int = 100_000_000, stream: str | None = None) -> DataFrame:
    return df.withColumn(name, amount_value(seed, stream or name, key, maximum))


def with_label(df: DataFrame, name: str, key, seed: int, p: float = 0.4, stream: str | None = None) -> DataFrame:
    return df.withColumn(name, label_value(seed, stream or name, key, p))


def with_timestamp(
    df: DataFrame, name: str, key, seed: int, start: str = "2016-01-01", end: str = "2017-03-01",
    stream: str | None = None,
) -> DataFrame:
    """Adds ``name`` (timestamp_ntz), ``name_date`` and ``name_time`` ('HH:mm:ss')."""
    ts = instant_value(seed, stream or name, key, start, end)
    return (
        df.withColumn(name, ts)
        .withColumn(f"{name}_date", instant_date(F.col(name)))
        .withColumn(f"{name}_time", instant_time(F.col(name)))
    )
