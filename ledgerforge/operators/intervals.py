"""Sums over any period from sums of seconds, minutes, hours and days.

A period is put together from the fewest such blocks, so its cost doesn't
grow with the rows inside: a key that holds a third of all rows has one row
per block, like any other.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = 3600
DAY = 86400
UNITS = [1, 60, HOUR, DAY]  # seconds in a second, a minute, an hour and a day


def second_of(at: Column | str) -> Column:
    """Seconds from 1970 to a local timestamp."""
    at = F.col(at) if isinstance(at, str) else at
    return F.unix_date(at.cast("date")).cast("long") * DAY + F.hour(at) * 3600 + F.minute(at) * 60 + F.second(at)


def blocks_around(second: Column) -> Column:
    """The block of each unit that a second lies in, as an array."""
    return F.array(*[F.struct(F.lit(u).alias("unit"), F.floor(second / u).alias("block")) for u in UNITS])


def _blocks(unit: int, start: Column, end: Column) -> Column:
    """The blocks of ``unit`` seconds that fill [start, end), both multiples of the unit."""
    first, last = F.floor(start / unit), F.floor(end / unit) - 1
    numbers = F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<bigint>"))
    return F.transform(numbers, lambda b: F.struct(F.lit(unit).alias("unit"), b.alias("block")))


def period_blocks(start: Column, end: Column) -> Column:
    """[start, end) in blocks: small ones at both ends, larger ones in between.

    A stretch too short to hold a larger block is filled with small ones.
    """
    parts = []
    for unit, larger in zip(UNITS, UNITS[1:], strict=False):
        inner_start = F.least(F.ceil(start / larger) * larger, end)
        inner_end = F.greatest(F.floor(end / larger) * larger, inner_start)
        parts += [_blocks(unit, start, inner_start), _blocks(unit, inner_end, end)]
        start, end = inner_start, inner_end
    return F.concat(*parts, _blocks(UNITS[-1], start, end))


def hours_and_days(start: Column, end: Column) -> Column:
    """The blocks of an hour or a day that hold all of [start, end); the first and the last may reach beyond it."""
    whole = period_blocks(F.ceil(start / HOUR) * HOUR, F.floor(end / HOUR) * HOUR)
    outer = F.array_distinct(F.array(*[F.struct(F.lit(HOUR).alias("unit"), F.floor(at / HOUR).alias("block")) for at in (start, end - 1)]))
    return F.concat(whole, F.filter(outer, lambda b: (b.block * HOUR < start) | ((b.block + 1) * HOUR > end)))
