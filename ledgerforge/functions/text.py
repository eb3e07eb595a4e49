"""Parsing the banking feed's text columns into typed values.

Every parser returns null instead of failing, so one unreadable value never
stops a job; callers decide whether a null means "missing" or "bad" by also
looking at the raw text. All are built-in expressions and stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerforge.schemas import AMOUNT

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
ISO_TIME = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
LOOSE_DATE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
INTEGER = r"^[+-]?[0-9]+\z"
DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_date(c: Column | str) -> Column:
    """'YYYY-MM-DD' text that is a real calendar date, as a date; otherwise null."""
    c = _c(c)
    return F.when(c.rlike(ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))


def iso_time_ok(c: Column | str) -> Column:
    """True when the text is a valid 'HH:mm:ss' time of day."""
    return F.coalesce(_c(c).rlike(ISO_TIME), F.lit(False))


def loose_date(c: Column | str) -> Column:
    """Year-month-day text with 1- or 2-digit month and day, as a date when it is one."""
    c = _c(c)
    return F.when(c.rlike(LOOSE_DATE), F.try_to_date(c, "yyyy-M-d"))


def event_timestamp(date_text: Column | str, time_text: Column | str) -> Column:
    """Local timestamp (no zone) of date and time text; null if either is invalid.

    Built from its parts, so no session time zone or daylight-saving gap can
    shift it.
    """
    d = iso_date(date_text)
    t = _c(time_text)
    return F.when(
        d.isNotNull() & iso_time_ok(t),
        F.try_make_timestamp_ntz(
            F.year(d), F.month(d), F.dayofmonth(d),
            F.substring(t, 1, 2).cast("int"),
            F.substring(t, 4, 2).cast("int"),
            F.substring(t, 7, 2).cast("int"),
        ),
    )


def event_second(date_text: Column | str, time_text: Column | str) -> Column:
    """Seconds from 1970 to the ``event_timestamp`` of the texts, each of which is read once; null if either is invalid."""
    t = _c(time_text)
    hour, minute, second = (F.substring(t, at, 2).cast("int") for at in (1, 4, 7))
    return F.when(iso_time_ok(t), F.unix_date(iso_date(date_text)).cast("long") * 86400 + hour * 3600 + minute * 60 + second)


def decimal_text(c: Column | str) -> Column:
    """Decimal text (sign, digits, point, exponent; spaces trimmed) rounded half up to cents.

    Null, empty or unreadable text, and values needing more than 16 integer
    digits, give null.
    """
    t = F.trim(_c(c))
    return F.when(t.rlike(DECIMAL), t.try_cast(AMOUNT))


def amount_is_bad(c: Column | str) -> Column:
    """True for non-empty amount text that cannot be read as a cents amount."""
    c = _c(c)
    return c.isNotNull() & (c != "") & decimal_text(c).isNull()


def integer_text(c: Column | str) -> Column:
    """Trimmed integer text as an int; anything else null."""
    t = F.trim(_c(c))
    return F.when(t.rlike(INTEGER), t.try_cast("int"))


def day_text(d: Column | str) -> Column:
    """Unpadded 'Y-M-D' text of a date, the usage log's login form (2016-03-07 -> '2016-3-7')."""
    d = _c(d)
    return F.when(
        d.isNotNull(),
        F.concat_ws("-", F.year(d).cast("string"), F.month(d).cast("string"), F.dayofmonth(d).cast("string")),
    )
