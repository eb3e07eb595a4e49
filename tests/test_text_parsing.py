"""Text parsers against a plain-Python reading of the same rules, over generated strings."""

import datetime as dt
import random
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from pyspark.sql import functions as F

from ledgerforge.functions import text as tx
from ledgerforge.operators.intervals import second_of

RNG = random.Random(7)


def _decimal_like():
    parts = [RNG.choice(["", "+", "-", " "])]
    parts.append("".join(RNG.choice("0123456789") for _ in range(RNG.randint(0, 18))))
    if RNG.random() < 0.7:
        parts.append(".")
        parts.append("".join(RNG.choice("0123456789") for _ in range(RNG.randint(0, 12))))
    if RNG.random() < 0.2:
        parts.append(RNG.choice("eE") + RNG.choice(["", "+", "-"]) + str(RNG.randint(0, 20)))
    if RNG.random() < 0.05:
        parts.append(RNG.choice([",", "x", " ", "..", "e"]))
    return "".join(parts) + RNG.choice(["", "", " "])


def _py_decimal(s):
    if s is None:
        return None
    t = s.strip(" ")
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return None
    try:
        v = Decimal(t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return None if abs(v) >= Decimal(10) ** 16 else v


def _date_like(loose):
    y = RNG.choice(["2016", "1999", "2000", "1900", "2017", "216", "20160"])
    width = (1, 2) if loose else (2, 2)
    m = str(RNG.randint(0, 13)).zfill(RNG.choice(width))
    d = str(RNG.randint(0, 32)).zfill(RNG.choice(width))
    sep = RNG.choice(["-", "-", "-", "/"])
    return f"{y}{sep}{m}{sep}{d}"


def _py_date(s, pattern):
    if s is None or not re.fullmatch(pattern, s):
        return None
    y, m, d = (int(x) for x in s.split("-"))
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def _time_like():
    return ":".join(str(RNG.randint(0, 61)).zfill(RNG.choice([1, 2, 2])) for _ in range(RNG.choice([2, 3, 3])))


def _py_time_ok(s):
    if s is None or not re.fullmatch(r"[0-9]{2}:[0-9]{2}:[0-9]{2}", s):
        return False
    h, m, sec = (int(x) for x in s.split(":"))
    return h < 24 and m < 60 and sec < 60


def test_parsers_agree_with_python(spark):
    rows = [(_decimal_like(), _date_like(False), _date_like(True), _time_like()) for _ in range(4000)]
    # odd rows made up for the test: nulls, empty and blank text
    rows += [(None, None, None, None), ("", "", "", ""), ("   ", " 2016-01-01", "2016-1-1 ", " 01:02:03")]
    df = spark.createDataFrame(rows, "amt string, iso string, loose string, tm string")
    out = df.select(
        "amt", "iso", "loose", "tm",
        tx.decimal_text("amt").alias("amt_v"), tx.iso_date("iso").alias("iso_v"),
        tx.loose_date("loose").alias("loose_v"), tx.iso_time_ok("tm").alias("tm_ok"),
        tx.integer_text(F.regexp_replace("amt", r"\..*", "")).alias("int_v"),
    ).collect()
    for r in out:
        assert r.amt_v == _py_decimal(r.amt), r.amt
        assert r.iso_v == _py_date(r.iso, r"[0-9]{4}-[0-9]{2}-[0-9]{2}"), r.iso
        assert r.loose_v == _py_date(r.loose, r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"), r.loose
        assert r.tm_ok == _py_time_ok(r.tm), r.tm
    ints = [(re.sub(r"\..*", "", r.amt) if r.amt is not None else None, r.int_v) for r in out]
    for raw, got in ints:
        t = raw.strip(" ") if raw is not None else None
        want = int(t) if t is not None and re.fullmatch(r"[+-]?[0-9]+", t) and -2**31 <= int(t) < 2**31 else None
        assert got == want, raw


def test_event_second_agrees_with_event_timestamp(spark):
    """Dates and times made up for the test, some of them broken."""
    days = ["2016-02-29", "2015-02-29", "1969-12-31", "0001-01-01", "9999-12-31", "2016-1-1", "", None]
    times = ["00:00:00", "23:59:59", "24:00:00", "1:02:03", None]
    rows = spark.createDataFrame([(d, t) for d in days for t in times], "d string, t string")
    both = rows.select(tx.event_second("d", "t").alias("got"), second_of(tx.event_timestamp("d", "t")).alias("want")).collect()
    assert [r.got for r in both] == [r.want for r in both]
    assert sum(r.got is not None for r in both) == 8
