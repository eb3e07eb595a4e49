"""The phone-usage log: generation, loading, CSV append and usage reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerforge.functions.draws import category_value, int_value
from ledgerforge.functions.reshape import replace_below
from ledgerforge.functions.text import loose_date
from ledgerforge.plans import sqltext as q
from ledgerforge.schemas import USAGE_COLUMNS
from ledgerforge.session import fresh_folder
from ledgerforge.sources.csvlog import append_csv, read_usage_csv
from ledgerforge.sources.dataset import read_table

# Phone brands the usage log draws from, in this order.
PHONE_BRANDS = ["Huawei", "MI", "Apple", "Samsung", "Meizu", "Lenovo", "Oppo", "Nokia"]
# Ages are drawn from 0 to 69; those under 15 are recorded as 85.
AGE_SPAN = 70
YOUNG = 15
RECODED_AGE = 85


def usage_log(spark: SparkSession, n: int, seed: int = 131, partitions: int | None = None) -> DataFrame:
    """n usage-log lines with ids 1..n; every value is a keyed draw on the id."""
    base = spark.range(1, n + 1, 1, partitions) if partitions else spark.range(1, n + 1)
    k = F.col("id")
    lines = base.select(
        k.cast("long").alias("id"),
        F.concat(F.lit("Role"), int_value(seed, "platform.username", k, 0, 99).cast("string")).alias("username"),
        int_value(seed, "platform.userage", k, 0, AGE_SPAN - 1).alias("userage"),
        category_value(seed, "platform.phone_type", k, PHONE_BRANDS).alias("phone_type"),
        int_value(seed, "platform.click", k, 0, 19).alias("click"),
        F.concat_ws(
            "-", F.lit("2016"),
            int_value(seed, "platform.login_month", k, 1, 12).cast("string"),
            int_value(seed, "platform.login_day", k, 0, 30).cast("string"),
        ).alias("login_time"),
    )
    return replace_below(lines, "userage", YOUNG, RECODED_AGE)


def generate_usage_log(spark: SparkSession, n: int, seed: int, folder: str) -> DataFrame:
    """Appends n generated lines to ``folder`` as headerless CSV; returns these n lines."""
    lines = usage_log(spark, n, seed)
    append_csv(lines, folder)
    return lines


def load_usage_log(log: DataFrame) -> DataFrame:
    """The six columns unchanged plus login_date where the login text is a real date."""
    return log.select(*USAGE_COLUMNS, loose_date("login_time").alias("login_date"))


def load_usage_log_text(spark: SparkSession, folder: str) -> DataFrame:
    """Reads headerless CSV usage-log files with the declared schema and types the login day."""
    return load_usage_log(read_usage_csv(spark, folder))


def usage_by_phone_type(log: DataFrame) -> DataFrame:
    """Per phone type: lines, distinct users, clicks and mean age."""
    return log.groupBy("phone_type").agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.count_distinct("username").cast("long").alias("users"),
        F.sum("click").cast("long").alias("clicks"),
        F.avg("userage").cast("double").alias("mean_age"),
    )


def daily_logins(log: DataFrame) -> DataFrame:
    """Per login day (null for unreadable days): lines, distinct users and clicks."""
    return log.groupBy(loose_date("login_time").alias("login_date")).agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.count_distinct("username").cast("long").alias("users"),
        F.sum("click").cast("long").alias("clicks"),
    )


# Jobs over a dataset root ---------------------------------------------------------------


def _platform(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "platform", USAGE_COLUMNS)


def run_usage_by_phone_type(spark, root):
    return usage_by_phone_type(_platform(spark, root))


def run_daily_logins(spark, root):
    return daily_logins(_platform(spark, root))


def run_load_usage_log(spark, root):
    return load_usage_log(_platform(spark, root))


def run_csv_append_sink(spark, root):
    """Appends the usage log twice to a new folder and reads the folder back."""
    log = _platform(spark, root)
    folder = fresh_folder(spark, "usage-csv")
    append_csv(log, folder)
    append_csv(log, folder)
    return read_usage_csv(spark, folder)


def run_gen_usage_log(spark, root):
    """Generates as many lines as the stored log holds and appends them to a new folder."""
    n = _platform(spark, root).count()
    return generate_usage_log(spark, n, 131, fresh_folder(spark, "usage-gen"))


# Reference SQL (DuckDB dialect).

USAGE_BY_PHONE_TYPE_SQL = """
SELECT phone_type, count(*)::BIGINT AS lines, count(DISTINCT username)::BIGINT AS users,
       sum(click)::BIGINT AS clicks, avg(userage)::DOUBLE AS mean_age
FROM platform GROUP BY phone_type
"""

DAILY_LOGINS_SQL = f"""
SELECT {q.loose_date('login_time')} AS login_date, count(*)::BIGINT AS lines,
       count(DISTINCT username)::BIGINT AS users, sum(click)::BIGINT AS clicks
FROM platform GROUP BY 1
"""

LOAD_USAGE_LOG_SQL = f"""
SELECT id, username, userage, phone_type, click, login_time, {q.loose_date('login_time')} AS login_date
FROM platform
"""

CSV_APPEND_SINK_SQL = """
SELECT id, username, userage, phone_type, click, login_time FROM platform
UNION ALL
SELECT id, username, userage, phone_type, click, login_time FROM platform
"""


def _h(stream: str) -> str:
    return f"CAST('0x' || substr(md5('131:{stream}:' || CAST(id AS VARCHAR)), 1, 13) AS BIGINT)"


_BRANDS = "[" + ", ".join(f"'{b}'" for b in PHONE_BRANDS) + "]"

GEN_USAGE_LOG_SQL = f"""
WITH o AS (SELECT unnest(generate_series(1, (SELECT count(*) FROM platform))) AS id)
SELECT id::BIGINT AS id, 'Role' || CAST({_h('platform.username')} % 100 AS VARCHAR) AS username,
       (CASE WHEN {_h('platform.userage')} % {AGE_SPAN} < {YOUNG} THEN {AGE_SPAN + YOUNG}
             ELSE {_h('platform.userage')} % {AGE_SPAN} END)::INTEGER AS userage,
       {_BRANDS}[({_h('platform.phone_type')} % {len(PHONE_BRANDS)})::INTEGER + 1] AS phone_type,
       ({_h('platform.click')} % 20)::INTEGER AS click,
       '2016-' || CAST(1 + {_h('platform.login_month')} % 12 AS VARCHAR) || '-'
           || CAST({_h('platform.login_day')} % 31 AS VARCHAR) AS login_time
FROM o
"""
