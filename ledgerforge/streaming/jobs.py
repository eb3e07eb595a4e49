"""The streaming jobs.

Each job has a ``*_stream`` function building the streaming DataFrame, a
``start_*`` function that starts it against a result folder and a checkpoint
folder, and a ``*_result`` function reading the final answer from the result
folder. ``run_*`` functions do all three over a dataset root with
``availableNow`` triggers, which process everything present and stop.

State sizes: the counters keep one row per case, user or (day, currency).
Redelivery removal in the daily volume keeps every transaction id seen, since
a copy may arrive any time later; on a cluster this state belongs in the
RocksDB state store (``spark.sql.streaming.stateStore.providerClass``). The
related-transaction join keeps both its inputs, because a report can make a
customer a party long after that customer's transactions arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerforge.functions.text import decimal_text, event_timestamp
from ledgerforge.schemas import TOTAL, TRX_COLUMNS
from ledgerforge.session import fresh_folder
from ledgerforge.sources.dataset import read_table, table_path
from ledgerforge.streaming.io import epoch_writer, latest, read_epochs, run_available, table_stream


def _start_updates(agg: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    w = agg.writeStream.outputMode("update").foreachBatch(epoch_writer(out)).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


# Case counts ------------------------------------------------------------------------------


def case_counts_stream(cases: DataFrame) -> DataFrame:
    """Running line count per case id (null ids form one group)."""
    return cases.groupBy("ins_id").agg(F.count(F.lit(1)).cast("long").alias("lines"))


def start_case_counts(cases: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    return _start_updates(case_counts_stream(cases), out, checkpoint, available_now)


def case_counts_result(spark: SparkSession, out: str) -> DataFrame:
    per_case = latest(read_epochs(spark, out, case_counts_stream_schema()), ["ins_id"])
    return per_case.agg(
        F.coalesce(F.sum("lines"), F.lit(0)).cast("long").alias("case_lines"),
        F.count(F.lit(1)).cast("long").alias("distinct_cases"),
    )


def case_counts_stream_schema():
    return "ins_id string, lines long"


# Usage counts -----------------------------------------------------------------------------


def usage_counts_stream(log: DataFrame) -> DataFrame:
    return log.groupBy("username").agg(
        F.count(F.lit(1)).cast("long").alias("lines"), F.sum("click").cast("long").alias("clicks")
    )


def start_usage_counts(log: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    return _start_updates(usage_counts_stream(log), out, checkpoint, available_now)


def usage_counts_result(spark: SparkSession, out: str) -> DataFrame:
    return latest(read_epochs(spark, out, "username string, lines long, clicks long"), ["username"])


# Daily volume -----------------------------------------------------------------------------


def daily_volume_stream(trx: DataFrame) -> DataFrame:
    """Per event day and currency: distinct transactions and their readable amounts.

    No watermark: a row dated weeks or years behind the newest still counts
    in its own day, and a redelivered copy is dropped whenever it arrives.
    """
    timed = trx.withColumn("event_ts", event_timestamp("trx_date", "trx_time")).where(F.col("event_ts").isNotNull())
    return (
        timed.dropDuplicates(["trx_id"])
        .groupBy(F.col("event_ts").cast("date").alias("event_day"), F.col("trx_curr"))
        .agg(
            F.count(F.lit(1)).cast("long").alias("trx_count"),
            F.coalesce(F.sum(decimal_text("trx_amt")), F.lit(0)).cast(TOTAL).alias("total_amt"),
        )
    )


def start_daily_volume(trx: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    return _start_updates(daily_volume_stream(trx), out, checkpoint, available_now)


def daily_volume_result(spark: SparkSession, out: str) -> DataFrame:
    schema = "event_day date, trx_curr string, trx_count long, total_amt decimal(28,2)"
    return latest(read_epochs(spark, out, schema), ["event_day", "trx_curr"])


# Case alerts ------------------------------------------------------------------------------


def case_alerts_stream(cases: DataFrame, trx: DataFrame) -> DataFrame:
    """One alert per (case, reported transaction); '1' wins over '0' over null as lines arrive."""
    lines = cases.where(F.col("ins_id").isNotNull()).select("ins_id", "trx_id", "label")
    facts = trx.select("trx_id", "cust_id", "target_cust_id", "trx_amt")
    return lines.join(facts, "trx_id", "inner").groupBy("ins_id", "trx_id").agg(
        F.max(F.struct("cust_id", "target_cust_id", "trx_amt")).alias("t"),
        F.max((F.col("label") == "1").cast("int")).alias("ones"),
        F.max((F.col("label") == "0").cast("int")).alias("zeros"),
    ).select(
        "ins_id", "trx_id", "t.cust_id", "t.target_cust_id", "t.trx_amt",
        F.when(F.col("ones") == 1, "1").when(F.col("zeros") == 1, "0").alias("label"),
    )


def start_case_alerts(cases: DataFrame, trx: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    return _start_updates(case_alerts_stream(cases, trx), out, checkpoint, available_now)


def case_alerts_result(spark: SparkSession, out: str) -> DataFrame:
    schema = "ins_id string, trx_id string, cust_id string, target_cust_id string, trx_amt string, label string"
    return latest(read_epochs(spark, out, schema), ["ins_id", "trx_id"])


# Related transactions ---------------------------------------------------------------------


#: State partitions that one customer's transactions are spread over; each party waits once in all of them.
SALTS = 16


def related_stream(trx: DataFrame, trx_again: DataFrame, cases: DataFrame) -> DataFrame:
    """Transactions of parties, emitted once per stored copy as transactions and reports arrive.

    Two stream-stream joins: case lines meet transactions to yield parties
    (deduplicated, so a party is announced once), and parties meet
    transactions on cust_id. Each side's rows wait in state for the other,
    so order of arrival does not matter.
    """
    reported = cases.select(F.col("trx_id").alias("rid")).join(
        trx.select("trx_id", "cust_id", "target_cust_id"), F.col("rid") == F.col("trx_id"), "inner"
    )
    parties = (
        reported.select(F.explode(F.array("cust_id", "target_cust_id")).alias("party"))
        .where(F.col("party").isNotNull())
        .dropDuplicates(["party"])
    )
    salted = trx_again.withColumn("salt", F.pmod(F.hash("trx_id"), F.lit(SALTS)))
    spread = parties.withColumn("party_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    met = (F.col("cust_id") == F.col("party")) & (F.col("salt") == F.col("party_salt"))
    return salted.join(spread, met, "inner").select(*TRX_COLUMNS)


def start_related(trx: DataFrame, trx_again: DataFrame, cases: DataFrame, out: str, checkpoint: str,
                  available_now: bool = True):
    w = (
        related_stream(trx, trx_again, cases).writeStream.outputMode("append").format("parquet")
        .option("path", out).option("checkpointLocation", checkpoint)
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def related_result(spark: SparkSession, out: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(out)


# Jobs over a dataset root -----------------------------------------------------------------


def _folders(spark: SparkSession, name: str) -> tuple[str, str]:
    base = fresh_folder(spark, name)
    return f"{base}/out", f"{base}/checkpoint"


def _stream(spark, root, name):
    return table_stream(spark, table_path(spark, root, name))


def run_streaming_case_counts(spark, root):
    out, ck = _folders(spark, "stream-case-counts")
    run_available(start_case_counts(_stream(spark, root, "str"), out, ck))
    return case_counts_result(spark, out)


def run_streaming_usage_counts(spark, root):
    out, ck = _folders(spark, "stream-usage-counts")
    run_available(start_usage_counts(_stream(spark, root, "platform"), out, ck))
    return usage_counts_result(spark, out)


def run_streaming_daily_volume(spark, root):
    out, ck = _folders(spark, "stream-daily-volume")
    run_available(start_daily_volume(_stream(spark, root, "trx"), out, ck))
    return daily_volume_result(spark, out)


def run_streaming_case_alerts(spark, root):
    out, ck = _folders(spark, "stream-case-alerts")
    run_available(start_case_alerts(_stream(spark, root, "str"), read_table(spark, root, "trx"), out, ck))
    return case_alerts_result(spark, out)


def run_streaming_related_transactions(spark, root):
    out, ck = _folders(spark, "stream-related")
    trx_path = table_path(spark, root, "trx")
    schema = spark.read.parquet(trx_path).schema
    run_available(start_related(table_stream(spark, trx_path), table_stream(spark, trx_path),
                                _stream(spark, root, "str"), out, ck))
    return related_result(spark, out, schema)
