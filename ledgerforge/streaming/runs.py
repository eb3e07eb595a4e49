"""Runs of activity on a stream, however late its rows arrive.

A run is a longest row of a key's transactions in which none comes more than a
given time after the one before. Two reports follow from it: bursts of a
customer, parted by some quiet hours, and dormant accounts, whose runs are
parted by half a year.

The state holds runs, not transactions, and those of many keys together. A late row can extend
a run, join two, or start one in between; each change is written to the epoch
log as it happens, and a run that is no longer there as one of zero
transactions. So the log's newest entries are the result at any time.
Transaction ids are kept in the state store to skip redelivered copies.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerforge.functions.text import decimal_text, event_second
from ledgerforge.operators.intervals import DAY
from ledgerforge.plans import sqltext as q
from ledgerforge.schemas import TOTAL
from ledgerforge.session import fresh_folder
from ledgerforge.sources.dataset import table_path
from ledgerforge.streaming.io import epoch_writer, latest, read_epochs, run_available, state_on_disk, table_stream

QUIET_HOURS = 6
DORMANT_DAYS = 180
#: Keys share this many entries of the state, as each entry costs a call of its own.
GROUPS = 8192
STATE = "id array<string>, started array<long>, ended array<long>, n array<long>, cents array<long>, trx_id array<string>, cust_id array<string>"
RUN = "id string, started long, ended long, n long, cents long, trx_id string, cust_id string, silent_since long"
COLUMNS = [field.split()[0] for field in RUN.split(", ")]
#: So many Arrow batches of one entry are made into runs at a time, which bounds the memory that a busy key takes.
FRAMES = 20


def joined_runs(runs: list[tuple], gap: int) -> list[tuple]:
    """Runs (started, ended, n, cents, first trx_id, its cust_id), joined where at most ``gap`` seconds lie between them."""
    found = []
    for run in sorted(runs, key=lambda run: (run[0], run[4] or "")):
        if found and run[0] - found[-1][1] <= gap:
            started, ended, n, cents, trx_id, cust_id = found[-1]
            found[-1] = started, max(ended, run[1]), n + run[2], cents + run[3], trx_id, cust_id
        else:
            found.append(run)
    return found


def runs_within(frames: list[pd.DataFrame], gap: int) -> pd.DataFrame:
    """The runs of each id that these transactions make up by themselves, with the end of the run before."""
    one, second, cents, trx_id, cust_id = (np.concatenate([frame[c].to_numpy() for frame in frames]) for c in ("id", "second", "cents", "trx_id", "cust_id"))
    keys = pa.table([pa.array(one, pa.string()), pa.array(second), pa.array(trx_id, pa.string())], ["id", "second", "trx_id"])
    order = pc.sort_indices(keys, [(c, "ascending") for c in keys.column_names]).to_numpy()
    one, second = one[order], second[order]
    first = np.flatnonzero(np.r_[True, (one[1:] != one[:-1]) | (np.diff(second) > gap)])
    after = np.r_[first[1:], len(order)]
    head, one, ended = order[first], one[first], second[after - 1]
    silent_since = pd.arrays.IntegerArray(np.r_[0, ended[:-1]], np.r_[True, one[1:] != one[:-1]])
    runs = one, second[first], ended, after - first, np.add.reduceat(cents[order], first), trx_id[head], cust_id[head], silent_since
    return pd.DataFrame(dict(zip(COLUMNS, runs, strict=True)))


def runs_stream(trx: DataFrame, key: str, gap: int, with_first: bool = True) -> DataFrame:
    """Every new or changed run per ``key``, with the end of the run before it; a run that is gone has no transactions.

    Without ``with_first`` the first transaction's trx_id and cust_id stay null, and no texts but the keys go to the runs.
    """

    def with_silence(runs: list[tuple]) -> set[tuple]:
        return {(*run, before) for run, before in zip(runs, [None, *[run[1] for run in runs]], strict=False)}

    def update(group, frames, state):
        parts = [runs_within(some, gap) for some in iter(lambda: list(islice(frames, FRAMES)), [])]
        if len(parts) == 1 and not state.exists:
            state.update(tuple(parts[0][c].tolist() for c in COLUMNS[:-1]))
            yield parts[0]
            return
        runs, new, rows = defaultdict(list), defaultdict(list), []
        for one, *run in zip(*state.get, strict=True) if state.exists else []:
            runs[one].append(tuple(run))
        for part in parts:
            for one, *run in zip(*[part[c].tolist() for c in COLUMNS[:-1]], strict=True):
                new[one].append(tuple(run))
        for one, added in new.items():
            old, runs[one] = runs[one], joined_runs(runs[one] + added, gap)
            changed = with_silence(runs[one]) - with_silence(old)
            gone = {run[0] for run in old} - {run[0] for run in runs[one]}
            rows += [(one, *run) for run in changed] + [(one, start, start, 0, 0, None, None, None) for start in gone]
        state.update(tuple(list(column) for column in zip(*[(one, *run) for one, found in runs.items() for run in found], strict=True)))
        yield pd.DataFrame(rows, columns=COLUMNS).astype({"silent_since": "Int64"})

    second = event_second("trx_date", "trx_time")
    cents = (F.coalesce(decimal_text("trx_amt"), F.lit(0)) * 100).cast("long")
    nothing = F.lit(None).cast("string")
    once = (
        trx.select(F.col(key).alias("id"), "trx_id", (F.col("cust_id") if with_first else nothing).alias("cust_id"), second.alias("second"), cents.alias("cents"))
        .where("id is not null and second is not null").dropDuplicates(["trx_id"])
    )
    return (
        (once if with_first else once.withColumn("trx_id", nothing))
        .withColumn("group", F.pmod(F.xxhash64("id"), F.lit(GROUPS)))
        .groupBy("group").applyInPandasWithState(update, RUN, STATE, "append", "NoTimeout")
    )


def start_runs(trx: DataFrame, key: str, gap: int, out: str, checkpoint: str, available_now: bool = True, with_first: bool = True):
    writer = runs_stream(trx, key, gap, with_first).writeStream.outputMode("append").foreachBatch(epoch_writer(out)).option("checkpointLocation", checkpoint)
    with state_on_disk(trx.sparkSession):
        return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def current_runs(spark: SparkSession, out: str) -> DataFrame:
    """The runs as they stand after the newest micro-batch."""
    return latest(read_epochs(spark, out, RUN), ["id", "started"]).where("n > 0")


def _instant(second: str) -> Column:
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=F.col(second))


def activity_bursts(spark: SparkSession, out: str) -> DataFrame:
    """Bursts of each customer, from a log of runs by cust_id."""
    return current_runs(spark, out).select(
        F.col("id").alias("cust_id"), _instant("started").alias("started"), _instant("ended").alias("ended"),
        F.col("n").alias("trx_count"), (F.col("cents").cast("decimal(26,0)") / 100).cast(TOTAL).alias("total_amt"),
    )


def dormant_accounts(spark: SparkSession, out: str) -> DataFrame:
    """Alerts for accounts that woke after a long silence, from a log of runs by account_id."""
    return current_runs(spark, out).where("silent_since is not null").select(
        F.col("id").alias("account_id"), _instant("started").alias("woke_at"), _instant("silent_since").alias("silent_since"), "trx_id", "cust_id"
    )


def start_activity_bursts(trx: DataFrame, out: str, checkpoint: str, hours: int = QUIET_HOURS, available_now: bool = True):
    return start_runs(trx, "cust_id", hours * 3600, out, checkpoint, available_now, with_first=False)


def start_dormant_accounts(trx: DataFrame, out: str, checkpoint: str, days: int = DORMANT_DAYS, available_now: bool = True):
    """A silence of exactly ``days`` already counts."""
    return start_runs(trx.where("account_id != ''"), "account_id", days * DAY - 1, out, checkpoint, available_now)


def run_streaming_activity_bursts(spark, root):
    folder = fresh_folder(spark, "bursts")
    run_available(start_activity_bursts(table_stream(spark, table_path(spark, root, "trx")), f"{folder}/out", f"{folder}/ck"))
    return activity_bursts(spark, f"{folder}/out")


def run_streaming_dormant_accounts(spark, root):
    folder = fresh_folder(spark, "dormant")
    run_available(start_dormant_accounts(table_stream(spark, table_path(spark, root, "trx")), f"{folder}/out", f"{folder}/ck"))
    return dormant_accounts(spark, f"{folder}/out")


# Reference SQL (DuckDB dialect) stating the final results over the whole table.
_USES = f"""
WITH t AS (
    SELECT DISTINCT trx_id, cust_id, account_id, coalesce({q.amount('trx_amt')}, 0) AS amt,
           {q.iso_date('trx_date')} + CASE WHEN {q.iso_time_ok('trx_time')} THEN CAST(trx_time AS TIME) END AS ts
    FROM trx
),
"""
STREAMING_ACTIVITY_BURSTS_SQL = _USES + f"""
g AS (
    SELECT *, coalesce(ts > lag(ts) OVER (PARTITION BY cust_id ORDER BY ts) + INTERVAL {QUIET_HOURS} HOUR, true) AS fresh
    FROM t WHERE ts IS NOT NULL AND cust_id IS NOT NULL
),
n AS (SELECT *, sum(fresh::INT) OVER (PARTITION BY cust_id ORDER BY ts) AS burst FROM g)
SELECT cust_id, min(ts), max(ts), count(*), sum(amt)::DECIMAL(28,2) FROM n GROUP BY cust_id, burst
"""
STREAMING_DORMANT_ACCOUNTS_SQL = _USES + f"""
u AS (
    SELECT account_id, ts, min(trx_id) AS trx_id, arg_min(struct_pack(c := cust_id), trx_id).c AS cust_id
    FROM t WHERE ts IS NOT NULL AND account_id <> '' GROUP BY ALL
),
s AS (SELECT *, lag(ts) OVER (PARTITION BY account_id ORDER BY ts) AS before FROM u)
SELECT account_id, ts, before, trx_id, cust_id FROM s WHERE ts >= before + INTERVAL {DORMANT_DAYS} DAY
"""
