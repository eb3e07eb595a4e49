import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerforge.streaming import runs
from ledgerforge.streaming.io import PROVIDER, read_epochs, run_available, table_stream
from tests.support import assert_same, data_dir

JOBS = [
    (runs.run_streaming_activity_bursts, runs.STREAMING_ACTIVITY_BURSTS_SQL),
    (runs.run_streaming_dormant_accounts, runs.STREAMING_DORMANT_ACCOUNTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_final_result_matches_reference_sql(spark, folder, job, sql):
    assert_same(job(spark, data_dir(folder)), sql, data_dir(folder))


def test_late_rows_and_restarts(spark, tmp_path):
    """The table arrives in three parts, shuffled in time; the stream stops and resumes after each."""
    root = data_dir("odd")
    trx = spark.read.parquet(f"{root}/trx.parquet")
    part = F.pmod(F.xxhash64("trx_id"), F.lit(3))
    places = [str(tmp_path / name) for name in ("bursts", "bursts_ck", "dormant", "dormant_ck")]
    for n in range(3):
        trx.where(part == n).coalesce(1).write.mode("append").parquet(str(tmp_path / "trx"))
        run_available(runs.start_activity_bursts(table_stream(spark, str(tmp_path / "trx")), *places[:2]))
        run_available(runs.start_dormant_accounts(table_stream(spark, str(tmp_path / "trx")), *places[2:]))
    assert_same(runs.activity_bursts(spark, places[0]), runs.STREAMING_ACTIVITY_BURSTS_SQL, root)
    assert_same(runs.dormant_accounts(spark, places[2]), runs.STREAMING_DORMANT_ACCOUNTS_SQL, root)


def test_a_late_row_joins_two_runs():
    early, late = (0, 10, 2, 5, "a", "x"), (100, 110, 3, 7, "b", "y")
    assert runs.joined_runs([late, early], 50) == [early, late]
    assert runs.joined_runs([late, early, (55, 55, 1, 1, "c", "z")], 50) == [(0, 110, 6, 13, "a", "x")]


def test_runs_kept_with_and_without_their_first_transaction_join():
    """A checkpoint may hold the ids of first transactions that newer runs of bursts come without."""
    kept, new = (5, 5, 1, 1, "a", "x"), (5, 9, 2, 2, None, None)
    assert [run[:4] for run in runs.joined_runs([kept, new], 3)] == [(5, 9, 3, 3)]


def test_bursts_send_no_transaction_ids_to_their_runs(spark, tmp_path):
    trx = table_stream(spark, f"{data_dir('sf0.001')}/trx.parquet")
    run_available(runs.start_activity_bursts(trx, str(tmp_path / "out"), str(tmp_path / "ck")))
    log = read_epochs(spark, str(tmp_path / "out"), runs.RUN)
    assert log.where("n > 0").count() and not log.where("trx_id is not null or cust_id is not null").count()


def test_keys_share_entries_of_the_state(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(runs, "GROUPS", 5)
    trx = table_stream(spark, f"{data_dir('sf0.001')}/trx.parquet")
    query = run_available(runs.start_activity_bursts(trx, str(tmp_path / "out"), str(tmp_path / "ck")))
    entries = {op["operatorName"]: op["numRowsTotal"] for progress in query.recentProgress for op in progress["stateOperators"]}
    assert entries["applyInPandasWithState"] <= 5
    assert runs.activity_bursts(spark, str(tmp_path / "out")).select("cust_id").distinct().count() > 5


def test_state_lies_on_disk_and_the_setting_is_put_back(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(runs, "GROUPS", 5)
    trx = table_stream(spark, f"{data_dir('sf0.001')}/trx.parquet")
    query = run_available(runs.start_activity_bursts(trx, str(tmp_path / "out"), str(tmp_path / "ck")))
    operators = [op for progress in query.recentProgress for op in progress["stateOperators"]]
    assert operators and all("rocksdbPutCount" in op["customMetrics"] for op in operators)
    assert PROVIDER not in spark.conf.getAll


def test_runs_of_one_batch_equal_those_joined_one_by_one():
    rows = [("a", 50, 1, "t3", "x"), ("b", 7, 2, "t4", None), ("a", 0, 4, "t2", "y"), ("a", 0, 8, "t1", "z"), ("a", 101, 16, "t0", "x")]
    frames = [pd.DataFrame(part, columns=["id", "second", "cents", "trx_id", "cust_id"]) for part in (rows[:2], rows[2:])]
    found = runs.runs_within(frames, 50).astype(object)
    found = [tuple(None if pd.isna(v) else v for v in row) for row in found.itertuples(index=False, name=None)]
    assert found == [("a", 0, 50, 3, 13, "t1", "z", None), ("a", 101, 101, 1, 16, "t0", "x", 50), ("b", 7, 7, 1, 2, "t4", None, None)]
    assert [run[1:7] for run in found[:2]] == runs.joined_runs([(s, s, 1, c, t, who) for one, s, c, t, who in rows if one == "a"], 50)


def test_a_busy_key_is_joined_from_parts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(runs, "GROUPS", 5)
    monkeypatch.setattr(runs, "FRAMES", 1)
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    held = spark.conf.get(setting)
    spark.conf.set(setting, 50)
    try:
        trx = table_stream(spark, f"{data_dir('sf0.001')}/trx.parquet")
        run_available(runs.start_activity_bursts(trx, str(tmp_path / "out"), str(tmp_path / "ck")))
    finally:
        spark.conf.set(setting, held)
    assert_same(runs.activity_bursts(spark, str(tmp_path / "out")), runs.STREAMING_ACTIVITY_BURSTS_SQL, data_dir("sf0.001"))
