import os

import pytest
from pyspark.sql import functions as F

from ledgerforge.streaming import jobs as sj
from ledgerforge.streaming import oracle as so
from ledgerforge.streaming.io import run_available, table_stream
from tests.support import assert_same, bag, data_dir, duck, rows_of

FOLDERS = ["sf0.01", "odd"]

CASES = [
    ("streaming_case_counts", sj.run_streaming_case_counts, so.STREAMING_CASE_COUNTS_SQL),
    ("streaming_usage_counts", sj.run_streaming_usage_counts, so.STREAMING_USAGE_COUNTS_SQL),
    ("streaming_daily_volume", sj.run_streaming_daily_volume, so.STREAMING_DAILY_VOLUME_SQL),
    ("streaming_case_alerts", sj.run_streaming_case_alerts, so.STREAMING_CASE_ALERTS_SQL),
    ("streaming_related_transactions", sj.run_streaming_related_transactions, so.STREAMING_RELATED_TRANSACTIONS_SQL),
]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_final_result_matches_reference_sql(spark, folder, name, job, sql):
    root = data_dir(folder)
    assert_same(job(spark, root), sql, root)


def _chunks(spark, df, key, n):
    h = F.abs(F.xxhash64(key)) % n
    return [df.where(h == i) for i in range(n)]


def test_restart_continues_without_double_counting(spark, tmp_path):
    root = data_dir("odd")
    trx = spark.read.parquet(f"{root}/trx.parquet")
    cases = spark.read.parquet(f"{root}/str.parquet")
    src_t, src_s = str(tmp_path / "trx"), str(tmp_path / "str")
    t_parts = _chunks(spark, trx, "trx_id", 3)
    s_parts = _chunks(spark, cases, "ins_date", 3)
    out_rel, ck_rel = str(tmp_path / "rel"), str(tmp_path / "rel_ck")
    out_vol, ck_vol = str(tmp_path / "vol"), str(tmp_path / "vol_ck")
    out_cnt, ck_cnt = str(tmp_path / "cnt"), str(tmp_path / "cnt_ck")
    # case lines arrive before some of the transactions they report, and the reverse
    order = [(s_parts[0], None), (None, t_parts[0]), (s_parts[1], t_parts[1]), (s_parts[2], t_parts[2])]
    for s_new, t_new in order:
        if s_new is not None:
            s_new.coalesce(1).write.mode("append").parquet(src_s)
        if t_new is not None:
            t_new.coalesce(1).write.mode("append").parquet(src_t)
        if not os.path.exists(src_t) or not os.path.exists(src_s):
            continue
        run_available(sj.start_related(table_stream(spark, src_t), table_stream(spark, src_t),
                                       table_stream(spark, src_s), out_rel, ck_rel))
        run_available(sj.start_daily_volume(table_stream(spark, src_t), out_vol, ck_vol))
        run_available(sj.start_case_counts(table_stream(spark, src_s), out_cnt, ck_cnt))
    assert rows_of(sj.related_result(spark, out_rel, trx.schema)) == bag(duck(so.STREAMING_RELATED_TRANSACTIONS_SQL, root))
    assert rows_of(sj.daily_volume_result(spark, out_vol)) == bag(duck(so.STREAMING_DAILY_VOLUME_SQL, root))
    assert rows_of(sj.case_counts_result(spark, out_cnt)) == bag(duck(so.STREAMING_CASE_COUNTS_SQL, root))


def test_replayed_micro_batch_counts_once(spark, tmp_path):
    from ledgerforge.streaming.io import epoch_writer, latest, read_epochs

    out = str(tmp_path / "log")
    write = epoch_writer(out)
    first = spark.createDataFrame([("a", 1), ("b", 2)], "k string, n long")
    write(first, 0)
    # the same micro-batch delivered again after a restart, then a later update of key a
    write(first, 0)
    write(spark.createDataFrame([("a", 5)], "k string, n long"), 1)
    # an attempt that died before its commit marker
    spark.createDataFrame([("z", 9)], "k string, n long").write.parquet(out + "/epoch=2/attempt=x/part")
    log = read_epochs(spark, out, "k string, n long")
    assert log.count() == 3
    assert "Aggregate" in latest(log, ["k"])._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(map(tuple, latest(log, ["k"]).collect())) == [("a", 5), ("b", 2)]


def test_log_of_one_micro_batch_is_read_without_a_shuffle(spark, tmp_path):
    from ledgerforge.streaming.io import epoch_writer, latest, read_epochs

    out = str(tmp_path / "log")
    for _ in range(2):  # the second time as after a restart
        epoch_writer(out)(spark.createDataFrame([(1, "a"), (None, None), (3, "b")], "n long, k string"), 0)
    got = latest(read_epochs(spark, out, "n long, k string"), ["k"])
    assert got.columns == ["k", "n"]
    assert "Aggregate" not in got._jdf.queryExecution().optimizedPlan().toString()
    assert set(map(tuple, got.collect())) == {("a", 1), (None, None), ("b", 3)}


def test_alerts_and_usage_counts_resume(spark, tmp_path):
    root = data_dir("odd")
    trx = spark.read.parquet(f"{root}/trx.parquet")
    cases = spark.read.parquet(f"{root}/str.parquet")
    log = spark.read.parquet(f"{root}/platform.parquet")
    src_s, src_p = str(tmp_path / "str"), str(tmp_path / "platform")
    out_a, ck_a = str(tmp_path / "alerts"), str(tmp_path / "alerts_ck")
    out_u, ck_u = str(tmp_path / "usage"), str(tmp_path / "usage_ck")
    for s_part, p_part in zip(_chunks(spark, cases, "ins_date", 3), _chunks(spark, log, "id", 3)):
        s_part.coalesce(1).write.mode("append").parquet(src_s)
        p_part.coalesce(1).write.mode("append").parquet(src_p)
        run_available(sj.start_case_alerts(table_stream(spark, src_s), trx, out_a, ck_a))
        run_available(sj.start_usage_counts(table_stream(spark, src_p), out_u, ck_u))
    assert rows_of(sj.case_alerts_result(spark, out_a)) == bag(duck(so.STREAMING_CASE_ALERTS_SQL, root))
    assert rows_of(sj.usage_counts_result(spark, out_u)) == bag(duck(so.STREAMING_USAGE_COUNTS_SQL, root))
