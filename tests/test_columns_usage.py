import pytest

from ledgerforge.schemas import USAGE_SCHEMA
from ledgerforge.sources.csvlog import append_csv, read_usage_csv
from ledgerforge.plans import columns as cl
from ledgerforge.plans import usage as us
from tests.support import assert_same, data_dir

FOLDERS = ["sf0.01", "odd"]

CASES = [
    ("synth_id", cl.run_synth_id, cl.SYNTH_ID_SQL),
    ("synth_category", cl.run_synth_category, cl.SYNTH_CATEGORY_SQL),
    ("synth_int", cl.run_synth_int, cl.SYNTH_INT_SQL),
    ("synth_amount", cl.run_synth_amount, cl.SYNTH_AMOUNT_SQL),
    ("synth_label", cl.run_synth_label, cl.SYNTH_LABEL_SQL),
    ("synth_timestamp", cl.run_synth_timestamp, cl.SYNTH_TIMESTAMP_SQL),
    ("string_schema", cl.run_string_schema, cl.STRING_SCHEMA_SQL),
    ("replace_below", cl.run_replace_below, cl.REPLACE_BELOW_SQL),
    ("date_text", cl.run_date_text, cl.DATE_TEXT_SQL),
    ("split_timestamp", cl.run_split_timestamp, cl.SPLIT_TIMESTAMP_SQL),
    ("usage_by_phone_type", us.run_usage_by_phone_type, us.USAGE_BY_PHONE_TYPE_SQL),
    ("daily_logins", us.run_daily_logins, us.DAILY_LOGINS_SQL),
    ("load_usage_log", us.run_load_usage_log, us.LOAD_USAGE_LOG_SQL),
    ("csv_append_sink", us.run_csv_append_sink, us.CSV_APPEND_SINK_SQL),
]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, job, sql):
    root = data_dir(folder)
    assert_same(job(spark, root), sql, root)


def test_instants_ignore_the_session_time_zone(spark):
    from ledgerforge.functions.reshape import split_timestamp

    # made-up rows: one inside the 2016 daylight-saving gap of New York, one invalid time
    rows = [("t1", "2016-03-13", "02:30:00"), ("t2", "2016-11-06", "01:30:00"), ("t3", "2016-01-01", "24:00:00")]
    df = spark.createDataFrame(rows, "trx_id string, trx_date string, trx_time string")
    before = spark.conf.get("spark.sql.session.timeZone")
    results = []
    try:
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            split = split_timestamp(df, "trx_date", "trx_time").select("trx_id", "event_date", "event_time")
            synth = cl.run_synth_timestamp(spark, data_dir("sf0.001")).select("account_id", "instant_time")
            results.append((sorted(map(tuple, split.collect()), key=str), sorted(map(tuple, synth.collect()))))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == results[1] == results[2]
    split_rows = dict((r[0], r[1:]) for r in results[0][0])
    assert split_rows["t1"][1] == "02:30:00" and split_rows["t3"] == (None, None)


def test_usage_text_keeps_every_value(spark, tmp_path):
    # made-up values that plain comma-separated text would change
    names = [" Role1 ", "", None, 'a"b,c', "two\nlines", "two\r\nlines", "\\", "\\n", "\\N", "\\\\N", "#x", "'"]
    log = spark.createDataFrame([(k, name, 20, name, 1, "2016-1-1") for k, name in enumerate(names)], USAGE_SCHEMA)
    append_csv(log, str(tmp_path / "log"))
    got = read_usage_csv(spark, str(tmp_path / "log")).orderBy("id").collect()
    assert [r.username for r in got] == names == [r.phone_type for r in got]
