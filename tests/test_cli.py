from ledgerforge import cli
from tests.support import data_dir


def test_every_job_is_reachable():
    names = cli.jobs()
    for job in ("dataset_summary", "related_transactions", "gen_dataset", "streaming_case_counts", "merge_transactions", "reported_money_trail", "case_files"):
        assert job in names


def test_runs_a_job_into_a_folder(spark, tmp_path):
    out = str(tmp_path / "counts")
    assert cli.main(["case_counts", data_dir("sf0.01"), "--out", out]) == 0
    row = spark.read.parquet(out).first()
    assert row.case_lines > 0 and row.distinct_cases > 0
