import os

import pytest
from ledgerforge.sources.dataset import read_dataset, write_dataset
from tests.support import assert_same, data_dir

FOLDERS = ["sf0.01", "odd"]


def test_round_trip_keeps_rows_nulls_and_empty_strings(spark, tmp_path):
    tables = read_dataset(spark, data_dir("odd"))
    root = str(tmp_path / "copy")
    write_dataset(tables, root)
    back = read_dataset(spark, root)
    for name, df in tables.items():
        assert back[name].schema == df.schema
        assert back[name].exceptAll(df).count() == 0 and df.exceptAll(back[name]).count() == 0


def test_sink_refuses_existing_path_and_writes_nothing(spark, tmp_path):
    tables = read_dataset(spark, data_dir("sf0.001"))
    root = tmp_path / "taken"
    (root / "str").mkdir(parents=True)
    with pytest.raises(FileExistsError):
        write_dataset(tables, str(root))
    assert sorted(os.listdir(root)) == ["str"] and os.listdir(root / "str") == []


def test_scan_rejects_missing_column(spark, tmp_path):
    tables = read_dataset(spark, data_dir("sf0.001"))
    root = str(tmp_path / "bad")
    tables["account"] = tables["account"].drop("close_date")
    write_dataset(tables, root)
    with pytest.raises(ValueError):
        read_dataset(spark, root)
