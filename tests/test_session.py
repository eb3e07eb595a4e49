import pytest

from pyspark.errors import AnalysisException

from ledgerforge.session import checkpoint_root, fresh_folder


class _Conf:
    def __init__(self, value=None, settable=True):
        self.value, self.settable = value, settable

    def get(self, key, default=None):
        return self.value if self.value is not None else default

    def set(self, key, value):
        if not self.settable:
            raise AnalysisException("read-only setting")  # as Spark does for core settings
        self.value = value


class _Context:
    def __init__(self, master):
        self.master, self.dir = master, None

    def getCheckpointDir(self):
        return self.dir

    def setCheckpointDir(self, d):
        self.dir = d


class _Session:
    def __init__(self, master="local[2]", value=None, settable=True):
        self.conf, self.sparkContext = _Conf(value, settable), _Context(master)


def test_uses_the_configured_folder():
    s = _Session(value="hdfs:///shared/ck/")
    assert checkpoint_root(s) == "hdfs:///shared/ck"
    assert s.sparkContext.dir == "hdfs:///shared/ck/"
    assert fresh_folder(s, "x").startswith("hdfs:///shared/ck/ledgerforge/x-")


def test_local_session_without_setting_gets_one_even_if_read_only():
    s = _Session(settable=False)
    first = checkpoint_root(s)
    assert first and checkpoint_root(s) == first


def test_cluster_session_without_setting_is_an_error():
    with pytest.raises(RuntimeError):
        checkpoint_root(_Session(master="yarn"))
