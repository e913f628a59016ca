"""The shared work folder comes from the session's spark.checkpoint.dir."""

import pytest

from landfall.session import recommended_conf, scratch_path, shared_dir


class FakeConf:
    def __init__(self, value):
        self.value = value

    def get(self, key, default=None):
        return self.value if key == "spark.checkpoint.dir" else default


class FakeContext:
    def getCheckpointDir(self):
        return None


class FakeSession:
    def __init__(self, value):
        self.conf = FakeConf(value)
        self.sparkContext = FakeContext()


def test_shared_dir_reads_the_session_setting():
    assert shared_dir(FakeSession("hdfs://cluster/shared/")) == "hdfs://cluster/shared"
    a, b = scratch_path(FakeSession("s3://x"), "job"), scratch_path(FakeSession("s3://x"), "job")
    assert a.startswith("s3://x/landfall/job/") and a != b


def test_shared_dir_refuses_to_guess():
    with pytest.raises(RuntimeError):
        shared_dir(FakeSession(None))


def test_recommended_conf_enables_adaptive_execution():
    conf = recommended_conf(4000)
    assert conf["spark.sql.adaptive.enabled"] == "true"
    assert conf["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert conf["spark.sql.shuffle.partitions"] == "4000"
