from types import SimpleNamespace

import pytest

from starload.session import run_concurrently, settings, configure_session
from starload.sources.jdbc import session_database
from starload.sources.scratch import get_scratch_root


@pytest.fixture
def unconfigured_cluster():
    """Return a stub cluster SparkSession with an empty configuration."""
    return SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_configure_session_preserves_user_overrides(spark):
    conf_key = "spark.sql.adaptive.skewJoin.skewedPartitionFactor"
    with settings(spark, {conf_key: "9"}):
        assert configure_session(spark).conf.get(conf_key) == "9"
    assert spark.conf.get(conf_key) == "2"


def test_configure_session_sets_advisory_partition_size_on_cluster(
    unconfigured_cluster,
):
    applied_conf = {}
    unconfigured_cluster.conf = SimpleNamespace(
        get=applied_conf.get, set=applied_conf.__setitem__
    )
    configure_session(unconfigured_cluster)
    assert applied_conf["spark.sql.adaptive.advisoryPartitionSizeInBytes"] == "16m"


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: completed.append("second")], workers=1
        )
    assert completed == ["second"]


def test_scratch_root_requires_checkpoint_dir_on_cluster(unconfigured_cluster):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(unconfigured_cluster)
    unconfigured_cluster.conf["spark.checkpoint.dir"] = "hdfs:///checkpoints"
    assert get_scratch_root(unconfigured_cluster) == "hdfs:///checkpoints"


def test_session_database_requires_jdbc_url_on_cluster(unconfigured_cluster):
    with pytest.raises(RuntimeError, match="spark.starload.jdbc.url"), session_database(
        unconfigured_cluster
    ):
        pass
