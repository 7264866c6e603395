from types import SimpleNamespace

import pytest

from rollcall.session import materialize, preferring, new_scratch_path, run_concurrently

SETTING = "spark.sql.sources.parallelPartitionDiscovery.threshold"


def mock_cluster_session(checkpoint_dir):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(
        conf={"spark.checkpoint.dir": checkpoint_dir}, sparkContext=context
    )


def test_scratch_path_uses_cluster_checkpoint_dir():
    assert new_scratch_path(mock_cluster_session("hdfs:///shared/"), "step").startswith(
        "hdfs:///shared/step-"
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(mock_cluster_session(None), "step")


@pytest.mark.parametrize("count", [0, 5])
def test_materialized_dataframe_is_backed_by_files(spark, count):
    df = materialize(spark.range(count))
    assert df.count() == count and df.inputFiles()


def test_preferred_config_persists_until_outermost_context_exits(spark):
    with preferring(spark, {SETTING: "77"}):
        with preferring(spark, {SETTING: "77"}):
            pass
        assert spark.conf.get(SETTING) == "77"
    assert spark.conf.get(SETTING, None) is None


def test_preferred_config_does_not_override_user_config(spark):
    session = spark.newSession()
    session.conf.set(SETTING, "5")
    with preferring(session, {SETTING: "77"}):
        assert session.conf.get(SETTING) == "5"
    assert session.conf.get(SETTING) == "5"


def test_concurrent_jobs_preserve_result_order_and_propagate_errors(spark):
    assert run_concurrently(spark, [spark.range(n).count for n in range(6)]) == list(
        range(6)
    )
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1, lambda: 1 / 0])
