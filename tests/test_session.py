"""Tests for the shared directory, session defaults and concurrent actions."""

from unittest.mock import Mock

import pytest

from tests.support.results import local_path
from tests.support.rows import settings
from tillwatch.session import (
    build_session,
    checkpoint,
    get_shared_dir,
    run_concurrently,
)


def make_fake_cluster_session(directory):
    """A stand-in for a session on a cluster, whose file system resolves relative paths under a home folder."""
    context = Mock(
        master="yarn",
        **{
            "getCheckpointDir.return_value": directory and f"hdfs:///home/{directory}/1"
        },
    )
    return Mock(sparkContext=context, conf={"spark.checkpoint.dir": directory})


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    assert (
        get_shared_dir(make_fake_cluster_session("hdfs:///shared/")) == "hdfs:///shared"
    )
    assert (
        get_shared_dir(make_fake_cluster_session("relative"))
        == "hdfs:///home/relative/1"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_fake_cluster_session(None))


def test_checkpoint_uses_shared_dir_and_truncates_lineage(spark, tmp_path):
    source_path = str(tmp_path / "source")
    spark.range(5).write.parquet(source_path)
    checkpointed_df = checkpoint(spark.read.parquet(source_path))
    spark.range(1).write.mode("overwrite").parquet(source_path)
    assert checkpointed_df.count() == 5
    assert local_path(spark.sparkContext.getCheckpointDir()).is_relative_to(
        local_path(get_shared_dir(spark))
    )


def test_defaults_do_not_override_existing_config(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "123"}):
        assert build_session().conf.get("spark.sql.autoBroadcastJoinThreshold") == "123"


def test_run_concurrently_raises_after_other_actions_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
