"""Tests that scratch files and checkpoints use the cluster's shared storage."""

from types import SimpleNamespace

import pytest

from tests.support import Stop
from tillcast.session import (
    materialize,
    new_scratch_path,
    get_checkpoint_dir,
    run_concurrently,
)


def mock_cluster_session(settings):
    """Return a mock cluster session that records the checkpoint directories set on it."""
    checkpoint_dirs = []
    spark_context = SimpleNamespace(
        master="yarn",
        setCheckpointDir=checkpoint_dirs.append,
        getCheckpointDir=lambda: checkpoint_dirs[-1] if checkpoint_dirs else None,
    )
    return SimpleNamespace(conf=settings, sparkContext=spark_context)


def test_uses_configured_checkpoint_dir():
    session = mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    first_path = new_scratch_path(session, "job")
    second_path = new_scratch_path(session, "job")
    assert (
        first_path.startswith("hdfs:///shared/tillcast-job-")
        and first_path != second_path
    )
    assert session.sparkContext.getCheckpointDir() == "hdfs:///shared/"


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_cluster_session({}))


def test_materialize_uses_reliable_checkpoint(spark):
    lineage = materialize(spark.range(3)).rdd.toDebugString().decode()
    assert "ReliableCheckpointRDD" in lineage


def test_concurrent_jobs_preserve_order_and_propagate_errors(spark):
    def run_job(num_rows):
        if num_rows == 3:
            raise Stop
        return spark.range(num_rows).count()

    results = run_concurrently(spark, run_job, range(5))
    assert [next(results) for _ in range(3)] == [0, 1, 2]
    with pytest.raises(Stop):
        next(results)
