"""Tests that clusters use shared storage for intermediate results, never a node's local disk."""

from types import SimpleNamespace

import pytest

from reelmerge import workspace


def session(master: str, shared_folder: str | None) -> SimpleNamespace:
    """Return a stub SparkSession whose checkpoint directory is not yet set."""
    dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: next(iter(dirs), None),
        setCheckpointDir=dirs.append,
    )
    return SimpleNamespace(
        sparkContext=context, conf={workspace.SHARED_FOLDER_SETTING: shared_folder}
    )


def test_uses_configured_checkpoint_dir():
    cluster_session = session("yarn", "hdfs:///shared/")
    assert workspace.new_folder(cluster_session, "films").startswith(
        "hdfs:///shared/films-"
    )
    assert workspace.new_folder(cluster_session, "films") != workspace.new_folder(
        cluster_session, "films"
    )
    assert cluster_session.sparkContext.getCheckpointDir() == "hdfs:///shared/"


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(session("spark://example.invalid:7077", None))


def test_local_session_reuses_default_checkpoint_dir():
    local_session = session("local[2]", None)
    assert workspace.get_shared_folder(local_session) == workspace.get_shared_folder(
        local_session
    )
