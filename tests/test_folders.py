"""Tests for the shared checkpoint and staging folders."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from nightloom.folders import new_checkpoint_path, staging_folder


def session(master: str, checkpoint_dir: str | None) -> Mock:
    sc = Mock(master=master, **{"getCheckpointDir.return_value": None})
    return Mock(sparkContext=sc, conf={"spark.checkpoint.dir": checkpoint_dir})


def test_checkpoint_paths_are_unique_and_under_configured_dir():
    folders = {
        new_checkpoint_path(session("yarn", "hdfs:///shared/"), "step")
        for _ in range(2)
    }
    assert len(folders) == 2 and all(
        folder.startswith("hdfs:///shared/step-") for folder in folders
    )


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_checkpoint_path(session("yarn", None), "step")


def test_staging_folder_is_removed_on_failure(spark):
    with pytest.raises(KeyError), staging_folder(spark, "step") as folder:
        path = Path(urlparse(folder).path)
        assert path.is_dir()
        raise KeyError
    assert not path.exists() and path.parent.is_dir()
