"""Tests for the storage location and cleanup of intermediate results."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from smeltery.concurrency import run_concurrently
from smeltery.scratch import (
    materialize,
    create_scratch_dir,
    scratch_scope,
    get_shared_dir,
)


def to_local_path(location: str) -> Path:
    return Path(urlparse(location).path)


def mock_cluster_session(conf: dict[str, str]) -> Mock:
    return Mock(
        conf=conf, sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None)
    )


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    assert (
        get_shared_dir(mock_cluster_session({"spark.checkpoint.dir": "hdfs:///s"}))
        == "hdfs:///s"
    )
    with pytest.raises(RuntimeError, match="set spark.checkpoint.dir"):
        get_shared_dir(mock_cluster_session({}))


def test_materialize_writes_to_shared_dir(spark):
    files = list(map(to_local_path, materialize(spark.range(3)).inputFiles()))
    assert files and all(
        file.is_relative_to(to_local_path(get_shared_dir(spark))) for file in files
    )


def test_scratch_scope_removes_only_dirs_created_within_it(spark):
    outer_dir = create_scratch_dir(spark)
    with scratch_scope():
        scoped_dirs = run_concurrently(spark, [lambda: create_scratch_dir(spark)] * 2)
        assert all(to_local_path(directory).exists() for directory in scoped_dirs)
    all_dirs = [outer_dir, *scoped_dirs, create_scratch_dir(spark)]
    assert [to_local_path(directory).exists() for directory in all_dirs] == [
        True,
        False,
        False,
        True,
    ]
