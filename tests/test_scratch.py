"""Tests that intermediate results are written only to the cluster's shared checkpoint directory."""

from types import SimpleNamespace

import pytest

from tickloom.sources import scratch
from tickloom.sources.folders import Folder


def test_materialize_writes_files_under_checkpoint_dir(spark):
    df = scratch.materialize(spark.range(5))
    checkpoint_dir = (
        spark.conf.get(scratch.CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert df.count() == 5
    assert all(checkpoint_dir.removeprefix("file:") in path for path in df.inputFiles())


def test_scratch_scope_deletes_only_dirs_created_inside_it(spark):
    outside_dir = Folder(spark, scratch.create_scratch_dir(spark, "outside"))
    with scratch.scratch_scope():
        inside_dir = Folder(spark, scratch.create_scratch_dir(spark, "inside"))
        assert inside_dir.exists()
    assert outside_dir.exists() and not inside_dir.exists()


def test_create_scratch_dir_raises_on_cluster_without_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.create_scratch_dir(cluster_session, "rows")
