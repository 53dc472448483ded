"""Tests for scratch folders, concurrent execution and bounded collection."""

from types import SimpleNamespace

import pytest

from tests.support import Crash
from tierhouse.runtime import (
    TooManyRowsError,
    collect_bounded,
    run_concurrently,
    scratch_folder,
    settings,
)


def make_fake_session(master, **conf):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_folder_is_unique_and_under_checkpoint_dir():
    cluster_session = make_fake_session(
        "yarn", **{"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert scratch_folder(cluster_session, "x").startswith(
        "hdfs:///shared/tierhouse/x-"
    )
    assert scratch_folder(cluster_session, "x") != scratch_folder(cluster_session, "x")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_folder_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(make_fake_session(master), "x")


def test_scratch_folder_falls_back_to_temp_dir_in_local_mode():
    assert "tierhouse-" in scratch_folder(make_fake_session("local[*]"), "x")


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert collect_bounded(spark.range(3), 3, "numbers").num_rows == 3
    with pytest.raises(TooManyRowsError, match="More than 2 numbers"):
        collect_bounded(spark.range(3), 2, "numbers")


def test_settings_are_restored_after_failure(spark):
    original_conf = spark.conf.getAll
    overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.minPartitionNum": "3",
    }
    with pytest.raises(Crash), settings(spark, overrides):
        assert overrides.items() <= spark.conf.getAll.items()
        raise Crash
    assert spark.conf.getAll == original_conf


def test_run_concurrently_inherits_local_properties_and_preserves_order(spark):
    context = spark.sparkContext
    context.setLocalProperty("owner", "tests")
    results = run_concurrently(
        spark, lambda item: (item, context.getLocalProperty("owner")), range(20)
    )
    assert results == [(item, "tests") for item in range(20)]
