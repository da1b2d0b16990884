"""Tests for scratch storage and job output."""

from types import SimpleNamespace

import pytest

from tabloom.sources.storage import (
    CHECKPOINT_SETTING,
    checkpoint,
    exists,
    read_json,
    scratch_tables,
    get_checkpoint_dir,
    stage,
)
from tests.support import assert_rows_equal


def test_stage_and_checkpoint_write_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING)
    staged_df = stage(spark.range(3))
    assert staged_df.inputFiles() and all(
        checkpoint_dir in path for path in staged_df.inputFiles()
    )
    assert_rows_equal(checkpoint(staged_df), [(0,), (1,), (2,)])
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_only_scratch_tables_are_deleted_on_context_exit(spark):
    with scratch_tables(spark) as stage_scratch:
        scratch_df = stage_scratch(spark.range(3))
        staged_df = stage(scratch_df)
    assert (
        not any(exists(spark, path) for path in scratch_df.inputFiles())
        and staged_df.count() == 3
    )


def test_cluster_requires_explicit_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_dir(cluster_session)


def test_overwriting_table_preserves_other_outputs(spark, output):
    output.json("settings", {"rate": 0.5})
    output.table("rows", spark.range(5))
    assert_rows_equal(output.table("rows", spark.range(1)), [(0,)])
    assert read_json(spark, output.path("settings.json")) == {"rate": 0.5}


def test_empty_partitioned_table_can_be_read_back(table, output):
    assert (
        output.table(
            "rows", table([], "value int, month string"), partition_by="month"
        ).collect()
        == []
    )


def test_table_once_does_not_rebuild_completed_table(spark, output):
    output.table_once("rows", lambda: spark.range(2))
    assert output.table_once("rows", lambda: pytest.fail("built twice")).count() == 2
