"""Tests that iterative jobs do not accumulate shuffle files from earlier iterations."""

from pathlib import Path

from tabloom.sources.storage import Checkpoint


def test_checkpoint_removes_upstream_shuffle_files(spark):
    local_dirs = (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )

    def list_shuffle_files():
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).rglob("shuffle_*.data")
        }

    files_before = list_shuffle_files()
    checkpoint = Checkpoint(
        spark.range(1000)
        .selectExpr("id % 10 AS key")
        .repartition(3)
        .groupBy("key")
        .count()
    )
    assert list_shuffle_files() <= files_before
    assert sorted(map(tuple, checkpoint.rows.collect())) == [
        (key, 100) for key in range(10)
    ]
    checkpoint.release()
