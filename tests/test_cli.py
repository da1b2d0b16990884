"""Tests for the command-line interface."""

import pytest

from tabloom.cli import main


def test_job_applies_options_and_writes_result(spark, tiny_tables, tmp_path):
    main(["replay_day_requests", tiny_tables, str(tmp_path), "--day", "2021-05-03"])
    requests_df = spark.read.parquet(str(tmp_path / "replay_day_requests.parquet"))
    assert {row.request_date for row in requests_df.collect()} == {20210503}


def test_job_writes_secondary_outputs_to_output_dir(spark, tiny_tables, tmp_path):
    main(["listing_empty_columns", tiny_tables, str(tmp_path)])
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "listing_empty_columns.parquet",
        "pruned_listings",
    ]


def test_job_prints_result_when_output_dir_is_omitted(spark, tiny_tables, capsys):
    main(["age_histogram", tiny_tables])
    assert "lower_edge" in capsys.readouterr().out
