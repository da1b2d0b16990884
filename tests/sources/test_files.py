"""Tests for loading, exporting and listing files."""

import math
from pathlib import Path

import pandas as pd
import pytest

from tabloom.plans.catalog import input_file_catalog
from tabloom.sources.files import load_table, write_csv
from tabloom.sources.tables import read_table
from tests.awkward import EDGE_CASE_STRINGS
from tests.support import assert_rows_equal, write_input

SCHEMA = "note string, amount double, last string"


def test_csv_round_trip_preserves_special_characters_and_precision(
    spark, table, output
):
    texts = [*EDGE_CASE_STRINGS, "\r", "#hash", '""', "ends in \\", None]
    rows = [(text, 0.1 + i / 3, text) for i, text in enumerate(texts)] + [
        ("nan", math.nan, "null")
    ]
    loaded_df = load_table(spark, output.csv("notes", table(rows, SCHEMA)), SCHEMA)
    assert_rows_equal(
        loaded_df,
        [
            (note or None, None if math.isnan(amount) else amount, last or None)
            for note, amount, last in rows
        ],
    )


def test_csv_shards_have_headers_respect_row_limit_and_are_overwritten(spark, output):
    output.csv("numbers", spark.range(100), max_rows_per_file=5)
    export_dir = Path(
        output.csv("numbers", spark.range(23, numPartitions=1), max_rows_per_file=5)
    )
    assert [
        len(pd.read_csv(shard)["id"]) for shard in sorted(export_dir.glob("*.csv"))
    ] == [5, 5, 5, 5, 3]


def test_write_csv_does_not_overwrite_by_default(spark, tmp_path):
    with pytest.raises(Exception, match="already exists"):
        write_csv(spark.range(1), str(tmp_path))


def test_load_table_infers_and_downcasts_types_when_enabled(spark, tmp_path):
    path = tmp_path / "data.CSV"
    path.write_bytes(b"id,share,name\r\n1,0.5,a\r\n300,,b\r\n")
    loaded_df = load_table(spark, str(path), infer=True, narrow=True)
    assert loaded_df.dtypes == [
        ("id", "smallint"),
        ("share", "double"),
        ("name", "string"),
    ]
    assert_rows_equal(loaded_df, [(1, 0.5, "a"), (300, None, "b")])


def test_path_is_not_treated_as_glob(spark, tmp_path):
    (tmp_path / "data 1.csv").write_text("id\n1\n")
    (tmp_path / "data [1].csv").write_text("id\n2\n")
    assert_rows_equal(
        load_table(spark, str(tmp_path / "data [1].csv"), "id int"), [(2,)]
    )


@pytest.mark.parametrize(
    ("name", "message"),
    [("table.pkl", "Unknown format"), ("table.csv", "Give a schema")],
)
def test_load_table_raises_on_unknown_format_or_missing_schema(spark, name, message):
    with pytest.raises(ValueError, match=message):
        load_table(spark, name)


def test_csv_header_schema_mismatch_raises(spark, tmp_path):
    (tmp_path / "swapped.csv").write_text("b,a\n1,2\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        load_table(spark, str(tmp_path / "swapped.csv"), "a int, b int").collect()


def test_read_table_supports_csv(spark, tmp_path):
    (tmp_path / "model_scores.csv").write_text(
        "score_id,truth,pred1,pred2,pred3\n1,0,0.5,NaN,\n"
    )
    assert_rows_equal(
        read_table(spark, str(tmp_path), "model_scores"), [(1, 0, 0.5, None, None)]
    )
    with pytest.raises(FileNotFoundError):
        read_table(spark, str(tmp_path), "players")


def test_duplicate_rows_get_unique_row_ids(spark, tmp_path):
    input_dir = write_input(
        tmp_path, "pos_balance", [{"sk_id_curr": 1, "sk_id_prev": 2}] * 20
    )
    assert (
        read_table(spark, input_dir, "pos_balance", row_id="copy").distinct().count()
        == 20
    )


def test_catalog_lists_only_data_files_of_known_tables(spark, tmp_path):
    root = tmp_path / "in put [1]"
    included = ["players.parquet", "purchases.parquet/year=2020/Part 1%.parquet"]
    excluded = [
        "orders.parquet",
        "purchases.parquet/_SUCCESS",
        "purchases.parquet/_tmp=1/a",
        "purchases.parquet/.b",
    ]
    for name in included + excluded:
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text("never opened")
    (root / "purchases.parquet/empty.parquet").touch()
    expected = [
        (included[0], "players.parquet", "players"),
        (included[1], "Part 1%.parquet", "purchases"),
    ]
    assert_rows_equal(input_file_catalog(spark, f"{root}/"), expected)
