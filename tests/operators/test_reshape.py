"""Tests for crosstabs, pivots, column helpers and ranking."""

import pytest
from pyspark.sql.functions import desc

from tabloom.operators import columns, ranking, reshape
from tabloom.sources.files import scan
from tests.support import assert_rows_equal


@pytest.fixture
def pairs(table):
    return table(
        [("f", "C"), ("m", "C"), ("m", "S"), ("m", "S"), ("m", None), (None, "Q")],
        "sex string, port string",
    )


def test_crosstabs_zero_fill_missing_cells_and_exclude_null_keys(pairs):
    wide_df = reshape.crosstab_counts(pairs, "sex", "port")
    assert wide_df.columns == ["sex", "port_C", "port_S"]
    assert_rows_equal(wide_df, [("f", 1, 0), ("m", 1, 2)])
    long_df = reshape.with_zero_cells(
        reshape.crosstab_rates(pairs, "sex", "port"), "sex", "port"
    )
    assert_rows_equal(
        long_df,
        [
            ("f", "C", 1, 1.0),
            ("f", "S", 0, 0.0),
            ("m", "C", 1, 1 / 3),
            ("m", "S", 2, 2 / 3),
        ],
    )


def test_long_format_crosstab_has_no_cardinality_limit(spark):
    rates_df = reshape.crosstab_rates(
        spark.range(10_001).selectExpr("id % 2 AS sex", "id AS port"), "sex", "port"
    )
    assert reshape.with_zero_cells(rates_df, "sex", "port").count() == 20_002


def test_pivot_columns_have_unique_names_and_bounded_cardinality(spark, table):
    df = table([("f", "c"), ("f", "C"), ("f", "C")], "sex string, port string")
    wide_df = reshape.crosstab_counts(df, "sex", "port")
    assert wide_df.first().asDict() == {"sex": "f", "port_C": 2, "port_c_2": 1}
    with pytest.raises(ValueError, match="More than 3 ids"):
        columns.collect_bounded(spark.range(4), "ids", limit=3)


def test_pivot_margins_average_non_null_cells(table):
    mae_df = table(
        [(0, "a", 1.0), (0, "b", 3.0), (1, "a", 8.0)],
        "fold int, target string, mae double",
    )
    pivot_df = reshape.pivot_margins(
        mae_df, "mae", ("fold", [0, 1, 2]), ("target", ["a", "b"]), "both"
    )
    assert_rows_equal(
        pivot_df,
        [
            ("0", 1.0, 3.0, 2.0),
            ("1", 8.0, None, 8.0),
            ("2", None, None, None),
            ("All", 4.5, 3.0, 4.0),
        ],
    )


def test_pivot_sums_duplicate_predictions(table):
    long_df = table(
        [(1, "a", 0, 2.0, 1.0)] * 2,
        "id int, target string, nfold int, truth double, pred double",
    )
    assert_rows_equal(
        reshape.pivot_predictions(long_df, ["id"], ["a"], [0, 1]),
        [(1, 4.0, 2.0, None, None)],
    )


def test_stack_datasets_unions_by_column_name(table):
    stacked_df = columns.stack_datasets(
        train=table([(1, 2)], "a int, b int"), test=table([(3,)], "b int")
    )
    assert_rows_equal(stacked_df, [("train", 1, 2), ("test", None, 3)])


def test_column_roles_exclude_labels_from_features(table):
    df = columns.mark_categorical(
        table([], "id int, zone int, size int, city string, y int"), ["zone"]
    )
    assert columns.categorical_columns(df) == ["zone", "city"]
    assert columns.ColumnRoles.by_exclusion(df, ids=["id"], labels=["y"]).features == [
        "zone",
        "size",
        "city",
    ]
    with pytest.raises(ValueError, match="cannot be features"):
        columns.ColumnRoles(["id"], ["size", "y"], ["y"])


def test_head_and_tail_overlap_for_short_series(spark):
    expected = [("head", 1, 0), ("head", 2, 1), ("tail", 1, 1), ("tail", 2, 2)]
    assert_rows_equal(ranking.head_tail(spark.range(3), ["id"], 2), expected)


def test_row_positions_are_consecutive_across_sorted_export_files(spark, output):
    sorted_df = (
        spark.range(200)
        .repartitionByRange(5, desc("id"))
        .sortWithinPartitions(desc("id"))
    )
    exported_df = scan(
        spark, output.csv("sorted", sorted_df, max_rows_per_file=17), "id bigint"
    )
    assert_rows_equal(
        ranking.with_file_position(exported_df, "position"),
        [(value, 200 - value) for value in range(200)],
    )
