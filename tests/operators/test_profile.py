"""Tests for exact and approximate column profiling."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tabloom.operators import profile, quantiles
from tabloom.operators.narrowing import narrow_types
from tests.support import assert_rows_equal


def test_quantiles_match_numpy_across_slices(table, monkeypatch):
    monkeypatch.setattr(quantiles, "SUMMARY_SLICE_ROWS", 5)
    values = np.concatenate(
        [np.random.default_rng(0).normal(size=200).round(2), np.zeros(102)]
    )
    summary_df = profile.describe_numeric(
        table([(value, None) for value in values], "x double, empty int")
    )
    expected_stats = [
        values.mean(),
        values.std(ddof=1),
        *np.quantile(values, [0, 0.25, 0.5, 0.75, 1]),
    ]
    assert_rows_equal(
        summary_df, [("x", len(values), *expected_stats), ("empty", 0, *[None] * 7)]
    )


def test_iqr_fences_extend_beyond_quartiles(table):
    fences_df = profile.iqr_fences(
        table([(1,), (2,), (3,), (4,), (None,)], "x int"), ["x"]
    )
    assert_rows_equal(fences_df, [("x", 1.75, 3.25, 1.5, -0.5, 5.5, 1.0, 4.0)])


def test_profile_flags_empty_constant_and_unique_columns(table):
    df = table(
        [(2**60, "b", 1, None), (2**60 + 1, "a", 1, None)],
        "id bigint, `a.b` string, one int, gone string",
    )
    report_df = profile.profile_table(df).select(
        "column_name",
        "n_missing",
        "n_distinct",
        "top_value",
        "top_count",
        "is_empty",
        "is_constant",
        "is_unique",
    )
    expected = [
        ("id", 0, 2, None, None, False, False, True),
        ("a.b", 0, 2, "a", 1, False, False, True),
        ("one", 0, 1, None, None, False, True, False),
        ("gone", 2, 0, None, None, True, False, False),
    ]
    assert_rows_equal(report_df, expected)


def test_drop_empty_columns_keeps_columns_with_any_non_null_value(table):
    df = table(
        [(None, "", None), (None, None, 0)], "gone string, blank string, zero int"
    )
    assert profile.drop_empty_columns(df).columns == ["blank", "zero"]


@pytest.mark.parametrize("values", [[0.1, 0.3, 0.3, 0.5, 0.7, 0.9], [4.0, 4.0]])
def test_histograms_match_numpy(table, values):
    counts, edges = np.histogram(values, bins=4)
    histogram_df = profile.histogram(
        table([(value,) for value in [*values, None]], "x double"), "x", 4
    )
    assert_rows_equal(histogram_df, zip(range(4), edges, edges[1:], counts.tolist()))


def test_histogram_of_all_null_column_is_empty(table):
    assert profile.histogram(table([(None,)], "x double"), "x", 4).count() == 0


def test_correlations_use_pairwise_complete_rows(table):
    rows = [(1.0, 2.0, 0.1), (2.0, 1.0, 0.1), (4.0, 5.0, 0.1), (None, 9.0, 7.0)]
    matrix_df = profile.correlation_matrix(
        table(rows, "a double, b double, c double"), ["a", "b", "c"]
    )
    expected = [
        ("a", "a", 3, 1.0),
        ("a", "b", 3, np.corrcoef([1, 2, 4], [2, 1, 5])[0, 1]),
        ("a", "c", 3, None),
    ]
    assert_rows_equal(matrix_df.filter("column_a = 'a'"), expected)


def test_approximations_stay_within_error_bounds(spark):
    n = 100_000
    df = spark.range(n).select(
        "id", (col("id") % 7).alias("few"), lit(None).cast("double").alias("empty")
    )
    distinct_counts = {
        name: estimate for name, _, estimate in profile.approx_distinct(df).collect()
    }
    assert math.isclose(
        distinct_counts.pop("id"), n, rel_tol=0.02
    ) and distinct_counts == {"few": 7, "empty": 0}
    quartiles = {name: stats for name, *stats in profile.approx_quartiles(df).collect()}
    assert quartiles["id"] == pytest.approx([n, n / 4, n / 2, 3 * n / 4], abs=n * 2e-4)
    assert quartiles["empty"] == [0, None, None, None]


def test_narrowed_type_strictly_contains_value_range(table):
    schema = "a bigint, b bigint, c int, d int, e double, f double, g int, h boolean"
    values = (126, 127, -128, 2**31 - 1, 0.5, 1e39, None, True)
    narrowed = narrow_types(table([values], schema), floats=True)
    expected_dtypes = [
        "tinyint",
        "smallint",
        "smallint",
        "bigint",
        "float",
        "double",
        "int",
        "boolean",
    ]
    assert [dtype for _, dtype in narrowed.rows.dtypes] == expected_dtypes
    assert_rows_equal(narrowed.rows, [values])
    assert dict(narrow_types(table([values], schema)).rows.dtypes)["e"] == "double"
