"""Tests for column expressions against hand-computed expected values."""

import math
from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from tabloom.functions import dates, keys, labels, numeric, rowwise, text
from tabloom.functions.arrays import median_of_sorted
from tests.support import assert_rows_equal


@pytest.fixture
def check(table):
    """Assert that a single-column function maps each input to its expected output."""

    def assert_mapping(func, dtype, expected):
        df = table([(value,) for value in expected], f"x {dtype}")
        assert_rows_equal(df.select("x", func(col("x"))), expected.items())

    return assert_mapping


def test_iso_date_returns_null_for_invalid_input(check):
    invalid = [
        "2021-02-29",
        "2021-2-3",
        "2021-02-03 ",
        "2021-02-03\n",
        "2021-02-03T00:00",
        "0000-01-01",
        "",
        None,
    ]
    check(
        dates.iso_date,
        "string",
        {"2020-02-29": date(2020, 2, 29)} | dict.fromkeys(invalid),
    )


def test_compact_dates_round_trip(check):
    check(
        dates.compact_date,
        "int",
        {20210427: date(2021, 4, 27), 20211301: None, 2021041: None, 202104270: None},
    )
    check(dates.date_number, "date", {date(2021, 4, 27): 20210427, None: None})


def test_weeks_start_on_monday(table):
    df = table([(date(2021, 4, 26),), (date(2021, 5, 2),)], "day date")
    features_df = df.select(*dates.calendar_features(col("day"))).drop("as_of_date")
    assert_rows_equal(features_df, [("2021-04", 0), ("2021-05", 6)])


@pytest.mark.parametrize(
    ("months", "expected"),
    [(1, "2022-01"), (0, "2021-12"), (-12, "2020-12"), (-11, "2021-01")],
)
def test_months_shift_across_years(months, expected):
    assert dates.shift_month("2021-12", months) == expected


def test_keys_are_composed_and_split(table, check):
    check(
        lambda x: keys.compose_key(lit(date(2021, 4, 27)), x),
        "bigint",
        {42: "20210427_42", None: None},
    )
    df = table(
        [
            ("20210427_042",),
            ("20210231_1",),
            ("20210427_p1",),
            ("20210427_" + "1" * 19,),
        ],
        "key string",
    )
    expected = [(date(2021, 4, 27), 42), (None, 1), (None, None), (None, None)]
    assert_rows_equal(df.select(*keys.split_key(col("key"))), expected)


def test_bins_are_left_closed_right_open(check):
    expected = {
        0.0: "child",
        9.9: "child",
        10.0: "older",
        99.0: "older",
        100.0: "nan",
        -1.0: "nan",
        None: "nan",
    }
    check(
        lambda x: numeric.bin_values(x, [0, 10, 100], ["child", "older"]),
        "double",
        expected,
    )


@pytest.mark.parametrize(
    ("edges", "names"), [([0, 0, 1], ["a", "b"]), ([0, 1, 2], ["a"])]
)
def test_invalid_bins_raise_value_error(spark, edges, names):
    with pytest.raises(ValueError):
        numeric.bin_values(col("x"), edges, names)


def test_clip_preserves_nulls_unless_fill_value_is_given(check):
    check(
        lambda x: numeric.clip(x, 0, 1),
        "double",
        {-2.0: 0.0, 0.5: 0.5, 3.0: 1.0, None: None},
    )
    check(lambda x: numeric.clip(x, 1, 2, missing=0), "double", {None: 1.0})


def test_undefined_arithmetic_returns_null(check):
    check(
        lambda x: numeric.safe_divide(lit(3), x), "int", {-2: -1.5, 0: None, None: None}
    )
    check(numeric.log_feature, "double", {0.0: math.log(1e-5), -1.0: None, None: None})


def test_flags_and_labels(check):
    check(lambda x: numeric.flag(x > 1), "int", {2: 1, 1: 0, None: 0})
    check(numeric.missing_flag, "string", {"": 0, None: 1})
    check(numeric.threshold_label, "double", {0.5: 1, 0.499: 0, None: None})
    check(lambda x: numeric.null_if(x, x < 0), "int", {-1: None, 0: 0, None: None})


def test_row_stats_ignore_nulls(table):
    df = table(
        [(1.0, None, 3.0), (5.0, None, None), (None, None, None)],
        "a double, b double, c double",
    )
    stats = rowwise.row_stats([col(name) for name in "abc"])
    expected = [
        (2.0, 3.0, 1.0, math.sqrt(2), 2),
        (5.0, 5.0, 5.0, None, 1),
        (None, None, None, None, 0),
    ]
    assert_rows_equal(df.select(*stats.values()), expected)


def test_blends_return_null_if_any_score_is_null(table):
    df = table([(1.0, 5.0), (1.0, None)], "a double, b double")
    scores = [col("a"), col("b")]
    blended_df = df.select(
        rowwise.blend_mean(scores), rowwise.blend_weighted(scores, [3, 1])
    )
    assert_rows_equal(blended_df, [(3.0, 2.0), (None, None)])


def test_recode_numeric_parses_range_labels_and_decimals(check):
    expected = {"2H?": 120.0, "7": 7.0, "7.5": 7.5} | dict.fromkeys(
        ["7.", " 7", "７", "1e3", "-1", "NaN", "7\n", None]
    )
    check(lambda x: labels.recode_numeric(x, {"2H?": 120}), "string", expected)


def test_japanese_era_years_convert_to_ages(check):
    expected = {
        "平成10年": 26.0,
        "令和2年": 4.0,
        "昭和55年": 44.0,
        "平成元年": 35.0,
        "戦前": 79.0,
    }
    check(
        lambda x: labels.era_to_age(x, 2024),
        "string",
        expected | dict.fromkeys(["1998年", "大正3年", "平成１年", None]),
    )


def test_quarter_to_number_stays_within_year(check):
    expected = {
        "2019年第１四半期": 2019.25,
        "2019年第４四半期": 2019.99,
        "2019年第4四半期": None,
        None: None,
    }
    check(labels.quarter_to_number, "string", expected)


def test_word_terms_support_unicode(check):
    check(
        text.word_terms,
        "string",
        {"O'Brien, ÉMILE a_b 42 x Иван": "brien émile a_b 42 иван".split(), None: None},
    )


def test_script_runs_split_at_script_boundaries(check):
    remark = "時々サーバーとＧＰＳ12３を確認。雨・雪"
    check(
        text.script_runs,
        "string",
        {
            remark: "時々 サーバー と ＧＰＳ 12３ を 確認 雨 雪".split(),
            "、": [],
            None: None,
        },
    )
    check(
        text.script_terms, "string", {remark: "時々 サーバー ｇｐｓ 12３ 確認".split()}
    )


def test_median_of_sorted_arrays(table):
    df = table(
        [([],), ([2.0],), ([1.0, 2.0, 9.0],), ([1.0, 2.0, 4.0, 9.0],)],
        "x array<double>",
    )
    assert_rows_equal(
        df.select(median_of_sorted(col("x"))), [(None,), (2.0,), (2.0,), (3.0,)]
    )
