"""Tests that ``SlicedSeries`` operations match pandas regardless of slice boundaries."""

from datetime import date, datetime

import pandas as pd
import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from tabloom.operators import series as series_module
from tabloom.operators.series import SlicedSeries, date_spine
from tests.support import assert_rows_equal

SCHEMA = "step int, key string, value bigint"
KEYS = st.sampled_from(["hot", "hot", "a", "b", None])
CELLS = st.lists(st.tuples(KEYS, st.none() | st.integers(-9, 9)), min_size=20)
LONG_NULL_GAP_ROWS = (
    [("hot", 1)] + [("hot", None)] * 60 + [("hot", 2), ("a", None), (None, 3)]
)

OPERATIONS = {
    "lag": (
        lambda series: series.lag({"result": "value"}),
        lambda values: values.shift(1),
    ),
    "lag_beyond_a_slice": (
        lambda series: series.lag({"result": "value"}, 7),
        lambda values: values.shift(7),
    ),
    "rolling_mean": (
        lambda series: series.rolling_mean("value", 3, "result"),
        lambda values: values.rolling(3).mean(),
    ),
    "running_sum": (
        lambda series: series.running_sum(col("value"), "result"),
        lambda values: values.cumsum(),
    ),
    "total": (
        lambda series: series.total(col("value"), "result"),
        lambda values: values.map(lambda _: values.sum()),
    ),
    "backfill": (
        lambda series: series.backfill("value", "result"),
        lambda values: values.bfill(),
    ),
    "fused_lag": (
        lambda series: series.lag_and_backfill("value", "result", "filled"),
        lambda values: values.shift(1),
    ),
    "fused_backfill": (
        lambda series: series.lag_and_backfill("value", "lagged", "result"),
        lambda values: values.shift(1).bfill(),
    ),
}


def assert_matches_pandas(table, operation, cells, keys):
    spark_fn, pandas_fn = OPERATIONS[operation]
    rows = [(step, *cell) for step, cell in enumerate(cells)]
    pdf = pd.DataFrame(rows, columns=["step", "key", "value"]).astype({"value": float})
    expected = (
        pdf.groupby("key")["value"].transform(pandas_fn)
        if keys
        else pandas_fn(pdf["value"])
    )

    series = SlicedSeries.of(
        table(reversed(rows), SCHEMA),
        ["step"],
        keys,
        min_slice_rows=2,
        n_rows=len(rows),
    )
    actual_df = spark_fn(series).to_frame().select("step", col("result").cast("double"))
    assert_rows_equal(
        actual_df,
        [(step, None if pd.isna(value) else value) for step, value in expected.items()],
    )


@pytest.mark.parametrize("operation", OPERATIONS)
@given(cells=CELLS, keys=st.sampled_from([[], ["key"]]))
@example(cells=LONG_NULL_GAP_ROWS, keys=[])
@example(cells=LONG_NULL_GAP_ROWS, keys=["key"])
def test_operations_match_pandas(table, operation, cells, keys):
    assert_matches_pandas(table, operation, cells, keys)


@pytest.mark.parametrize("operation", OPERATIONS)
def test_operations_match_pandas_on_table_too_small_to_slice(table, operation):
    assert_matches_pandas(table, operation, [("a", 1), ("a", None), ("a", 2)], ["key"])


def test_skewed_key_with_single_timestamp_is_split_across_slices(spark):
    timestamp = lit(datetime(2020, 1, 1, 0, 0, 0, 123456)).cast("timestamp_ntz")
    df = spark.range(30_000).select(
        "id", greatest("id", lit(15_000)).alias("key"), timestamp.alias("at")
    )
    slice_sizes_df = (
        SlicedSeries.of(df, ["at", "id"], ["key"]).rows.groupBy("_slice").count()
    )
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 3_000


def test_row_number_and_lag_scale_to_thousands_of_slices(spark, monkeypatch):
    monkeypatch.setattr(series_module, "ROWS_PER_TASK", 12)
    df = spark.range(20_000).withColumn("key", col("id") % 2)
    series = (
        SlicedSeries.of(df, ["id"], ["key"], min_slice_rows=2)
        .row_number("place")
        .lag({"before": "id"})
    )
    mismatch_condition = (
        "place <> id div 2 + 1 OR NOT (before <=> if(id < 2, NULL, id - 2))"
    )
    assert series.rows.select("_slice").distinct().count() > 4_000
    assert series.to_frame().selectExpr(
        "count(*)", f"count_if({mismatch_condition})"
    ).first() == (20_000, 0)


def test_date_spine_has_no_gaps(table):
    df = table([(date(2020, 2, 28),), (None,), (date(2020, 3, 1),)], "day date")
    assert_rows_equal(
        date_spine(df, col("day"), "day"),
        zip([date(2020, 2, 28), date(2020, 2, 29), date(2020, 3, 1)]),
    )
    assert date_spine(df.limit(0), col("day"), "day").count() == 0
