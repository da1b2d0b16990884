"""Tests for group statistics, rollups and monthly lags."""

import math
import random

import pandas as pd
import pytest
from pyspark.sql.functions import avg, count, spark_partition_id

from tabloom.operators import aggregate, partitioning
from tests.support import assert_rows_equal, pandas_to_rows


@pytest.mark.parametrize(
    "max_group_rows", [1000, 20, 0], ids=["all small", "one large", "all large"]
)
def test_period_statistics_match_pandas_for_groups_of_any_size(table, max_group_rows):
    rng = random.Random(2)
    keys = [0] * 60 + [rng.choice([1, 2, 3, 4, None]) for _ in range(40)] + [5]
    rows = [
        (key, rng.choice([None, 1.5, rng.random()]), rng.randint(0, 9) if key else None)
        for key in keys
    ]
    expected = (
        pd.DataFrame(rows, columns=["key", "x", "y"])
        .groupby("key")
        .agg(list(aggregate.PERIOD_STATISTICS))
    )
    df = table(rows, "key double, x double, y int")
    stats_df = aggregate.period_stats(
        df, ["key"], ["x", "y"], max_group_rows=max_group_rows
    )
    assert_rows_equal(stats_df, pandas_to_rows(expected.reset_index()))


def test_lag_skips_missing_months_and_ends_at_horizon(table):
    rows = [
        (1, "2021-04", 3.0),
        (1, "2021-05", 10.0),
        (1, "2021-12", 7.0),
        (2, "2021-04", 1.0),
    ]
    stats_df = table(rows, "id int, month string, mean double")
    lagged_df = aggregate.lag_period_stats(
        stats_df,
        "id",
        "month",
        aggregate.resolve_horizon_month(stats_df, "month"),
        "_lag",
    )
    assert lagged_df.columns == ["id", "month", "stats_month", "mean_lag"]
    expected = [
        (1, "2021-05", 3.0),
        (1, "2021-12", 10.0),
        (1, "2022-01", 7.0),
        (2, "2022-01", 1.0),
    ]
    assert_rows_equal(lagged_df.drop("stats_month"), expected)
    with pytest.raises(ValueError, match="must lie after"):
        aggregate.resolve_horizon_month(stats_df, "month", "2021-12")


def test_null_keys_get_null_group_features(table):
    df = table(
        [("a", 1.0), ("a", None), ("a", 3.0), (None, 9.0)], "key string, x double"
    )
    features_df = aggregate.group_transform(
        df, ["key"], {"mean": avg("x"), "size": count("*")}
    )
    assert_rows_equal(
        features_df,
        [
            ("a", 1.0, 2.0, 3),
            ("a", None, 2.0, 3),
            ("a", 3.0, 2.0, 3),
            (None, 9.0, None, None),
        ],
    )


def test_unlisted_category_counts_only_in_denominator(table):
    rows = [
        (1, 10, 1, "Paid off"),
        (1, 10, 3, "paid off"),
        (1, 11, None, None),
        (1, 11, None, None),
    ]
    child_df = table(rows, "parent int, loan int, days int, status string")
    rollup_df = aggregate.aggregate_child_table(
        child_df,
        "parent",
        measures=["days"],
        category="status",
        values=["Paid off"],
        child_id="loan",
    )
    assert rollup_df.columns[-4:] == [
        "share_paid_off",
        "share_missing",
        "loan_count",
        "loan_nunique",
    ]
    assert_rows_equal(rollup_df, [(1, 2.0, math.sqrt(2), 1.0, 3.0, 0.25, 0.5, 4, 2)])


def test_rollup_scales_partitions_with_row_count_and_fully_aggregates_skewed_key(
    spark, monkeypatch
):
    monkeypatch.setattr(aggregate, "MAX_GROUP_ROWS", 100)
    monkeypatch.setattr(partitioning, "MAX_TASK_ROWS", 200)
    columns = (
        "if(id < 2000, id div 2, -1) AS parent",
        "id % 50 AS loan",
        "7 AS days",
        "'Open' AS status",
    )
    child_df = spark.range(4000).selectExpr(*columns)
    rollup_df = aggregate.aggregate_child_table(
        child_df,
        "parent",
        measures=["days"],
        category="status",
        values=["Open"],
        child_id="loan",
    )
    stats = 7.0, 0.0, 7.0, 7.0, 1.0, 0.0
    assert_rows_equal(
        rollup_df,
        [(-1, *stats, 2000, 50), *((parent, *stats, 2, 2) for parent in range(1000))],
    )
    assert rollup_df.select(spark_partition_id()).toPandas().value_counts().max() <= 100
