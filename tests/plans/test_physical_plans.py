"""Tests for the physical plan properties that jobs need to scale to large tables."""

import re

import pytest

from tabloom.features import categories
from tabloom.features.bag_of_words import BagOfWords
from tabloom.operators import joins
from tabloom.plans.engagement.feed import engagement_records
from tabloom.plans.engagement.panel import panel_scoring_set, panel_training_set
from tabloom.plans.scores.reports import top_scored_rows
from tabloom.plans.series.purchases import purchase_lag_features
from tabloom.plans.series.remarks import remark_dictionary_words
from tabloom.plans.series.weather import weather_lag_backfill, weather_running_rain
from tests.support import get_final_plan


@pytest.fixture(autouse=True)
def untruncated_plans(configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})


@pytest.mark.parametrize(
    "job", [panel_training_set, purchase_lag_features, remark_dictionary_words]
)
def test_feature_jobs_avoid_python_udfs_cross_joins_and_single_partitions(
    spark, tiny_tables, job
):
    plan = get_final_plan(job(spark, tiny_tables))
    assert not re.search(
        "Python|InPandas|InArrow|CartesianProduct|NestedLoop|SinglePartition", plan
    )


def test_feed_date_filter_is_pushed_down_and_json_is_parsed_once(spark, tiny_tables):
    plan = get_final_plan(engagement_records(spark, tiny_tables))
    assert "GreaterThanOrEqual(feed_date,20200401)" in plan and "rosters" not in plan
    assert plan.count("from_json") == 1


def test_scoring_pushes_requested_dates_down_to_feed_scan(spark, tiny_tables):
    assert "In(feed_date, [20210801,20210802," in get_final_plan(
        panel_scoring_set(spark, tiny_tables)
    )


def test_unkeyed_series_window_is_partitioned_by_slice(spark, tiny_tables):
    plan = get_final_plan(weather_running_rain(spark, tiny_tables))
    assert re.search(
        r"Window \[sum\(flag_rain#\d+\) windowspecdefinition\(_slice#\d+, observed_at",
        plan,
    )


def test_lag_backfill_shuffles_readings_once(spark, tiny_tables):
    plan = get_final_plan(weather_lag_backfill(spark, tiny_tables))
    readings_plan, summaries_plan = plan.split("BroadcastExchange")
    assert (
        readings_plan.count("Exchange")
        == readings_plan.count("FileScan")
        == summaries_plan.count("FileScan")
        == 1
    )


def test_top_scored_rows_avoids_global_sort(spark, tiny_tables):
    plan = get_final_plan(top_scored_rows(spark, tiny_tables))
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


@pytest.fixture
def plain_joins(configure, monkeypatch):
    """Disable broadcasts and scale Spark's built-in skew join thresholds down to test-sized data."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(categories, "INLINE_BYTES", -1)
    configure(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


def test_term_in_every_document_triggers_skew_join(spark, plain_joins):
    documents_df = spark.range(5000).selectExpr(
        "id", "concat('common rare', id) AS text"
    )
    assert "skew=true" in get_final_plan(
        BagOfWords("id", "text").fit(documents_df).transform(documents_df)
    )
