"""Tests for engagement job behavior not covered by the reference SQL."""

import math

from tabloom.plans.engagement import feed, panel, sql
from tests.awkward import engagement_cell, roster_cell
from tests.support import assert_matches_sql, assert_rows_equal, write_input


def write_player_history(input_dir, may_value=10.0):
    """Write inputs for one player with a target on the 1st of a month, no June record, and one on-time roster."""
    targets_by_date = {
        "2021-04-27": 2.0,
        "2021-05-01": 4.0,
        "2021-05-11": may_value,
        "2021-07-06": 7.0,
    }
    rows = [
        {"feed_date": 20210510, "next_day_player_engagement": engagement_cell(1, *item)}
        for item in targets_by_date.items()
    ]
    write_input(
        input_dir,
        "daily_feed",
        [*rows, {"feed_date": 20210510, "rosters": roster_cell(1, "2021-05-10", 8)}],
    )
    return write_input(input_dir, "players", [{"player_id": 1}])


def test_lag_features_use_previous_observed_month(spark, tmp_path):
    training_df = panel.panel_training_set(spark, write_player_history(tmp_path))
    expected = [
        ("2021-04", 0, None, None, None),
        ("2021-04", 4, None, None, None),
        ("2021-05", 0, 8, 3.0, math.sqrt(2)),
        ("2021-07", 0, None, 10.0, None),
    ]
    columns = (
        "yearmonth",
        "day_of_week",
        "team_id",
        "target1_mean_lag1month",
        "target1_std_lag1month",
    )
    assert_rows_equal(training_df.select(*columns), expected)
    assert len(panel.PANEL_ROLES.features) == 33


def test_targets_do_not_leak_into_same_month_features(spark, tmp_path):
    def collect_may_features(target):
        training_df = panel.panel_training_set(
            spark, write_player_history(tmp_path / str(target), target)
        )
        return (
            training_df.where("yearmonth = '2021-05'")
            .select(*panel.PANEL_ROLES.features)
            .collect()
        )

    assert collect_may_features(10.0) == collect_may_features(99.0)


def test_replay_scoring_features_match_training_features(spark, tmp_path):
    records_df, sources = panel.load_history(spark, write_player_history(tmp_path))
    (training_row,) = (
        sources.training_set(records_df)
        .where("yearmonth = '2021-05'")
        .drop(*feed.TARGETS)
        .collect()
    )
    requests_df, _ = panel.decode_requests(
        panel.build_replay_requests(records_df, training_row.as_of_date)
    )
    assert_rows_equal(sources.scoring_set(requests_df), [training_row])


def test_replay_includes_late_arriving_records_and_escaped_dates(spark, tmp_path):
    late_cell = engagement_cell(1, "2021-04-27", 1.0, 2.0)
    cell_to_escape = engagement_cell(2, "2021-04-27", None)
    cells = [
        late_cell,
        cell_to_escape.replace("-", "\\u002d"),
        engagement_cell(3, "2021-04-26", 1.0),
    ]
    rows = [
        {"feed_date": 20210901, "next_day_player_engagement": cell} for cell in cells
    ]
    requests_df = panel.replay_day_requests(
        spark, write_input(tmp_path, "daily_feed", rows)
    )
    assert_rows_equal(
        requests_df,
        [(f"20210427_{player_id}", 20210426, 0, 0, 0, 0) for player_id in (1, 2)],
    )


def test_rejects_match_audit_counts(spark, awkward_tables, output):
    audit = feed.feed_cell_audit(spark, awkward_tables, output.root).toPandas()
    rejects_df = feed.feed_rejects(spark, awkward_tables)
    expected = [
        ("malformed_cell", audit.n_malformed.sum()),
        ("bad_key", audit.n_bad_keys.sum()),
    ]
    assert_rows_equal(rejects_df.groupBy("reason").count(), expected)
    assert_rows_equal(spark.read.parquet(output.path("rejects")), rejects_df.collect())


def test_shard_and_snapshot_is_idempotent(spark, tiny_tables, output):
    feed.feed_shard_and_snapshot(spark, tiny_tables, output.root)
    assert_matches_sql(
        feed.feed_shard_and_snapshot(spark, tiny_tables, output.root),
        sql.FEED_SNAPSHOT,
        tiny_tables,
    )


def test_unnesting_all_fields_keeps_new_fields_and_invalid_keys(spark, tmp_path):
    cells = ['[{"playerId":1,"target1":2}]', '[{"target1":0.5,"revised":true}]']
    rows = [
        {"feed_date": 20210101, "next_day_player_engagement": cell} for cell in cells
    ]
    records_df = feed.engagement_all_fields(
        spark, write_input(tmp_path, "daily_feed", rows)
    )
    assert records_df.columns == ["feed_date", "playerId", "revised", "target1"]
    assert_rows_equal(
        records_df, [(20210101, 1, None, 2.0), (20210101, None, True, 0.5)]
    )
