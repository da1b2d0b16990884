"""Player-by-day panel features, shared by training, batch scoring and streaming scoring."""

import datetime
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from tabloom.functions.dates import calendar_features, compact_date, date_number
from tabloom.functions.keys import split_key
from tabloom.functions.numeric import flag
from tabloom.models.store import Mode
from tabloom.operators.aggregate import (
    PERIOD_STATISTICS,
    resolve_horizon_month,
    lag_period_stats,
    period_stats,
)
from tabloom.operators.columns import ColumnRoles
from tabloom.operators.joins import first_per_key, lookup_join
from tabloom.operators.partitioning import bounded_task_count
from tabloom.plans import job
from tabloom.plans.engagement.feed import (
    ENGAGEMENT,
    TARGETS,
    engagement_records,
    read_recent_feed,
    unnest_engagement,
    unnest_rosters,
)
from tabloom.sources.outputs import OutputFolder
from tabloom.sources.storage import is_write_complete, stage
from tabloom.sources.tables import read_table

REPLAY_DAY = datetime.date(2021, 4, 26)

LAG_SUFFIX = "_lag1month"

IDS = ("date_player_id", "engagement_date", "player_id", "as_of_date", "yearmonth")
PLAYER_MONTH = ("player_id", "yearmonth")
PLAYER_DAY = ("player_id", "as_of_date")
PLAYER_ATTRIBUTES = (
    "birth_city",
    "birth_state_province",
    "birth_country",
    "height_inches",
    "weight",
    "primary_position_code",
    "primary_position_name",
)
ROSTER_FEATURES = ("team_id", "status_code", "status")
LAG_FEATURES = tuple(
    f"{target}_{stat}{LAG_SUFFIX}" for target in TARGETS for stat in PERIOD_STATISTICS
)

BASELINE_ROLES = ColumnRoles(
    IDS, ("player_id", "day_of_week", "eligible", *PLAYER_ATTRIBUTES), TARGETS
)
PANEL_ROLES = ColumnRoles(
    IDS, (*BASELINE_ROLES.features, *ROSTER_FEATURES, *LAG_FEATURES), TARGETS
)


def read_players(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read player attributes, with ``eligible`` set to 1 for players included in validation and forecasts."""
    eligible = flag(col("player_for_test_set_and_future_preds")).alias("eligible")
    return read_table(spark, input_dir, "players").select(
        "player_id", eligible, *PLAYER_ATTRIBUTES
    )


def lagged_median(target: str) -> Column:
    """Return the column holding a target's median in the player's previous observed month."""
    return col(f"{target}_median{LAG_SUFFIX}")


def build_lag_table(records: DataFrame, horizon: str | None = None) -> DataFrame:
    """Aggregate staged engagement records into monthly statistics, keyed by player and next observed month."""
    stats = period_stats(records, PLAYER_MONTH, TARGETS)
    return lag_period_stats(
        stats,
        *PLAYER_MONTH,
        resolve_horizon_month(records, "yearmonth", horizon),
        LAG_SUFFIX,
    )


def _stage_targets(spark: SparkSession, input_dir: str) -> DataFrame:
    return stage(engagement_records(spark, input_dir).select(*PLAYER_MONTH, *TARGETS))


def decode_requests(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split requests into valid rows, with parsed ID columns and weekday, and invalid rows, with a reject reason."""
    key = col("date_player_id")
    engagement_date, player_id = split_key(key)
    as_of_date = compact_date(col("request_date"))
    reason = (
        when(player_id.isNull(), "malformed_key")
        .when(engagement_date.isNull(), "impossible_target_day")
        .when(as_of_date.isNull(), "impossible_request_day")
    )
    valid_df = requests.filter(reason.isNull()).select(
        key,
        engagement_date.alias("engagement_date"),
        player_id.alias("player_id"),
        *calendar_features(as_of_date),
    )
    return valid_df, requests.select(
        key, "request_date", reason.alias("reason")
    ).dropna(subset=["reason"])


def load_valid_requests(input_dir: str, output: OutputFolder) -> DataFrame:
    """Load the valid forecast requests and write the rejected ones to ``invalid_requests``."""
    valid_df, invalid_df = decode_requests(
        read_table(output.spark, input_dir, "forecast_requests")
    )
    output.table("invalid_requests", invalid_df)
    return valid_df


def build_replay_requests(records: DataFrame, as_of_date: datetime.date) -> DataFrame:
    """Reconstruct the forecast requests for a past date, with targets set to 0 to prevent label leakage."""
    day_df = records.filter(col("as_of_date") == as_of_date)
    requests = day_df.select(
        "date_player_id", date_number(col("as_of_date")).alias("request_date")
    ).distinct()
    return requests.withColumns(dict.fromkeys(TARGETS, lit(0)))


def _with_roster(df: DataFrame, rosters: DataFrame) -> DataFrame:
    return lookup_join(
        df,
        first_per_key(rosters.drop("feed_date"), PLAYER_DAY, ROSTER_FEATURES),
        PLAYER_DAY,
    )


@dataclass(frozen=True)
class FeatureSources:
    """Source tables for feature lookups. Every lookup join checks that the row count is preserved."""

    feed: DataFrame
    players: DataFrame
    lags: DataFrame

    @classmethod
    def frozen(cls, input_dir: str, output: OutputFolder) -> Self:
        """Load the sources for scoring. The ``lag_table`` is written once and reused, so reruns are reproducible."""
        spark = output.spark
        lags = output.table_once(
            "lag_table", lambda: lagged_monthly_stats(spark, input_dir)
        )
        return cls(
            read_recent_feed(spark, input_dir), read_players(spark, input_dir), lags
        )

    def _enrich(self, df: DataFrame) -> DataFrame:
        return lookup_join(
            lookup_join(df, self.players, ["player_id"]), self.lags, PLAYER_MONTH
        )

    def training_set(self, records: DataFrame) -> DataFrame:
        """Return IDs, features and targets for engagement records, joining rosters regardless of delivery date."""
        return PANEL_ROLES.select(
            self._enrich(_with_roster(records, unnest_rosters(self.feed)))
        )

    def training_values(self, records: DataFrame) -> DataFrame:
        """Return a small subset of feature rows that covers every distinct feature value in :meth:`training_set`.

        The subset preserves ranges and vocabularies, but not frequencies. One row is selected per player and month,
        and one per weekday and roster state, before the wide tables are joined. This requires a sort, so the staged
        records are counted and repartitioned to bound the size of each task.
        """
        daily_cols = ("day_of_week", *ROSTER_FEATURES)
        n_tasks = bounded_task_count(records)
        daily_df = (
            records.select(*PLAYER_DAY, "yearmonth", "day_of_week")
            .repartition(n_tasks, *PLAYER_DAY)
            .distinct()
        )
        rosters = unnest_rosters(self.feed).repartition(n_tasks, *PLAYER_DAY)
        daily_df = _with_roster(daily_df, rosters).repartition(n_tasks, *PLAYER_MONTH)
        grouped = daily_df.withColumn("row", struct("*")).groupingSets(
            [PLAYER_MONTH, daily_cols], *PLAYER_MONTH, *daily_cols
        )
        return self._enrich(
            grouped.agg(F.min("row").alias("row")).select("row.*")
        ).select(*PANEL_ROLES.features)

    def scoring_set(self, requests: DataFrame) -> DataFrame:
        """Return IDs and features for decoded requests, joining only rosters delivered on the request date.

        The feed is filtered to the request dates before parsing.
        """
        date_key = date_number(col("as_of_date"))
        request_dates = sorted(
            value for (value,) in requests.select(date_key).distinct().collect()
        )
        rosters = unnest_rosters(
            self.feed.filter(col("feed_date").isin(request_dates))
        ).filter(col("feed_date") == date_key)
        return PANEL_ROLES.select(
            self._enrich(_with_roster(requests, rosters)), labelled=False
        )


def load_history(
    spark: SparkSession, input_dir: str, output: OutputFolder | None = None
) -> tuple[DataFrame, FeatureSources]:
    """Parse the engagement records once and derive the feature sources. Write ``lag_table`` if ``output`` is given."""
    feed = read_recent_feed(spark, input_dir)
    records = stage(unnest_engagement(feed))
    lags = build_lag_table(records)
    lags = output.table("lag_table", lags) if output else lags
    return records, FeatureSources(feed, read_players(spark, input_dir), lags)


def build_training_table(input_dir: str, output: OutputFolder, mode: Mode) -> DataFrame:
    """Build the training table, reusing any saved ``lag_table`` unless all models are being retrained."""
    spark = output.spark
    if mode != "train" and is_write_complete(spark, output.path("lag_table")):
        return FeatureSources.frozen(input_dir, output).training_set(
            engagement_records(spark, input_dir)
        )
    records, sources = load_history(spark, input_dir, output)
    return sources.training_set(records)


@job
def monthly_target_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each target's mean, exact median, standard deviation, min and max per player and as-of month."""
    return period_stats(_stage_targets(spark, input_dir), PLAYER_MONTH, TARGETS)


@job
def lagged_monthly_stats(
    spark: SparkSession, input_dir: str, *, horizon: str | None = None
) -> DataFrame:
    """Build the lag table: each player's monthly statistics, shifted to the next month in which they have a record.

    Each player's last month is shifted to ``horizon``, which defaults to the month after the latest across all players.
    """
    return build_lag_table(_stage_targets(spark, input_dir), horizon)


@job
def panel_training_set(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the training table: every engagement record with player, roster and previous-month features.

    :data:`PANEL_ROLES` defines its ID columns, 33 features and four labels.
    """
    records, sources = load_history(spark, input_dir)
    return sources.training_set(records)


@job
def panel_scoring_set(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the 33 features for every valid forecast request, using data available as of the request date."""
    output = OutputFolder(spark, output_dir)
    output.table("lag_table", lagged_monthly_stats(spark, input_dir))
    return FeatureSources.frozen(input_dir, output).scoring_set(
        load_valid_requests(input_dir, output)
    )


@job
def invalid_requests(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the forecast requests that fail validation, each with its reject reason."""
    return decode_requests(read_table(spark, input_dir, "forecast_requests"))[1]


@job
def replay_day_requests(
    spark: SparkSession, input_dir: str, *, day: datetime.date = REPLAY_DAY
) -> DataFrame:
    """Replay one past day of the feed as forecast requests, one per player, for a scoring dry run."""
    feed = read_recent_feed(spark, input_dir).filter(
        ENGAGEMENT.may_hold(day + datetime.timedelta(days=1))
    )
    return build_replay_requests(unnest_engagement(feed), day)
