"""Parse the raw daily feed: one row per delivery, with engagement and roster records in JSON columns."""

import datetime
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, date_sub, floor, inline
from pyspark.sql.types import StructType

from tabloom.functions.dates import calendar_features, iso_date
from tabloom.functions.keys import compose_key
from tabloom.operators.columns import nan_to_null, union_by_name
from tabloom.operators.partitioning import ensure_parallelism
from tabloom.operators.profile import correlation_matrix
from tabloom.plans import job
from tabloom.sources.files import load_table
from tabloom.sources.json_cells import (
    audit_counts,
    field_inventory,
    infer_record_type,
    inspect_cells,
    extract_rejects,
    unnest_json,
)
from tabloom.sources.outputs import OutputFolder
from tabloom.sources.storage import stage
from tabloom.sources.tables import read_table

# Data delivered before this date is too old to use for training.
FIRST_FEED_DATE = 20200401
SHARD_ROWS = 500

TARGETS = ("target1", "target2", "target3", "target4")


@dataclass(frozen=True)
class FeedColumn:
    """A JSON column of the feed. Its records are keyed by ``playerId`` and a date."""

    name: str
    date_field: str
    other_fields: str

    @property
    def record_type(self) -> StructType:
        """The schema used to parse each record."""
        return StructType.fromDDL(
            f"{self.date_field} string, playerId bigint, {self.other_fields}"
        )

    def _has_key(self, record: Column | DataFrame) -> Column:
        return (
            record["playerId"].isNotNull()
            & iso_date(record[self.date_field]).isNotNull()
        )

    def records(self, feed: DataFrame) -> DataFrame:
        """Unnest the JSON column into records with valid keys (see :meth:`keyed`), keeping ``feed_date``."""
        return self.keyed(
            unnest_json(feed, self.name, self.record_type, keep=["feed_date"])
        )

    def keyed(self, records: DataFrame) -> DataFrame:
        """Filter to records with a valid key and add the ``player_id`` and ``record_date`` key columns."""
        key_columns = {
            "player_id": col("playerId"),
            "record_date": col(self.date_field).try_cast("date"),
        }
        return nan_to_null(
            records.filter(self._has_key(records)).withColumns(key_columns)
        )

    def inspect(self, feed: DataFrame) -> DataFrame:
        """Return one row per cell, with its parsed ``records`` and the invalid data :meth:`records` would skip."""
        return inspect_cells(
            feed, self.name, self.record_type, self._has_key, keep=["feed_date"]
        )

    def may_hold(self, date: datetime.date) -> Column:
        """Build a pre-filter to avoid parsing: only cells with the literal date or a Unicode escape can match."""
        return col(self.name).contains(date.isoformat()) | col(self.name).contains(
            "\\u00"
        )


ENGAGEMENT = FeedColumn(
    "next_day_player_engagement",
    "engagementMetricsDate",
    ", ".join(f"{target} double" for target in TARGETS),
)
ROSTERS = FeedColumn(
    "rosters", "gameDate", "teamId bigint, statusCode string, status string"
)


def filter_recent_feed(feed: DataFrame) -> DataFrame:
    """Filter the feed to rows delivered on or after the cutoff date."""
    return feed.filter(col("feed_date") >= FIRST_FEED_DATE)


def read_recent_feed(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the feed from the cutoff date onward, partitioned for parallel parsing."""
    return filter_recent_feed(
        ensure_parallelism(read_table(spark, input_dir, "daily_feed"))
    )


def unnest_engagement(feed: DataFrame) -> DataFrame:
    """Unnest engagement records. The as-of date, when the forecast is made, is the day before the engagement date."""
    return _select_engagement_columns(ENGAGEMENT.records(feed))


def split_engagement_and_rejects(cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split inspected cells into valid records, as in :func:`unnest_engagement`, and rejects with their reasons."""
    records = _select_engagement_columns(
        ENGAGEMENT.keyed(cells.select(inline("records")))
    )
    return records, extract_rejects(cells, ["feed_date"])


def _select_engagement_columns(records: DataFrame) -> DataFrame:
    record_date = col("record_date")
    return records.select(
        compose_key(record_date, col("player_id")).alias("date_player_id"),
        record_date.alias("engagement_date"),
        "player_id",
        *calendar_features(date_sub(record_date, 1)),
        *TARGETS,
    )


def unnest_rosters(feed: DataFrame) -> DataFrame:
    """Unnest roster records, keeping the ``feed_date`` on which each was delivered."""
    return ROSTERS.records(feed).select(
        "feed_date",
        col("record_date").alias("as_of_date"),
        "player_id",
        col("teamId").alias("team_id"),
        col("statusCode").alias("status_code"),
        "status",
    )


@job
def engagement_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Unnest the feed into one row per engagement record, with its key, as-of date, month and weekday.

    Malformed cells and records without a player ID or a valid date are skipped. Duplicates are kept.
    """
    return unnest_engagement(read_recent_feed(spark, input_dir))


@job
def roster_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Unnest the feed into each player's team and status per day, keeping duplicate and conflicting records."""
    return unnest_rosters(read_recent_feed(spark, input_dir)).drop("feed_date")


def _inspect_feed_cells(spark: SparkSession, input_dir: str) -> DataFrame:
    feed = ensure_parallelism(read_table(spark, input_dir, "daily_feed"))
    return union_by_name(
        column.inspect(feed).drop("records") for column in (ENGAGEMENT, ROSTERS)
    )


@job
def feed_rejects(spark: SparkSession, input_dir: str) -> DataFrame:
    """List malformed cells and records with invalid keys, so the upstream source can resend them."""
    return extract_rejects(_inspect_feed_cells(spark, input_dir), ["feed_date"])


@job
def feed_cell_audit(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count null, malformed and empty cells and invalid records per day, and write rejected data to ``rejects``."""
    cells = stage(_inspect_feed_cells(spark, input_dir))
    OutputFolder(spark, output_dir).table(
        "rejects", extract_rejects(cells, ["feed_date"])
    )
    return audit_counts(cells, ["feed_date"])


@job
def feed_field_inventory(spark: SparkSession, input_dir: str) -> DataFrame:
    """List every field in the JSON columns, with its inferred type and its first and last feed date."""
    feed = ensure_parallelism(read_table(spark, input_dir, "daily_feed"))
    return union_by_name(
        field_inventory(feed, column.name, spans=["feed_date"])
        for column in (ENGAGEMENT, ROSTERS)
    )


@job
def engagement_all_fields(spark: SparkSession, input_dir: str) -> DataFrame:
    """Unnest engagement records for exploration, inferring the full schema and keeping records with invalid keys."""
    feed = read_recent_feed(spark, input_dir)
    return unnest_json(
        feed,
        ENGAGEMENT.name,
        infer_record_type(feed, ENGAGEMENT.name),
        keep=["feed_date"],
    )


@job
def feed_shard_and_snapshot(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Shard the feed into small CSV files in ``shards.csv``, and write the recent rows to a Parquet ``snapshot``."""
    output = OutputFolder(spark, output_dir)
    feed = read_table(spark, input_dir, "daily_feed")
    shards = load_table(
        spark,
        output.csv("shards", ensure_parallelism(feed), max_rows_per_file=SHARD_ROWS),
        feed.schema,
    )
    snapshot = filter_recent_feed(shards).withColumn(
        "feed_month", floor(col("feed_date") / 100)
    )
    return output.table("snapshot", snapshot, partition_by="feed_month").select(
        *feed.columns
    )


@job
def target_correlations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute pairwise correlations of the four targets, to assess whether one model could learn them jointly."""
    matrix = correlation_matrix(engagement_records(spark, input_dir), TARGETS)
    return matrix.withColumnsRenamed({"column_a": "target_a", "column_b": "target_b"})
