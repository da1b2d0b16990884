"""Per-buyer time series features. Duplicate rows count as consecutive purchases; rows without a buyer get nulls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, datediff

from tabloom.operators.series import SlicedSeries
from tabloom.plans import job
from tabloom.sources.tables import read_table

# Tiebreaker for duplicate rows, so that even a run of identical rows can be split across slices.
_DUPLICATE_ID_COLUMN = "_copy"


def _read_buyer_series(spark: SparkSession, input_dir: str) -> SlicedSeries:
    purchases = read_table(spark, input_dir, "purchases", row_id=_DUPLICATE_ID_COLUMN)
    return SlicedSeries.of(
        purchases,
        ["purchase_date", "purchase_id", _DUPLICATE_ID_COLUMN],
        keys=["buyer_id"],
    )


@job
def purchase_lag_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Add the amount and date of the buyer's previous purchase, and the number of days since that purchase."""
    lagged = _read_buyer_series(spark, input_dir).lag(
        {"previous_money": "money", "previous_date": "purchase_date"}
    )
    return (
        lagged.to_frame()
        .drop(_DUPLICATE_ID_COLUMN)
        .withColumn("days_since_previous", datediff("purchase_date", "previous_date"))
    )


@job
def purchase_rolling_mean(spark: SparkSession, input_dir: str) -> DataFrame:
    """Add the rolling mean of the buyer's current and previous purchase amounts; null if either is missing."""
    return (
        _read_buyer_series(spark, input_dir)
        .rolling_mean("money", 2, "money_mean2")
        .to_frame()
        .drop(_DUPLICATE_ID_COLUMN)
    )


@job
def purchase_running_sum(spark: SparkSession, input_dir: str) -> DataFrame:
    """Add the running total of each buyer's spending, net of refunds."""
    return (
        _read_buyer_series(spark, input_dir)
        .running_sum(col("money"), "money_total")
        .to_frame()
        .drop(_DUPLICATE_ID_COLUMN)
    )
