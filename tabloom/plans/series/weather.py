"""Weather log jobs. The series has no partition key, so windows do not reset across days, months or outages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if

from tabloom.operators.ranking import head_tail
from tabloom.operators.series import SlicedSeries, date_spine
from tabloom.plans import job
from tabloom.sources.tables import read_table

ORDER = ("observed_at", "reading_id")


def _read_weather_log(spark: SparkSession, input_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, input_dir, "weather_log").select(
        "reading_id", "observed_at", *columns
    )


@job
def weather_daily_calendar(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate readings by day and join them to a date spine, so that outages appear as days with zero readings."""
    readings = _read_weather_log(spark, input_dir, "flag_rain", "temperature")
    reading_date = col("observed_at").cast("date")
    daily_stats = readings.groupBy(reading_date.alias("calendar_date")).agg(
        count("*").alias("n_readings"),
        count_if(col("flag_rain") == 1).alias("n_wet"),
        avg("temperature").alias("mean_temperature"),
    )
    calendar = date_spine(readings, reading_date, "calendar_date")
    return calendar.join(daily_stats, "calendar_date", "left").fillna(
        0, ["n_readings", "n_wet"]
    )


@job
def weather_lag_backfill(spark: SparkSession, input_dir: str) -> DataFrame:
    """Lag the weather by one reading, and add a copy with nulls backfilled from the next non-null value."""
    series = SlicedSeries.of(_read_weather_log(spark, input_dir, "weather"), ORDER)
    return series.lag_and_backfill(
        "weather", "weather_lag", "weather_lag_filled"
    ).to_frame()


@job
def weather_rolling_mean(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the mean temperature over a trailing three-row window, or null if any of the three values is null."""
    series = SlicedSeries.of(_read_weather_log(spark, input_dir, "temperature"), ORDER)
    return (
        series.rolling_mean("temperature", 3, "temperature_mean3")
        .to_frame()
        .drop("temperature")
    )


@job
def weather_running_rain(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the running total of the rain flag."""
    series = SlicedSeries.of(_read_weather_log(spark, input_dir, "flag_rain"), ORDER)
    return series.running_sum(col("flag_rain"), "rain_total").to_frame()


@job
def weather_head_tail(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the first five and last five readings."""
    return head_tail(
        _read_weather_log(spark, input_dir, "weather", "flag_rain"), ORDER, 5
    )
