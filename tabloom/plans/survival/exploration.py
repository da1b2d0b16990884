"""Exploratory data analysis of the passenger dataset."""

from pyspark.sql import DataFrame, SparkSession

from tabloom.operators.profile import histogram, iqr_fences, value_counts
from tabloom.operators.reshape import crosstab_counts
from tabloom.plans import job
from tabloom.plans.survival.features import PORTS, read_passengers


@job
def passenger_value_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute value counts for sex, port and cabin, with no minimum frequency."""
    counts = value_counts(
        read_passengers(spark, input_dir), ["sex", "embarked", "cabin"]
    )
    return counts.withColumnRenamed("value", "category")


@job
def age_histogram(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute an age histogram with eight equal-width bins, including invalid ages."""
    return histogram(read_passengers(spark, input_dir), "age", n_bins=8)


@job
def outlier_fences(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the 1.5 * IQR outlier fences, minimum and maximum for age and fare."""
    return iqr_fences(read_passengers(spark, input_dir), ["age", "fare"])


@job
def crosstab_sex_by_port(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cross-tabulate the passengers by sex and port of embarkation."""
    port_columns = {f"port_{port.lower()}": port for port in PORTS}
    return crosstab_counts(
        read_passengers(spark, input_dir),
        "sex",
        "embarked",
        port_columns,
        other="port_other",
    )
