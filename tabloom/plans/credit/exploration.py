"""Jobs that load and profile the application and balance tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide

from tabloom.operators.columns import stack_datasets
from tabloom.operators.narrowing import narrow_types
from tabloom.operators.profile import (
    approx_distinct,
    approx_quartiles,
    describe_numeric,
    global_stats,
    profile_table,
)
from tabloom.operators.reshape import alias_columns
from tabloom.plans import job
from tabloom.plans.credit.features import EMPLOYMENT_SENTINEL, days_employed
from tabloom.sources.files import load_table
from tabloom.sources.outputs import OutputFolder
from tabloom.sources.schemas import TABLE_SCHEMAS
from tabloom.sources.tables import read_table, small_table


def load_applications(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    *,
    infer: bool = False,
    narrow: bool = False
) -> DataFrame:
    """Load the train and test application files, as CSV or Parquet by extension, and union them by column name."""

    def load(path: str, table_name: str) -> DataFrame:
        return load_table(
            spark,
            path,
            None if infer else TABLE_SCHEMAS[table_name],
            infer=infer,
            narrow=narrow,
        )

    return stack_datasets(
        train=load(train_path, "application_train"),
        test=load(test_path, "application_test"),
    )


@job
def application_file_load(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    infer: bool = False,
    narrow: bool = False
) -> DataFrame:
    """Export the training applications as CSV and the test applications as Parquet, then read both back."""
    output = OutputFolder(spark, output_dir)
    train_path = output.csv(
        "export_train", read_table(spark, input_dir, "application_train")
    )
    output.table(
        "export_test.parquet", read_table(spark, input_dir, "application_test")
    )
    return load_applications(
        spark,
        train_path,
        output.path("export_test.parquet"),
        infer=infer,
        narrow=narrow,
    )


@job
def balance_narrow_types(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Downcast the balance table to the smallest types that fit, write ``narrow_balance``, and return those types."""
    narrowed = narrow_types(read_table(spark, input_dir, "pos_balance"), floats=True)
    OutputFolder(spark, output_dir).table("narrow_balance", narrowed.rows)
    schema = "column_name string, source_type string, min_value double, max_value double, chosen_type string"
    return small_table(spark, narrowed.choices, schema)


@job
def employment_days_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarise ``days_employed`` excluding its sentinel value, and count the positive values, which are invalid."""
    days = days_employed()
    base_aggs = {
        "n_rows": count("*"),
        "n_sentinel": count_if(col("days_employed") == EMPLOYMENT_SENTINEL),
        "n_values": count(days),
        "sum_value": F.sum(days),
    }
    positive_aggs = {
        "n_positive": count_if(days > 0),
        "share_positive": try_divide(count_if(days > 0), count("*")),
    }
    return read_table(spark, input_dir, "application_train").agg(
        *alias_columns(base_aggs | global_stats(days) | positive_aggs)
    )


@job
def application_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile every column of the training applications, flagging the empty, constant and unique ones."""
    return profile_table(read_table(spark, input_dir, "application_train"))


@job
def balance_numeric_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of every numeric balance column."""
    return describe_numeric(read_table(spark, input_dir, "pos_balance"))


@job
def approx_numeric_quartiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the quartiles of every numeric application column in a single pass."""
    return approx_quartiles(read_table(spark, input_dir, "application_train"))


@job
def approx_distinct_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the number of distinct values in every column of the balance table in a single pass."""
    return approx_distinct(read_table(spark, input_dir, "pos_balance"))
