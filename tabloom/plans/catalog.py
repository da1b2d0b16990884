"""Catalog of the data files in an input directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract

from tabloom.plans import job
from tabloom.sources.files import list_data_files
from tabloom.sources.schemas import TABLE_SCHEMAS


@job
def input_file_catalog(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the Parquet files of the known input tables by relative path, without opening them."""
    table_name = regexp_extract("relative_path", r"\A([^/]+)\.parquet(/|\z)", 1)
    files = list_data_files(spark, input_dir).select(
        "relative_path", "file_name", table_name.alias("table_name")
    )
    return files.filter(col("table_name").isin(*TABLE_SCHEMAS))
