"""Write tables, files and models to a job's output folder."""

from collections.abc import Callable
from typing import Any, TypeVar

from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession

from tabloom.sources.files import write_csv
from tabloom.sources.storage import is_write_complete, scratch_dir, write_json

Saved = TypeVar("Saved", bound=MLWritable)


class OutputFolder:
    """Named job outputs under one root directory. Writing to an existing name overwrites only that output.

    If no root is given, outputs go to a scratch directory that lasts for the lifetime of the application.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or scratch_dir(spark)

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.root}/{name}"

    def table(
        self, name: str, df: DataFrame, *, partition_by: str | None = None
    ) -> DataFrame:
        """Write a DataFrame as Parquet and read it back from storage."""
        writer = (
            df.hint("rebalance", partition_by).write.partitionBy(partition_by)
            if partition_by
            else df.write
        )
        writer.mode("overwrite").parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def table_once(self, name: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Return the saved table, building it only if no previous run finished writing it."""
        if is_write_complete(self.spark, self.path(name)):
            return self.spark.read.parquet(self.path(name))
        return self.table(name, build_fn())

    def csv(self, name: str, df: DataFrame, *, max_rows_per_file: int = 0) -> str:
        """Write a DataFrame as CSV files with headers to the directory ``NAME.csv``, and return its path."""
        path = self.path(f"{name}.csv")
        write_csv(df, path, max_rows_per_file=max_rows_per_file, mode="overwrite")
        return path

    def json(self, name: str, value: Any) -> None:
        """Write a small object, such as settings or metrics, to ``NAME.json``."""
        write_json(self.spark, self.path(f"{name}.json"), value)

    def model(self, name: str, model: Saved) -> Saved:
        """Save a fitted model and return it reloaded from storage, so that the job uses the persisted version."""
        model.write().overwrite().save(self.path(name))
        return type(model).load(self.path(name))
