"""Read named input tables from a directory and build small DataFrames from in-memory rows."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabloom.operators.columns import nan_to_null
from tabloom.sources.files import scan
from tabloom.sources.schemas import TABLE_SCHEMAS
from tabloom.sources.storage import exists


def table_path(spark: SparkSession, input_dir: str, name: str) -> str:
    """Return a table's path, preferring ``NAME.parquet`` to ``NAME.csv``. Either may be a file or a directory."""
    for extension in ("parquet", "csv"):
        path = f"{input_dir}/{name}.{extension}"
        if exists(spark, path):
            return path
    raise FileNotFoundError(f"{input_dir} holds neither {name}.parquet nor {name}.csv")


def read_table(
    spark: SparkSession, input_dir: str, name: str, *, row_id: str | None = None
) -> DataFrame:
    """Read an input table with its declared schema, converting NaN to null.

    ``row_id`` names an extra column that distinguishes duplicate rows by hashing their storage location (for CSV,
    only the file). Unlike a random ID, it is deterministic across task retries.
    """
    rows = scan(spark, table_path(spark, input_dir, name), TABLE_SCHEMAS[name])
    if row_id:
        rows = rows.withColumn(row_id, xxhash64("_metadata"))
    return nan_to_null(rows)


def small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame whose rows are embedded in the query plan, so reading it needs no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
