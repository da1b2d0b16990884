"""CSV and Parquet utilities: format detection by extension, round-trip CSV export and recursive file listing."""

import posixpath
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substr, substring_index
from pyspark.sql.types import StructType

from tabloom.operators.columns import nan_to_null
from tabloom.operators.narrowing import narrow_types
from tabloom.sources.storage import qualify_path

# Escape embedded quotes by doubling them, and preserve leading and trailing whitespace.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

READ_OPTIONS = {
    # Fields may contain newlines, so CSV files are not splittable and each is read by a single task.
    # Shard large files or convert them to Parquet.
    "csv": {
        **_CSV_DIALECT,
        "multiLine": True,
        "enforceSchema": False,
        "mode": "FAILFAST",
    },
    "parquet": {},
}


def file_format(path: str) -> str:
    """Infer the file format from the path's extension."""
    extension = posixpath.splitext(path.rstrip("/"))[1].lstrip(".").lower()
    if extension not in READ_OPTIONS:
        raise ValueError(
            f"Unknown format of {path!r}: the extension must be one of {sorted(READ_OPTIONS)}"
        )
    return extension


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


def scan(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a file or directory without transforming the data.

    The schema is inferred if omitted. Spark cannot infer it for a CSV path that contains brackets or braces.
    """
    format_name = file_format(path)
    reader = spark.read.format(format_name).options(**READ_OPTIONS[format_name])
    reader = (
        reader.option("inferSchema", True) if schema is None else reader.schema(schema)
    )
    return reader.load(escape_glob(path))


def load_table(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    *,
    infer: bool = False,
    narrow: bool = False,
) -> DataFrame:
    """Load a ``.csv`` or ``.parquet`` path, replacing NaN with null.

    CSV requires either a ``schema`` or ``infer=True``. ``narrow=True`` downcasts integer columns. Schema inference
    and downcasting each cost an extra pass over the data.
    """
    if file_format(path) == "csv" and schema is None and not infer:
        raise ValueError(f"Give a schema for {path!r}, or pass infer=True")
    df = nan_to_null(scan(spark, path, schema))
    return narrow_types(df).rows if narrow else df


def write_csv(
    df: DataFrame, path: str, *, max_rows_per_file: int = 0, mode: str = "errorifexists"
) -> None:
    """Write UTF-8 CSV files with a header row.

    The data round-trips through :func:`load_table`, except that empty strings become null. Sort order is preserved
    when the files are read in filename order. A ``max_rows_per_file`` of 0 means no limit.
    """
    df.write.options(
        **_CSV_DIALECT, emptyValue="", maxRecordsPerFile=max_rows_per_file
    ).mode(mode).csv(path)


def list_data_files(spark: SparkSession, root: str) -> DataFrame:
    """Recursively list the non-empty files under ``root`` without opening them.

    Metadata files and directories, whose names start with ``_`` or ``.``, are excluded.
    """
    prefix = qualify_path(spark, root).rstrip("/") + "/"
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(escape_glob(root))
    )
    return files.select(
        substr("path", lit(len(prefix) + 1)).alias("relative_path"),
        substring_index("path", "/", -1).alias("file_name"),
        col("length").alias("n_bytes"),
    ).filter((col("n_bytes") > 0) & ~col("relative_path").rlike(r"(\A|/)[_.]"))
