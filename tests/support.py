"""Helpers for building small tables and comparing results."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tabloom.plans.sql import column_types
from tabloom.sources.schemas import TABLE_SCHEMAS

ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_DUCKDB_TO_SPARK_TYPES = {
    "INTEGER": "int",
    "VARCHAR": "string",
    "TIMESTAMP": "timestamp_ntz",
    "INTEGER[]": "array<int>",
}


def build_arrow_table(table_name: str, records: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the input table's schema, filling missing columns with null."""
    schema = pa.schema(
        {
            column: ARROW_TYPES[dtype]
            for column, dtype in column_types(table_name).items()
        }
    )
    return pa.Table.from_pylist(list(records), schema)


def write_input(input_dir: Path, table_name: str, records: Iterable[dict]) -> str:
    """Write an input table as Parquet and return the input directory."""
    input_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        build_arrow_table(table_name, records), input_dir / f"{table_name}.parquet"
    )
    return str(input_dir)


def read_export(export_dir: Path | str) -> pd.DataFrame:
    """Read and concatenate CSV part files, each with a header, in filename order."""
    return pd.concat(
        map(pd.read_csv, sorted(Path(export_dir).glob("part-*.csv"))), ignore_index=True
    )


def get_file_mtimes(*directories: str) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of every path under the given directories."""
    return {
        path: path.stat().st_mtime_ns
        for directory in directories
        for path in Path(directory).rglob("*")
    }


def create_duckdb_connection(input_dir: str) -> duckdb.DuckDBPyConnection:
    """Create a DuckDB connection with a view for each input table in the directory."""
    connection = duckdb.connect()
    for table_name in TABLE_SCHEMAS:
        path = Path(input_dir, f"{table_name}.parquet")
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table_name)
    return connection


def _row_sort_key(row: Sequence) -> tuple:
    non_floats = [str(value) for value in row if not isinstance(value, float)]
    return (
        non_floats,
        [float(f"{value:.7g}") for value in row if isinstance(value, float)],
        [value is None for value in row],
    )


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match, including duplicates, ignoring order and allowing for floating-point error."""
    actual = sorted(
        map(tuple, actual.collect() if isinstance(actual, DataFrame) else actual),
        key=_row_sort_key,
    )
    expected = sorted(map(tuple, expected), key=_row_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}: {actual[:5]}"
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(actual: DataFrame, query: str, input_dir: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the DuckDB query result."""
    result = create_duckdb_connection(input_dir).sql(query)
    types = [
        _DUCKDB_TO_SPARK_TYPES.get(str(dtype), str(dtype).lower())
        for dtype in result.types
    ]
    assert actual.dtypes == list(
        zip(result.columns, types)
    ), f"{actual.dtypes} instead of {result.columns}, {types}"
    assert_rows_equal(actual, result.fetchall())


def pairwise_auc(labels: pd.Series, scores: pd.Series) -> float:
    """Compute ROC AUC as the fraction of correctly ranked (positive, negative) pairs, counting ties as half."""
    score_diffs = (
        scores[labels == 1].to_numpy()[:, None] - scores[labels == 0].to_numpy()
    )
    return (score_diffs > 0).mean() + (score_diffs == 0).mean() / 2


def pandas_to_rows(pdf: pd.DataFrame) -> list[tuple]:
    """Convert a pandas DataFrame to row tuples, with None for missing values."""
    return [
        tuple(None if pd.isna(value) else value for value in row)
        for row in pdf.itertuples(index=False)
    ]


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
