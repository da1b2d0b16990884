"""Shared helpers for the DuckDB reference queries used to validate the jobs."""

from tabloom.sources.schemas import TABLE_SCHEMAS


def column_types(table: str) -> dict[str, str]:
    """Return a mapping of column name to data type for an input table."""
    return dict(column.split() for column in TABLE_SCHEMAS[table].split(","))


def table_without_nan(table: str) -> str:
    """Build a subquery that selects from an input table, replacing NaN with null."""
    double_columns = [
        name for name, dtype in column_types(table).items() if dtype == "double"
    ]
    replacements = ", ".join(
        f"if(isnan({name}), NULL, {name}) AS {name}" for name in double_columns
    )
    return f"(SELECT * REPLACE ({replacements}) FROM {table})"
