"""Helpers for selecting and renaming columns and for unioning DataFrames."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import chain, count
from typing import Self

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import DataType, DoubleType, FloatType, NumericType, StringType

# Maximum number of columns that can be derived from values in the data.
MAX_DERIVED_COLUMNS = 10_000

_CATEGORICAL = "categorical"


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, so that it can contain dots and other special characters."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Reference a column by its literal name."""
    return expr(quoted(name))


def select_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select columns by their literal names, in the given order."""
    return df.selectExpr(*map(quoted, names))


def columns_of_type(df: DataFrame, *types: type[DataType]) -> list[str]:
    """Return the names of the columns with any of the given types, in schema order."""
    return [field.name for field in df.schema if isinstance(field.dataType, types)]


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns."""
    return columns_of_type(df, NumericType)


def text_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return columns_of_type(df, StringType)


def columns_containing(df: DataFrame, substring: str) -> list[str]:
    """Return the column names that contain ``substring``."""
    return [name for name in df.columns if substring in name]


def columns_except(df: DataFrame, excluded: Iterable[str]) -> list[str]:
    """Return the column names not in ``excluded``, in schema order."""
    excluded = set(excluded)
    return [name for name in df.columns if name not in excluded]


def add_suffix(df: DataFrame, suffix: str, *, skip: Iterable[str] = ()) -> DataFrame:
    """Append ``suffix`` to every column name except those in ``skip``."""
    return df.withColumnsRenamed(
        {name: name + suffix for name in columns_except(df, skip)}
    )


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null. Spark would otherwise treat NaN as a value greater than any number."""
    replacements = {
        name: expr(f"nanvl({quoted(name)}, NULL)")
        for name in columns_of_type(df, FloatType, DoubleType)
    }
    return df.withColumns(replacements) if replacements else df


def mark_categorical(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Mark columns as categorical in the schema metadata, even if they are numeric."""
    return df.withColumns(
        {name: named(name).alias(name, metadata={_CATEGORICAL: True}) for name in names}
    )


def categorical_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns and of those marked by :func:`mark_categorical`."""
    string_cols = text_columns(df)
    return [
        field.name
        for field in df.schema
        if field.name in string_cols or field.metadata.get(_CATEGORICAL)
    ]


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicate rows and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def stack_datasets(**datasets: DataFrame) -> DataFrame:
    """Union DataFrames, adding a leading ``dataset`` column with each one's keyword argument name."""
    return union_by_name(
        df.select(lit(name).alias("dataset"), "*") for name, df in datasets.items()
    )


def collect_bounded(
    df: DataFrame, description: str, limit: int = MAX_DERIVED_COLUMNS
) -> list[Row]:
    """Collect the values that will become column names. Raise ``ValueError`` above ``limit`` rather than truncate."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"More than {limit} {description}: too many to become columns")
    return rows


def deduplicate_names(names: Iterable[str], reserved: Iterable[str] = ()) -> list[str]:
    """Append ``_2``, ``_3``, etc. to names that collide with a reserved or earlier one, ignoring case as Spark does."""
    seen = {name.lower() for name in reserved}
    unique_names = []
    for name in names:
        candidates = chain([name], (f"{name}_{number}" for number in count(2)))
        unique_names.append(
            next(candidate for candidate in candidates if candidate.lower() not in seen)
        )
        seen.add(unique_names[-1].lower())
    return unique_names


@dataclass(frozen=True)
class ColumnRoles:
    """The id, feature and label columns of a table."""

    ids: Sequence[str]
    features: Sequence[str]
    labels: Sequence[str]

    def __post_init__(self) -> None:
        if leaked_labels := sorted(set(self.features) & set(self.labels)):
            raise ValueError(f"Labels cannot be features: {leaked_labels}")

    @classmethod
    def by_exclusion(
        cls, df: DataFrame, *, ids: Sequence[str], labels: Sequence[str]
    ) -> Self:
        """Treat every column that is neither an id nor a label as a feature."""
        return cls(ids, columns_except(df, [*ids, *labels]), labels)

    def select(self, df: DataFrame, *, labelled: bool = True) -> DataFrame:
        """Select the ids, the features and, if ``labelled``, the labels, without duplicate columns."""
        return select_columns(
            df,
            dict.fromkeys(
                [*self.ids, *self.features, *(self.labels if labelled else ())]
            ),
        )
