"""Ordinal, count and one-hot encoding for categorical columns."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    when,
)

from tabloom.features.base import DataclassEstimator, DataclassModel
from tabloom.features.categories import CategoryTable, build_vocabulary
from tabloom.functions.numeric import flag
from tabloom.operators.columns import collect_bounded, deduplicate_names
from tabloom.operators.profile import value_counts
from tabloom.sources.tables import small_table


def get_category_count(df: DataFrame, index_col: str) -> int:
    """Return the cardinality of an index column from its schema metadata."""
    return df.schema[index_col].metadata["ml_attr"]["num_vals"]


@dataclass(eq=False)
class CategoryEncoderModel(DataclassModel):
    """Model fitted by :class:`CategoryEncoder`."""

    vocabulary: CategoryTable
    index: Sequence[str]
    count: Sequence[str]
    one_hot: Sequence[str]
    reserved_codes: Mapping[str, int]
    missing_last: bool

    def _index(self, name: str) -> Column:
        code = col(f"_entry_{name}.code")
        size = self.vocabulary.size(name)
        if name in self.reserved_codes:
            code = coalesce(code, lit(self.reserved_codes[name]))
        elif self.missing_last:
            code = when(col(name).isNull(), size).otherwise(code)
            size = size + 1
        return code.alias(
            f"{name}_index", metadata={"ml_attr": {"type": "nominal", "num_vals": size}}
        )

    def _one_hot(self, name: str) -> Column:
        size = self.vocabulary.size(name)
        index = (
            when(col(name).isNull(), size)
            .otherwise(col(f"_entry_{name}.code"))
            .cast("int")
        )
        zero = lit(0)
        indicators = concat(
            array_repeat(zero, index), array(lit(1)), array_repeat(zero, size - index)
        )
        return coalesce(indicators, array_repeat(zero, size + 1)).alias(
            f"{name}_onehot"
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        encoded_cols = list(map(self._one_hot, self.one_hot))
        for name in dict.fromkeys([*self.count, *self.index]):
            encoded_cols += (
                [col(f"_entry_{name}.n_rows").alias(f"{name}_count")]
                if name in self.count
                else []
            )
            encoded_cols += [self._index(name)] if name in self.index else []
        input_cols = dict.fromkeys([*self.one_hot, *self.count, *self.index])
        lookups = {
            f"_entry_{name}": (name, col(name).cast("string")) for name in input_cols
        }
        return (
            self.vocabulary.attach(dataset, lookups)
            .select("*", *encoded_cols)
            .drop(*lookups)
        )

    def indicator_names(self) -> DataFrame:
        """Return the one-hot feature names in index order: ``COLUMN_VALUE`` for each value, then ``COLUMN_nan``."""
        entries = self.vocabulary.entries.filter(
            col("column_name").isin(list(self.one_hot))
        )
        missing_rows = [
            (name, self.vocabulary.size(name), "nan") for name in self.one_hot
        ]
        missing_df = small_table(
            entries.sparkSession,
            missing_rows,
            "column_name string, code bigint, value string",
        )
        categories = entries.select(*missing_df.columns).union(missing_df)
        indicator = concat_ws("_", "column_name", "value").alias("indicator")
        return categories.select("column_name", "code", indicator).orderBy(
            "column_name", "code"
        )

    def indicator_columns(self, encoded: DataFrame) -> DataFrame:
        """Expand the one-hot arrays of a transformed DataFrame into columns named by :meth:`indicator_names`."""
        indicator_rows = collect_bounded(self.indicator_names(), "indicators")
        names = deduplicate_names(
            [row.indicator for row in indicator_rows], encoded.columns
        )
        indicators = [
            col(f"{row.column_name}_onehot")[row.code].cast("tinyint")
            for row in indicator_rows
        ]
        return encoded.withColumns(dict(zip(names, indicators))).drop(
            *[f"{name}_onehot" for name in self.one_hot]
        )


@dataclass(eq=False)
class CategoryEncoder(DataclassEstimator):
    """Fits vocabularies for multiple columns in one pass. Values are cast to strings and sorted by code point.

    Columns in ``index`` get ``NAME_index``, the value's vocabulary index. Columns in ``count`` get
    ``NAME_count``, its frequency in the training data. Columns in ``one_hot`` get ``NAME_onehot``, an array with one
    indicator per value plus a final one for nulls; unseen values encode as all zeros.

    Null and unseen values get a null index by default. ``reserved`` adds a fallback category with that name to each
    vocabulary, in sort order, and maps them to it. Alternatively, ``missing_last`` assigns nulls an extra, final index.
    """

    index: Sequence[str] = ()
    count: Sequence[str] = ()
    one_hot: Sequence[str] = ()
    reserved: str | None = None
    missing_last: bool = False

    def _fit(self, dataset: DataFrame) -> CategoryEncoderModel:
        counts = value_counts(
            dataset, list(dict.fromkeys([*self.index, *self.count, *self.one_hot]))
        )
        if self.reserved is None:
            return CategoryEncoderModel(
                build_vocabulary(counts),
                self.index,
                self.count,
                self.one_hot,
                {},
                self.missing_last,
            )

        reserved_rows = [(name, self.reserved, 0) for name in self.index]
        counts = counts.union(
            small_table(dataset.sparkSession, reserved_rows, counts.schema.toDDL())
        )
        vocabulary = build_vocabulary(
            counts.groupBy("column_name", "value").agg(F.sum("n_rows").alias("n_rows"))
        )
        reserved_entries = vocabulary.entries.filter(
            col("value") == self.reserved
        ).collect()
        codes = {entry.column_name: entry.code for entry in reserved_entries}
        return CategoryEncoderModel(
            vocabulary, self.index, self.count, self.one_hot, codes, self.missing_last
        )


@dataclass(eq=False)
class IndicatorEncoder(DataclassModel):
    """Adds 0/1 indicators for a fixed set of a column's values. ``values`` maps output column names to values."""

    column: str
    values: Mapping[str, str]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumns(
            {
                name: flag(col(self.column) == value)
                for name, value in self.values.items()
            }
        )
