"""Per-category lookup tables, stored as DataFrames to support unbounded cardinality."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    map_from_entries,
    struct,
    to_json,
    try_element_at,
)
from pyspark.sql.types import MapType, StringType, StructType

from tabloom.features.base import Saved
from tabloom.functions.literals import json_literal
from tabloom.operators.columns import columns_except
from tabloom.operators.joins import broadcast_if_small, estimate_row_bytes
from tabloom.operators.series import SUMMARY_SLICE_ROWS, SlicedSeries
from tabloom.sources.storage import stage

# Map literal lookups are linear scans, so they only outperform a join for small maps.
INLINE_BYTES = 4096

_KEY_COLUMNS = ("column_name", "value")


@dataclass(eq=False)
class CategoryTable(Saved):
    """A lookup table keyed by ``(column_name, value)``, with entry counts and byte sizes per column.

    A column's size determines its lookup strategy: map literal, broadcast join or shuffle join.
    """

    entries: DataFrame
    sizes: Mapping[str, int]
    n_bytes: Mapping[str, int]
    inlined: Mapping[str, str]

    @classmethod
    def of(cls, entries: DataFrame) -> Self:
        """Materialise the entries, compute per-column size statistics and inline the small lookups."""
        entries = stage(entries)
        stats = (
            entries.groupBy("column_name")
            .agg(count("*"), F.sum(estimate_row_bytes(entries)))
            .collect()
        )
        sizes = {name: size for name, size, _ in stats}
        n_bytes = {name: total for name, _, total in stats}

        inline_df = entries.filter(
            col("column_name").isin(
                [name for name in sizes if n_bytes[name] <= INLINE_BYTES]
            )
        )
        map_entries = collect_list(
            struct("value", struct(*columns_except(entries, _KEY_COLUMNS)))
        )
        inlined = (
            inline_df.groupBy("column_name")
            .agg(to_json(map_from_entries(map_entries)))
            .collect()
        )
        return cls(entries, sizes, n_bytes, dict(map(tuple, inlined)))

    def size(self, name: str) -> int:
        """Return the number of categories in the given column."""
        return self.sizes.get(name, 0)

    def of_column(self, name: str) -> DataFrame:
        """Return the entries for the given column."""
        return self.entries.filter(col("column_name") == name).drop("column_name")

    def attach(
        self, rows: DataFrame, lookups: Mapping[str, tuple[str, Column]]
    ) -> DataFrame:
        """For each ``output_col: (column name, key)``, add the matching entry as a struct, or null if unmatched."""
        entry_schema = StructType(
            [field for field in self.entries.schema if field.name not in _KEY_COLUMNS]
        )
        inline_lookups = {}
        for output_col, (name, key) in lookups.items():
            if name in self.inlined or not self.size(name):
                map_literal = json_literal(
                    self.inlined.get(name, "{}"), MapType(StringType(), entry_schema)
                )
                inline_lookups[output_col] = try_element_at(map_literal, key)
            else:
                lookup = (
                    self.of_column(name)
                    .select("value", struct(*entry_schema.names))
                    .toDF("_value", output_col)
                )
                lookup = broadcast_if_small(lookup, self.n_bytes[name])
                rows = rows.join(lookup, key == col("_value"), "left").drop("_value")
        return rows.withColumns(inline_lookups)


def build_vocabulary(counts: DataFrame) -> CategoryTable:
    """Assign each ``(column_name, value, n_rows)`` row a zero-based ``code`` within its column, in code point order."""
    series = SlicedSeries.of(
        stage(counts), ["value"], ["column_name"], min_slice_rows=SUMMARY_SLICE_ROWS
    )
    return CategoryTable.of(
        series.row_number("code").to_frame().withColumn("code", col("code") - 1)
    )
