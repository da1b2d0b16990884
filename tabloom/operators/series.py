"""Skew-resistant lags, rolling means, running sums and backfills over series of any length.

A plain window sends a whole series to one task: all rows if there is no key, or a third of them if one key is hot.
This module range-partitions rows by (keys, order) into slices of similar size, so a long series spans many slices and
many short series share one. Windows run within each slice, and a few summary rows per slice carry state across slice
boundaries. Only those summary rows are ever sorted globally.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    first,
    get,
    last,
    lead,
    lit,
    max_by,
    min_by,
    sequence,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from tabloom.functions.literals import LOSSLESS_JSON, json_literal
from tabloom.functions.numeric import flag
from tabloom.functions.rowwise import all_not_null
from tabloom.operators.partitioning import task_count

ROWS_PER_TASK = 8_000_000
# Several slices per task reduce the skew from hashing slices to shuffle partitions.
SLICES_PER_TASK = 3
SAMPLES_PER_SLICE = 20
# Caps the sample size and the number of boundaries and summary rows, regardless of table size.
MAX_SLICES = 50_000
# Pre-aggregated tables are mostly tiny, and below this size slicing them costs more than it saves.
SUMMARY_SLICE_ROWS = 50_000

_SLICE, _PLACE = "_slice", "_place"


def _boundary_array(rows: DataFrame, boundaries: Sequence[str]) -> Column:
    return json_literal(
        f"[{','.join(boundaries)}]", ArrayType(rows.schema[_PLACE].dataType)
    )


def _with_slice(rows: DataFrame, boundaries: Sequence[str]) -> DataFrame:
    """Add each row's slice index: the number of boundaries below its sort key.

    This is a binary search with one projection per step, which keeps it in whole-stage codegen. The final one-element
    explode blocks predicate pushdown: a filter pushed through the projections would double in size at each of them.
    """
    rows = rows.withColumn(_SLICE, lit(0))
    for power in reversed(range(len(boundaries).bit_length())):
        midpoint = get(
            _boundary_array(rows, boundaries[2**power - 1 :: 2 ** (power + 1)]),
            col(_SLICE),
        )
        rows = rows.withColumn(_SLICE, col(_SLICE) * 2 + flag(midpoint < col(_PLACE)))
    return rows.withColumn(_SLICE, explode(array(_SLICE)))


@dataclass(frozen=True)
class SlicedSeries:
    """Ordered rows, one series per key. Build it with :meth:`of`, chain operations, and end with :meth:`to_frame`.

    Rows with a null key belong to no series: they are retained, with null in every output column.
    """

    rows: DataFrame
    keys: Sequence[str]
    order_by: Sequence[str]
    cuts: Column | None

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        order_by: Sequence[str],
        keys: Sequence[str] = (),
        *,
        min_slice_rows: int = 50,
        n_rows: int | None = None,
    ) -> Self:
        """Range-partition the rows into slices at sampled boundaries, which affect balance only, never results.

        ``order_by`` is ascending and should end in a unique column, because tied rows share a slice. The input is
        read several times, so stage it first if it is expensive to compute. Pass ``n_rows``, if known, to skip a count.
        """
        n_rows = rows.count() if n_rows is None else n_rows
        n_tasks = task_count(
            rows.sparkSession, n_rows, min_rows=min_slice_rows, max_rows=ROWS_PER_TASK
        )
        n_slices = min(n_tasks * SLICES_PER_TASK, n_rows // min_slice_rows, MAX_SLICES)
        if n_slices <= 1:
            return cls(rows.withColumn(_SLICE, lit(0)), keys, order_by, None)

        rows = rows.withColumn(_PLACE, struct(*keys, *order_by))
        step = min(SAMPLES_PER_SLICE, n_rows // n_slices)
        sample = rows.select(_PLACE).sample(n_slices * step / n_rows, seed=0)
        boundary_keys = F.filter(
            sort_array(collect_list(_PLACE)), lambda _, index: index % step == step - 1
        )
        boundaries = sample.agg(
            transform(boundary_keys, lambda key: to_json(key, LOSSLESS_JSON))
        ).first()[0]
        return cls(
            _with_slice(rows, boundaries).drop(_PLACE),
            keys,
            order_by,
            _boundary_array(rows, boundaries),
        )

    def to_frame(self) -> DataFrame:
        """Return the DataFrame with all columns added so far."""
        return self.rows.drop(_SLICE)

    def lag(self, columns: Mapping[str, str], offset: int = 1) -> Self:
        """For each ``output: input`` pair, add the input's value ``offset`` rows earlier."""
        return self._trailing(
            offset,
            lambda window: {
                output_col: F.lag(name, offset).over(window)
                for output_col, name in columns.items()
            },
        )

    def rolling_mean(self, column: str, size: int, output_col: str) -> Self:
        """Add the mean of the last ``size`` rows, including the current row; null unless all of them have a value."""

        def build_mean(window: WindowSpec) -> dict[str, Column]:
            frame = window.rowsBetween(1 - size, Window.currentRow)
            return {
                output_col: when(
                    count(column).over(frame) == size, avg(column).over(frame)
                )
            }

        return self._trailing(size - 1, build_mean)

    def running_sum(self, value: Column, output_col: str) -> Self:
        """Add the cumulative sum through each row. A null value gives a null result but does not reset the sum."""
        cumulative = self._within_slice().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        earlier_slices = (
            Window.partitionBy(*self.keys)
            .orderBy(_SLICE)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        rows = self._with_carry(
            F.sum(value).over(cumulative),
            F.sum(value),
            F.sum("_summary").over(earlier_slices),
        )
        return self._add(
            rows,
            {output_col: when(value.isNotNull(), col("_local") + zeroifnull("_carry"))},
        )

    def total(self, value: Column, output_col: str) -> Self:
        """Add the sum over the row's whole series, or 0 if all its values are null."""
        slice_total = F.sum(value).over(Window.partitionBy(_SLICE, *self.keys))
        rows = self._with_carry(
            slice_total,
            F.sum(value),
            F.sum("_summary").over(Window.partitionBy(*self.keys)),
        )
        return self._add(rows, {output_col: coalesce("_carry", "_local", lit(0))})

    def row_number(self, output_col: str) -> Self:
        """Add the 1-based row number within each series."""
        return self.running_sum(lit(1), output_col)

    def backfill(self, column: str, output_col: str) -> Self:
        """Add a copy of the column with each null replaced by the next non-null value, at any distance."""
        desc_window = Window.partitionBy(_SLICE, *self.keys).orderBy(
            *map(desc, self.order_by)
        )
        later_slices = Window.partitionBy(*self.keys).orderBy(desc(_SLICE))
        rows = self._with_carry(
            last(column, ignorenulls=True).over(
                desc_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
            min_by(column, when(col(column).isNotNull(), struct(*self.order_by))),
            last("_summary", ignorenulls=True).over(
                later_slices.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        return self._add(rows, {output_col: coalesce("_local", "_carry")})

    def lag_and_backfill(self, column: str, lag_col: str, filled_col: str) -> Self:
        """Add the column's one-row :meth:`lag` and the :meth:`backfill` of that lag, in one shuffle and one sort."""
        sort_key = struct(*self.order_by)
        entry = struct(sort_key.alias("place"), col(column).alias("value"))
        non_null_entry = when(col(column).isNotNull(), entry)

        def build_context(
            desc_window: WindowSpec,
            last_entry: Column,
            first_non_null: Column,
            min_offset: int,
        ) -> Column:
            lookahead_frame = desc_window.rowsBetween(
                Window.unboundedPreceding, -min_offset
            )
            return struct(
                lead(last_entry).over(desc_window).alias("before"),
                last(first_non_null, ignorenulls=True)
                .over(lookahead_frame)
                .alias("ahead"),
                first(last_entry).over(desc_window).alias("end"),
            )

        slice_window = Window.partitionBy(_SLICE, *self.keys).orderBy(
            *map(desc, self.order_by)
        )
        summary_window = Window.partitionBy(*self.keys).orderBy(desc(_SLICE))
        rows = self._with_carry(
            build_context(slice_window, entry, non_null_entry, min_offset=0),
            struct(
                max_by(entry, sort_key).alias("last"),
                min_by(entry, non_null_entry.place).alias("first_known"),
            ),
            build_context(
                summary_window,
                col("_summary.last"),
                col("_summary.first_known"),
                min_offset=1,
            ),
        )
        previous, next_non_null = (
            coalesce(f"_local.{name}", f"_carry.{name}") for name in ("before", "ahead")
        )
        # The last row of a series never appears in the lag column, so it must not be used to backfill.
        fill_value = when(
            next_non_null.place < coalesce("_carry.end", "_local.end").place,
            next_non_null.value,
        )
        return self._add(
            rows,
            {lag_col: previous.value, filled_col: coalesce(previous.value, fill_value)},
        )

    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy(_SLICE, *self.keys).orderBy(*self.order_by)

    def _add(self, rows: DataFrame, exprs: Mapping[str, Column]) -> Self:
        keys_not_null = all_not_null(self.keys)
        rows = rows.withColumns(
            {name: when(keys_not_null, expr) for name, expr in exprs.items()}
        )
        return replace(self, rows=rows.drop("_local", "_carry"))

    def _spanning_rows(self) -> DataFrame:
        """Return the rows of series that may span slices: those whose keys match either boundary of their slice."""

        def matches_boundary(index: Column) -> Column:
            return reduce(
                and_,
                [col(key) == get(self.cuts[key], index) for key in self.keys],
                lit(True),
            )

        return self.rows.filter(
            matches_boundary(col(_SLICE) - 1) | matches_boundary(col(_SLICE))
        )

    def _with_carry(self, local: Column, summary: Column, carry: Column) -> DataFrame:
        """Add ``_local``, a result within the slice, and ``_carry``, a window over each slice's ``_summary``."""
        rows = self.rows.withColumn("_local", local)
        if self.cuts is None:
            return rows.withColumn(
                "_carry", lit(None).cast(rows.schema["_local"].dataType)
            )
        group_keys = [_SLICE, *self.keys]
        summaries = (
            self._spanning_rows().groupBy(*group_keys).agg(summary.alias("_summary"))
        )
        # Only series at a slice boundary have a summary row, so MAX_SLICES bounds the broadcast size.
        carries = broadcast(summaries.select(*group_keys, carry.alias("_carry")))
        return rows.join(carries, group_keys, "left").select(*rows.columns, "_carry")

    def _trailing(
        self, lookback: int, build_exprs: Callable[[WindowSpec], Mapping[str, Column]]
    ) -> Self:
        """Evaluate trailing windows, temporarily padding each slice with the ``lookback`` rows that precede it."""
        if lookback < 0:
            raise ValueError("A trailing window cannot look ahead")
        rows = self.rows.withColumn("_own", lit(True))
        if self.cuts is not None and lookback:
            rows = rows.unionByName(
                self._lent_rows(lookback).withColumn("_own", lit(False))
            )
        rows = self._add(rows, build_exprs(self._within_slice())).rows
        return replace(self, rows=rows.filter("_own").drop("_own"))

    def _lent_rows(self, lookback: int) -> DataFrame:
        """Replicate each slice's last rows into every later slice that starts within ``lookback`` rows of them."""
        desc_window = Window.partitionBy(_SLICE, *self.keys).orderBy(
            *map(desc, self.order_by)
        )
        tails = self._spanning_rows().withColumn(
            "_from_end", F.row_number().over(desc_window)
        )
        lookahead_frame = (
            Window.partitionBy(*self.keys)
            .orderBy(*self.order_by)
            .rowsBetween(1, lookback)
        )
        return (
            tails.filter(col("_from_end") <= lookback)
            .withColumn(
                "_borrowers",
                array_remove(collect_set(_SLICE).over(lookahead_frame), col(_SLICE)),
            )
            .withColumn(_SLICE, explode("_borrowers"))
            .drop("_from_end", "_borrowers")
        )


def date_spine(rows: DataFrame, date: Column, output_col: str) -> DataFrame:
    """Return one row per calendar day from the earliest date to the latest, inclusive."""
    date_range = rows.agg(F.min(date).alias("first"), F.max(date).alias("last"))
    return date_range.select(explode(sequence("first", "last")).alias(output_col))
