"""Reshape between long and wide formats. Wide output columns are named up front, so their schema is fixed."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    named_struct,
    when,
)

from tabloom.functions.rowwise import all_not_null
from tabloom.operators.columns import collect_bounded, deduplicate_names, named
from tabloom.operators.joins import lookup_join


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression in the mapping with its key."""
    return [column.alias(name) for name, column in columns.items()]


def fields(columns: Mapping[str, Column]) -> Column:
    """Build a struct with one field per entry of the mapping."""
    return named_struct(
        *[arg for name, column in columns.items() for arg in (lit(name), column)]
    )


def melt(
    df: DataFrame,
    id_cols: Sequence[str],
    value_cols: Sequence[str],
    var_name: str,
    value_name: str,
) -> DataFrame:
    """Unpivot to one row per input row and value column, keeping nulls."""
    return df.unpivot(
        list(map(named, id_cols)), list(map(named, value_cols)), var_name, value_name
    )


def _distinct_values(df: DataFrame, column: str) -> list[Any]:
    distinct_rows = collect_bounded(
        df.select(column).dropna().distinct(), f"values of {column}"
    )
    return sorted(value for (value,) in distinct_rows)


def crosstab_counts(
    df: DataFrame,
    index_col: str,
    pivot_col: str,
    columns: Mapping[str, Any] | None = None,
    *,
    other: str | None = None,
) -> DataFrame:
    """Count rows per ``index_col`` value, with one column per ``pivot_col`` value. Rows null in either are dropped.

    ``columns`` maps each output name to its pivot value, and is inferred from the data by default. ``other`` names a
    final catch-all column for the remaining values.
    """
    non_null_df = df.filter(all_not_null([index_col, pivot_col]))
    if columns is None:
        values = _distinct_values(non_null_df, pivot_col)
        columns = dict(
            zip(
                deduplicate_names(
                    [f"{pivot_col}_{value}" for value in values], [index_col]
                ),
                values,
            )
        )
    aggs = {name: count_if(col(pivot_col) == value) for name, value in columns.items()}
    if other:
        aggs[other] = count_if(~col(pivot_col).isin(*columns.values()))
    return (
        non_null_df.groupBy(index_col).agg(*alias_columns(aggs))
        if aggs
        else non_null_df.select(index_col).distinct()
    )


def crosstab_rates(df: DataFrame, index_col: str, pivot_col: str) -> DataFrame:
    """Return each observed value pair with its ``pair_count`` and ``pair_rate``, its share within ``index_col``."""
    counts = (
        df.filter(all_not_null([index_col, pivot_col]))
        .groupBy(index_col, pivot_col)
        .agg(count("*").alias("pair_count"))
    )
    totals = counts.groupBy(index_col).agg(F.sum("pair_count").alias("total"))
    rate = (col("pair_count") / col("total")).alias("pair_rate")
    return lookup_join(counts, totals, [index_col]).select(
        index_col, pivot_col, "pair_count", rate
    )


def with_zero_cells(rates: DataFrame, index_col: str, pivot_col: str) -> DataFrame:
    """Expand :func:`crosstab_rates` output to the full long-format crosstab, filling unobserved pairs with zero."""
    all_pairs = (
        rates.select(index_col).distinct().crossJoin(rates.select(pivot_col).distinct())
    )
    return all_pairs.join(rates, [index_col, pivot_col], "left").fillna(
        0, ["pair_count", "pair_rate"]
    )


def pivot_margins(
    df: DataFrame,
    value_col: str,
    index: tuple[str, Sequence[Any]],
    columns: tuple[str, Sequence[str]],
    margin_col: str,
) -> DataFrame:
    """Build a small pivot table of ``value_col`` means, with an ``All`` row and a ``margin_col`` column.

    ``index`` and ``columns`` each give a column name and the labels to show. Margins are averaged over the input rows,
    and a cell with no input rows is null.
    """
    (index_col, row_labels), (pivot_col, column_labels) = index, columns
    row_filters = {str(label): col(index_col) == label for label in row_labels} | {
        "All": lit(True)
    }
    column_filters = {label: col(pivot_col) == label for label in column_labels} | {
        margin_col: lit(True)
    }

    def build_row(label: str) -> Column:
        means = {
            name: avg(when(row_filters[label] & condition, col(value_col)))
            for name, condition in column_filters.items()
        }
        return fields({index_col: lit(label), **means})

    return df.agg(array(*map(build_row, row_filters)).alias("table")).select(
        inline("table")
    )


def pivot_predictions(
    predictions: DataFrame,
    id_cols: Sequence[str],
    targets: Sequence[str],
    folds: Sequence[int],
) -> DataFrame:
    """Pivot ``(target, nfold, truth, pred)`` rows into ``TARGET_foldK_true`` and ``_pred`` columns per id.

    Duplicate entries are summed, and a cell with no entries is null.
    """
    aggs = {}
    for target in targets:
        for fold in folds:
            condition = (col("target") == target) & (col("nfold") == fold)
            aggs[f"{target}_fold{fold}_true"] = F.sum(when(condition, col("truth")))
            aggs[f"{target}_fold{fold}_pred"] = F.sum(when(condition, col("pred")))
    return predictions.groupBy(*id_cols).agg(*alias_columns(aggs))
