"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds all of a group's distinct values in one task. This module starts from value counts and
uses a distributed cumulative sum in value order to find the values at the target ranks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, when

from tabloom.operators.series import SUMMARY_SLICE_ROWS, SlicedSeries

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def quantiles_from_counts(
    counts: DataFrame, keys: Sequence[str], levels: Mapping[str, float]
) -> DataFrame:
    """Return one row per key with a column per quantile, from a materialized table of ``(*keys, value, n_rows)``.

    The p-quantile of n sorted values is at zero-based position p(n - 1), with linear interpolation.
    """
    counts = counts.filter(col("value").isNotNull()).select(*keys, "value", "n_rows")
    series = SlicedSeries.of(counts, ["value"], keys, min_slice_rows=SUMMARY_SLICE_ROWS)
    ranked_df = (
        series.running_sum(col("n_rows"), "_through")
        .total(col("n_rows"), "_total")
        .to_frame()
    )

    def get_value_at_rank(rank: Column) -> Column:
        contains_rank = (col("_through") - col("n_rows") <= rank) & (
            rank < col("_through")
        )
        return F.max(when(contains_rank, col("value")))

    def interpolate_quantile(level: float) -> Column:
        position = (col("_total") - 1) * level
        lower = get_value_at_rank(floor(position))
        upper = get_value_at_rank(ceil(position))
        return lower + (upper - lower) * (position - floor(position))

    quantile_cols = [
        interpolate_quantile(level).alias(name) for name, level in levels.items()
    ]
    return ranked_df.groupBy(*keys, "_total").agg(*quantile_cols).drop("_total")
