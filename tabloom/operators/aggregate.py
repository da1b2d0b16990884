"""Grouped aggregations: summary tables, row-level group features and lagged period statistics."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    expr,
    first,
    lead,
    lit,
    sort_array,
    when,
)

from tabloom.functions.arrays import median_of_sorted
from tabloom.functions.dates import shift_month
from tabloom.functions.rowwise import all_not_null
from tabloom.operators.columns import add_suffix, columns_except, quoted
from tabloom.operators.joins import broadcast_if_small, left_join, lookup_join
from tabloom.operators.partitioning import bounded_task_count
from tabloom.operators.quantiles import quantiles_from_counts
from tabloom.operators.reshape import alias_columns, melt
from tabloom.sources.storage import stage

# Maximum group size for computing a median with an in-memory sort in a single task.
MAX_GROUP_ROWS = 20_000

PERIOD_STATISTICS = ("mean", "median", "std", "min", "max")

_AGGREGATE_FUNCTIONS = {"mean": "avg", "std": "stddev_samp", "min": "min", "max": "max"}


def _build_aggregations(measures: Sequence[str]) -> dict[str, Column]:
    return {
        f"{name}_{stat}": expr(f"{function}(double({quoted(name)}))")
        for name in measures
        for stat, function in _AGGREGATE_FUNCTIONS.items()
    }


def group_stats(
    rows: DataFrame, keys: Sequence[str], aggregations: Mapping[str, Column]
) -> DataFrame:
    """Return one row per key with the named aggregates. Rows with a null key are dropped."""
    return (
        rows.filter(all_not_null(keys)).groupBy(*keys).agg(*alias_columns(aggregations))
    )


def join_group_stats(
    rows: DataFrame, stats_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join materialized group statistics onto ``rows``. Unmatched rows get nulls.

    The statistics may come from another dataset, so that training and test rows can share them.
    """
    return left_join(rows, broadcast_if_small(stats_df), keys)


def group_transform(
    rows: DataFrame, keys: Sequence[str], aggregations: Mapping[str, Column]
) -> DataFrame:
    """Add group aggregates to each row. Unlike a window, this does not need a whole group in one task."""
    return join_group_stats(rows, stage(group_stats(rows, keys, aggregations)), keys)


def aggregate_child_table(
    child_df: DataFrame,
    parent_key: str,
    *,
    measures: Sequence[str],
    category: str,
    values: Sequence[str],
    child_id: str,
) -> DataFrame:
    """Aggregate a child table by parent key.

    Returns the mean, sample standard deviation, min and max of each measure, the share of rows where ``category`` is
    each listed value or null, and the count and distinct count of child ids.

    A child's aggregation buffer takes far more memory than its rows, so group sizes are counted first and the data is
    repartitioned by parent key into tasks of bounded size. Only the few very large groups skip this repartition and
    are partially aggregated in the tasks that read them.
    """
    conditions = {
        value.lower().replace(" ", "_"): col(category) == value for value in values
    }
    conditions["missing"] = col(category).isNull()
    shares = {
        f"share_{name}": count_if(condition) / count("*")
        for name, condition in conditions.items()
    }
    counts = {
        f"{child_id}_count": count(child_id),
        f"{child_id}_nunique": count_distinct(child_id),
    }
    aggregations = _build_aggregations(measures) | shares | counts

    large_groups_df = group_stats(child_df, [parent_key], {"_size": count("*")}).filter(
        col("_size") > MAX_GROUP_ROWS
    )
    rows = join_group_stats(child_df, stage(large_groups_df), [parent_key])
    is_small = col("_size").isNull()
    repartitioned_df = rows.filter(is_small).repartition(
        bounded_task_count(child_df), parent_key
    )
    return group_stats(repartitioned_df, [parent_key], aggregations).unionByName(
        group_stats(rows.filter(~is_small), [parent_key], aggregations)
    )


def period_stats(
    rows: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    *,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Compute each measure's mean, exact median, sample standard deviation, min and max per key, as ``MEASURE_STAT``.

    Group sizes are counted first, so pass a materialized DataFrame. Groups of up to ``max_group_rows`` rows are sorted
    in the task that aggregates them; the medians of larger groups are computed across many tasks.
    """
    large_groups_df = group_stats(rows, keys, {"_size": count("*")}).filter(
        col("_size") > max_group_rows
    )
    if large_groups_df.isEmpty():
        stats_df = _moments_and_small_group_medians(rows, keys, measures, lit(True))
    else:
        rows = join_group_stats(rows, stage(large_groups_df), keys)
        is_small = col("_size").isNull()
        medians_df = _ranked_medians(rows.filter(~is_small), keys, measures)
        stats_df = lookup_join(
            _moments_and_small_group_medians(rows, keys, measures, is_small),
            medians_df,
            keys,
        ).withColumns(
            {f"{name}_median": coalesce(f"{name}_median", name) for name in measures}
        )
    return stats_df.select(
        *keys, *[f"{name}_{stat}" for name in measures for stat in PERIOD_STATISTICS]
    )


def _moments_and_small_group_medians(
    rows: DataFrame, keys: Sequence[str], measures: Sequence[str], is_small: Column
) -> DataFrame:
    """Compute the mean, standard deviation, min and max for every group, and the median for small groups only."""
    sorted_values = {
        f"{name}_median": sort_array(
            collect_list(when(is_small, col(name).cast("double")))
        )
        for name in measures
    }
    stats_df = group_stats(rows, keys, _build_aggregations(measures) | sorted_values)
    return stats_df.withColumns(
        {name: median_of_sorted(col(name)) for name in sorted_values}
    )


def _ranked_medians(
    rows: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Return one row per key, with each measure's median in a column named after the measure."""
    values_df = rows.select(*keys, *[col(name).cast("double") for name in measures])
    melted_df = melt(values_df, keys, measures, "_measure", "value")
    counts_df = stage(group_stats(melted_df, melted_df.columns, {"n_rows": count("*")}))
    medians_df = quantiles_from_counts(counts_df, [*keys, "_measure"], {"median": 0.5})
    return (
        medians_df.groupBy(*keys).pivot("_measure", list(measures)).agg(first("median"))
    )


def resolve_horizon_month(
    rows: DataFrame, month_col: str, horizon: str | None = None
) -> str | None:
    """Return the ``yyyy-MM`` month to forecast.

    Defaults to the month after the latest one in the data. An explicit ``horizon`` must be later than all the data.
    """
    latest_month = rows.agg(F.max(month_col)).first()[0]
    if latest_month is None:
        return horizon
    if horizon is not None and horizon <= latest_month:
        raise ValueError(
            f"The horizon {horizon} must lie after the last month with data, {latest_month}"
        )
    return horizon or shift_month(latest_month, 1)


def lag_period_stats(
    stats_df: DataFrame,
    entity_col: str,
    month_col: str,
    horizon: str | None,
    suffix: str,
) -> DataFrame:
    """Shift each month's statistics to the entity's next observed month, and its last month's to ``horizon``.

    An equi-join on entity and month then gives each row the entity's previous statistics, even across gaps. The source
    month is kept in ``stats_month``. The window holds one row per month, however many raw records the entity has.
    """
    next_month = lead(month_col).over(Window.partitionBy(entity_col).orderBy(month_col))
    lagged_df = add_suffix(stats_df, suffix, skip=[entity_col, month_col])
    return lagged_df.select(
        entity_col,
        coalesce(next_month, lit(horizon)).alias(month_col),
        col(month_col).alias("stats_month"),
        *columns_except(lagged_df, [entity_col, month_col]),
    )
