"""Column profiling. Each report covers all of its columns in a few shared passes over the data."""

from collections.abc import Callable, Mapping, Sequence
from itertools import pairwise, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    covar_pop,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    percentile_approx,
    stddev_pop,
    stddev_samp,
    struct,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import DecimalType, LongType

from tabloom.operators.columns import (
    columns_of_type,
    named,
    numeric_columns,
    text_columns,
)
from tabloom.operators.quantiles import QUARTILES, quantiles_from_counts
from tabloom.operators.reshape import fields, melt
from tabloom.sources.storage import stage
from tabloom.sources.tables import small_table


def aggregate_per_column(
    df: DataFrame,
    names: Sequence[str],
    agg_fn: Callable[[str], Mapping[str, Column]],
    name_col: str = "column_name",
) -> DataFrame:
    """Return one row per column in ``names`` with the aggregates built by ``agg_fn``, computed in a single pass."""
    if not names:
        raise ValueError("There is no column to describe")
    column_stats = array(
        *[fields({name_col: lit(name), **agg_fn(name)}) for name in names]
    )
    return df.agg(column_stats.alias("reports")).select(inline("reports"))


def global_stats(value: Column) -> dict[str, Column]:
    """Build aggregates for the count, mean, sample standard deviation, min and max of the non-null values."""
    return {
        "n_values": count(value),
        "mean_value": avg(value),
        "std_value": stddev_samp(value),
        "min_value": F.min(value),
        "max_value": F.max(value),
    }


def null_counts(df: DataFrame) -> DataFrame:
    """Return the total row count and the null count for each column."""
    return aggregate_per_column(
        df,
        df.columns,
        lambda name: {
            "n_rows": count("*"),
            "n_missing": count("*") - count(named(name)),
        },
    )


def drop_empty_columns(df: DataFrame, counts_df: DataFrame | None = None) -> DataFrame:
    """Drop all-null columns. Pass precomputed :func:`null_counts` as ``counts_df`` if available."""
    counts_df = null_counts(df) if counts_df is None else counts_df
    return df.drop(
        *[row.column_name for row in counts_df.collect() if row.n_missing == row.n_rows]
    )


def value_counts(
    df: DataFrame, names: Sequence[str], *, as_type: str = "string"
) -> DataFrame:
    """Return value frequencies as ``(column_name, value, n_rows)``, excluding nulls."""
    melted_df = melt(
        df.select(*[named(name).cast(as_type) for name in names]),
        [],
        names,
        "column_name",
        "value",
    )
    return (
        melted_df.filter(col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(count("*").alias("n_rows"))
    )


def _frequency_summary(counts_df: DataFrame, text_col: str) -> DataFrame:
    most_frequent = F.min(
        when(
            col(text_col).isNotNull(),
            fields({"rarity": -col("n_rows"), "text": col(text_col)}),
        )
    )
    return counts_df.groupBy("column_name").agg(
        F.sum("n_rows").alias("n_values"),
        count("*").alias("n_distinct"),
        most_frequent["text"].alias("top_value"),
        (-most_frequent["rarity"]).alias("top_count"),
    )


def describe_text(df: DataFrame) -> DataFrame:
    """Compute the count, distinct count and mode of each string column. Ties go to the smallest value."""
    names = text_columns(df)
    names_df = small_table(
        df.sparkSession, [(name,) for name in names], "column_name string"
    )
    summary_df = _frequency_summary(value_counts(df, names), "value")
    return names_df.join(summary_df, "column_name", "left").fillna(
        0, ["n_values", "n_distinct"]
    )


def describe_numeric(df: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles of the given columns.

    Defaults to all numeric columns.
    """
    names = numeric_columns(df) if names is None else names
    stats_df = aggregate_per_column(
        df, names, lambda name: global_stats(named(name).cast("double"))
    )
    quartiles_df = quantiles_from_counts(
        stage(value_counts(df, names, as_type="double")), ["column_name"], QUARTILES
    )
    return stats_df.join(quartiles_df, "column_name", "left").select(
        "column_name",
        "n_values",
        "mean_value",
        "std_value",
        "min_value",
        *QUARTILES,
        "max_value",
    )


def iqr_fences(
    df: DataFrame, names: Sequence[str], multiplier: float = 1.5
) -> DataFrame:
    """Return each column's outlier fences, ``multiplier * IQR`` below Q1 and above Q3, with its min and max."""
    iqr = col("q75") - col("q25")
    return describe_numeric(df, names).select(
        "column_name",
        "q25",
        "q75",
        iqr.alias("iqr"),
        (col("q25") - multiplier * iqr).alias("lower_fence"),
        (col("q75") + multiplier * iqr).alias("upper_fence"),
        "min_value",
        "max_value",
    )


def profile_table(df: DataFrame) -> DataFrame:
    """Return one row per column: type, counts, statistics if numeric or the mode if not, and data quality flags."""
    dtypes = dict(df.dtypes)
    numeric_cols = numeric_columns(df)
    # Casting these types to double can lose precision, so also group by their string form for exact distinct counts.
    high_precision_cols = columns_of_type(df, LongType, DecimalType)

    def cast_or_null(condition: bool, name: str, as_type: str) -> Column:
        return (named(name) if condition else lit(None)).cast(as_type)

    def build_value_struct(name: str) -> Column:
        struct_fields = {
            "column_name": lit(name),
            "value": cast_or_null(name in numeric_cols, name, "double"),
            "digits": cast_or_null(name in high_precision_cols, name, "string"),
            "text": cast_or_null(name not in numeric_cols, name, "string"),
        }
        return fields(struct_fields)

    def build_aggregations(name: str) -> dict[str, Column]:
        n_non_null = count(named(name))
        base_stats = {
            "data_type": lit(dtypes[name]),
            "n_values": n_non_null,
            "n_missing": count("*") - n_non_null,
        }
        return (
            global_stats(cast_or_null(name in numeric_cols, name, "double"))
            | base_stats
        )

    melted_df = df.select(inline(array(*map(build_value_struct, df.columns)))).dropna(
        how="all", subset=["value", "text"]
    )
    counts_df = stage(
        melted_df.groupBy(*melted_df.columns).agg(count("*").alias("n_rows"))
    )
    profile_df = (
        aggregate_per_column(df, df.columns, build_aggregations)
        .join(
            _frequency_summary(counts_df, "text").drop("n_values"),
            "column_name",
            "left",
        )
        .join(
            quantiles_from_counts(counts_df, ["column_name"], {"median_value": 0.5}),
            "column_name",
            "left",
        )
        .fillna(0, ["n_distinct"])
    )
    n_values = col("n_values")
    n_distinct = col("n_distinct")
    return profile_df.select(
        *("column_name", "data_type", "n_values", "n_missing", "n_distinct"),
        *(
            "mean_value",
            "std_value",
            "min_value",
            "median_value",
            "max_value",
            "top_value",
            "top_count",
        ),
        (n_values == 0).alias("is_empty"),
        (n_distinct == 1).alias("is_constant"),
        ((n_distinct == n_values) & (n_values > 0)).alias("is_unique"),
    )


def approx_quartiles(df: DataFrame, rank_error: float = 1e-4) -> DataFrame:
    """Estimate the quartiles of each numeric column in one pass, with relative rank error at most ``rank_error``."""

    def build_aggregations(name: str) -> dict[str, Column]:
        estimates = percentile_approx(
            named(name).cast("double"), list(QUARTILES.values()), int(1 / rank_error)
        )
        return {"n_values": count(named(name))} | {
            level: estimates[i] for i, level in enumerate(QUARTILES)
        }

    return aggregate_per_column(df, numeric_columns(df), build_aggregations)


def approx_distinct(df: DataFrame, precision: int = 15) -> DataFrame:
    """Estimate each column's distinct count in one pass using HyperLogLog.

    The relative standard error is about ``2 ** (-precision / 2)``.
    """

    def build_aggregations(name: str) -> dict[str, Column]:
        hashes = when(named(name).isNotNull(), xxhash64(named(name)))
        estimate = hll_sketch_estimate(hll_sketch_agg(hashes, precision))
        return {"n_values": count(named(name)), "approx_distinct": estimate}

    return aggregate_per_column(df, df.columns, build_aggregations)


def histogram(df: DataFrame, name: str, n_bins: int) -> DataFrame:
    """Compute an equal-width histogram. Each bin includes its lower edge, and the last also includes its upper edge.

    A constant column gets a range of width 1, and an all-null column gets no bins.
    """
    schema = "bin_index int, lower_edge double, upper_edge double, n_rows bigint"
    value = named(name).cast("double")
    min_value, max_value = df.agg(F.min(value), F.max(value)).first()
    if min_value is None:
        return small_table(df.sparkSession, [], schema)
    if min_value == max_value:
        min_value, max_value = min_value - 0.5, max_value + 0.5
    edges = [
        min_value + index * ((max_value - min_value) / n_bins)
        for index in range(n_bins)
    ]
    n_at_or_above = [*(count_if(value >= edge) for edge in edges), lit(0)]
    bins = [
        struct(
            lit(index),
            lit(lower),
            lit(upper),
            n_at_or_above[index] - n_at_or_above[index + 1],
        )
        for index, (lower, upper) in enumerate(pairwise([*edges, max_value]))
    ]
    return df.agg(array(*bins).cast(f"array<struct<{schema}>>").alias("bins")).select(
        inline("bins")
    )


def correlation_matrix(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation for every ordered pair of columns, using rows where both are non-null.

    The correlation is null if either column is constant on those rows.
    """

    def build_pair_stats(name_a: str, name_b: str) -> Column:
        # Sort the pair so that (a, b) and (b, a) use the same aggregates and Spark computes them once.
        x, y = map(named, sorted([name_a, name_b]))
        x, y = when(y.isNotNull(), x), when(x.isNotNull(), y)
        has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
        pearson = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
        struct_fields = {
            "column_a": lit(name_a),
            "column_b": lit(name_b),
            "n_pairs": count(x),
            "correlation": when(has_variance, 1.0 if name_a == name_b else pearson),
        }
        return fields(struct_fields)

    entries = array(*[build_pair_stats(*pair) for pair in product(names, names)])
    return df.agg(entries.alias("entries")).select(inline("entries"))
